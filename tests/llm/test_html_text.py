import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm.html_text import extract_main_text, extract_page_text
from moodwire.llm.queries import page_texts
from tests.llm.corpus import stored, text

# Synthetic pages built from generated words.
TITLE = text(5, 1)
FIRST = text(70, 2)
SECOND = text(40, 3)
THIRD = text(4, 4)
PARAGRAPHS = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
STORY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">{text(2, n)}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = "".join(f"<article><p>{text(150, n)}</p></article>" for n in range(20, 26))
NOTE = f"<div>{text(14, 9)}</div>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article>"
    f"<aside><p>{text(200, 8)}</p></aside><footer>{NOTE}</footer>",
    "unnamed": f"<div>{LINKS}</div>{NOTE}<div><div>{STORY}</div><div>{LINKS}</div></div>{NOTE}",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{LINKS}<tr><td>{NOTE}</table>",
    "title apart": f"{LINKS}<div><h1>{TITLE}</h1><div>{PARAGRAPHS}</div></div>{NOTE}",
    "long comments": f'<main><div>{STORY}</div><section id="readerComments">{COMMENTS}</section>',
    "inserts": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class='x ad'>{NOTE}</div>"
    f"<p>{SECOND}<script>'<p>'</script><form>{NOTE}</form><p hidden>no<p>{THIRD}{LINKS}</article>",
    "framed": f'<form><div class="has-sidebar">{LINKS}<div>{STORY}</div></div></form>',
    "line breaks": f"{LINKS}<div>{TITLE}<br>{FIRST}<br/><br>{SECOND}<hr>{THIRD}</div>{LINKS}",
    "sections": f"{LINKS}<div><h1>{TITLE}</h1><section><p>{FIRST}<p>{SECOND}</section>"
    f"<section><p>{THIRD}</section></div><div>{NOTE * 4}</div>",
    "misleading name": f'<article class="has-comments">{STORY}</article><aside>{COMMENTS}</aside>',
    "unnamed comments": f"{LINKS}<div>{STORY}</div><div>{COMMENTS.replace('article', 'div')}</div>",
    "site title": f"<div><h1>Site</h1><p>A motto</p></div>{LINKS}<div><h2>{TITLE}</h2>"
    f"{PARAGRAPHS.replace('p>', 'div>')}</div>",
    "two parts": f"{LINKS}<div><div><h1>{TITLE}</h1><p>{FIRST}</p></div><div>{LINKS}</div>"
    f"<div><p>{SECOND}</p><p>{THIRD}</p></div></div>{NOTE}",
}
HTML_FRAGMENTS = "<p> </p> <div> </div> <a href=x> <li> <td> <![ <!-- <script> <nav> <h1> &#0; < x".split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page).split("\n") == [TITLE, FIRST, SECOND, THIRD]


def test_entities_are_decoded_and_inline_markup_does_not_split_text():
    page = "<p> Fish &amp;\n\t ch<b>ips</b>, <a href=/x>caf&eacute;</a> &#x3c;3 </p>"
    assert extract_page_text(page) == "Fish & chips, café <3"
    assert extract_page_text(f"a&#{'9' * 5000};") == "a\ufffd"


def test_handles_long_deeply_nested_pages():
    assert extract_page_text("<div>" * 20_000 + f"<p>{FIRST}" * 5000) == "\n".join(
        [FIRST] * 5000
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_pages_without_main_content_yield_empty_text(spark):
    rows = [
        (page, "mine") for page in (None, "", f"<nav>{LINKS}</nav>", "bare", "bare")
    ]
    pages = spark.createDataFrame(rows, "html STRING, text STRING")
    assert [row.text for row in extract_main_text(pages).collect()] == [
        "",
        "",
        "",
        "bare",
        "bare",
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_elements(spark, large_tables):
    expected = {}
    for page in stored(large_tables, "pages"):
        blocks = re.split(
            "<p>|<br>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    rows = page_texts(spark, large_tables).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
