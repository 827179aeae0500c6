"""Extract the main text of an HTML page using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each block is
assigned a density: characters per tag, adjusted for the proportion of link text. The article is
the subtree with the highest sum of child densities. The minimum density on the path from that
subtree to the body is the threshold for including other parts of the article.

Text that the markup identifies as boilerplate counts as link text and is excluded from the output.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from moodwire.llm.frames import prepare_workers

# HTML tags grouped by role. Tags not listed in any of these sets are treated as inline.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
MAIN_CONTENT_TAGS = {"article", "main"}
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = set("blockquote dl figure ol ul".split())
BLOCK_TAGS = (
    set(
        "article center details div fieldset header main section table tbody td th tr".split()
    )
    | GROUPING_TAGS
    | PARAGRAPH_TAGS
    | BOILERPLATE_TAGS
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
# Words in a class, id or role attribute that usually indicate boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
ARTICLE_NAMES = {"article", "entry", "post", "story"}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A numeric character reference too long for Python to convert to an integer.
OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Minimum fraction of the highest density sum required for a continuation of the article.
PART_SHARE = 0.25
# A titled element below this fraction of that sum is a site name and tagline, not an article.
RIVAL_SHARE = 0.1
# A block with more than this fraction of its characters in links is treated as a link list.
LINK_SHARE = 0.5


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text node with an empty tag. Counts include the entire subtree."""

    tag: str
    parent: "Node | None"
    furniture: bool = False
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: "Node | None" = None

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


class BlockTree(HTMLParser):
    """Parses possibly malformed HTML into ``nodes``, in document order with the body first."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._block = self.nodes[0]
        # Stack of open elements as (tag, kind), where kind is block, link, inline or unseen.
        self._open: list[tuple[str, str]] = []
        self._open_tags: Counter[str] = Counter()
        self._open_kinds: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._links = 0
        # Browsers treat "<![" as the start of a comment, but HTMLParser can fail on it.
        self.feed(OVERSIZED_CHAR_REF.sub("\ufffd", html).replace("<![", "<!-["))
        self.close()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        is_ignored = (
            self._open_kinds["unseen"] or tag in NON_CONTENT_TAGS or _is_hidden(attrs)
        )
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not is_ignored:
                self._end_run()
            return
        attr_words = _extract_attribute_words(attrs)
        is_boilerplate = tag in BOILERPLATE_TAGS or not attr_words.isdisjoint(
            BOILERPLATE_NAMES
        )
        if is_ignored or (is_boilerplate and tag not in BLOCK_TAGS):
            kind = "unseen"
        elif tag in BLOCK_TAGS:
            kind = "block"
            in_article = (
                any(self._open_tags[name] for name in MAIN_CONTENT_TAGS)
                or attr_words & ARTICLE_NAMES
            )
            is_page_header = (
                tag == "header" or "header" in attr_words
            ) and not in_article
            self._end_run()
            self._block = self._add(
                Node(tag, self._block, is_boilerplate or is_page_header)
            )
        else:
            kind = (
                "link"
                if tag == "a" and any(name == "href" for name, _ in attrs)
                else "inline"
            )
            self._links += kind == "link"
        self._open.append((tag, kind))
        self._open_tags[tag] += 1
        self._open_kinds[kind] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag, kind = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._open_kinds[kind] -= 1
            if kind == "block":
                self._end_run()
                self._block = self._block.parent

    def handle_data(self, data: str) -> None:
        if not self._open_kinds["unseen"]:
            self._pieces.append(data)
            if self._open_kinds["link"]:
                self._link_chars += len(data.strip())

    def _end_implied(self, tag: str) -> None:
        tags_to_close = {"p", *HEADING_TAGS, *IMPLIED_END_TAGS.get(tag, ())}
        if self._open and self._open[-1][0] in tags_to_close:
            self.handle_endtag(self._open[-1][0])
        while self._block.tag in tags_to_close and not self._open_kinds["unseen"]:
            self.handle_endtag(self._block.tag)

    def _end_run(self) -> None:
        text = self._pieces and " ".join("".join(self._pieces).split())
        if text:
            text_node = self._add(Node("", self._block, text=text, chars=len(text)))
            text_node.link_chars = min(self._link_chars, text_node.chars)
            text_node.tags = text_node.link_tags = self._links
        self._pieces, self._link_chars, self._links = [], 0, 0

    def _add(self, node: Node) -> Node:
        self._block.children.append(node)
        self.nodes.append(node)
        return node


def _extract_attribute_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    values = [
        value for name, value in attrs if value and name in ("class", "id", "role")
    ]
    return {word.lower() for value in values for word in NAME_WORD.findall(value)}


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden" or (name == "style" and HIDDEN_STYLE.search(value or "")):
            return True
    return False


def composite_density(node: Node, body: Node) -> float:
    """Compute a node's characters per tag, penalized by its link density relative to the page."""
    chars = node.chars
    link_chars = node.link_chars
    tags = max(node.tags, 1)
    if chars == link_chars:
        return 0.0
    expected_link_chars = max(body.link_chars, 1) / body.chars * chars
    log_base = math.log(
        chars / (chars - link_chars) * link_chars + expected_link_chars + math.e
    )
    inverse_link_density = chars / max(link_chars, 1) * tags / max(node.link_tags, 1)
    return chars / tags * math.log(1 + inverse_link_density, log_base)


def _compute_node_stats(nodes: list[Node]) -> None:
    """Populate each node's counts, its density and the densest container in its subtree."""
    body, titled_nodes = nodes[0], set()
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.tags += node.tags + bool(node.tag)
        if node.tag in ("h1", "main") or node in titled_nodes:
            titled_nodes.add(node.parent)
    for node in nodes[1:]:
        # A form or "has-sidebar" wrapper around the title and most of the text is not boilerplate.
        has_main_content = node.tag in MAIN_CONTENT_TAGS or 2 * node.chars > body.chars
        is_wrapper = has_main_content and node in titled_nodes and node.tag != "header"
        node.furniture = node.parent.furniture or (node.furniture and not is_wrapper)
        if node.furniture and node.text:
            node.link_chars = node.chars
    for node in reversed(nodes[1:]):
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags
    for node in reversed(nodes):
        if node.furniture:
            continue
        node.density = composite_density(node, body)
        node.density_sum = sum(child.density for child in node.children)
        candidates = [child.best for child in node.children if child.best]
        if (
            node.density_sum
            and node.tag not in PARAGRAPH_TAGS
            and node.tag not in GROUPING_TAGS
        ):
            candidates.append(node)
        node.best = max(
            candidates, key=lambda candidate: candidate.density_sum, default=None
        )


def _starts_with_title(node: Node) -> bool:
    """Return whether an element starts with an ``h1`` title followed by more text."""
    blocks = [child for child in node.children if child.density]
    if len(blocks) < 2 or not node.parent:
        return False
    leading_blocks = blocks[0].children if blocks[0].tag == "header" else blocks[:1]
    return any(block.tag == "h1" for block in leading_blocks)


def _count_paragraphs(node: Node) -> int:
    return sum(child.tag == "p" and child.density > 0 for child in node.children)


def _find_article_container(nodes: list[Node], densest: Node) -> Node | None:
    """Find the element containing the full article, based on its tag or title.

    The container usually encloses the densest subtree. A short article may instead be nested in
    that subtree, or score lower than a group of many small blocks such as comments.
    """
    enclosing = [node for node in densest.path() if node.tag == "article"]
    enclosing += filter(_starts_with_title, islice(densest.path(), 2))
    if enclosing:
        return enclosing[0]
    titled_nodes = [node for node in nodes if node.best and _starts_with_title(node)]
    candidates = [
        node
        for node in titled_nodes
        if node.best.density_sum >= RIVAL_SHARE * densest.density_sum
    ]
    candidates += [
        child for child in densest.children if child.best and child.tag == "article"
    ]
    candidate = max(candidates, key=lambda node: node.best.density_sum, default=None)
    is_too_short = (
        candidate and 2 * candidate.chars < densest.chars - densest.link_chars
    )
    is_prose = _count_paragraphs(densest) or any(
        child.text for child in densest.children
    )
    return None if is_too_short and is_prose else candidate


def _find_continuations(container: Node, threshold: float) -> Iterator[Node]:
    """Yield additional paragraph groups, pruning subtrees below the density threshold."""
    ancestors = set(container.path())
    stack = [
        next(
            node
            for node in container.path()
            if node.tag in MAIN_CONTENT_TAGS or not node.parent
        )
    ]
    while stack:
        node = stack.pop()
        if (candidate := node.best) and node.density >= threshold:
            is_prose = candidate not in ancestors and _count_paragraphs(candidate) > 1
            if (
                is_prose
                and candidate.density_sum >= PART_SHARE * container.best.density_sum
            ):
                yield candidate
            stack += node.children


def _find_title_and_lead(container: Node) -> Iterator[Node]:
    """Yield title and lead blocks located outside the article's paragraph container."""
    for node in islice(container.path(), 1, None):
        allowed_tags = (
            PARAGRAPH_TAGS if node is container.parent and node.parent else {"h1"}
        )
        yield from (
            child
            for child in node.children
            if child.tag in allowed_tags and child.density
        )


def extract_page_text(html: str | None) -> str:
    """Extract the article text from a single page, with one line per block."""
    nodes = BlockTree(html or "").nodes
    _compute_node_stats(nodes)
    densest = nodes[0].best
    if not densest:
        return ""
    threshold = min(node.density for node in densest.path())
    container = _find_article_container(nodes, densest)
    selected = {container} if container else {densest, *_find_title_and_lead(densest)}
    selected.update(_find_continuations(container or densest, threshold))
    for node in nodes:
        if node.parent in selected and not node.furniture:
            is_link_list = (
                node.link_tags > 1 and node.link_chars > LINK_SHARE * node.chars
            )
            if not (
                is_link_list and node.density < threshold and node.tag not in ("", "p")
            ):
                selected.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in selected)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column containing each page's article text, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages are parsed in full regardless of length or nesting depth. Null or empty
    HTML, or a page with no article, produces an empty string. Rows are processed independently, so
    duplicates and empty input need no special handling. An existing ``text`` column is replaced.
    """
    prepare_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract_text(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py()) for page in batch),
            pa.string(),
            size=len(batch),
        )

    return pages.withColumn(
        "text", extract_text(make_valid_utf8(col(html_column).cast("string")))
    )
