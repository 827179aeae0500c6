"""Text cleaning, sentence splitting, tokenization, and hashtag and host extraction for posts."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    shiftright,
    unhex,
    when,
)

WHITE_SPACE = " \t\n\x0b\f\r"

# Removed during cleaning. "://" is optional, and a bare "http" consumes the next word on its line.
LINK = r"http.*?\S+"
CSV_DELIMITERS = ',"\n'

# A sentence ends at the first terminal punctuation followed by whitespace. The possessive
# quantifier keeps matching linear and avoids stack overflows on long texts.
SENTENCE = r"\S[^.!?]*(?:[.!?](?!\s)[^.!?]*)*+[.!?]?"
# The redundant a-z range is a fast path: most characters skip the Unicode category lookup.
TOKEN = r"[a-z\p{L}\p{N}]+(?:'\p{L}+)?"
HOST = r"https?://([a-z0-9-]++(?:\.[a-z0-9-]++)*+)"

WORD_CHARACTER = r"[a-z\p{L}\p{N}_]"
# Java lookbehinds operate on full code points only if the pattern contains a supplementary
# character, so this character class includes one.
WORD_CHARACTER_BEHIND = "[\\p{L}\\p{N}_\N{DESERET CAPITAL LETTER LONG I}]"
# Match the literal first so the lookbehind does not run at every position in the text.
WHOLE_WORD = f"<term>(?<!{WORD_CHARACTER_BEHIND}<term>)(?!{WORD_CHARACTER})"
HASHTAG = f"#(?<!{WORD_CHARACTER_BEHIND}#)({WORD_CHARACTER}+)"


def _replace_links(text: Column, replacement: str) -> Column:
    # Most posts have no link, and a substring search is far cheaper than a regex.
    return when(
        text.contains("http"), regexp_replace(text, LINK, replacement)
    ).otherwise(text)


def blank_links(text: Column) -> Column:
    """Replace each link with a space. This is the only cleaning step for live counts."""
    return _replace_links(text, " ")


def remove_links(text: Column) -> Column:
    """Remove all links."""
    return _replace_links(text, "")


def remove_hash_signs(text: Column) -> Column:
    """Remove every ``#``, keeping the hashtag text."""
    return replace(text, lit("#"), lit(""))


def squeeze_white_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space, without trimming."""
    return regexp_replace(text, r"\s+", " ")


def blank_delimiters(text: Column) -> Column:
    """Replace each comma, double quote and line feed with a space."""
    for delimiter in CSV_DELIMITERS:
        text = replace(text, lit(delimiter), lit(" "))
    return text


def clean_for_export(text: Column) -> Column:
    """Clean text for use as an unquoted CSV field."""
    return blank_delimiters(squeeze_white_space(remove_hash_signs(remove_links(text))))


def sentences(text: Column) -> Column:
    """Split text into trimmed sentences, keeping terminal punctuation."""
    return regexp_extract_all(rtrim(text, lit(WHITE_SPACE)), lit(SENTENCE), 0)


def utf16_length(text: Column) -> Column:
    """Return the text length in UTF-16 code units. Most emoji count as 2."""
    code_units = shiftright(octet_length(encode(text, "UTF-16BE")), 1)
    byte_length = octet_length(text)
    return when(length(text) == byte_length, byte_length).otherwise(code_units)


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase words and numbers, preserving order."""
    return regexp_extract_all(lower(text), lit(TOKEN), 0)


def hashtags(text: Column) -> Column:
    """Extract distinct lowercase hashtags without the ``#``, or null if the text has no ``#``."""
    tags = regexp_extract_all(lower(text), lit(HASHTAG), 1)
    return when(text.contains("#"), array_distinct(tags))


def linked_hosts(text: Column) -> Column:
    """Extract distinct lowercase URL hosts from raw text, or null if it has no link."""
    hosts = regexp_extract_all(lower(text), lit(HOST), 1)
    return when(text.contains("://"), array_distinct(hosts))


def mentions(text: Column, *terms: str) -> Column:
    """Return whether the text contains any of the literal terms as a whole word, ignoring case."""
    if not terms or not all(terms):
        raise ValueError("give at least one term, and no empty one")
    patterns = (WHOLE_WORD.replace("<term>", re.escape(term.lower())) for term in terms)
    return lower(text).rlike("|".join(patterns))


def whole_word_pattern(term: Column) -> Column:
    """Build a regex that matches the column's value literally, as a whole word."""
    escaped_term = regexp_replace(term, r"\p{Punct}", r"\\$0")
    return replace(lit(WHOLE_WORD), lit("<term>"), escaped_term)


def fingerprint(text: Column) -> Column:
    """Return the text's SHA-256 digest, used instead of the text in shuffles and comparisons."""
    return unhex(sha2(text, 256))
