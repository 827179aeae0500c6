"""Pure-Python reference implementations of the per-text parsing, cleaning and scoring rules."""

import json
from decimal import Decimal

import regex

SPACE = " \t\n\x0b\f\r"
LINK = regex.compile(f"http[^\r\n]*?[^{SPACE}]+")
SENTENCE = regex.compile(rf"(?s)[^{SPACE}].*?(?:[.!?][{SPACE}]|\Z)")
TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:'\p{L}+)?")
NUMBER = regex.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def live_text(text):
    return LINK.sub(" ", text)


def export_text(text):
    normalized = regex.sub(f"[{SPACE}]+", " ", LINK.sub("", text).replace("#", ""))
    return normalized.replace(",", " ").replace('"', " ")


def sentences(cleaned):
    return [sentence.rstrip(SPACE) for sentence in SENTENCE.findall(cleaned)]


def deciding_sentence(cleaned):
    return max(
        sentences(cleaned), key=lambda text: len(text.encode("utf-16-le")), default=None
    )


def tokens(text):
    return TOKEN.findall(text.lower())


def signed_tokens(text):
    words = tokens(text)
    negation_flags = [previous in ("not", "no", "never") for previous in [None, *words]]
    return [
        (word, -1 if is_negated else 1)
        for word, is_negated in zip(words, negation_flags)
    ]


def key_word(cleaned):
    return "Corv" if "corv" in cleaned.lower() else "Nuvel"


def sentiment(cleaned, lexicon):
    sentence = deciding_sentence(cleaned)
    if sentence is None:
        return 0
    score = sum(sign * lexicon.get(word, 0) for word, sign in signed_tokens(sentence))
    return sum(score > threshold for threshold in (-4, -1, 0, 3))


def classify(text, lexicon):
    return key_word(live_text(text)), sentiment(live_text(text), lexicon)


def mentions(text, term):
    pattern = (
        rf"(?<![\p{{L}}\p{{N}}_]){regex.escape(term.lower())}(?![\p{{L}}\p{{N}}_])"
    )
    return bool(term) and regex.search(pattern, text.lower()) is not None


def _parse_text_message(message):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            message or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return {}
    return (
        parsed
        if isinstance(parsed, dict) and isinstance(parsed.get("text"), str)
        else {}
    )


def _count(value):
    if isinstance(value, str) and NUMBER.fullmatch(value):
        value = Decimal(value)
    fits_int32 = type(value) in (int, Decimal) and -(2**31) <= int(value) < 2**31
    return int(value) if fits_int32 else None


def live_view(message):
    """Return (id, text), or None if the message is invalid for live counts."""
    fields = _parse_text_message(message)
    has_valid_id = type(fields.get("id")) is int and -(2**63) <= fields["id"] < 2**63
    return (fields["id"], fields["text"]) if has_valid_id else None


def detail_view(message):
    """Return (id_str, text, likes, reposts), or None if the message is invalid for export."""
    fields = _parse_text_message(message)
    if type(fields.get("id_str")) not in (str, int):
        return None
    counts = (_count(fields.get(name)) for name in ("favorite_count", "retweet_count"))
    return str(fields["id_str"]), fields["text"], *counts


def distinct_posts(posts):
    """Drop archived posts with null text and deduplicate the rest by post_id."""
    return list(
        {row["post_id"]: row for row in posts if row["text"] is not None}.values()
    )
