"""Text matching against a user-supplied rules table (rule_id, term, label) of any size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    contains,
    explode,
    get,
    isnotnull,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    rlike,
    startswith,
    struct,
    when,
)

from moodwire.functions.text import WORD_CHARACTER, blank_links, whole_word_pattern
from moodwire.limits import INLINE_RULES
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.joins import uniform_salted_join, fits_broadcast
from moodwire.sources.workspace import compute_metric

WORD = f"{WORD_CHARACTER}+"
WORD_OR_SYMBOL = f"(?s){WORD}|."
ANCHOR_LENGTH = 4


def _normalize_terms(rules: DataFrame) -> DataFrame:
    return rules.filter(col("term") != "").withColumn("term", lower("term"))


def _choose_anchor_join(terms: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Choose a broadcast or salted join on ``_anchor``, since common words can skew that key."""
    if fits_broadcast(terms):
        return lambda df: df.join(broadcast(terms), "_anchor")
    return lambda df: uniform_salted_join(df, terms, "_anchor")


class TermMatcher:
    """Finds whole-word matches for all terms in a single pass over each text.

    Each text's tokens are joined to the first word of each term, so the cost does not grow with
    the number of terms. Only terms that are not a single word are rechecked against the full text.
    """

    def __init__(self, rules: DataFrame) -> None:
        first_word = regexp_substr("term", lit(WORD))
        terms = _normalize_terms(rules).select(
            "term",
            "label",
            coalesce(first_word, left("term", lit(1))).alias("_anchor"),
            first_word.eqNullSafe(col("term")).alias("_is_word"),
            whole_word_pattern(col("term")).alias("_pattern"),
        )
        self._piece = (
            WORD if terms.filter(first_word.isNull()).isEmpty() else WORD_OR_SYMBOL
        )
        self._with_terms = _choose_anchor_join(terms)

    def mentions(self, df: DataFrame) -> DataFrame:
        """Return each row once per rule matching its ``text``, adding ``term`` and ``label``."""
        tokens = array_distinct(regexp_extract_all("_lowered", lit(self._piece), 0))
        matches_full_term = contains("_lowered", "term") & rlike("_lowered", "_pattern")
        return (
            df.withColumn("_lowered", lower("text"))
            .withColumn("_anchor", explode(tokens))
            .transform(self._with_terms)
            .filter(col("_is_word") | matches_full_term)
            .drop("_lowered", "_anchor", "_is_word", "_pattern")
        )


def label_posts(
    posts: DataFrame, rules: DataFrame, default: str = "Other"
) -> DataFrame:
    """Add the ``rule_id`` and label (``key_word``) of each post's first matching rule.

    Terms match as case-insensitive substrings, ignoring links. Posts with null text are dropped.
    """
    rule = struct("rule_id", "label")
    terms = _normalize_terms(rules).select("term", rule.alias("_rule"))
    posts = posts.filter(isnotnull("text"))
    posts = posts.withColumn("_lowered", lower(blank_links(col("text"))))
    limit = INLINE_RULES.of(posts.sparkSession)
    head = terms.orderBy("_rule").take(limit + 1)
    if 0 < len(head) <= limit:
        match_indices = [
            when(col("_lowered").contains(row.term), i) for i, row in enumerate(head)
        ]
        labeled = deduplicate_posts(
            posts.withColumn("_place", coalesce(*match_indices))
        )
        ids, labels = zip(*(row["_rule"] for row in head))
        rule_id = get(lit(list(ids)), "_place")
        label = get(lit(list(labels)), "_place")
    else:
        labeled = deduplicate_posts(posts).join(
            _first_rule_by_join(posts, terms), "post_id", "left"
        )
        rule_id = col("_rule.rule_id")
        label = col("_rule.label")
    return labeled.withColumns(
        {"rule_id": rule_id.cast("bigint"), "key_word": coalesce(label, lit(default))}
    ).drop("_lowered", "_place", "_rule")


def _first_rule_by_join(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Find each post's first matching rule by joining its substrings to terms on a short prefix.

    One substring is taken at each text offset, truncated to the length of the longest term.
    """
    max_length = max(1, compute_metric(terms, F.max(F.length("term"))))
    substrings = regexp_extract_all(
        "_lowered", lit(f"(?s)(?=(.{{1,{max_length}}}))."), 1
    )
    prefixes = [left("_ahead", lit(length)) for length in range(1, ANCHOR_LENGTH + 1)]
    keyed_terms = terms.withColumn("_anchor", left("term", lit(ANCHOR_LENGTH)))
    return (
        posts.select("post_id", explode(array_distinct(substrings)).alias("_ahead"))
        .withColumn("_anchor", explode(array_distinct(array(*prefixes))))
        .transform(_choose_anchor_join(keyed_terms))
        .filter(startswith("_ahead", "term"))
        .groupBy("post_id")
        .agg(F.min("_rule").alias("_rule"))
    )
