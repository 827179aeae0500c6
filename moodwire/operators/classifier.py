"""Keyword and sentiment classification of post text, shared by all jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    isnotnull,
    posexplode_outer,
    transform,
    when,
)

from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.functions.sentiment import VERY_NEGATIVE
from moodwire.functions.text import blank_links, sentences, utf16_length
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.scorers import Scorer


def with_sentences(
    df: DataFrame, clean: Callable[[Column], Column] = blank_links
) -> DataFrame:
    """Clean and split ``text``, adding ``cleaned``, ``sentences`` and the ``sentence`` to score.

    ``sentence`` is the longest one, or the first on ties; ``deciding_pos`` is its 0-based index.
    """
    return _split(df.withColumn("cleaned", clean(col("text"))))


def _split(df: DataFrame) -> DataFrame:
    longest_pos = array_position("_lengths", array_max("_lengths")) - 1
    return (
        df.withColumn("sentences", sentences(col("cleaned")))
        .withColumn("_lengths", transform("sentences", utf16_length))
        .withColumn("deciding_pos", longest_pos.cast("int"))
        .withColumn("sentence", get("sentences", "deciding_pos"))
        .drop("_lengths")
    )


def explode_sentences(df: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Explode the output of ``with_sentences`` into (*keep_cols, pos, sentence, deciding) rows.

    A text without sentences produces one row with nulls in the last three columns.
    """
    return (
        df.select(*keep_cols, "deciding_pos", "sentences")
        .select("*", posexplode_outer("sentences").alias("pos", "sentence"))
        .withColumn("deciding", col("pos") == col("deciding_pos"))
        .drop("deciding_pos", "sentences")
    )


@dataclass(frozen=True)
class PostClassifier:
    """Labels a text with its keyword and the sentiment class of its longest sentence.

    Only that sentence is scored. A text without sentences, such as a bare link, gets
    ``empty_class``.
    """

    scorer: Scorer
    keywords: Keywords = DEFAULT_KEYWORDS
    empty_class: int = VERY_NEGATIVE

    def classify(
        self, df: DataFrame, clean: Callable[[Column], Column] = blank_links
    ) -> DataFrame:
        """Add ``key_word`` and ``sentiment`` to a batch or streaming DataFrame with ``text``.

        Intermediate columns remain available and are pruned unless selected. A null text has a
        null sentiment.
        """
        # Compute everything that needs the full text first, so later steps can prune that column.
        labeled = df.withColumn("cleaned", clean(col("text"))).withColumns(
            {
                "key_word": self.keywords.label(col("cleaned")),
                "_has_text": isnotnull("text"),
            }
        )
        sentence_sentiment = when(isnotnull("deciding_pos"), col("sentiment"))
        sentiment = sentence_sentiment.when(col("_has_text"), self.empty_class)
        scored = self.scorer.score(_split(labeled))
        return scored.withColumn("sentiment", sentiment).drop("_has_text")

    def classify_posts(
        self, posts: DataFrame, keep_textless: bool = False
    ) -> DataFrame:
        """Classify and deduplicate archived posts, dropping those with null text by default.

        Deduplication runs after scoring to shuffle classes rather than texts. The keyword is
        encoded as an integer because a string column would force a sort-based aggregation.
        """
        key_word = col("key_word")
        classified = self.classify(
            posts if keep_textless else posts.filter(isnotnull("text"))
        )
        encoded = classified.withColumn("key_word", self.keywords.place_of(key_word))
        return deduplicate_posts(encoded).withColumn(
            "key_word", self.keywords.name_at(key_word)
        )
