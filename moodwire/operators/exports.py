"""Building, parsing and validating the rows of the per-post CSV export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnull, split, when

from moodwire.functions.formats import parse_csv_integer
from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.functions.sentiment import CLASSES
from moodwire.functions.text import clean_for_export
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.projection import with_columns_no_pushdown

EXPORT_COLUMNS = ("key_word", "tweet", "likes", "rts", "sentiment")


def to_export_rows(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Convert posts from the detail view to export rows. The id is not exported."""
    column_mapping = {
        "cleaned": "tweet",
        "favorite_count": "likes",
        "retweet_count": "rts",
    }
    classified = classifier.classify(posts, clean_for_export)
    return classified.withColumnsRenamed(column_mapping).select(*EXPORT_COLUMNS)


def parse_export_lines(
    lines: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Parse each ``line`` into the export columns and a rejection ``reason`` (null if valid).

    Lines are split on every comma, ignoring quotes. An unknown label maps to the fallback keyword
    and an unparseable count becomes null, but a line without a valid sentiment class is invalid.
    """
    parsed = with_columns_no_pushdown(lines, _fields=split("line", ","))
    label, tweet, likes, rts, sentiment = (
        get("_fields", i) for i in range(len(EXPORT_COLUMNS))
    )
    reason = (
        when(isnull("line"), "null line")
        .when(sentiment.isNull(), "too few fields")
        .when(isnull("sentiment") | ~col("sentiment").isin(*CLASSES), "invalid class")
    )
    columns = {
        "key_word": keywords.bucket(label),
        "tweet": tweet,
        "likes": parse_csv_integer(likes),
        "rts": parse_csv_integer(rts),
        "reason": reason,
    }
    parsed = with_columns_no_pushdown(parsed, sentiment=parse_csv_integer(sentiment))
    return parsed.withColumns(columns).drop("_fields")


def validate_export_lines(
    lines: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Parse and validate (file_id, line_no, line) rows. File headers are skipped, not validated."""
    return parse_export_lines(lines.filter(col("line_no") != 1), keywords)


def filter_valid_lines(
    lines: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return all valid lines, including those from files that also contain invalid ones."""
    return validate_export_lines(lines, keywords).filter(isnull("reason"))
