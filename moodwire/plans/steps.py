"""Standalone queries for inspecting each stateless step of the four core jobs on real data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from moodwire.catalog import query
from moodwire.functions import text
from moodwire.functions.formats import count_message
from moodwire.functions.keywords import DEFAULT_KEYWORDS
from moodwire.operators.classifier import with_sentences
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.exports import (
    validate_export_lines,
    to_export_rows,
    filter_valid_lines,
)
from moodwire.operators.messages import (
    DETAIL_FIELDS,
    decode_payload,
    detail_view,
    live_view,
    parse_messages,
    filter_tracked_lines,
)
from moodwire.operators.tallies import (
    CLASS_GROUP_COLUMNS,
    histogram_aggregates,
    count_classes,
    polarity_from_histogram,
    report_lines,
    sum_histograms,
)
from moodwire.plans.inputs import lexicon_classifier
from moodwire.plans.texts import post_sentences
from moodwire.sources.tables import read_table

RECORD_KEY = ("partition_no", "log_offset")
LIVE_FIELDS = ("created_at", "id", "text")


def _read_parsed_topic(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    parsed = parse_messages(read_table(spark, data_dir, "topic_records"), *fields)
    return parsed.select(*RECORD_KEY, "well_formed", *fields)


def _apply_per_post(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[Column], Column],
    alias: str = "text",
) -> DataFrame:
    posts = read_table(spark, data_dir, "posts").filter(isnotnull("text"))
    return deduplicate_posts(
        posts.select("post_id", transform(col("text")).alias(alias))
    )


@query
def filter_tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the feed lines that mention either candidate as a whole word."""
    lines = filter_tracked_lines(
        read_table(spark, data_dir, "feed_lines"), DEFAULT_KEYWORDS.names
    )
    return lines.select("line_id", "message")


@query
def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record's payload as text."""
    return read_table(spark, data_dir, "topic_records").select(
        *RECORD_KEY, decode_payload()
    )


@query
def parse_tweet_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic records for the live job. Malformed records yield nulls instead of an error."""
    return _read_parsed_topic(spark, data_dir, *LIVE_FIELDS)


@query
def flatten_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the live job's three fields as columns from each well-formed message."""
    return parse_tweet_json(spark, data_dir).filter("well_formed").select(*LIVE_FIELDS)


@query
def filter_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records with a numeric id, which drops notices and malformed messages."""
    return _read_parsed_topic(spark, data_dir, "id").dropna().drop("well_formed")


@query
def filter_id_str_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records with a string id, regardless of their numeric id."""
    return _read_parsed_topic(spark, data_dir, "id_str").dropna().drop("well_formed")


@query
def extract_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four export fields from each topic record, coercing the counts."""
    return _read_parsed_topic(spark, data_dir, *DETAIL_FIELDS).drop("well_formed")


@query
def project_tweet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, keyword and sentiment class of each record used in live counts."""
    posts = live_view(read_table(spark, data_dir, "topic_records"))
    return (
        lexicon_classifier(spark, data_dir)
        .classify(posts)
        .select("id", *CLASS_GROUP_COLUMNS)
    )


@query
def project_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the export row for each valid record, before deduplication."""
    posts = detail_view(read_table(spark, data_dir, "topic_records"))
    return to_export_rows(posts, lexicon_classifier(spark, data_dir))


@query
def blank_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every URL in each post's text with a space."""
    return _apply_per_post(spark, data_dir, text.blank_links)


@query
def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs from each post's text."""
    return _apply_per_post(spark, data_dir, text.remove_links)


@query
def strip_hash_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hash signs from each post's text."""
    return _apply_per_post(spark, data_dir, text.remove_hash_signs)


@query
def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each post's text to a single space."""
    return _apply_per_post(spark, data_dir, text.squeeze_white_space)


@query
def scrub_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace characters that would break a CSV line with spaces in each post's text."""
    return _apply_per_post(spark, data_dir, text.blank_delimiters)


@query
def label_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post with its keyword, without scoring it."""
    return _apply_per_post(
        spark,
        data_dir,
        lambda raw: DEFAULT_KEYWORDS.label(text.blank_links(raw)),
        "key_word",
    )


@query
def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each post's sentences in order."""
    return post_sentences(read_table(spark, data_dir, "posts")).drop("deciding")


@query
def longest_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's deciding (longest) sentence, or null if it has none."""
    posts = deduplicate_posts(read_table(spark, data_dir, "posts"))
    return with_sentences(posts).select("post_id", "sentence")


@query
def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the text of each labeled sentence with the lexicon."""
    labeled = read_table(spark, data_dir, "labeled_sentences").filter(isnotnull("text"))
    return (
        lexicon_classifier(spark, data_dir)
        .classify(labeled)
        .select("sentence_id", "sentiment")
    )


@query
def count_by_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live job's totals for the stored topic in one batch."""
    return count_classes(project_tweet_sentiment(spark, data_dir))


@query
def format_count_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the stored topic's totals as the messages that the live job would publish."""
    return count_by_keyword_sentiment(spark, data_dir).select(
        count_message().alias("value")
    )


@query
def source_detail_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export line's keyword and class, or the reason it failed validation."""
    columns = [
        when(isnull("reason"), col(name)).alias(name) for name in CLASS_GROUP_COLUMNS
    ]
    lines = validate_export_lines(read_table(spark, data_dir, "export_lines"))
    return lines.select("file_id", "line_no", *columns, "reason")


@query
def bucket_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid export lines by raw label and the keyword it maps to."""
    label = substring_index("line", ",", 1).alias("label")
    lines = filter_valid_lines(read_table(spark, data_dir, "export_lines"))
    return lines.groupBy(label, "key_word").agg(count("*").alias("lines"))


@query
def count_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid export lines per keyword."""
    lines = filter_valid_lines(read_table(spark, data_dir, "export_lines"))
    return lines.groupBy("key_word").agg(count("*").alias("total"))


@query
def format_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report directly from the archived posts, without an intermediate export."""
    posts = lexicon_classifier(spark, data_dir).classify_posts(
        read_table(spark, data_dir, "posts")
    )
    histograms = posts.groupBy("key_word").agg(*histogram_aggregates(lit(True)))
    totals = sum_histograms(histograms, DEFAULT_KEYWORDS).withColumns(
        polarity_from_histogram()
    )
    return report_lines(totals, DEFAULT_KEYWORDS)
