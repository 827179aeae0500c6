"""Recover the original posts embedded in reposts, which the feed may never have delivered."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from moodwire.catalog import query
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import keep_first_delivery
from moodwire.operators.messages import is_valid_for_live_view, parse_messages
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS
from moodwire.plans.inputs import lexicon_classifier
from moodwire.schemas import DELIVERY_ORDER
from moodwire.sources.tables import read_table
from moodwire.sources.versioned_table import VersionedTable
from moodwire.sources.workspace import new_folder, staged


def recover_originals(
    records: DataFrame, classifier: PostClassifier, output_dir: str
) -> DataFrame:
    """Write and return each non-deleted original, using the text embedded in its first repost.

    ``other_key_word`` and ``other_sentiment`` count the reposts whose own, often truncated, text
    is classified differently from the original.
    """
    parsed = parse_messages(
        records, "id", "text", "repost_of_id", "reposted_text", "deleted_id"
    )
    columns = (
        *DELIVERY_ORDER,
        *CLASS_GROUP_COLUMNS,
        "repost_of_id",
        "reposted_text",
        "deleted_id",
    )
    post_id = when(is_valid_for_live_view(), col("id")).alias("id")
    with staged(classifier.classify(parsed).select(post_id, *columns)) as messages:
        reposts = keep_first_delivery(messages.drop("deleted_id").dropna(), "id")
        post_events = messages.select(posexplode(array("id", "deleted_id"))).dropna()
        delete_flags = post_events.groupBy(col("col").alias("original_id")).agg(
            F.max("pos").alias("gone")
        )
        non_deleted = (
            _aggregate_originals(reposts)
            .join(delete_flags, "original_id", "left")
            .filter("NOT gone <=> 1")
        )
        recovered = classifier.classify(non_deleted).select(
            "original_id",
            "text",
            *CLASS_GROUP_COLUMNS,
            isnotnull("gone").alias("delivered"),
            "reposts",
            *map(_count_mismatched_reposts, CLASS_GROUP_COLUMNS),
        )
        table = VersionedTable(records.sparkSession, output_dir)
        table.replace(recovered, table.shards())
    return table.read()


def _aggregate_originals(reposts: DataFrame) -> DataFrame:
    """Return each original's ``text`` and a ``tally`` of reposts by their own keyword and class."""
    first_repost = F.min(struct(*DELIVERY_ORDER, "reposted_text")).alias("first")
    return (
        reposts.groupBy("repost_of_id", *CLASS_GROUP_COLUMNS)
        .agg(first_repost, count("*").alias("reposts"))
        .groupBy(col("repost_of_id").alias("original_id"))
        .agg(
            F.min("first")["reposted_text"].alias("text"),
            F.sum("reposts").alias("reposts"),
            collect_list(struct(*CLASS_GROUP_COLUMNS, "reposts")).alias("tally"),
        )
    )


def _count_mismatched_reposts(column: str) -> Column:
    mismatches = F.filter("tally", lambda entry: entry[column] != col(column))
    total = aggregate(
        mismatches, lit(0).cast("bigint"), lambda acc, entry: acc + entry.reposts
    )
    return total.alias(f"other_{column}")


@query
def recover_reposted_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the original posts embedded in reposts, scored on their full text."""
    records = read_table(spark, data_dir, "topic_records")
    output_dir = new_folder(spark, "originals")
    return recover_originals(records, lexicon_classifier(spark, data_dir), output_dir)
