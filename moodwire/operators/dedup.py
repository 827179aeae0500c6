"""Row deduplication for batch DataFrames.

These operations are aggregations, so each task drops its own duplicates before the shuffle and a
heavily duplicated post does not cause skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from moodwire.schemas import DELIVERY_ORDER


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate archived posts by ``post_id``, assuming that duplicates are identical.

    Only columns used downstream are shuffled.
    """
    return posts.dropDuplicates(["post_id"])


def keep_first_delivery(records: DataFrame, key: str) -> DataFrame:
    """Return the earliest record for each key, in topic delivery order."""
    return _deduplicate_deliveries(records, key, min_by)


def get_latest_deliveries(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key, in topic delivery order."""
    return _deduplicate_deliveries(records, key, max_by)


def _deduplicate_deliveries(
    records: DataFrame, key: str, agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    value_struct = struct(*(name for name in records.columns if name != key))
    deduped = records.groupBy(key).agg(
        agg_func(value_struct, struct(*DELIVERY_ORDER)).alias("picked")
    )
    return deduped.select(key, "picked.*")
