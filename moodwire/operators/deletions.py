"""Conversion of posts and delete notices into a single event sequence per post id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, posexplode, struct, when

from moodwire.operators.classifier import PostClassifier
from moodwire.operators.messages import is_valid_for_live_view, parse_messages
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS
from moodwire.schemas import DELIVERY_ORDER


def to_post_events(records: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Convert batch or streaming topic records to (id, delivery, deleted) events.

    ``delivery`` is null for a delete notice. For a post, it is a struct of topic position, keyword
    and sentiment class, so the minimum per id is the first delivery. Other records are dropped.
    """
    classified = classifier.classify(
        parse_messages(records, "id", "text", "deleted_id")
    )
    ids = array(when(is_valid_for_live_view(), col("id")), "deleted_id")
    is_delete = col("kind") == 1
    delivery = when(~is_delete, struct(*DELIVERY_ORDER, *CLASS_GROUP_COLUMNS))
    return (
        classified.select(
            *DELIVERY_ORDER, *CLASS_GROUP_COLUMNS, posexplode(ids).alias("kind", "id")
        )
        .filter(isnotnull("id"))
        .select("id", delivery.alias("delivery"), is_delete.alias("deleted"))
    )
