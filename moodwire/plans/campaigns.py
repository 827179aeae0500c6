"""Detection of copy-paste campaigns: the same text in original posts from multiple accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    size,
)

from moodwire.catalog import query
from moodwire.functions.text import blank_links, fingerprint, tokens
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.graphs import connected_components
from moodwire.operators.joins import broadcast_if_small, salted_join
from moodwire.operators.projection import with_columns_no_pushdown
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize


def _words() -> Column:
    return tokens(blank_links(col("text")))


class Campaigns:
    """Finds texts of at least ``min_tokens`` tokens posted by at least ``min_authors`` authors.

    Text is normalized to its token sequence, so matching ignores case, links and punctuation. Posts
    are grouped by a fingerprint of the normalized text, which avoids pairwise comparisons.
    """

    def __init__(
        self, posts: DataFrame, min_tokens: int = 10, min_authors: int = 3
    ) -> None:
        self._posts = posts.filter(isnotnull("user_id") & isnull("repost_of_id"))
        fingerprinted = (
            with_columns_no_pushdown(self._posts, words=_words())
            .filter(size("words") >= min_tokens)
            .withColumn("campaign", fingerprint(array_join("words", " ")))
        )
        self._uses = materialize(
            deduplicate_posts(fingerprinted)
            .groupBy("campaign", "user_id")
            .agg(
                F.min("post_id").alias("post_id"),
                count("*").alias("posts"),
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
            )
        )
        self._campaigns = materialize(
            self._uses.groupBy("campaign")
            .agg(
                F.min("post_id").alias("post_id"),
                F.sum("posts").alias("posts"),
                count("*").alias("authors"),
                F.min("user_id").alias("least_author"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
            )
            .filter(col("authors") >= min_authors)
        )

    def summaries(self) -> DataFrame:
        """Return one summary row per campaign, with the normalized text of its first post."""
        first_posts = self._posts.join(broadcast_if_small(self._campaigns), "post_id")
        return deduplicate_posts(first_posts).select(
            col("post_id").alias("first_post_id"),
            array_join(_words(), " ").alias("wording"),
            "posts",
            "authors",
            "first_at",
            "last_at",
        )

    def rings(self) -> DataFrame:
        """Group authors into rings, the connected components of the shared-campaign graph.

        Each author is linked to the campaign's lowest user ID, so one edge per member is enough.
        """
        hubs = self._campaigns.select("campaign", col("least_author").alias("dst"))
        members = self._uses.select("campaign", col("user_id").alias("src"))
        edges = materialize(salted_join(members, hubs, "campaign").drop("campaign"))
        authors = materialize(
            edges.groupBy(col("src").alias("node"))
            .agg(count("*").alias("campaigns"))
            .join(connected_components(edges), "node", "left")
            .select(
                col("node").alias("user_id"),
                coalesce("component", "node").alias("ring_id"),
                "campaigns",
            )
        )
        ring_sizes = authors.groupBy("ring_id").agg(count("*").alias("ring_size"))
        with_ring_size = salted_join(authors, ring_sizes, "ring_id")
        return with_ring_size.select("user_id", "ring_id", "ring_size", "campaigns")


@query
def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List long texts posted by three or more accounts, excluding reposts."""
    return Campaigns(read_table(spark, data_dir, "posts")).summaries()


@query
def copy_paste_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by shared copy-paste campaigns."""
    return Campaigns(read_table(spark, data_dir, "posts")).rings()
