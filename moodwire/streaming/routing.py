"""Route feed messages to one output per label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, url_encode
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.operators.messages import parse_messages
from moodwire.operators.terms import TermMatcher
from moodwire.sources import files
from moodwire.sources.batch_folder import BatchFolder
from moodwire.sources.tables import read_table, stream_table
from moodwire.sources.workspace import new_folder
from moodwire.streaming.run import DRAIN, KEEP_RUNNING, Trigger, start_foreach_batch


class RoutingJob:
    """Writes each message once to ``<folder>/output=to-<label>`` for every label that it matches.

    Each batch is committed as a whole to a hidden staging folder, then its partitions are moved to
    the per-label folders. On restart, the retried batch detects the commit and completes the moves.
    """

    ROUTED = "label STRING, line_id BIGINT, value STRING"

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame) -> None:
        self._spark = spark
        self._folder = folder
        self._terms = TermMatcher(rules)
        self._committed = BatchFolder(spark, f"{folder}/_committed")

    def start(self, feed: DataFrame, trigger: Trigger = KEEP_RUNNING) -> StreamingQuery:
        """Start or resume the query on a stream of feed lines."""
        matched = self._terms.mentions(parse_messages(feed, "text", column="message"))
        routed = matched.select("label", "line_id", col("message").alias("value"))
        return start_foreach_batch(routed, self._deliver, self._folder, trigger)

    def read(self) -> DataFrame:
        """Read the routed messages for all labels."""
        return self._spark.read.schema(self.ROUTED).parquet(
            self._folder, recursiveFileLookup=True
        )

    def _deliver(self, routed: DataFrame, batch_id: int) -> None:
        # Prefix and URL-encode labels, which may be empty or contain characters invalid in paths.
        output = concat(lit("to-"), url_encode("label"))
        writer = (
            routed.distinct().withColumn("output", output).write.partitionBy("output")
        )
        self._committed.commit(batch_id, writer.parquet)
        staging_path = self._committed.place(batch_id)
        for name in files.list_names(self._spark, staging_path):
            target = BatchFolder(self._spark, f"{self._folder}/{name}")
            files.make_folder(self._spark, target.path)
            files.rename(self._spark, f"{staging_path}/{name}", target.place(batch_id))


@query
def stream_route_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed to one output per user-defined label and read the outputs back."""
    rules = read_table(spark, data_dir, "keyword_rules")
    job = RoutingJob(spark, new_folder(spark, "routes"), rules)
    job.start(stream_table(spark, data_dir, "feed_lines"), DRAIN).awaitTermination()
    return job.read()
