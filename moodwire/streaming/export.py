"""Export job that writes one CSV row for each distinct post in the topic."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.exports import to_export_rows
from moodwire.operators.messages import DETAIL_FIELDS, detail_view
from moodwire.plans.inputs import lexicon_classifier
from moodwire.schemas import DELIVERY_ORDER
from moodwire.sources.batch_folder import BatchFolder
from moodwire.sources.csv_files import read_export, write_export
from moodwire.sources.workspace import new_folder
from moodwire.streaming.intake import drain_tables, spooled_tables
from moodwire.streaming.run import (
    DRAIN,
    KEEP_RUNNING,
    LARGE_STATE,
    Trigger,
    start_foreach_batch,
    skip_if_written,
)
from moodwire.streaming.state import StreamDeduplicator

KEY_COLUMNS = (*DELIVERY_ORDER, *DETAIL_FIELDS)
# Deduplication keys that export a post once per topic record, or once per set of engagement counts.
ALTERNATE_KEYS = {
    "position": ("partition_no", "log_offset"),
    "reading": ("id_str", "favorite_count", "retweet_count"),
}


class ExportJob:
    """Appends the first valid record for each ``key`` to a folder of CSV files.

    The deduplication key is a subset of ``KEY_COLUMNS`` and cannot change once the job has run.

    Duplicates are dropped before scoring. Each batch's files are committed atomically and only
    once, before the offsets and deduplication state advance, so a restart neither loses nor
    duplicates rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: PostClassifier,
        key: Sequence[str] = ("id_str",),
    ) -> None:
        self._spark = spark
        self._key = key
        self._classifier = classifier
        self._output = BatchFolder(spark, folder)

    def start(
        self, records: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the job on a stream of topic records."""
        posts = detail_view(records).select(*KEY_COLUMNS)
        dedup = StreamDeduplicator(posts, *self._key)

        def export_batch(batch_df: DataFrame, batch_id: int) -> None:
            export_df = to_export_rows(dedup.pick(batch_df), self._classifier)
            self._output.commit(
                batch_id, lambda folder: write_export(export_df, folder)
            )

        handler = skip_if_written(self._output, export_batch)
        return start_foreach_batch(
            dedup.stream, handler, self._output.path, trigger, LARGE_STATE
        )

    def read(self) -> DataFrame:
        """Read the exported rows."""
        return read_export(self._spark, self._output.path, self._classifier.keywords)


@query
def detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic through the export job, across a restart, and read the CSV back."""
    job = ExportJob(
        spark, new_folder(spark, "export"), lexicon_classifier(spark, data_dir)
    )
    drain_tables(job.start, spark, data_dir, "topic_records", ordered=True)
    return job.read()


@query
def export_with_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored topic with each of two composite keys, then replay it from the start."""
    classifier = lexicon_classifier(spark, data_dir)
    folder = new_folder(spark, "keyed-exports")
    jobs = {
        name: ExportJob(spark, f"{folder}/{name}", classifier, key)
        for name, key in ALTERNATE_KEYS.items()
    }
    with spooled_tables(spark, data_dir, "topic_records", ordered=True) as (spool,):
        for rewinds in range(2):
            spool.fill(rewinds=rewinds)
            for streaming_query in [
                job.start(spool.stream, DRAIN) for job in jobs.values()
            ]:
                streaming_query.awaitTermination()
    exports = [
        job.read().select(lit(name).alias("dedup_key"), "*")
        for name, job in jobs.items()
    ]
    return reduce(DataFrame.unionByName, exports)
