"""Queries that run each source, sink and stateful step of the core jobs in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.operators.dedup import keep_first_delivery
from moodwire.operators.exports import to_export_rows
from moodwire.operators.messages import DETAIL_FIELDS, decode_payload, detail_view
from moodwire.plans.inputs import lexicon_classifier
from moodwire.schemas import DELIVERY_ORDER
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.csv_files import read_numbered_lines, write_export
from moodwire.sources.tables import read_table, stream_table, table_path
from moodwire.sources.topics import FolderTopic
from moodwire.sources.workspace import new_folder
from moodwire.streaming.ingest import as_messages
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.live_counts import PublishedCountsJob, live_counts
from moodwire.streaming.run import (
    DRAIN,
    LARGE_STATE,
    SMALL_STATE,
    Trigger,
    checkpoint_path,
    start_foreach_batch,
    start_writer,
    skip_if_written,
)
from moodwire.streaming.state import StreamDeduplicator


@query
def source_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored topic from the earliest offset and return every record consumed."""
    folder = new_folder(spark, "subscription")
    records = FolderTopic(table_path(data_dir, "topic_records")).read_stream(spark)
    mirror = FolderTopic(f"{folder}/topic")
    start_writer(
        spark, mirror.writer(records), checkpoint_path(folder), DRAIN
    ).awaitTermination()
    return mirror.read(spark).select("partition_no", "log_offset", decode_payload())


@query
def source_bounded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stored topic about a quarter at a time and return the micro-batch sizes."""
    folder = new_folder(spark, "bounded-batches")
    sizes = BatchTable(spark, folder, "batch BIGINT, records BIGINT")

    def write_batch_size(batch: DataFrame, batch_id: int) -> None:
        sizes.write(
            batch.agg(lit(batch_id).alias("batch"), count("*").alias("records")),
            batch_id,
        )

    def start_query(records: DataFrame, trigger: Trigger) -> StreamingQuery:
        return start_foreach_batch(records, write_batch_size, folder, trigger)

    drain_tables(start_query, spark, data_dir, "topic_records", batches=4)
    return sizes.read().filter(col("records") > 0)


@query
def sink_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every non-null feed message, tracked or not, and read the topic back."""
    folder = new_folder(spark, "raw-topic")
    topic = FolderTopic(f"{folder}/topic")
    feed = stream_table(spark, data_dir, "feed_lines").filter(isnotnull("message"))
    writer = topic.writer(as_messages(feed))
    start_writer(spark, writer, checkpoint_path(folder), DRAIN).awaitTermination()
    return topic.read(spark).select(decode_payload("msg_key"), decode_payload("value"))


@query
def sink_counts_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored topic's totals from a single batch, and read the result topic back."""
    folder = new_folder(spark, "counts-topic")
    results = FolderTopic(f"{folder}/results")
    job = PublishedCountsJob(
        lexicon_classifier(spark, data_dir), results, checkpoint_path(folder)
    )
    records = FolderTopic(table_path(data_dir, "topic_records")).read_stream(spark)
    job.start(records, DRAIN).awaitTermination()
    return results.read(spark).select(
        decode_payload("msg_key"), decode_payload("value")
    )


@query
def sink_detail_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored topic to CSV in one batch and return the data lines exactly as written."""
    folder = new_folder(spark, "batch-export")
    posts = detail_view(read_table(spark, data_dir, "topic_records"))
    deduplicated = keep_first_delivery(
        posts.select(*DELIVERY_ORDER, *DETAIL_FIELDS), "id_str"
    )
    write_export(
        to_export_rows(deduplicated, lexicon_classifier(spark, data_dir)), folder
    )
    return read_numbered_lines(spark, folder).filter(col("line_no") > 1).select("line")


@query
def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic through ``live_counts`` and return each batch's updated totals."""
    folder = new_folder(spark, "running-counts")
    schema = "batch BIGINT, key_word STRING, sentiment INT, count BIGINT"
    updates = BatchTable(spark, folder, schema)
    classifier = lexicon_classifier(spark, data_dir)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch.withColumn("batch", lit(batch_id)), batch_id)

    def start_query(records: DataFrame, trigger: Trigger) -> StreamingQuery:
        handler = skip_if_written(updates, write_updates)
        return start_foreach_batch(
            live_counts(records, classifier), handler, folder, trigger, SMALL_STATE
        )

    drain_tables(start_query, spark, data_dir, "topic_records")
    return updates.read()


@query
def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic through the export's deduplication and return the retained records."""
    folder = new_folder(spark, "first-deliveries")
    output = BatchTable(
        spark, folder, "id_str STRING, partition_no BIGINT, log_offset BIGINT"
    )

    def start_query(records: DataFrame, trigger: Trigger) -> StreamingQuery:
        deduplicator = StreamDeduplicator(
            detail_view(records).select("id_str", *DELIVERY_ORDER), "id_str"
        )

        def write_deduplicated(batch: DataFrame, batch_id: int) -> None:
            output.write(deduplicator.pick(batch), batch_id)

        handler = skip_if_written(output, write_deduplicated)
        return start_foreach_batch(
            deduplicator.stream, handler, folder, trigger, LARGE_STATE
        )

    drain_tables(start_query, spark, data_dir, "topic_records", ordered=True)
    return output.read()
