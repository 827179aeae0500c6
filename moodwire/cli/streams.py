"""Subcommands that run a streaming job."""

import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire.cli.arguments import (
    TOPIC_HELP,
    CommandRegistry,
    argument,
    build_classifier,
    count,
    table_argument,
    from_topic,
    kafka_options_arg,
    minutes_argument,
    required_argument,
    scoring,
    output_arg,
    topic_at,
)
from moodwire.functions.keywords import DEFAULT_KEYWORDS
from moodwire.functions.times import HOUR
from moodwire.sources.tables import read_table_at, stream_table_at
from moodwire.sources.workspace import new_folder
from moodwire.streaming.alerts import DEFAULT_RULE, AlertRule, AlertsJob
from moodwire.streaming.archive import ArchiveJob, WatermarkDedupJob
from moodwire.streaming.chains import FeedCountsChain, run_feed_report
from moodwire.streaming.distinct_counts import DistinctCountsJob
from moodwire.streaming.export import KEY_COLUMNS, ExportJob
from moodwire.streaming.ingest import IngestJob
from moodwire.streaming.intake import Batching, JobStarter, start_on_sources
from moodwire.streaming.live_counts import ConsoleCountsJob, PublishedCountsJob
from moodwire.streaming.results import LatestCountsJob
from moodwire.streaming.rising import RISING_LIKES, RISING_WITHIN, RisingPostsJob
from moodwire.streaming.routing import RoutingJob
from moodwire.streaming.run import DRAIN, Trigger
from moodwire.streaming.scoring import ScoringJob
from moodwire.streaming.sessions import SESSION_GAP, SessionsJob
from moodwire.streaming.state import WATERMARK_DELAY
from moodwire.streaming.windows import (
    QUARTER_HOUR,
    HourlyCountsJob,
    SlidingSentimentJob,
)

command = CommandRegistry()
log = logging.getLogger(__name__)

from_feed = table_argument("feed_lines")
from_posts = table_argument("posts")
max_disorder_arg = minutes_argument(
    "--max-disorder", "how long to wait for posts out of order", WATERMARK_DELAY
)
batch_size = count(
    "--batch-size", "most records in a batch; a folder is then read through a spool"
)


def _add_topic_sink_args(parser: ArgumentParser) -> None:
    required_argument("--destination", TOPIC_HELP)(parser)
    required_argument("--checkpoint", "folder to save and resume progress")(parser)


def _add_trigger_args(parser: ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", default="0 seconds", help="least time between batches"
    )
    trigger_group.add_argument(
        "--drain", action="store_true", help="stop once the backlog is done"
    )


def _add_rate_args(parser: ArgumentParser) -> None:
    _add_trigger_args(parser)
    batch_size(parser)


def _build_trigger(args: Namespace) -> Trigger:
    return DRAIN if args.drain else {"processingTime": args.interval}


def _run_streaming_job(
    spark: SparkSession,
    args: Namespace,
    start_job: JobStarter,
    ordered: bool = False,
    **sources: str,
) -> None:
    """Run a job with the configured trigger and batch size. Sources are keyed by table name."""
    if "topic_records" in sources:
        sources["topic_records"] = topic_at(args, sources["topic_records"])
    job_dir = getattr(args, "checkpoint", None) or args.output
    batching = Batching(args.batch_size, ordered)
    _await_queries(
        *start_on_sources(
            start_job, spark, sources, job_dir, batching, _build_trigger(args)
        )
    )


def _await_queries(*queries: StreamingQuery) -> None:
    """Log batch progress until all queries terminate. Stop them all on a failure or a signal."""
    running, last_batch_ids = list(queries), dict.fromkeys(queries, -1)
    with _capture_stop_signals() as stop_event:
        try:
            while running and not stop_event.is_set():
                running = [query for query in running if not query.awaitTermination(1)]
                last_batch_ids = {
                    query: _log_batches(query, batch_id)
                    for query, batch_id in last_batch_ids.items()
                }
        finally:
            for query in running:
                query.stop()


@contextmanager
def _capture_stop_signals() -> Iterator[Event]:
    """Set an event on SIGINT or SIGTERM instead of interrupting an in-flight Spark call."""
    stop_event = Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    prev_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in stop_signals
    }
    try:
        yield stop_event
    finally:
        for sig, handler in prev_handlers.items():
            signal.signal(sig, handler)


def _log_batches(query: StreamingQuery, last_batch_id: int) -> int:
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            num_rows = progress.numInputRows
            duration_ms = progress.batchDuration
            log.info(
                "stream %s, batch %d: read %d rows in %d ms",
                query.id,
                last_batch_id,
                num_rows,
                duration_ms,
            )
            if num_late_rows := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ):
                log.warning(
                    "batch %d: %d rows came too late to be checked for copies",
                    last_batch_id,
                    num_late_rows,
                )
    return last_batch_id


@command(
    from_feed,
    _add_topic_sink_args,
    argument("--terms", "terms to track", nargs="+", default=DEFAULT_KEYWORDS.names),
    kafka_options_arg,
    _add_rate_args,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed messages that mention a tracked term."""
    topic = topic_at(args, args.destination)
    job = IngestJob(topic, args.checkpoint, tuple(args.terms))
    _run_streaming_job(spark, args, job.start, ordered=True, feed_lines=args.source)


@command(
    from_topic,
    scoring,
    argument("--checkpoint", "folder to resume from, if any"),
    _add_rate_args,
)
def live_counts(spark: SparkSession, args: Namespace) -> None:
    """Print running totals per keyword and sentiment class."""
    args.checkpoint = args.checkpoint or new_folder(spark, "console-counts")
    job = ConsoleCountsJob(build_classifier(spark, args), args.checkpoint)
    _run_streaming_job(spark, args, job.start, topic_records=args.source)


@command(from_topic, _add_topic_sink_args, scoring, _add_rate_args)
def publish_counts(spark: SparkSession, args: Namespace) -> None:
    """Publish running totals per keyword and sentiment class."""
    results_topic = topic_at(args, args.destination)
    job = PublishedCountsJob(
        build_classifier(spark, args), results_topic, args.checkpoint
    )
    _run_streaming_job(spark, args, job.start, topic_records=args.source)


@command(
    from_topic,
    output_arg,
    scoring,
    argument(
        "--key",
        "what repeats share",
        nargs="+",
        choices=KEY_COLUMNS,
        default=["id_str"],
    ),
    _add_rate_args,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export deduplicated posts to a directory of CSV files."""
    job = ExportJob(spark, args.output, build_classifier(spark, args), args.key)
    _run_streaming_job(spark, args, job.start, ordered=True, topic_records=args.source)


@command(from_feed, output_arg, scoring, batch_size)
def feed_to_report(spark: SparkSession, args: Namespace) -> None:
    """Ingest and export the feed's backlog, then print the report."""
    feed = stream_table_at(spark, args.source, "feed_lines")
    run_feed_report(feed, args.output, build_classifier(spark, args), args.batch_size)


@command(
    from_feed,
    output_arg,
    scoring,
    argument("--topic", "the topic between the jobs; by default inside the output"),
    argument("--results", "the result topic; by default inside the output"),
    kafka_options_arg,
    _add_trigger_args,
)
def feed_to_counts(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest and publish-counts jobs together."""
    topics = (
        address and topic_at(args, address) for address in (args.topic, args.results)
    )
    chain = FeedCountsChain(args.output, build_classifier(spark, args), *topics)
    feed = stream_table_at(spark, args.source, "feed_lines")
    _await_queries(*chain.start(feed, _build_trigger(args)))


@command(
    from_feed, output_arg, table_argument("keyword_rules", "--rules"), _add_rate_args
)
def route(spark: SparkSession, args: Namespace) -> None:
    """Route each feed message to the output of every label it matches."""
    job = RoutingJob(
        spark, args.output, read_table_at(spark, args.rules, "keyword_rules")
    )
    _run_streaming_job(spark, args, job.start, feed_lines=args.source)


@command(from_topic, output_arg, _add_rate_args)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Copy the topic's raw records to an archive partitioned by day."""
    _run_streaming_job(
        spark, args, ArchiveJob(spark, args.output).start, topic_records=args.source
    )


@command(
    from_topic,
    output_arg,
    minutes_argument("--horizon", "how long ids are remembered", HOUR),
    _add_rate_args,
)
def drop_repeats(spark: SparkSession, args: Namespace) -> None:
    """Copy the topic's valid records, dropping duplicates within the watermark."""
    job = WatermarkDedupJob(spark, args.output, args.horizon)
    _run_streaming_job(spark, args, job.start, ordered=True, topic_records=args.source)


@command(from_topic, output_arg, scoring, _add_rate_args)
def score(spark: SparkSession, args: Namespace) -> None:
    """Write each record's keyword and sentiment class, and maintain running totals."""
    job = ScoringJob(spark, args.output, build_classifier(spark, args))
    _run_streaming_job(spark, args, job.start, topic_records=args.source)


@command(
    from_topic,
    output_arg,
    scoring,
    argument(
        "--deletes", "withdraw the posts that delete notices name", action="store_true"
    ),
    _add_rate_args,
)
def distinct_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts of distinct posts."""
    job = DistinctCountsJob(
        spark, args.output, build_classifier(spark, args), args.deletes
    )
    _run_streaming_job(spark, args, job.start, ordered=True, topic_records=args.source)


@command(
    from_topic,
    output_arg,
    scoring,
    minutes_argument("--length", "length of a window", HOUR),
    minutes_argument("--step", "time between the starts of windows", QUARTER_HOUR),
    _add_rate_args,
)
def sliding_mood(spark: SparkSession, args: Namespace) -> None:
    """Aggregate sentiment per keyword over a sliding window."""
    classifier = build_classifier(spark, args)
    job = SlidingSentimentJob(spark, args.output, classifier, args.length, args.step)
    _run_streaming_job(spark, args, job.start, topic_records=args.source)


@command(
    from_posts,
    output_arg,
    scoring,
    minutes_argument("--grace", "delay after which a post is late", HOUR),
    _add_rate_args,
)
def hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """Count posts per creation hour, routing late arrivals to a separate output."""
    classifier = build_classifier(spark, args)
    job = HourlyCountsJob(spark, args.output, classifier, args.grace)
    _run_streaming_job(spark, args, job.start, posts=args.source)


@command(
    from_posts,
    output_arg,
    scoring,
    minutes_argument("--gap", "longest pause within a session", SESSION_GAP),
    max_disorder_arg,
    _add_rate_args,
)
def sessions(spark: SparkSession, args: Namespace) -> None:
    """Group each author's posts into sessions."""
    classifier = build_classifier(spark, args)
    job = SessionsJob(spark, args.output, classifier, args.gap, args.max_disorder)
    _run_streaming_job(spark, args, job.start, ordered=True, posts=args.source)


@command(
    from_posts,
    output_arg,
    scoring,
    count(
        "--min-posts", "posts that an hour needs to be judged", DEFAULT_RULE.min_posts
    ),
    count(
        "--open-at",
        "negative percentage that opens an alert",
        DEFAULT_RULE.open_from_percent,
    ),
    count(
        "--close-at",
        "negative percentage that closes it",
        DEFAULT_RULE.close_from_percent,
    ),
    max_disorder_arg,
    _add_rate_args,
)
def alerts(spark: SparkSession, args: Namespace) -> None:
    """Open an alert when a keyword's sentiment turns strongly negative; close it on recovery."""
    rule = AlertRule(args.min_posts, args.open_at, args.close_at)
    classifier = build_classifier(spark, args)
    job = AlertsJob(spark, args.output, classifier, rule, args.max_disorder)
    _run_streaming_job(spark, args, job.start, ordered=True, posts=args.source)


@command(
    from_posts,
    table_argument("engagement_updates", "--readings"),
    output_arg,
    scoring,
    count("--min-likes", "likes that flag a post", RISING_LIKES),
    minutes_argument("--within", "age by which a post must have them", RISING_WITHIN),
    _add_rate_args,
)
def rising_posts(spark: SparkSession, args: Namespace) -> None:
    """Flag posts that reach a minimum like count soon after creation."""
    classifier = build_classifier(spark, args)
    job = RisingPostsJob(spark, args.output, classifier, args.min_likes, args.within)
    _run_streaming_job(
        spark, args, job.start, posts=args.source, engagement_updates=args.readings
    )


@command(table_argument("count_messages"), output_arg, _add_rate_args)
def latest_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest totals published by the counting jobs."""
    job = LatestCountsJob(spark, args.output)
    _run_streaming_job(spark, args, job.start, count_messages=args.source)
