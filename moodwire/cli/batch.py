"""Batch subcommands: reports, table loads, model training and named queries."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodwire.catalog import get_named_queries
from moodwire.cli.arguments import (
    LEXICON_HELP,
    TOPIC_HELP,
    CommandRegistry,
    argument,
    build_classifier,
    count,
    table_argument,
    from_topic,
    required_argument,
    scoring,
    output_arg,
    topic_at,
    keywords_arg,
)
from moodwire.learning.sentence_model import train_sentence_model
from moodwire.plans import counts, export_table
from moodwire.plans.job_health import consumer_lag, reconcile_job
from moodwire.plans.originals import recover_originals
from moodwire.plans.report import run_folder_report, run_report
from moodwire.plans.rescoring import ScoreStore
from moodwire.plans.seen_ids import SeenIdsBloomFilter
from moodwire.plans.stored_posts import Engagement, ActivePosts, TypedPosts
from moodwire.sources.csv_files import read_numbered_lines
from moodwire.sources.lexicons import read_lexicon
from moodwire.sources.merged_table import MergedTable
from moodwire.sources.progress import SavedProgress
from moodwire.sources.tables import read_table_at
from moodwire.streaming.compaction import RECORDS_PER_FILE, CompactedArchive

command = CommandRegistry()

rows_arg = count("--rows", "rows to print", 20)
compact_arg = argument(
    "--compact", "afterwards, merge all loads into one", action="store_true"
)
checkpoint_arg = required_argument(
    "--checkpoint", "the job's --checkpoint, or _checkpoint in its --output"
)


def _add_export_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", help="a CSV file, or a folder of them")
    source_group.add_argument("--lines", help="Parquet table (file_id, line_no, line)")
    keywords_arg(parser)


def _read_export_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        return read_numbered_lines(spark, args.csv)
    return read_table_at(spark, args.lines, "export_lines")


def _read_topic_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return topic_at(args, args.source).read(spark)


def _finish_load(table: MergedTable, args: Namespace) -> None:
    if args.compact:
        table.compact()
    _print_superseded_paths(table.outdated_folders())


def _print_superseded_paths(paths: list[str]) -> None:
    for path in paths:
        print(f"Superseded, and safe to delete: {path}")


@command(
    _add_export_args,
    required_argument(
        "--refused", "folder in which each run lists the files that it refuses"
    ),
    argument("--strict", "fail if any line is bad", action="store_true"),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Validate export files and print their totals per keyword."""
    if args.csv:
        run_folder_report(spark, args.csv, args.refused, args.keywords, args.strict)
    else:
        run_report(
            _read_export_lines(spark, args), args.refused, args.keywords, args.strict
        )


@command(_add_export_args, output_arg)
def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load export files into a typed table, quarantining invalid lines."""
    export_table.load_exports(
        _read_export_lines(spark, args), args.output, args.keywords
    )


@command(
    from_topic,
    output_arg,
    scoring,
    argument("--first-day", "like 2024-09-02", type=date.fromisoformat),
    argument("--last-day", "inclusive", type=date.fromisoformat),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute counts per arrival date from the stored topic, for all dates or a date range."""
    date_range = (args.first_day, args.last_day)
    counts.backfill(
        _read_topic_records(spark, args),
        build_classifier(spark, args),
        args.output,
        *date_range,
    )


@command(from_topic, output_arg, compact_arg)
def load_posts(spark: SparkSession, args: Namespace) -> None:
    """Merge topic records into the typed posts table."""
    posts = TypedPosts(spark, args.output)
    posts.add(_read_topic_records(spark, args))
    _finish_load(posts.table, args)


@command(from_topic, output_arg, scoring, compact_arg)
def load_standing_posts(spark: SparkSession, args: Namespace) -> None:
    """Merge topic records into the classified posts table, applying delete events."""
    posts = ActivePosts(spark, args.output, build_classifier(spark, args))
    posts.add(_read_topic_records(spark, args))
    _finish_load(posts.table, args)


@command(
    argument("--posts", "Parquet file or folder of posts"),
    argument("--readings", "Parquet file or folder of engagement_updates"),
    output_arg,
    compact_arg,
)
def load_engagement(spark: SparkSession, args: Namespace) -> None:
    """Merge posts, engagement updates or both into the table of current like and repost counts."""
    engagement = Engagement(spark, args.output)
    if args.posts:
        engagement.add_posts(read_table_at(spark, args.posts, "posts"))
    if args.readings:
        engagement.add(read_table_at(spark, args.readings, "engagement_updates"))
    _finish_load(engagement.table, args)


@command(table_argument("posts"), output_arg, scoring)
def load_daily_counts(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental batch of posts into the counts per creation date."""
    table = counts.DailyCounts(spark, args.output, build_classifier(spark, args))
    table.add(read_table_at(spark, args.source, "posts"))


@command(
    argument("--lexicon", f"the lexicon to score with from now on: {LEXICON_HELP}"),
    argument("--posts", "Parquet file or folder of posts to add"),
    argument(
        "--edits", "Parquet table (edit_id, word, weight) to apply to the lexicon"
    ),
    output_arg,
    keywords_arg,
    rows_arg,
)
def load_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of scored posts, rescoring them when the lexicon changes."""
    store = ScoreStore(spark, args.output)
    if args.lexicon:
        store.use_lexicon(read_lexicon(spark, args.lexicon))
    if args.posts:
        store.add(read_table_at(spark, args.posts, "posts"), args.keywords)
    if args.edits:
        store.apply_edits(read_table_at(spark, args.edits, "lexicon_edits")).show(
            args.rows
        )


@command(from_topic, output_arg, rows_arg)
def load_seen_ids(spark: SparkSession, args: Namespace) -> None:
    """Check each new day's IDs against a Bloom filter of earlier days, then add them to it."""
    daily_stats = SeenIdsBloomFilter(spark, args.output).check_and_add(
        _read_topic_records(spark, args)
    )
    daily_stats.orderBy("day").show(args.rows)


@command(from_topic, output_arg, scoring)
def load_originals(spark: SparkSession, args: Namespace) -> None:
    """Extract the original posts embedded in the topic's reposts and write them to a table."""
    recover_originals(
        _read_topic_records(spark, args), build_classifier(spark, args), args.output
    )


@command(
    required_argument("--archive", "folder that the archive command writes"),
    count("--file-records", "most records in a merged file", RECORDS_PER_FILE),
)
def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive's small files, purge deleted posts, and list the files safe to delete."""
    archive = CompactedArchive(spark, args.archive)
    archive.compact(args.file_records)
    _print_superseded_paths(archive.superseded())


@command(from_topic, checkpoint_arg, rows_arg)
def lag(spark: SparkSession, args: Namespace) -> None:
    """Show a stopped or running job's consumer lag per partition, largest first."""
    records = _read_topic_records(spark, args)
    lag_df = consumer_lag(
        SavedProgress(spark, args.checkpoint).positions(records), records
    )
    lag_df.orderBy(lag_df.unread.desc(), "partition_no").show(args.rows)


@command(
    from_topic,
    required_argument("--results", TOPIC_HELP),
    checkpoint_arg,
    scoring,
    rows_arg,
)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a job's published totals with totals recomputed from the records it consumed."""
    progress = SavedProgress(spark, args.checkpoint)
    messages = topic_at(args, args.results).read(spark)
    records = _read_topic_records(spark, args)
    result_df = reconcile_job(
        progress, messages, records, build_classifier(spark, args)
    )
    result_df.orderBy(result_df.status == "ok", "key_word", "sentiment").show(args.rows)


@command(table_argument("labeled_sentences"), output_arg)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a sentence model for --learned-model on manually labeled sentences."""
    train_sentence_model(
        read_table_at(spark, args.source, "labeled_sentences"), args.output
    )


@command(
    argument(
        "name", "see the list command", choices=get_named_queries(), metavar="name"
    ),
    argument("--tables", "folder with a <name>.parquet per table", required=True),
    argument("--output", "new folder for the result; by default it is printed"),
    rows_arg,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables."""
    result_df = get_named_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
