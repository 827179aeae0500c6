"""Tests for the CLI subcommands. Nearly all run in-process on the shared SparkSession."""

import math
import re
import signal
import sys
from pathlib import Path
from subprocess import PIPE, Popen
from threading import Timer

import pytest

from moodwire.catalog import get_named_queries
from moodwire.cli import main
from moodwire.functions.formats import EXPORT_HEADER
from moodwire.sources.csv_files import read_export
from tests.support.rows import (
    LEXICON,
    at,
    feed_line,
    message,
    post,
    record,
    collect_tuples,
    write_table,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    messages = [
        message(1, "Tea is good"),
        message(1, "Tea is good"),
        message(2, "bad coffee"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("cli"),
        feed_lines=[
            feed_line(*indexed_message) for indexed_message in enumerate(messages)
        ],
        topic_records=[
            record(*indexed_message) for indexed_message in enumerate(messages)
        ],
        posts=[post(1, "bad"), post(2, "good", at(hours=5))],
        engagement_updates=[(1, at(), 500, 1)],
        count_messages=[(1, at(), "Corv,1,1")],
        export_lines=[(1, 2, "Corv,x,1,1,1")],
        labeled_sentences=[(n, "good", 4) for n in range(5)],
        lexicon=LEXICON.items(),
        lexicon_edits=[(1, "bad", 1)],
        keyword_rules=[(1, "tea", "Tea")],
        model_weights=[("good", 0, 0, 0, 1, 0)],
    )


@pytest.fixture
def run(tables, folder):
    """Return a CLI runner that expands @name to a table path and OUT to the output directory."""

    def expand_arg(arg):
        return (
            f"{tables}/{arg[1:]}.parquet"
            if arg[0] == "@"
            else arg.replace("OUT", folder)
        )

    return lambda command: main([expand_arg(arg) for arg in command.split()])


def test_core_jobs_run_end_to_end_with_custom_keywords(spark, run, folder, capsys):
    scoring_args = "--source OUT/topic --lexicon @lexicon --keywords Tea,Coffee"
    terms = "--terms tea coffee"
    run(
        f"ingest --source @feed_lines --destination OUT/topic --checkpoint OUT/a {terms} --drain"
    )
    run(
        f"publish-counts {scoring_args} --destination OUT/results --checkpoint OUT/b --drain"
    )
    run(f"export {scoring_args} --output OUT/csv --batch-size 2 --drain")
    assert (
        run("report --csv OUT/csv --keywords Tea,Coffee --strict --refused OUT/c") == 0
    )
    assert capsys.readouterr().out.splitlines()[1:] == [
        "There are 1 tweets about Tea, 0 are negative, 1 are positive",
        "There are 1 tweets about Coffee, 1 are negative, 0 are positive",
    ]
    assert len(list(Path(folder, "csv").glob("batch-*"))) == 2
    results_df = spark.read.parquet(f"{folder}/results")
    assert collect_tuples(results_df, "value") == [(b"Coffee,1,1",), (b"Tea,3,2",)]


def test_export_of_ingested_feed_is_independent_of_batch_size(spark, run, folder):
    Path(folder, "feed").mkdir(parents=True)
    ingest_args = "--checkpoint OUT/a --terms tea --drain"
    # The newest file contains the earliest records, and duplicates differ in their like counts.
    for part in (2, 1, 0):
        lines = [
            feed_line(3 * part + n, message(n, "tea", favorite_count=part))
            for n in range(3)
        ]
        write_table(f"{folder}/feed/{2 - part}.parquet", "feed_lines", lines)
        run(f"ingest --source OUT/feed --destination OUT/topic {ingest_args}")
    for size in (2, 4, 9):
        run(
            f"export --source OUT/topic --output OUT/{size} --batch-size {size} --drain"
        )
        assert (
            collect_tuples(read_export(spark, f"{folder}/{size}"), "likes")
            == [(0,)] * 3
        )
        assert len(list(Path(folder, str(size)).glob("batch-*"))) == math.ceil(9 / size)
    run(
        "export --source OUT/topic --output OUT/all --key id_str favorite_count --drain"
    )
    assert read_export(spark, f"{folder}/all").count() == 9


FEED = "--source @feed_lines --lexicon @lexicon --keywords Tea,X"
TOPIC, POSTS = (
    "--source @topic_records --lexicon @lexicon",
    "--source @posts --lexicon @lexicon",
)
# Each case is (command line, output subdirectory, SQL expression, expected sorted values).
JOBS = [
    (f"feed-to-report {FEED} --batch-size 1", "topic", "log_offset", [0, 1]),
    (f"feed-to-counts {FEED} --drain", "results", "value", [b"Tea,3,2"]),
    (
        "route --source @feed_lines --rules @keyword_rules --drain",
        "",
        "label",
        ["Tea", "Tea"],
    ),
    (
        "archive --source @topic_records --batch-size 2 --drain",
        "",
        "log_offset",
        [0, 1, 2],
    ),
    (
        "drop-repeats --source @topic_records --horizon 5 --drain",
        "",
        "log_offset",
        [0, 2],
    ),
    (
        "score --source @topic_records --word-model @model_weights --drain",
        "scored",
        "sentiment",
        [2, 3, 3],
    ),
    (
        f"distinct-counts {TOPIC} --deletes --drain",
        "totals",
        "(sentiment, count)",
        [(1, 1), (3, 1)],
    ),
    (
        f"sliding-mood {TOPIC} --step 30 --drain",
        "windows",
        "(posts, positive)",
        [(3, 2)] * 2,
    ),
    (
        f"hourly-counts {POSTS} --grace 5 --drain",
        "counts",
        "hour_start",
        [at(), at(hours=5)],
    ),
    (
        f"sessions {POSTS} --gap 10 --drain",
        "closed",
        "(last_at, negative)",
        [(at(), 1)],
    ),
    (
        f"alerts {POSTS} --min-posts 1 --drain",
        "events",
        "(hour, event)",
        [(at(), "opened")],
    ),
    (
        f"rising-posts {POSTS} --readings @engagement_updates --drain",
        "matches",
        "likes",
        [500],
    ),
    (
        "latest-counts --source @count_messages --drain",
        "table",
        "(key_word, count)",
        [("Corv", 1)],
    ),
    ("load-exports --lines @export_lines", "table", "(line_no, tweet)", [(2, "x")]),
    (
        f"backfill {TOPIC} --first-day 2024-09-07",
        "",
        "(sentiment, count)",
        [(1, 1), (3, 2)],
    ),
    (
        "load-posts --source @topic_records",
        "table",
        "(id, log_offset)",
        [(1, 1), (2, 2)],
    ),
    (
        f"load-standing-posts {TOPIC}",
        "table",
        "(id, delivery.sentiment)",
        [(1, 3), (2, 1)],
    ),
    (
        "load-engagement --posts @posts --readings @engagement_updates --compact",
        "table",
        "likes.count",
        [None, 500],
    ),
    (f"load-daily-counts {POSTS}", "table", "(sentiment, count)", [(1, 1), (3, 1)]),
    (
        "load-scores --lexicon @lexicon --posts @posts --edits @lexicon_edits",
        "scores",
        "(post_id, revision, score)",
        [(1, 0, -2), (1, 1, 1), (2, 0, 2)],
    ),
    ("load-seen-ids --source @topic_records", "", "ids", [2]),
]


@pytest.mark.parametrize(
    ("line", "result", "value", "expected"),
    JOBS,
    ids=[job[0].split()[0] for job in JOBS],
)
def test_job_writes_expected_output(spark, run, folder, line, result, value, expected):
    assert run(f"{line} --output OUT") == 0
    output_df = spark.read.parquet(f"{folder}/{result}", recursiveFileLookup=True)
    assert [
        actual for (actual,) in collect_tuples(output_df.selectExpr(value))
    ] == expected


def test_compact_archive_lag_and_reconcile_print_results(run, capsys):
    run("archive --source @topic_records --output OUT/raw --batch-size 2 --drain")
    run("compact-archive --archive OUT/raw")
    assert capsys.readouterr().out.count("safe to delete") == 2
    run("lag --source @topic_records --checkpoint OUT/raw/_checkpoint")
    assert "|0|3|3|0|0|NULL|" in capsys.readouterr().out.replace(" ", "")
    run(f"publish-counts {TOPIC} --destination OUT/results --checkpoint OUT/a --drain")
    run(f"reconcile {TOPIC} --results OUT/results --checkpoint OUT/a")
    assert "|Nuvel|3|2|2|0|ok|" in capsys.readouterr().out.replace(" ", "")


def test_live_counts_prints_totals_until_interrupted(tables, folder):
    command = [sys.executable, "-m", "moodwire", "live-counts", "--checkpoint", folder]
    command += ["--source", f"{tables}/topic_records.parquet"]
    command += ["--lexicon", f"{tables}/lexicon.parquet"]
    command += ["--keywords", "Tea,A label too long for a narrow column"]
    with Popen(
        command, cwd=Path(__file__).parents[1], stdout=PIPE, stderr=PIPE, text=True
    ) as proc:
        watchdog = Timer(300, proc.kill)
        watchdog.start()
        batch_logged = any("batch 0: read 3 rows" in line for line in proc.stderr)
        proc.send_signal(signal.SIGINT)
        stdout, _ = proc.communicate()
        watchdog.cancel()
    assert batch_logged
    assert proc.returncode == 0
    assert sorted(re.findall(r"\|(.+?) *\|(\d) *\|(\d+) *\|", stdout)) == [
        ("A label too long for a narrow column", "1", "1"),
        ("Tea", "3", "2"),
    ]


def test_live_counts_scores_with_trained_model(spark, run, folder):
    run("train --source @labeled_sentences --output OUT/model")
    run(
        "live-counts --source @topic_records --learned-model OUT/model --checkpoint OUT/a --drain"
    )
    state_df = spark.read.format("statestore").load(f"{folder}/a")
    assert collect_tuples(state_df, "key.sentiment", "value.count") == [(4, 3)]


def test_python_model_option_resolves_loader_function(spark, run, folder, tmp_path):
    module_path = tmp_path / "cheerful_model.py"
    module_path.write_text(
        "def load():\n    return lambda sentences: [4] * len(sentences)\n"
    )
    spark.sparkContext.addPyFile(str(module_path))
    run(
        "score --source @topic_records --python-model cheerful_model:load --output OUT --drain"
    )
    scored_df = spark.read.parquet(f"{folder}/scored", recursiveFileLookup=True)
    assert collect_tuples(scored_df, "sentiment") == [(4,)] * 3


def test_strict_report_exits_nonzero_on_invalid_line(run, tmp_path, capsys):
    (tmp_path / "bad.csv").write_text(f"{EXPORT_HEADER}\nCorv,x,1,1,9\n")
    assert run(f"report --strict --refused OUT --csv {tmp_path}") == 1
    assert "bad.csv: line 2 is bad" in capsys.readouterr().err


def test_named_queries_can_be_listed_and_run(spark, run, tables, folder, capsys):
    run("list")
    query_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert query_names == list(get_named_queries())
    run(f"query score_posts --tables {tables} --output OUT")
    assert collect_tuples(spark.read.parquet(folder)) == [
        (1, "Nuvel", -2, 1),
        (2, "Nuvel", 2, 3),
    ]


@pytest.mark.parametrize(
    "wrong", ["--keywords One", "--batch-size 0", "--empty-class 5"]
)
def test_rejects_invalid_arguments(run, wrong):
    with pytest.raises(SystemExit):
        run(f"export --source @topic_records --lexicon @lexicon --output OUT {wrong}")
