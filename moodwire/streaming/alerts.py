"""Alerts on a high share of negative posts for a keyword."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, last, lit, when
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.sentiment import polarity_counts, sum_polarity_counts
from moodwire.functions.times import HOUR, hour_start, timestamp_ntz_literal
from moodwire.operators.classifier import PostClassifier
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.batch_folder import BatchTable, SnapshotTable
from moodwire.sources.workspace import new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import KEEP_RUNNING, Trigger
from moodwire.streaming.state import WATERMARK_DELAY, start_on_new_posts


@dataclass(frozen=True)
class AlertRule:
    """Thresholds for opening and closing alerts. The gap between them prevents flapping."""

    min_posts: int = 5
    open_from_percent: int = 60
    close_from_percent: int = 50

    def __post_init__(self) -> None:
        if self.close_from_percent >= self.open_from_percent:
            raise ValueError("an alert must close at a lower share than it opens at")

    def judge(self, hourly_counts: DataFrame) -> DataFrame:
        """Evaluate the rule for each hour with at least ``min_posts`` posts.

        Adds ``share`` (fraction of negative posts), ``alerting`` (alert state) and ``turned``
        (whether the state changed).
        """
        scaled_negative = col("negative") * 100
        post_count = col("posts")
        threshold_state = when(
            scaled_negative >= post_count * self.open_from_percent, True
        ).when(scaled_negative <= post_count * self.close_from_percent, False)
        window = Window.partitionBy("key_word").orderBy("hour")
        alerting = coalesce(
            last(threshold_state, ignorenulls=True).over(window), lit(False)
        )
        return (
            hourly_counts.filter(post_count >= self.min_posts)
            .withColumns({"share": col("negative") / post_count, "alerting": alerting})
            .withColumn(
                "turned", col("alerting") != lag("alerting", 1, False).over(window)
            )
        )

    def alerts(self, hourly_counts: DataFrame) -> DataFrame:
        """Return one row per alert from hourly counts. Open alerts have a null ``closed_hour``."""
        alerting = col("alerting")
        state_changed = col("turned")
        window = Window.partitionBy("key_word").orderBy("hour")
        opened_hour = F.max(when(alerting & state_changed, col("hour"))).over(window)
        return (
            self.judge(hourly_counts)
            .filter(alerting | state_changed)
            .withColumn("opened_hour", opened_hour)
            .groupBy("key_word", "opened_hour")
            .agg(
                F.max(when(~alerting, col("hour"))).alias("closed_hour"),
                F.max(when(alerting, col("share"))).alias("peak_share"),
            )
        )


DEFAULT_RULE = AlertRule()


class AlertsJob:
    """Writes each alert open and close event to ``events`` once, as soon as its hour is complete.

    Posts are aggregated by keyword and arrival hour across all tasks. The rule is evaluated only
    on these counts, which are saved after every batch. An hour is complete ``max_disorder`` after
    it ends. Later posts are still included in ``read``, but emitted events are never retracted.
    """

    HOURS = "key_word STRING, hour TIMESTAMP_NTZ, posts BIGINT, negative BIGINT, positive BIGINT"
    EVENTS = "key_word STRING, hour TIMESTAMP_NTZ, event STRING, share DOUBLE"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: PostClassifier,
        rule: AlertRule = DEFAULT_RULE,
        max_disorder: timedelta = WATERMARK_DELAY,
    ) -> None:
        self._folder = folder
        self._classifier = classifier
        self._rule = rule
        self._max_disorder = max_disorder
        self._hours = SnapshotTable(spark, f"{folder}/hours", self.HOURS)
        self.events = BatchTable(spark, f"{folder}/events", self.EVENTS)

    def start(
        self, posts: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the query on a stream of posts ordered by arrival time."""
        valid_posts = posts.filter(isnotnull("text"))
        columns = ("post_id", "received_at", "key_word", "sentiment")
        classified = self._classifier.classify(valid_posts).select(*columns)
        return start_on_new_posts(
            valid_posts, classified, self._advance, self._folder, trigger
        )

    def finish(self) -> None:
        """Flush events for the remaining hours. Call only when no more input will arrive."""
        self._announce(self._hours.read(), lit(True))

    def read(self) -> DataFrame:
        """Return all alerts, evaluating incomplete hours on their current counts."""
        return self._rule.alerts(self._hours.read())

    def _advance(self, posts: DataFrame, batch_id: int) -> None:
        hour = hour_start(col("received_at")).alias("hour")
        batch_counts = posts.groupBy("key_word", hour).agg(*polarity_counts())
        merged = (
            self._hours.before(batch_id)
            .unionByName(batch_counts)
            .groupBy("key_word", "hour")
        )
        self._hours.write(merged.agg(*sum_polarity_counts()), batch_id)
        hourly_counts = self._hours.read()
        (latest_hour,) = hourly_counts.agg(F.max("hour")).first()
        self._announce(
            hourly_counts,
            col("hour") + HOUR + self._max_disorder
            <= timestamp_ntz_literal(latest_hour),
        )

    def _announce(self, hourly_counts: DataFrame, is_complete: Column) -> None:
        event = when(col("alerting"), "opened").otherwise("closed")
        changes = self._rule.judge(hourly_counts.filter(is_complete)).filter("turned")
        new_events = self.events.unstored(
            changes.withColumn("event", event), ("key_word", "hour")
        )
        if not new_events.isEmpty():
            self.events.write(new_events, self.events.next_number())


@query
def stream_negativity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through the alerts job and return each alert with its peak share."""
    job = AlertsJob(
        spark, new_folder(spark, "alerts"), lexicon_classifier(spark, data_dir)
    )
    drain_tables(job.start, spark, data_dir, "posts", ordered=True)
    job.finish()
    return job.read()
