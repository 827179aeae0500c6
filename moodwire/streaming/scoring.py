"""Streaming job that applies any scorer and stores per-record classes and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.learning.sentence_model import LearnedScorer, train_sentence_model
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.messages import live_view
from moodwire.operators.tallies import count_classes
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import KEEP_RUNNING, Trigger, start_foreach_batch
from moodwire.streaming.state import RunningTotalsStore


class ScoringJob:
    """Writes each valid record's keyword and class to ``scored`` and maintains running ``totals``.

    Each micro-batch is scored as a static DataFrame, so the scorer can use joins and aggregations.
    """

    SCORED = "partition_no BIGINT, log_offset BIGINT, key_word STRING, sentiment INT"

    def __init__(
        self, spark: SparkSession, folder: str, classifier: PostClassifier
    ) -> None:
        self._folder = folder
        self._classifier = classifier
        self.scored = BatchTable(spark, f"{folder}/scored", self.SCORED)
        self.totals = RunningTotalsStore(spark, f"{folder}/totals", "count")

    def start(
        self, records: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the query on a stream of topic records."""
        posts = live_view(records).select("partition_no", "log_offset", "text")
        return start_foreach_batch(posts, self._score, self._folder, trigger)

    def _score(self, posts: DataFrame, batch_id: int) -> None:
        self.scored.write(self._classifier.classify(posts), batch_id)
        self.totals.add(count_classes(self.scored.read_batch(batch_id)), batch_id)


@query
def stream_learned_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the labeled sentences, then use it to score the replayed topic."""
    folder = new_folder(spark, "learned-scoring")
    train_sentence_model(
        read_table(spark, data_dir, "labeled_sentences"), f"{folder}/model"
    )
    job = ScoringJob(
        spark, folder, PostClassifier(LearnedScorer(spark, f"{folder}/model"))
    )
    drain_tables(job.start, spark, data_dir, "topic_records")
    return job.scored.read()
