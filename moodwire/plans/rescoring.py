"""Keep stored scores in sync with lexicon edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from moodwire.catalog import query
from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.scorers import LexiconScorer
from moodwire.sources.merged_table import MergedTable
from moodwire.sources.tables import empty_table, read_table
from moodwire.sources.versioned_table import VersionedTable
from moodwire.sources.workspace import materialize, new_folder


def apply_lexicon_edits(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each word's latest edit: delete the word if the weight is null, otherwise upsert it."""
    latest_edits = edits.groupBy("word").agg(
        max_by("weight", "edit_id").alias("weight")
    )
    return lexicon.join(latest_edits, "word", "anti").unionByName(
        latest_edits.filter(isnotnull("weight"))
    )


def _latest_revision(scores: DataFrame) -> DataFrame:
    latest = max_by(struct(*scores.columns[1:]), "revision").alias("latest")
    return scores.groupBy("post_id").agg(latest).select("post_id", "latest.*")


class ScoreStore:
    """Persistent store for a lexicon and the posts scored with it.

    Each post is stored with the sentence that determines its score. Lexicon edits cannot change
    that sentence, so rescoring avoids rereading the archive or cleaning and splitting text again.
    """

    COLUMNS = ("post_id", "key_word", "sentence", "score", "sentiment")
    CHANGES = "post_id BIGINT, key_word STRING, old_sentiment INT, new_sentiment INT"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.lexicon = VersionedTable(spark, f"{folder}/lexicon")
        self.scores = MergedTable(spark, f"{folder}/scores", _latest_revision)

    def add(self, posts: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS) -> None:
        """Score archived posts with the lexicon stored by ``use_lexicon`` and upsert the results."""
        classifier = PostClassifier(LexiconScorer(self.lexicon.read()), keywords)
        self._store(classifier.classify(posts.filter(isnotnull("text"))))

    def _store(self, scored: DataFrame) -> None:
        revision = lit(self.scores.next_version()).alias("revision")
        self.scores.add(scored.select(*self.COLUMNS, revision))

    def apply_edits(self, edits: DataFrame) -> DataFrame:
        """Apply edits to the stored lexicon and return the posts whose class changed."""
        return self.use_lexicon(apply_lexicon_edits(self.lexicon.read(), edits))

    def use_lexicon(self, lexicon: DataFrame) -> DataFrame:
        """Store a lexicon, upsert the changed scores and return the posts whose class changed.

        The update is idempotent, so an interrupted run can safely be retried.
        """
        self.lexicon.replace(lexicon, self.lexicon.shards())
        if not self.scores.next_version():
            return empty_table(lexicon.sparkSession, self.CHANGES)
        stored = self.scores.read()
        old_scores = stored.withColumnsRenamed(
            {"score": "old_score", "sentiment": "old_sentiment"}
        )
        rescored = LexiconScorer(self.lexicon.read()).score(old_scores)
        changed = rescored.filter(col("score") != col("old_score"))
        updates = materialize(changed.select(*self.COLUMNS, "old_sentiment"))
        self._store(updates)
        return updates.filter(col("sentiment") != col("old_sentiment")).select(
            "post_id",
            "key_word",
            "old_sentiment",
            col("sentiment").alias("new_sentiment"),
        )


@query
def rescore_after_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's scores, apply the pending lexicon edits and return the class changes."""
    store = ScoreStore(spark, new_folder(spark, "scores"))
    store.use_lexicon(read_table(spark, data_dir, "lexicon"))
    store.add(read_table(spark, data_dir, "posts"))
    return store.apply_edits(read_table(spark, data_dir, "lexicon_edits"))
