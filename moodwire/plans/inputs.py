"""Classifiers for the named queries, built from the tables in a data directory."""

from pyspark.sql import SparkSession

from moodwire.operators.classifier import PostClassifier
from moodwire.operators.scorers import LexiconScorer, WordModelScorer
from moodwire.sources.tables import read_table


def lexicon_classifier(spark: SparkSession, data_dir: str) -> PostClassifier:
    """Build the default classifier, which scores with the ``lexicon`` table."""
    return PostClassifier(LexiconScorer(read_table(spark, data_dir, "lexicon")))


def word_model_classifier(spark: SparkSession, data_dir: str) -> PostClassifier:
    """Build a classifier that scores with the ``model_weights`` table."""
    return PostClassifier(WordModelScorer(read_table(spark, data_dir, "model_weights")))
