"""Per-post text processing over the archive: cleaning, splitting, scoring and labeling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, posexplode

from moodwire.catalog import query
from moodwire.functions.text import blank_links, clean_for_export, tokens, utf16_length
from moodwire.operators.classifier import (
    PostClassifier,
    explode_sentences,
    with_sentences,
)
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.scorers import LexiconScorer
from moodwire.operators.terms import TermMatcher, label_posts
from moodwire.plans.inputs import lexicon_classifier, word_model_classifier
from moodwire.sources.lexicons import english_lexicon
from moodwire.sources.tables import read_table


def post_sentences(posts: DataFrame) -> DataFrame:
    """Deduplicate posts and explode them into (post_id, pos, sentence, deciding) rows."""
    sentences = explode_sentences(with_sentences(deduplicate_posts(posts)), "post_id")
    return sentences.filter(isnotnull("pos"))


@query
def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text as cleaned for live counts and for the export."""
    return deduplicate_posts(read_table(spark, data_dir, "posts")).select(
        "post_id",
        blank_links(col("text")).alias("live_text"),
        clean_for_export(col("text")).alias("detail_text"),
    )


@query
def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post with the lexicon, keeping the score of its deciding sentence."""
    posts = read_table(spark, data_dir, "posts")
    classified = lexicon_classifier(spark, data_dir).classify_posts(posts)
    return classified.select("post_id", "key_word", "score", "sentiment")


@query
def score_with_default_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post with the default English lexicon, so no custom lexicon is required."""
    classifier = PostClassifier(LexiconScorer(english_lexicon(spark)))
    classified = classifier.classify_posts(read_table(spark, data_dir, "posts"))
    return classified.select("post_id", "key_word", "sentiment")


@query
def score_with_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post with the user's word model, keeping the margin of the predicted class."""
    posts = read_table(spark, data_dir, "posts")
    classified = word_model_classifier(spark, data_dir).classify_posts(posts)
    return classified.select("post_id", "key_word", "sentiment", "margin")


@query
def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each post's tokens with their positions, excluding URLs."""
    indexed_tokens = posexplode(tokens(blank_links(col("text")))).alias("pos", "token")
    return deduplicate_posts(read_table(spark, data_dir, "posts")).select(
        "post_id", indexed_tokens
    )


@query
def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sentence of every post, and flag the one that determines the post's class."""
    sentences = post_sentences(read_table(spark, data_dir, "posts"))
    scored = lexicon_classifier(spark, data_dir).scorer.score(sentences)
    code_units = utf16_length(col("sentence")).alias("units")
    return scored.select(
        "post_id", "pos", "sentence", code_units, "score", "sentiment", "deciding"
    )


@query
def match_tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (post_id, term) pairs for whole-word matches of the user's rule terms."""
    matcher = TermMatcher(read_table(spark, data_dir, "keyword_rules"))
    return (
        matcher.mentions(read_table(spark, data_dir, "posts"))
        .select("post_id", "term")
        .distinct()
    )


@query
def label_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post using the first matching user rule, or ``Other`` if none matches."""
    rules = read_table(spark, data_dir, "keyword_rules")
    labeled = label_posts(read_table(spark, data_dir, "posts"), rules)
    return labeled.select("post_id", "rule_id", "key_word")
