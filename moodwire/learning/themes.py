"""Unsupervised topic modeling of posts with latent Dirichlet allocation."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import net_sentiment, polarity_counts
from moodwire.functions.text import WORD_CHARACTER, tokens
from moodwire.learning.dirichlet import counts_to_document, fit_topics, predict_topic
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.ranking import top_per_group
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS
from moodwire.operators.word_table import WordTable
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize, materialize_with_metric

HANDLE_OR_ENTITY = f"@{WORD_CHARACTER}+|&[a-z]+;"


@dataclass(frozen=True)
class TopicModelSettings:
    """LDA settings: ``themes`` is the topic count and ``features`` the number of hash buckets."""

    themes: int = 12
    features: int = 1 << 16
    iterations: int = 20
    shown_words: int = 8
    seed: int = 1


DEFAULT_SETTINGS = TopicModelSettings()


def aggregate_sentiment_by_topic(
    posts: DataFrame,
    classifier: PostClassifier,
    lexicon: DataFrame,
    settings: TopicModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return polarity counts per ``topic`` and keyword, with each topic's ``top_words``.

    Each post is assigned its dominant topic, or null if it has no content words. Training excludes
    reposts so that a viral post does not become a topic. It also excludes keywords and sentiment
    words so that topics reflect subject matter rather than names or sentiment. Every training
    iteration scans all training posts, regardless of table size.
    """
    classified = classifier.classify(posts.filter(isnotnull("text")))
    tokenized = _with_subject_words(classified, lexicon, classifier.keywords.names)
    is_original = (isnull("repost_of_id") & (size("words") > 0)).alias("original")
    documents, num_originals = materialize_with_metric(
        deduplicate_posts(tokenized).select(*CLASS_GROUP_COLUMNS, "words", is_original),
        count_if("original"),
    )
    if num_originals:
        documents = materialize(_with_topics(documents, settings))
    else:
        documents = documents.withColumn("topic", lit(None).cast("int"))
    counts = documents.groupBy("topic", "key_word").agg(*polarity_counts())
    summary = counts.join(_top_words(documents, settings.shown_words), "topic", "left")
    return summary.select(
        "topic", "top_words", *counts.columns[1:], net_sentiment().alias("net")
    )


def _with_subject_words(
    classified: DataFrame, lexicon: DataFrame, keywords: tuple[str, ...]
) -> DataFrame:
    stop_word_text = " ".join(
        [*StopWordsRemover.loadDefaultStopWords("english"), *keywords]
    )
    stop_word_array = split(lit(stop_word_text.lower()), " ")
    stop_words = classified.sparkSession.range(1).select(explode(stop_word_array))
    sentiment_words = lexicon.filter(col("weight") != 0).select("word")
    excluded_words = WordTable(
        sentiment_words.union(stop_words).distinct(), "word", lit(True)
    )
    text = regexp_replace("cleaned", HANDLE_OR_ENTITY, " ")
    filtered = excluded_words.look_up(
        classified.withColumn("tokens", tokens(text)),
        words=lambda excluded, position: when(
            excluded.isNull(), get("tokens", position)
        ),
    )
    return filtered.withColumn("words", array_distinct(array_compact("words")))


def _with_topics(documents: DataFrame, settings: TopicModelSettings) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=settings.features, inputCol="words", outputCol="features"
    )
    hashed = hashing_tf.transform(documents).withColumn(
        "features", counts_to_document("features")
    )
    originals = hashed.filter("original").select("features")
    model = fit_topics(
        originals,
        settings.themes,
        settings.features,
        settings.iterations,
        settings.seed,
    )
    topic = predict_topic(col("features"), model).alias("topic")
    return hashed.select(*documents.columns, topic)


def _top_words(documents: DataFrame, num_words: int) -> DataFrame:
    """Return each topic's top words, ranked by frequency times exclusivity to the topic."""
    words_df = documents.filter("original").select(
        "topic", explode("words").alias("word")
    )
    relevance = col("count") ** 2 / F.sum("count").over(Window.partitionBy("word"))
    scored = words_df.groupBy("topic", "word").count().withColumn("typical", relevance)
    top_words = top_per_group(scored, ["topic"], [desc("typical"), "word"], num_words)
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("top_words")
    )


@query
def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve topics to the posts and aggregate sentiment by topic and keyword."""
    posts, lexicon = (
        read_table(spark, data_dir, name) for name in ("posts", "lexicon")
    )
    return aggregate_sentiment_by_topic(
        posts, lexicon_classifier(spark, data_dir), lexicon
    )
