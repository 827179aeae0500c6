"""Post popularity prediction from features available at posting time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.keywords import Keywords
from moodwire.functions.sentiment import CLASSES, NEUTRAL
from moodwire.functions.text import hashtags
from moodwire.learning.rated import is_held_out
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import deduplicate_posts
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources import files
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize, new_folder

MIN_POPULAR_LIKES = 10


def _feature_columns(keywords: Keywords) -> dict[str, Column]:
    log_followers = log1p(greatest("followers_count", lit(0)))
    return {
        **{
            f"keyword_{n}": col("key_word") == name
            for n, name in enumerate(keywords.names[:-1])
        },
        **{f"class_{c}": col("sentiment") == c for c in CLASSES if c != NEUTRAL},
        "audience": log_followers,
        "audience_unknown": isnull("followers_count"),
        "length": log1p(length("cleaned")),
        "hashtags": log1p(array_size(hashtags(col("cleaned")))),
        "has_link": col("cleaned") != col("text"),
        "is_reply": isnotnull("reply_to_id"),
    }


def build_popularity_examples(
    posts: DataFrame, classifier: PostClassifier
) -> DataFrame:
    """Build features and a ``popular`` label (null if likes are unknown) per original post."""
    originals = posts.filter(isnull("repost_of_id") & isnotnull("text"))
    is_popular = (col("favorite_count") >= MIN_POPULAR_LIKES).alias("popular")
    features = [
        zeroifnull(value.cast("double")).alias(name)
        for name, value in _feature_columns(classifier.keywords).items()
    ]
    return deduplicate_posts(
        classifier.classify(originals).select("post_id", is_popular, *features)
    )


def train_popularity_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on labeled examples and save it to a new directory.

    If the examples contain only one class, save a constant probability of 0 or 1 instead. If there
    are no examples, the constant is 0.5.
    """
    spark = examples.sparkSession
    feature_cols = examples.drop("post_id", "popular").columns
    labeled_df = examples.select(
        col("popular").cast("bigint").alias("label"), *feature_cols
    )
    (base_rate,) = labeled_df.agg(avg("label")).first()
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial"),
    ]
    with files.atomic_folder(spark, path) as staging:
        if base_rate in (None, 0, 1):
            files.write_text(
                spark,
                f"{staging}/constant",
                str(0.5 if base_rate is None else base_rate),
            )
        else:
            Pipeline(stages=stages).fit(labeled_df).save(staging)


def predict_popularity(examples: DataFrame, path: str) -> DataFrame:
    """Return (post_id, popular, probability) from a saved model, using no engagement counts."""
    spark = examples.sparkSession
    if files.exists(spark, f"{path}/constant"):
        probability = lit(float(files.read_text(spark, f"{path}/constant")))
    else:
        examples = PipelineModel.load(path).transform(examples)
        probability = vector_to_array(col("probability"))[1]
    return examples.select("post_id", "popular", probability.alias("probability"))


@query
def predict_popular_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of original posts and predict the probability of 10+ likes for the rest."""
    posts = read_table(spark, data_dir, "posts").filter(isnotnull("favorite_count"))
    examples = materialize(
        build_popularity_examples(posts, lexicon_classifier(spark, data_dir))
    )
    is_test = is_held_out("post_id")
    path = new_folder(spark, "popularity")
    train_popularity_model(examples.filter(~is_test), path)
    return predict_popularity(examples.filter(is_test), path)
