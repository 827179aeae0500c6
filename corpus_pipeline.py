"""Five-stage pipeline that turns raw documents into a clean, balanced, sharded training corpus.

Each stage takes the Spark session, the previous stage's output, and the table directory, which also
contains ``labels`` and ``benchmark``. Every stage preserves its input columns, regardless of name,
and handles nulls, empty and very long texts, duplicate rows and empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from moodwire.llm.decontamination import drop_contaminated
from moodwire.llm.frames import make_temporary_aliases
from moodwire.llm.mixing import MixtureConfig, mix_sources
from moodwire.llm.near_duplicates import drop_near_duplicates
from moodwire.llm.queries import MIXTURE_WEIGHTS, NUM_SHARDS, source_domain, read_table
from moodwire.llm.sharding import assign_shards, write_shards
from moodwire.llm.toxicity import drop_toxic, train_toxicity_model
from moodwire.session import build_session
from moodwire.sources.workspace import Generations, freeing_stages

# Limit to one epoch, since repeating documents would undo deduplication.
RECIPE = MixtureConfig(weights=MIXTURE_WEIGHTS, share=0.7, max_epochs=1)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Texts with no words are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70% of the words by mixture weight. A null language or source forms its own group."""
    temp_cols, restored_cols = make_temporary_aliases(docs)
    domain = source_domain().alias("domain")
    docs_with_domain = docs.select(
        *temp_cols, domain, "lang", "source", "doc_id", "text"
    )
    return mix_sources(docs_with_domain, RECIPE).select(*restored_cols)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, overwriting any columns with those names."""
    return assign_shards(docs, NUM_SHARDS)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("sharding", sharded),
]


@freeing_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    results = Generations()
    for _, stage in PIPELINE_STAGES:
        docs = results.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one subdirectory per shard."""
    parser = ArgumentParser(description="Clean, mix and shard a corpus.")
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
