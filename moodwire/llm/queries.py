"""Corpus operators with production settings, each reading its tables from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from moodwire.llm.decontamination import find_contamination
from moodwire.llm.html_text import extract_main_text
from moodwire.llm.kneser_ney import score_texts, train_ngram_model
from moodwire.llm.mixing import MixtureConfig, mix_sources, word_count
from moodwire.llm.near_duplicates import JaccardMatcher, near_duplicate_groups
from moodwire.llm.neighbours import build_index
from moodwire.llm.packing import ByteBpe, pack_documents
from moodwire.llm.repeats import remove_duplicate_substrings
from moodwire.llm.sharding import assign_shards
from moodwire.llm.toxicity import score_toxicity, train_toxicity_model
from moodwire.sources.tables import table_path
from moodwire.sources.workspace import freeing_stages, new_folder

NUM_SHARDS = 8
# Curated sources, grouped by domain. All other sources are web crawls.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}
# Target weights per domain and per language within a domain. Sources are weighted equally.
MIXTURE_WEIGHTS = {
    ("web",): 6,
    ("books",): 2,
    ("news",): 2,
    ("*", "en"): 10,
    ("*", "de"): 4,
    ("*", "fr"): 4,
    ("*", "es"): 3,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def fold() -> Column:
    """Deterministically assign each document to one of five folds by hashing its id."""
    return crc32(col("doc_id").cast("string")) % 5


def source_domain() -> Column:
    """Map a document's source to its domain."""
    domain = lit("web")
    for name, sources in CURATED_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return domain


@freeing_stages
def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to the target weights in up to two epochs, with the corpus word count as budget."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        source_domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return mix_sources(
        doc_sizes, MixtureConfig(weights=MIXTURE_WEIGHTS, max_epochs=2), col("n_tokens")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold() == 1)
    model = train_ngram_model(docs.filter(~col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("ARRAY<STRING>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards whose row counts differ by at most one."""
    text = coalesce("text", lit(""))
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids, which are also saved as matrices."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, ByteBpe.load(), folder=new_folder(spark, "token-matrices")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, JaccardMatcher(words=3, threshold=0.85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 100 bytes."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed_spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained on labels from four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(fold() != 0)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
