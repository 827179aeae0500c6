"""End-to-end tests of the five pipeline stages on a synthetic corpus with a case for each."""

import pytest

import corpus_pipeline
from moodwire.sources.workspace import materialize
from tests.llm.corpus import text

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, domain STRING, epoch STRING"
CLEAN = [(n, text(60, n), "en" if n % 4 else "de", f"src{n % 10}") for n in range(200)]
# "Zorg" is a made-up insult.
TOXIC = [
    (n, f"{text(n - 300, n)} zorg {text(30, -n)}", "en", "src0")
    for n in range(300, 350)
]
DUPLICATES = [
    (400, text(60, 1), "en", "src0"),
    (401, text(59, 2), "en", "src0"),
    CLEAN[3],
]
CONTAMINATED = [(500, f"{text(40, 500)} {text(12, 999)}", "en", "src0")]
EDGE_CASES = [
    (600, None, None, None),
    (601, "", "en", "src0"),
    (None, text(9, 602), "en", None),
]
EDGE_CASES += [(603, text(20_000, 603), "en", "src0")]


def corpus(spark, rows):
    return spark.createDataFrame([(*row, "mine", "mine") for row in rows], COLUMNS)


def write_tables(spark, folder, rows):
    labels = [(row[0], int(row in TOXIC)) for row in CLEAN[:150] + TOXIC[:40]]
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, text(30, 999))], ["item_id", "text"])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def ids(rows):
    return sorted((row[0] for row in rows), key=str)


def test_each_stage_removes_only_its_target_rows(spark, folder):
    rows = CLEAN + TOXIC + DUPLICATES + CONTAMINATED + EDGE_CASES
    write_tables(spark, folder, rows)
    docs, results = corpus(spark, rows), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")
        results[name] = docs.collect()
    assert ids(results["toxicity"]) == ids(
        CLEAN + DUPLICATES + CONTAMINATED + EDGE_CASES
    )
    assert ids(results["near_dedup"]) == ids(CLEAN + CONTAMINATED + EDGE_CASES)
    assert ids(results["decontamination"]) == ids(CLEAN + EDGE_CASES)
    assert set(results["mixing"]) <= set(results["decontamination"])
    assert ids(results["sharding"]) == ids(set(results["mixing"]))
    assert {(row.domain, row.epoch) for row in results["sharding"]} == {
        ("mine", "mine")
    }


def test_mixing_downsamples_overrepresented_sources(spark):
    rows = [(n, text(10, n), "en", "src1" if n < 500 else "src0") for n in range(1000)]
    mixed_df = corpus_pipeline.mixed(spark, corpus(spark, rows), "")
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "src0": 500,
        "src1": 200,
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASES[:2]], ids=["no rows", "no words"])
def test_corpus_without_words_produces_no_shards(spark, folder, rows):
    write_tables(spark, folder, rows)
    assert corpus_pipeline.run(spark, folder).collect() == []
