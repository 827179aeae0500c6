from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from moodwire.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from moodwire.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix_sources
from moodwire.llm.queries import source_mixture
from moodwire.session import session_settings

COLUMNS = "doc_id BIGINT, source STRING, text STRING, epoch STRING, leaf STRING"
SUPPLY = {
    "web/en/a": 10_000,
    "web/en/b": 50,
    "web/de/a": 100,
    "books/en/c": 10_000,
    "ads/en/d": 99,
}
WEIGHTS = {("web",): 3, ("ads",): 0, ("*", "en"): 2}


@pytest.mark.parametrize(
    ("tokens", "max_epochs", "expected"),
    [
        # Web gets 900 of 1,200 tokens. English covers the German shortfall; source a covers b's.
        (1200, 1, [750, 50, 100, 300]),
        (1200, 4, [400, 200, 300, 300]),
        # Books get more than a quarter of the budget only once all web sources are exhausted.
        (16_001, 1, [10_000, 50, 100, 5851]),
        (10**9, 2, [20_000, 100, 200, 20_000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, tokens, max_epochs, expected
):
    rows = [(path.split("/"), size) for path, size in SUPPLY.items()]
    leaves = spark.createDataFrame(rows, "path ARRAY<STRING>, tokens BIGINT")
    budgets = allocate_leaf_budgets(
        leaves, MixtureConfig(weights=WEIGHTS, tokens=tokens, max_epochs=max_epochs)
    )
    assert {"/".join(path): size for path, size in budgets.collect()} == dict(
        zip(SUPPLY, expected)
    )


@pytest.mark.parametrize("limit", ["50000", "2"], ids=["broadcast", "salted"])
def test_each_leaf_is_sampled_in_seeded_epoch_order_until_budget_is_met(spark, limit):
    rows = [(n, "big", "w " * (n % 9)) for n in range(300)] + [(300, "big", None)]
    rows += [(n, None, "w " * 10) for n in range(400, 410)] + [(500, "silent", "")]
    rows += [
        (600, "long", "w " * 100_000),
        (None, "twins", "w " * 99),
        (None, "twins", "w " * 99),
    ]
    docs = spark.createDataFrame([(*row, "mine", "mine") for row in rows], COLUMNS)
    with session_settings(
        spark, {BROADCAST_ROWS.setting: limit, HOT_KEY_ROWS.setting: limit}
    ):
        mixed_df = mix_sources(
            docs, MixtureConfig(("source",), tokens=1000, max_epochs=3, seed=5)
        )
    assert mixed_df.columns == ["doc_id", "source", "text", "leaf", "epoch"]
    epochs_df = docs.withColumn("epoch", explode(sequence(lit(0), lit(2))))
    epochs_df = epochs_df.withColumn(
        "ticket", xxhash64(lit(5), "epoch", xxhash64("doc_id"))
    )
    expected, tokens_used = Counter(), Counter()
    for row, copies in Counter(epochs_df.orderBy("epoch", "ticket").collect()).items():
        if tokens_used[row.source] < 250 and row.source != "silent":
            expected[row.doc_id, row.epoch] = copies
            tokens_used[row.source] += copies * len((row.text or "").split())
    assert Counter((row.doc_id, row.epoch) for row in mixed_df.collect()) == expected


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(
            spark.createDataFrame([], COLUMNS), MixtureConfig(("source",))
        ).collect()
        == []
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(weights={("web",): -1})


def test_sample_corpus_mixture_matches_domain_weights(spark, large_tables):
    totals = dict(
        source_mixture(spark, large_tables).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {
        domain: tokens / sum(totals.values()) for domain, tokens in totals.items()
    }
    assert shares == pytest.approx({"web": 0.6, "books": 0.2, "news": 0.2}, abs=0.02)
