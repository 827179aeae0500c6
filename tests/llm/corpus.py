"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()


def generate_words(num_words, seed):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def text(num_words, seed):
    return " ".join(generate_words(num_words, seed))


def documents(spark, rows, extra=()):
    """Create a (doc_id, text) DataFrame with a constant column for each name in ``extra``."""
    schema = ", ".join(
        ["doc_id BIGINT, text STRING", *(f"`{name}` STRING" for name in extra)]
    )
    return spark.createDataFrame(
        [(*row, *["mine"] * len(extra)) for row in rows], schema
    )


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
