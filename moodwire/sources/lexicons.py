"""Word list readers for the lexicon scorer."""

import os
from importlib import resources
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodwire.schemas import TABLES
from moodwire.sources.tables import read_table_at

# The AFINN English sentiment lexicon (Nielsen, 2011), bundled with PySpark.
ENGLISH_WORDS = "data/streaming/AFINN-111.txt"


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Load the English lexicon bundled with the PySpark or Spark installation."""
    install_dirs = [resources.files("pyspark"), Path(os.environ.get("SPARK_HOME", "."))]
    for install_dir in install_dirs:
        if (path := install_dir / ENGLISH_WORDS).is_file():
            entries = dict(
                line.split("\t") for line in path.read_text("utf-8").splitlines()
            )
            weights = pa.array(map(int, entries.values()), pa.int32())
            return spark.createDataFrame(
                pa.table({"word": list(entries), "weight": weights})
            )
    raise FileNotFoundError(
        f"this Spark has no {ENGLISH_WORDS}; supply a lexicon or a model"
    )


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read (word, weight) from Parquet, or from a tab-separated ``.txt`` or ``.tsv`` word list."""
    if path.endswith((".txt", ".tsv")):
        return spark.read.csv(
            path, TABLES["lexicon"], sep="\t", quote="", mode="FAILFAST"
        )
    return read_table_at(spark, path, "lexicon")
