"""Validation and fold assignment for labeled sentences (sentence_id, text, label)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit, pmod

from moodwire.functions.sentiment import CLASSES

NUM_FOLDS = 5


def is_valid_example() -> Column:
    """Return whether a row has non-null text and one of the five class labels; never null."""
    return isnotnull("text") & isnotnull("label") & col("label").isin(*CLASSES)


def assign_fold(id_col: str) -> Column:
    """Assign rows to folds by id, so that the split is deterministic."""
    return pmod(id_col, lit(NUM_FOLDS)).cast("int")


def is_held_out(id_col: str) -> Column:
    """Return whether a row belongs to the held-out test set."""
    return assign_fold(id_col) == 0
