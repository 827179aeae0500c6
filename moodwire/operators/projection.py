"""A projection that blocks predicate pushdown to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating them once even if a later filter uses them.

    Spark pushes a filter below a plain projection by inlining its expressions, which would parse
    or score every text several times. Filters on a generator's output cannot be pushed down, so
    the values are passed through a generator.
    """
    temp_columns = {f"_plain_{name}": column for name, column in columns.items()}
    output_struct = struct(*(col(f"_plain_{name}").alias(name) for name in columns))
    projected = rows.withColumns(temp_columns).drop(*columns)
    return projected.select("*", inline(array(output_struct))).drop(*temp_columns)
