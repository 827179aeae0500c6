"""Ingestion of export files into a single typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from moodwire.catalog import query
from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.operators.exports import EXPORT_COLUMNS, validate_export_lines
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import new_folder

LINE_KEY = ("file_id", "line_no")


def load_exports(
    lines: DataFrame, folder: str, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Append valid lines to ``<folder>/table`` and invalid lines to ``<folder>/quarantine``.

    Previously loaded lines are skipped, so the load is idempotent. Returns the full table.
    """

    def append(df: DataFrame, table_name: str) -> DataFrame:
        table = BatchTable(df.sparkSession, f"{folder}/{table_name}", df.schema)
        table.append_new(df, LINE_KEY)
        return table.read()

    validated = validate_export_lines(lines, keywords)
    append(
        validated.filter(isnotnull("reason")).select(*LINE_KEY, "reason", "line"),
        "quarantine",
    )
    return append(
        validated.filter(isnull("reason")).select(*LINE_KEY, *EXPORT_COLUMNS), "table"
    )


@query
def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from all export files into a table and quarantine the invalid ones."""
    return load_exports(
        read_table(spark, data_dir, "export_lines"), new_folder(spark, "exports")
    )
