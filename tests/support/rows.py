"""Helpers for building small test tables, directories and streams from synthetic Python values."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.schemas import TABLES
from moodwire.sources.tables import stream_files
from moodwire.streaming.run import DRAIN

START = datetime(2024, 9, 7)
LEXICON = {
    "terrible": -3,
    "awful": -3,
    "bad": -2,
    "plain": 0,
    "good": 2,
    "great": 3,
    "love": 3,
}
# One text per sentiment class, from very negative to very positive.
SENTIMENT_TEXTS = ("terrible, awful", "bad", "spoke", "good", "great, love it")


def at(**offset):
    return START + timedelta(**offset)


def message(post_id, text, **fields):
    return json.dumps({"id": post_id, "id_str": str(post_id), "text": text, **fields})


def delete_notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id, "id_str": str(post_id)}}})


def record(offset, value, timestamp=None, partition=0):
    return {
        "log_offset": offset,
        "partition_no": partition,
        "appended_at": timestamp or at(seconds=offset),
        "value": None if value is None else value.encode(),
    }


def feed_line(line_id, text):
    return {
        "line_id": line_id,
        "connection_id": 1,
        "received_at": at(seconds=line_id),
        "message": text,
    }


def post(post_id, text, timestamp=START, **columns):
    timestamps = {"created_at": timestamp, "received_at": timestamp}
    return {"post_id": post_id, "user_id": 1, "text": text, **timestamps, **columns}


def _to_arrow(schema, rows):
    arrow_schema = to_arrow_schema(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; `schema` is a declared table name or DDL string."""
    spark_schema = StructType.fromDDL(TABLES.get(schema, schema))
    return spark.createDataFrame(_to_arrow(spark_schema, rows), spark_schema)


def write_table(path, table_name, rows):
    pq.write_table(_to_arrow(StructType.fromDDL(TABLES[table_name]), rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write every declared table to `folder` as Parquet; omitted tables are written empty."""
    for table_name in TABLES:
        write_table(
            Path(folder, f"{table_name}.parquet"),
            table_name,
            tables.get(table_name, ()),
        )
    return str(folder)


def stored(data_dir, table_name):
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(arrow_table):
    """Return an Arrow table's rows as a Counter, rounding floats to ignore numerical noise."""

    def round_float(value):
        return (
            float(f"{value * (1 + 3e-12):.8g}") if isinstance(value, float) else value
        )

    return Counter(
        tuple(map(round_float, row.values())) for row in arrow_table.to_pylist()
    )


def apply_column_function(spark, function, values, data_type="STRING"):
    """Apply a column function to each value."""
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(df.value)).collect()]


class FileStreamSource:
    """A streaming file source whose input directory is populated one file at a time."""

    def __init__(self, spark, parent, table_name):
        self._name = table_name
        self.path = Path(parent, table_name)
        self.path.mkdir()
        self.stream = stream_files(spark, str(self.path), TABLES[table_name])

    def add(self, *rows):
        write_table(
            self.path / f"{len(list(self.path.iterdir()))}.parquet", self._name, rows
        )

    def feed(self, job, *rows):
        """Run the job on `rows` as a single micro-batch and return the terminated query."""
        if rows:
            self.add(*rows)
        query = job.start(self.stream, trigger=DRAIN)
        query.awaitTermination()
        return query


def lose_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
