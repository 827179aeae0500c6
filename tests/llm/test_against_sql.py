"""Check the exact corpus queries against reference SQL that uses no hashes, sketches or indexes."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodwire.catalog import load_reference_sql
from moodwire.llm.queries import (
    benchmark_overlap,
    near_duplicate_documents,
    repeated_passages,
)
from tests.llm.corpus import text
from tests.support.rows import to_multiset


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        "",
        " \t",
        "One",
        "one",
        "É x",
        "é X",
        "a\x00b\x0bc\xa0d",
        "😀" * 90,
        "la " * 400,
    ]
    texts += [
        text(300, 1),
        text(290, 1),
        text(300, 1).title(),
        f"{text(40, 2)}, {text(60, 1)}",
    ]
    benchmark_texts = [
        None,
        "?",
        "ONE",
        "é x",
        text(25, 1),
        text(25, 1),
        "la " * 11,
        text(9, 2),
    ]
    tables = {
        "documents": {"doc_id": range(len(texts), 0, -1), "text": texts},
        "benchmark": {
            "item_id": [1, 2, 3, 4, 9, 10, 10, None],
            "text": benchmark_texts,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_corpus"])
@pytest.mark.parametrize(
    "query", [benchmark_overlap, near_duplicate_documents, repeated_passages]
)
def test_query_matches_reference_sql(request, spark, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(load_reference_sql(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
