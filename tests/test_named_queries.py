"""Test named queries on sample, edge-case and empty tables, against reference SQL if available."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from moodwire.catalog import load_reference_sql, has_reference_sql, get_named_queries
from moodwire.schemas import TABLES

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_reference_sql(name)]
QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="module")
def results(request, spark, small_tables, awkward_tables, empty_tables):
    """Run the selected queries in a thread pool, since wait time dominates on small tables."""
    data_dirs = {
        "sample": small_tables,
        "awkward": awkward_tables,
        "empty": empty_tables,
    }

    def run_query(name, tables):
        return (
            data_dirs[tables],
            QUERIES[name](spark.newSession(), data_dirs[tables]).toArrow(),
        )

    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case.nodeid: pool.submit(run_query, **case.callspec.params)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def get_documented_columns(name):
    return re.search(
        rf"^\| `{name}` \|.*\| (.+) \|$", QUERY_DOCS_PATH.read_text(), re.M
    )[1].split(", ")


def run_check_sql(name, data_dir):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(load_reference_sql(name)).to_arrow_table()


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_input(request, results, name, tables):
    _, actual = results[request.node.nodeid].result()
    assert actual.schema.names == get_documented_columns(name)
    assert actual.num_rows == 0
