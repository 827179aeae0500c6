"""Registry of named queries and the DuckDB reference SQL that defines their expected results."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.workspace import freeing_stages

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_QUERY_PACKAGES = ("plans", "streaming", "learning")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_queries: dict[str, Query] = {}


def query(query_fn: Query) -> Query:
    """Register a function taking (spark, table directory) in the catalog under its own name.

    The wrapped query cleans up its intermediate tables, except those its result depends on.
    """
    _queries[query_fn.__name__] = freeing_stages(query_fn)
    return _queries[query_fn.__name__]


def get_named_queries() -> dict[str, Query]:
    """Return every named query, in alphabetical order."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules([str(_ROOT / package)]):
            importlib.import_module(f"{__package__}.{package}.{module.name}")
    return dict(sorted(_queries.items()))


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _ROOT.glob("*/sql/*.sql")}


def has_reference_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _find_sql_files()


def load_reference_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining ``other.sql`` for each ``${other}`` placeholder."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
