import os
from pathlib import Path

import pytest

from moodwire.operators.classifier import PostClassifier
from moodwire.operators.scorers import LexiconScorer
from moodwire.session import build_session
from tests.support import odd_tables
from tests.support.rows import LEXICON, table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # This zone's DST gap on 2024-09-08 exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("moodwire tests", settings)


@pytest.fixture(scope="session")
def classifier(spark):
    return PostClassifier(LexiconScorer(table(spark, "lexicon", LEXICON.items())))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
