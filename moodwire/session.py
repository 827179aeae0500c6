"""Spark session helpers."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every Column operation slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings allow generated code to be reused across stream restarts and iterations.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The Spark UI is opt-in.
    "spark.ui.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. The jobs also run in any other session."""
    merged = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()
    cores = spark.sparkContext.defaultParallelism
    # Scan tasks run the expensive scoring. At one task per core, one extra task doubles runtime.
    partition_settings = {"spark.sql.files.minPartitionNum": 3 * cores}
    if is_local_mode(spark):
        # A streaming query would otherwise open and commit 200 state stores per micro-batch.
        partition_settings[SHUFFLE_PARTITIONS] = cores
    for key, value in partition_settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings under a lock, restoring the previous values on exit."""
    with _settings_lock:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
