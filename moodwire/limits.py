"""Size thresholds at which operators switch execution strategy or split their work.

They affect performance and memory use but not results, except for queries that list their batches.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden through a Spark config key."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Lookup tables with at most this many rows are broadcast; larger ones are joined.
BROADCAST_ROWS = ConfigurableLimit("spark.moodwire.broadcastRows", 50_000)
# Up to this many term rules are inlined into a single expression; larger rule sets are joined.
INLINE_RULES = ConfigurableLimit("spark.moodwire.inlineRules", 500)
# Join keys with more rows than this are treated as skewed and salted across tasks.
HOT_KEY_ROWS = ConfigurableLimit("spark.moodwire.hotKeyRows", 200_000)
# Maximum records per batch when a job requires batching and no batch size is given.
BATCH_RECORDS = ConfigurableLimit("spark.moodwire.batchRecords", 100_000_000)
# Maximum number of word weights fitted jointly; larger vocabularies are fitted in blocks.
FITTED_WORDS = ConfigurableLimit("spark.moodwire.fittedWords", 1_000_000)
