"""Tuning settings, read from the Spark session so they can be overridden with ``--conf``.

They only affect how work is distributed across tasks, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark property with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join key with more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.plotlex.hotKeyRows", 1_000_000)

# A fixed-width table with a known row count is broadcast up to this many rows, otherwise shuffled.
BROADCAST_ROWS = Setting("spark.plotlex.broadcastRows", 1_000_000)

# A text table with fewer bytes per core than this is repartitioned if it has too few splits.
REPARTITION_BYTES_PER_CORE = Setting(
    "spark.plotlex.spreadBytesPerCore", 256 * 1024 * 1024
)

# Approximate input file bytes per task when counting high-cardinality keys.
CHUNK_BYTES = Setting("spark.plotlex.portionBytes", 4 * 1024 * 1024)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
