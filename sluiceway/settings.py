"""Spark settings for tuning the jobs to a cluster. None of them affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession

_MIB, _GIB = 1 << 20, 1 << 30


class Setting(NamedTuple):
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.sluiceway.hotKeyRows", 100_000)

# Maximum measured size for broadcasting one side of a join.
BROADCAST_BYTES = Setting("spark.sluiceway.broadcastBytes", 128 * _MIB)

# Maximum bytes and files that a landing run ingests per micro-batch.
LANDING_BYTES = Setting("spark.sluiceway.landingBytesPerIncrement", 256 * _GIB)
LANDING_FILES = Setting("spark.sluiceway.landingFilesPerIncrement", 100_000)

# Lines from unsplittable CSV files larger than this are rebalanced across tasks.
FILE_BYTES_PER_TASK = Setting("spark.sluiceway.fileBytesPerTask", 16 * _MIB)

# If nonzero, every stream reads this many files per micro-batch, regardless of their size.
FILES_PER_INCREMENT = Setting("spark.sluiceway.filesPerIncrement", 0)
