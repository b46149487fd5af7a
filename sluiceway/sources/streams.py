"""Common reader options for Structured Streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from sluiceway.settings import FILES_PER_INCREMENT

# By default Spark ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, files_per_increment: int = 0, bytes_per_increment: int = 0
) -> DataStreamReader:
    """Return a recursive stream reader that reads each file once, including late arrivals.

    Without a rate limit, all pending files form one micro-batch, which is cheapest for upserts. A
    limit bounds the work lost to an interruption; each run still processes every file.
    """
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE
    )
    if max_files := FILES_PER_INCREMENT.of(spark) or files_per_increment:
        return reader.option("maxFilesPerTrigger", max_files)
    if bytes_per_increment:
        return reader.option("maxBytesPerTrigger", bytes_per_increment)
    return reader
