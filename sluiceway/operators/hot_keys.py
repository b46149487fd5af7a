"""Skew detection for hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sluiceway.settings import HOT_KEY_ROWS

_NUM_HASH_BUCKETS = 1 << 16


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular-key rows and hot-key rows (or `None`). No key appears in both.

    One pass over the key columns counts rows per hash bucket, so at most 65,536 counts are shuffled
    per task, and collected, regardless of key cardinality. A bucket is hot if it exceeds the
    threshold and, in a table so large that most buckets do, also exceeds twice the average size.
    A key that collides with a hot key is treated as hot too, which does not affect results.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))
    counts = df.groupBy(bucket).count()
    oversized = dict(
        counts.where(col("count") > HOT_KEY_ROWS.of(df.sparkSession)).collect()
    )
    average = sum(oversized.values()) / _NUM_HASH_BUCKETS
    hot_buckets = [
        bucket_id for bucket_id, count in oversized.items() if count > 2 * average
    ]
    if not hot_buckets:
        return df, None
    is_hot = bucket.isin(hot_buckets)
    return df.where(~is_hot), df.where(is_hot)
