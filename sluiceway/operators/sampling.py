"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.totals import summarize

_RESOLUTION = 1 << 52


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per stratum without replacement, keeping smaller strata in full.

    Adds `sample_no` (1-based) and `stratum_rows`. Every row is equally likely to be selected, with
    duplicates counted separately, and the sample depends only on the row contents and the seed.

    Each row gets a random, exponentially distributed arrival time and the earliest are selected.
    Duplicates are counted rather than enumerated: with `n` copies remaining, the time to the next
    arrival is exponential with rate `n`, so the first `size` times can be generated directly.
    """
    counts = summarize(df, df.columns, _copies=count("*"))
    row_hash = xxhash64(lit(seed), to_json(struct(*df.columns)))
    candidates = counts.withColumn("_content", row_hash).withColumn(
        "_copy", explode(sequence(lit(0), least("_copies", lit(size)) - 1))
    )
    arrival_time = aggregate(
        sequence(lit(0), "_copy"),
        lit(0.0),
        lambda acc, i: acc
        + _hash_to_exponential(col("_content"), i) / (col("_copies") - i),
    )
    arrival_window = Window.partitionBy(*strata).orderBy(
        "_arrival", "_content", "_copy"
    )
    sampled = (
        candidates.withColumn("_arrival", arrival_time)
        .select(*df.columns, row_number().over(arrival_window).alias("sample_no"))
        .where(col("sample_no") <= size)
    )
    return join_null_safe(
        sampled, summarize(counts, strata, stratum_rows=F.sum("_copies")), strata
    )


def _hash_to_exponential(*columns: Column) -> Column:
    """Hash the columns to a deterministic, exponentially distributed value with rate 1."""
    return -log((pmod(xxhash64(*columns), lit(_RESOLUTION)) + 1) / _RESOLUTION)
