"""Grouped aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile,
    rint,
    spark_partition_id,
    struct,
)

from sluiceway.operators.joins import join_null_safe, union_all
from sluiceway.operators.shaping import create_string_df

GRAND_TOTAL = "all"
TOTAL_KEY = ("total_level", "total_label")

_NUM_SALT_BUCKETS = 512
_LOG_BIN_WIDTH = 0.005


def summarize(rows: DataFrame, keys: Sequence[str], /, **measures: Column) -> DataFrame:
    """Group by `keys` and compute the named measures. Null keys also form groups."""
    return rows.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def summarize_salted(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Compute up to 512 salted partial aggregates per group for the caller to merge.

    Use this for large aggregates such as sketches. Without salting, every input task would
    shuffle its partial result to the single task that finalizes the group.
    """
    salted_df = rows.withColumn("_lane", spark_partition_id() % _NUM_SALT_BUCKETS)
    return summarize(salted_df, [*keys, "_lane"], **measures).drop("_lane")


def estimate_log_medians(
    rows: DataFrame, keys: Sequence[str], log_value: Column
) -> DataFrame:
    """Return the approximate `median` of a natural logarithm and the count of `rows` per group.

    Values are first binned into a histogram, accurate to 0.5% of the original value. The logarithm
    of a double spans fewer than 300,000 bins, which bounds a task's memory use per group.
    """
    binned_df = rows.withColumn("_step", rint(log_value / _LOG_BIN_WIDTH))
    histogram_df = summarize(binned_df, [*keys, "_step"], _rows=count("*"))
    median = percentile("_step", 0.5, col("_rows")) * _LOG_BIN_WIDTH
    return summarize(histogram_df, keys, median=median, rows=F.sum("_rows"))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Join each group's aggregates back onto its rows.

    Unlike a window function, this never collects a whole group in one task. It scans `rows` twice.
    """
    return join_null_safe(rows, summarize(rows, keys, **measures), keys)


def expand_rollup_levels(
    dfs: Sequence[DataFrame], levels: Mapping[str, str]
) -> DataFrame:
    """Replicate rows for each rollup level and the grand total, for aggregation by `TOTAL_KEY`.

    `levels` maps each level to its label column; inputs without that column skip the level.
    Unlike with grouping sets, the grand total exists even for empty input, because it is seeded
    with a row of nulls. Measures must therefore ignore nulls: `sum` does, `count(*)` does not.
    """

    def explode_levels(df: DataFrame) -> DataFrame:
        labels = {
            level: col(name) for level, name in levels.items() if name in df.columns
        }
        labels[GRAND_TOTAL] = lit(None).cast("string")
        group_keys = [
            struct(lit(level).alias("total_level"), label.alias("total_label"))
            for level, label in labels.items()
        ]
        return df.select("*", inline(array(*group_keys)))

    seed_df = create_string_df(dfs[0].sparkSession, [[GRAND_TOTAL]], ["total_level"])
    return union_all([*map(explode_levels, dfs), seed_df])
