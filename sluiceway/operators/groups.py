"""Skew-tolerant window functions that distribute hot keys across tasks with exact results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    median,
    spark_partition_id,
    zeroifnull,
)

from sluiceway.operators.hot_keys import split_hot_keys
from sluiceway.operators.joins import join_null_safe, union_all
from sluiceway.operators.totals import summarize, with_group_totals
from sluiceway.session import checkpoint
from sluiceway.settings import HOT_KEY_ROWS

Transform = Callable[[DataFrame], DataFrame]
Merge = Callable[[Column], Column]


@dataclass(frozen=True)
class Groups:
    """Rows grouped by key for window operations.

    Keys in `gathered` fit in one task and use regular windows that share a single shuffle. Keys in
    `spread` are too large, and get the same results from aggregates, joins and range partitions.
    """

    keys: Sequence[str]
    gathered: Sequence[DataFrame]
    spread: Sequence[DataFrame] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], reduce: Transform = lambda df: df
    ) -> "Groups":
        """Group `df` by `keys`, optionally applying `reduce`, e.g. to keep one row per month."""
        regular_df, hot_df = split_hot_keys(df, keys)
        reduced_regular_df = reduce(regular_df.repartition(*keys))
        if hot_df is None:
            return cls(keys, [reduced_regular_df])
        reduced_hot_df = checkpoint(reduce(hot_df))
        if reduced_hot_df.count() <= HOT_KEY_ROWS.of(df.sparkSession):
            return cls(keys, [reduced_regular_df, reduced_hot_df])
        return cls(keys, [reduced_regular_df], [reduced_hot_df])

    def rows(self) -> DataFrame:
        return union_all([*self.gathered, *self.spread])

    def where(self, condition: Column) -> "Groups":
        def apply_filter(df: DataFrame) -> DataFrame:
            return df.where(condition)

        return self._apply(apply_filter, apply_filter)

    def with_total(self, name: str, measure: Column) -> "Groups":
        """Add a column with an aggregate over all rows of each key."""
        return self._apply(
            lambda df: df.withColumn(
                name, measure.over(Window.partitionBy(*self.keys))
            ),
            lambda df: with_group_totals(df, self.keys, **{name: measure}),
        )

    def with_median(self, name: str, value: Column) -> "Groups":
        """Add a column with the exact median of each key's non-null values."""
        keys = self.keys
        return self._apply(
            lambda df: df.withColumn(
                name, median(value).over(Window.partitionBy(*keys))
            ),
            lambda df: join_null_safe(
                df, compute_exact_medians(df, keys, name, value), keys, "left"
            ),
        )

    def with_running(
        self, name: str, agg_fn: Merge, value: Column, order: Column
    ) -> "Groups":
        """Add a running aggregate over the preceding rows of each key; null for the first row.

        `agg_fn` must be able to combine its own partial results: `F.sum`, `F.min` or `F.max`.
        `order` must be unique within each key.
        """
        return self._apply(
            lambda df: df.withColumn(
                name, agg_fn(value).over(_preceding_rows_window(self.keys, order))
            ),
            lambda df: _compute_sliced_running_aggregate(
                df, self.keys, name, agg_fn, value, order
            ),
        )

    def _apply(self, regular_fn: Transform, hot_fn: Transform) -> "Groups":
        return Groups(
            self.keys, [*map(regular_fn, self.gathered)], [*map(hot_fn, self.spread)]
        )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Compute the median of each key's non-null values without moving them to a single task.

    Occurrences of each distinct value are counted first. The median is the mean of the one or two
    distinct values whose rank ranges include the key's midpoint.
    """
    values = df.select(*keys, value.alias("_value")).where("_value IS NOT NULL")
    counts = checkpoint(summarize(values, [*keys, "_value"], _equal=count("*")))
    ranked = _compute_sliced_running_aggregate(
        counts, keys, "_lower", F.sum, col("_equal"), col("_value")
    )
    ranked = join_null_safe(
        ranked, summarize(counts, keys, _middle=F.sum("_equal") / 2), keys
    )
    lower_rank = zeroifnull("_lower")
    middle_values = ranked.where(
        col("_middle").between(lower_rank, lower_rank + col("_equal"))
    )
    return summarize(middle_values, keys, **{name: avg("_value")})


def _preceding_rows_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_sliced_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_fn: Merge,
    value: Column,
    order: Column,
) -> DataFrame:
    """Compute a running aggregate per range partition, seeded from the key's earlier partitions."""
    partitioned = df.repartitionByRange(*keys, order)
    sliced = checkpoint(
        partitioned.withColumns({"_slice": spark_partition_id(), "_part": value})
    )
    agg_expr = agg_fn(col("_part"))
    seed_rows = summarize(sliced, [*keys, "_slice"], _part=agg_expr)
    seed_rows = seed_rows.withColumn(
        "_part", agg_expr.over(_preceding_rows_window(keys, "_slice"))
    )
    return (
        union_all([sliced.withColumn("_is_row", lit(True)), seed_rows])
        .withColumn(
            name,
            agg_expr.over(_preceding_rows_window([*keys, "_slice"], "_is_row", order)),
        )
        .where("_is_row")
        .select(*df.columns, name)
    )
