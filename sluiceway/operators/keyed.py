"""Deduplication by key that tolerates hot keys and heavily duplicated rows.

Rows are ranked by the `order_by` columns, with strings compared by code point and nulls lowest.
The remaining columns break ties, so the result never depends on input order or partitioning.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from sluiceway.operators.hot_keys import split_hot_keys

SUPERSEDED_COLUMN = "is_superseded"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key, with the key's input row count in `count_as` if given.

    Map-side aggregation means that each task shuffles at most one row per key.
    """
    counts = {count_as: count("*").alias(count_as)} if count_as else {}
    latest = F.max(struct(*_get_ranking_columns(df.columns, keys, order_by))).alias(
        "_latest"
    )
    columns = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(latest, *counts.values()).select(*columns, *counts)


def latest_per_key_sql(
    source: str, columns: Iterable[str], keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build the SQL equivalent of `latest_per_key` over a named table, for use in a view."""
    grouping = ", ".join(keys)
    ranking = ", ".join(_get_ranking_columns(columns, keys, order_by))
    subquery = f"SELECT {grouping}, max(struct({ranking})) AS _latest FROM {source} GROUP BY ALL"
    return f"SELECT {grouping}, _latest.* FROM ({subquery})"


def flag_superseded(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `is_superseded`, which is false only for the row that `latest_per_key` would keep.

    If that row has exact duplicates, only one copy is left unflagged.

    Regular keys are ranked in one window. That would sort a hot key in a single task, so its rows
    are ranked in two stages: within each input partition, then across the partitions' top rows.
    """
    sort_order = [
        desc(name) for name in _get_ranking_columns(df.columns, keys, order_by)
    ]

    def is_outranked(*partition_cols: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_order))
            > 1
        )

    regular_df, hot_df = split_hot_keys(df, keys)
    flagged_df = regular_df.withColumn(SUPERSEDED_COLUMN, is_outranked(*keys))
    if hot_df is None:
        return flagged_df

    is_superseded = col(SUPERSEDED_COLUMN)
    hot_df = (
        hot_df.withColumn("_heat", spark_partition_id())
        .withColumn(SUPERSEDED_COLUMN, is_outranked(*keys, "_heat"))
        .withColumn("_heat", when(is_superseded, col("_heat")))
        .withColumn(SUPERSEDED_COLUMN, is_superseded | is_outranked(*keys, "_heat"))
    )
    return flagged_df.unionByName(hot_df.drop("_heat"))


def _get_ranking_columns(
    columns: Iterable[str], keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in columns if name not in (*keys, *order_by))]
