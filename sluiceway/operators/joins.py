"""Joins and unions that let adaptive query execution (AQE) split skewed partitions."""

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from sluiceway.settings import BROADCAST_BYTES


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared key columns.

    Prefer this for joining an aggregate back to its source rows. A plain join would reuse the
    aggregate's partitioning, and Spark splits skewed partitions only when both sides come directly
    from a shuffle. Here they do, and the aggregate's runtime size decides whether it is broadcast.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    condition = functools.reduce(operator.and_, predicates)
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the size threshold. Measuring costs an extra scan."""
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (
        broadcast(df)
        if (size_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession)
        else df
    )


def full_outer_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Perform a full outer join on one shared column. Null keys never match.

    Spark can neither broadcast a side of a full outer join nor split its hot keys, but it can do
    both for a left join and an anti join. Each side is read twice, so checkpoint expensive inputs.
    """
    unmatched_df = small_df.join(large_df.select(key).distinct(), key, "left_anti")
    return union_all([large_df.join(small_df, key, "left"), unmatched_df])
