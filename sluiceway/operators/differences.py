"""Diffs between two versions of a table. Each comparison uses one aggregation instead of a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from sluiceway.operators.joins import union_all
from sluiceway.operators.totals import summarize

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
UNCHANGED = "unchanged"


def diff_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = 0
) -> DataFrame:
    """Return each key with its `old` and `new` rows as structs (null if absent) and `change_kind`.

    Comparisons are null-safe, including on keys, and NaN equals NaN. Finite doubles also count as
    equal if `abs(old - new) <= tolerance * max(1, abs(old), abs(new))`.
    """
    sides = {"old": old, "new": new.select(*old.columns)}
    unioned = union_all(
        df.select(*keys, struct("*").alias(name)) for name, df in sides.items()
    )
    pairs = summarize(unioned, keys, **{name: any_value(name, True) for name in sides})

    def is_equal(name: str, dtype: str) -> Column:
        old_value = col("old")[name]
        new_value = col("new")[name]
        if dtype != "double":
            return old_value.eqNullSafe(new_value)
        scale = greatest(lit(1.0), F.abs(old_value), F.abs(new_value))
        is_close = (scale < float("inf")) & (
            F.abs(old_value - new_value) <= tolerance * scale
        )
        return old_value.eqNullSafe(new_value) | is_close.eqNullSafe(True)

    is_changed = array_contains(
        array(*(is_equal(*column) for column in old.dtypes)), False
    )
    kind = (
        when(isnull("old"), ADDED)
        .when(isnull("new"), REMOVED)
        .when(is_changed, CHANGED)
    )
    return pairs.withColumn("change_kind", kind.otherwise(UNCHANGED))


def differences(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = 0
) -> DataFrame:
    """Return each difference with its `change_kind`, `old` and `new` rows and number of `copies`.

    Rows are matched as in `diff_by_key`. Without keys, identical rows are matched one to one, so
    duplicates count.
    """
    if keys:
        changes = diff_by_key(old, new, keys, tolerance).where(
            col("change_kind") != UNCHANGED
        )
        return changes.selectExpr("change_kind", "old", "new", "1L AS copies")
    row = struct(*old.columns).alias("row")
    signed_rows = old.select(row, lit(-1).alias("sign")).union(new.select(row, lit(1)))
    deltas = summarize(signed_rows, ["row"], gain=F.sum("sign")).where("gain <> 0")
    return deltas.selectExpr(
        f"if(gain > 0, '{ADDED}', '{REMOVED}') AS change_kind",
        "CASE WHEN gain < 0 THEN row END AS old",
        "CASE WHEN gain > 0 THEN row END AS new",
        "abs(gain) AS copies",
    )


def compute_partition_checksums(df: DataFrame, partition_col: str) -> list[Row]:
    """Collect the row count (`rows`) and a 128-bit checksum for each value of `partition_col`.

    `partition_col` should be a low-cardinality column, such as a month. Every row is scanned, but
    each task shuffles only a count and a checksum per partition value.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = [expr for name in df.columns for expr in (isnull(name), col(name))]
    hashes = {f"sum_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)}
    checksums = {
        name: F.sum(value.cast("decimal(20)")) for name, value in hashes.items()
    }
    return summarize(df, [partition_col], rows=count("*"), **checksums).collect()


def prune_unchanged_partitions(
    old: DataFrame,
    new: DataFrame,
    partition_col: str,
    old_checksums: Sequence[Row] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Drop from both sides the partitions whose rows are identical, including duplicate counts.

    Partitions are compared using `compute_partition_checksums`; pass `old_checksums` if they are
    already available. Partitions missing from `old` cannot match, so they are not scanned. Rows
    with a null partition value are always kept.
    """
    if old_checksums is None:
        old_checksums = compute_partition_checksums(old, partition_col)
    shared = new.select(*old.columns).where(
        col(partition_col).isin([row[0] for row in old_checksums])
    )
    unchanged = [
        row[0]
        for row in set(old_checksums)
        & set(compute_partition_checksums(shared, partition_col))
    ]
    is_changed = ~col(partition_col).isin(unchanged).eqNullSafe(True)
    return old.where(is_changed), new.where(is_changed)
