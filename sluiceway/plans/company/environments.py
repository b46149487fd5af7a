"""Seed a trial environment from the live one and compare the two before promoting changes."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json, when

from sluiceway.operators.differences import (
    ADDED,
    CHANGED,
    REMOVED,
    differences,
    compute_partition_checksums,
    prune_unchanged_partitions,
)
from sluiceway.operators.joins import union_all
from sluiceway.operators.quality import REJECTED_AT_COLUMN
from sluiceway.operators.shaping import create_string_df
from sluiceway.operators.totals import summarize
from sluiceway.plans.billing.jobs import billing_flows
from sluiceway.plans.billing.tables import PERSONAL_COLUMNS
from sluiceway.plans.company.rebuild import build_inventory
from sluiceway.plans.company.tables import ENVIRONMENT_DIFFERENCE, PUBLISHED_TABLES
from sluiceway.plans.finance.jobs import finance_flows
from sluiceway.plans.landing.deliveries import raw_tables
from sluiceway.storage.catalog import publish
from sluiceway.storage.raw_tables import RawTable
from sluiceway.storage.warehouse import GOLD, INCREMENT, MONTH, Table, Warehouse
from sluiceway.streaming.flows import bootstrap_flows

# Relative tolerance for floating-point sums, which vary with the order of summation.
_SUM_TOLERANCE = 1e-9


class _TableComparison(NamedTuple):
    """A table's rows that still need diffing, and its row count in `live` if known."""

    table: Table
    old: DataFrame
    new: DataFrame
    live_rows: int | None = None


def seed_trial_environment(live: Warehouse, trial: Warehouse) -> None:
    """Copy the tables that `live` has just built from the shared history into a new trial.

    The trial's jobs then process only newly landed files, instead of validating and ranking the
    full history again. If either environment has landed its own files, their raw rows may differ,
    so nothing is copied and the jobs start from the raw rows.
    """
    all_raw_tables = (
        RawTable(env, table) for env in (live, trial) for table in raw_tables(env)
    )
    if not any(table.parts(history=False) for table in all_raw_tables):
        bootstrap_flows(trial, [*billing_flows(trial), *finance_flows(trial)], live)


def compare_environments(live: Warehouse, trial: Warehouse) -> DataFrame:
    """Count each published table's rows per environment and as added, removed, changed or same.

    Differing rows are written to the trial's `environment_difference` table for review. No other
    table is written.
    """
    with ThreadPoolExecutor() as pool:
        comparisons = list(
            pool.map(lambda t: _prepare_comparison(live, trial, t), PUBLISHED_TABLES)
        )
        diff_df = union_all(pool.map(_diff_table, comparisons))
    stored_diff_df = trial.replace(ENVIRONMENT_DIFFERENCE, diff_df)
    publish(trial, [ENVIRONMENT_DIFFERENCE])

    change_counts = {
        f"{kind}_rows": F.sum(
            when(col("change_kind") == kind, col("copies")).otherwise(0)
        )
        for kind in (ADDED, REMOVED, CHANGED)
    }
    combined_df = union_all([_sizes(live, comparisons), stored_diff_df])
    totals_df = summarize(
        combined_df, ["table_name"], rows=F.sum("row_count"), **change_counts
    )
    return totals_df.selectExpr(
        "table_name",
        f"rows AS {live.environment}_rows",
        f"rows + added_rows - removed_rows AS {trial.environment}_rows",
        *change_counts,
        "rows - removed_rows - changed_rows AS same_rows",
    )


def _sizes(live: Warehouse, comparisons: Sequence[_TableComparison]) -> DataFrame:
    """Return each table's `row_count` in `live`, scanning only the tables not yet counted."""
    known_counts = [
        (c.table.name, str(c.live_rows)) for c in comparisons if c.live_rows is not None
    ]
    known_df = create_string_df(live.spark, known_counts, ["table_name", "row_count"])
    scanned_df = build_inventory(
        live, [c.table for c in comparisons if c.live_rows is None]
    )
    row_count = col("row_count").cast("bigint")
    return union_all(
        df.select("table_name", row_count) for df in (known_df, scanned_df)
    )


def _diff_table(comparison: _TableComparison) -> DataFrame:
    table = comparison.table
    old_df, new_df = (
        df.select(*table.data_columns) for df in (comparison.old, comparison.new)
    )
    diff_df = differences(
        old_df, new_df, table.key, _SUM_TOLERANCE if table.layer == GOLD else 0
    )
    redacted = {
        f"{side}_row": col(side).dropFields(*PERSONAL_COLUMNS)
        for side in ("old", "new")
    }
    return diff_df.select(
        lit(table.name).alias("table_name"),
        "change_kind",
        *(to_json(row).alias(name) for name, row in redacted.items()),
        "copies",
    )


def _prepare_comparison(
    live: Warehouse, trial: Warehouse, table: Table
) -> _TableComparison:
    """Return each environment's current rows, pruning partitions that are identical in both.

    Tables without a key can be pruned by increment. Keyed tables can only be pruned by month,
    because only a month partition holds all versions of a key.
    """
    if table.key and not table.month:
        return _TableComparison(table, live.read(table), trial.read(table))
    partition_col = MONTH if table.month else INCREMENT
    old_df, new_df = (
        env.versions(table)
        .select(partition_col, *table.stored_columns)
        .drop(REJECTED_AT_COLUMN)
        for env in (live, trial)
    )
    old_checksums = compute_partition_checksums(old_df, partition_col)
    old_df, new_df = prune_unchanged_partitions(
        old_df, new_df, partition_col, old_checksums
    )
    if len(trial.increments(table)) > 1:
        new_df = table.current(new_df)
    if table.order and len(live.increments(table)) > 1:
        # The checksums include superseded versions, so they cannot supply the table's row count.
        return _TableComparison(table, table.current(old_df), new_df)
    return _TableComparison(
        table, old_df, new_df, live_rows=sum(c.rows for c in old_checksums)
    )
