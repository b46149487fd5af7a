"""Audit of the current user's effective access to the shared views.

The audit queries each view and reports the result instead of inspecting the grants.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from sluiceway.operators.differences import CHANGED, diff_by_key
from sluiceway.operators.shaping import create_string_df
from sluiceway.plans.governance.policy import MASKED_COLUMNS
from sluiceway.plans.governance.views import SHARED, refusal
from sluiceway.storage.warehouse import Table, Warehouse


def audit_access(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return `is_granted`, `visible_rows` and `masked_rows` for each table.

    A row counts as masked if it differs from the stored row. The views are read eagerly, so the
    report is a snapshot that is unaffected by later changes to the user's groups.
    """
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(lambda table: _probe_table_access(warehouse, table), tables)
        )
    return create_string_df(
        warehouse.spark, results, ["table_name", "rows", "masked"]
    ).selectExpr(
        "table_name",
        "rows IS NOT NULL AS is_granted",
        "coalesce(bigint(rows), 0) AS visible_rows",
        "coalesce(bigint(masked), 0) AS masked_rows",
    )


def _probe_table_access(
    warehouse: Warehouse, table: Table
) -> tuple[str, str | None, str | None]:
    shared_view = warehouse.spark.table(f"{warehouse.database(SHARED)}.{table.name}")
    counts = shared_view.agg(count("*"), lit(0))
    if any(masked_table is table for masked_table, _ in MASKED_COLUMNS):
        diff = diff_by_key(warehouse.read(table), shared_view, table.key)
        counts = diff.agg(count("new"), count_if(col("change_kind") == CHANGED))
    try:
        return table.name, *map(str, counts.first())
    except (PySparkException, Py4JJavaError) as error:
        if refusal(table) not in str(error):
            raise
        return table.name, None, None
