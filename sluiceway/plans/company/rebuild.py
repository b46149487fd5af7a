"""Jobs that rebuild an environment's tables from raw data or compact them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from sluiceway.operators.joins import union_all
from sluiceway.plans.billing.flows import quality_flow
from sluiceway.plans.billing.jobs import (
    billing_flows,
    build_raw_flows,
    report_expectations,
)
from sluiceway.plans.company.tables import PUBLISHED_TABLES
from sluiceway.plans.finance.jobs import current_flows, finance_flows, publish_spend
from sluiceway.storage.warehouse import Table, Warehouse
from sluiceway.streaming.flows import compact, run_flows


def rebuild_all(warehouse: Warehouse) -> DataFrame:
    """Rebuild every validated, quarantine and summary table, and return their inventory.

    Runs the same flows as the incremental jobs from scratch, so those jobs resume from here.
    """
    flows = [*billing_flows(warehouse), *finance_flows(warehouse)]
    run_flows(warehouse, flows, from_scratch=True)
    report_expectations(warehouse)
    publish_spend(warehouse)
    return build_inventory(warehouse, PUBLISHED_TABLES)


def compact_all(warehouse: Warehouse) -> None:
    """Drop superseded row versions from every upserted table to speed up reads."""
    flows = (
        billing_flows(warehouse)
        + build_raw_flows(warehouse, quality_flow)
        + current_flows(warehouse)
    )
    active_flows = [
        flow for flow in flows if all(warehouse.folder(t).exists() for t in flow.steps)
    ]
    compact(warehouse, active_flows)


def build_inventory(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return the name, stored quality tag and row count of each table."""
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(warehouse.about(table)["quality"]).alias("layer"),
            count("*").alias("row_count"),
        )
        for table in tables
    )
