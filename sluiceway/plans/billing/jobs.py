"""Billing jobs. Each can be safely rerun after an interruption at any point."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sluiceway.operators.quality import expectation_counts, build_expectation_report
from sluiceway.plans.billing import flows, personal
from sluiceway.plans.billing.bills import bill_expectations
from sluiceway.plans.billing.tables import (
    BILLING_FEED,
    BILLING_RAW,
    BILLING_TRANSACTION,
    FCT_CONSUMPTION_BILLING,
    PII_CUSTOMER,
)
from sluiceway.sources.inboxes import Inbox
from sluiceway.storage.raw_tables import RUN_ID, RawTable
from sluiceway.storage.warehouse import Warehouse
from sluiceway.streaming.flows import Flow, run_flows
from sluiceway.streaming.landing import land


def run_billing(warehouse: Warehouse, inbox: Inbox) -> None:
    """Ingest new billing files and refresh all billing tables."""
    land(warehouse, inbox, [BILLING_FEED])
    refresh_billing(warehouse)


def refresh_billing(warehouse: Warehouse) -> None:
    """Process pending raw rows and report the expectation results."""
    run_flows(warehouse, billing_flows(warehouse))
    report_expectations(warehouse)


def billing_flows(warehouse: Warehouse) -> list[Flow]:
    """Build the flows for all tables in the billing job. Each reads only the columns it needs."""
    builders = (flows.missing_account_flow, flows.account_flow, flows.personal_flow)
    routing_flow, *other_flows = build_raw_flows(
        warehouse, flows.bill_routing_flow, *builders
    )
    return [flows.with_summary(routing_flow), *other_flows]


def build_raw_flows(
    warehouse: Warehouse, *builders: Callable[[DataFrame], Flow]
) -> list[Flow]:
    """Build flows over the raw billing table that fully reprocess it when its rows are revised."""
    raw_table = RawTable(warehouse, BILLING_RAW)
    stream_df = raw_table.stream()
    inputs = [f"revision {raw_table.revision}"]
    return [replace(builder(stream_df), inputs=inputs) for builder in builders]


def report_expectations(warehouse: Warehouse) -> DataFrame:
    """Report how many stored bills pass and fail each warning-only expectation.

    The summary table stores these counts per zone and month, which avoids scanning the bills.
    """

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    rules = bill_expectations()
    summary_df = warehouse.read(FCT_CONSUMPTION_BILLING, bookkeeping=True)
    counts = {name: sum_or_zero(name) for name in expectation_counts(rules)}
    report_df = build_expectation_report(
        summary_df, rules, sum_or_zero("total_accounts"), counts
    )
    return warehouse.report(BILLING_TRANSACTION, report_df)


def monitor_quality(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Update the daily rule violation counts with unprocessed raw rows."""
    run_flows(warehouse, build_raw_flows(warehouse, flows.quality_flow), full_refresh)


def merge_personal_details(
    warehouse: Warehouse, inbox: Inbox, run_id: str
) -> DataFrame:
    """Merge new billing files into the PII table and return it with a `merge_outcome` column.

    The outcome is `inserted`, `updated`, `stale` if all of an account's new records were superseded,
    or `untouched` if it had none. Retry an interrupted run with the same `run_id` to compare
    against the snapshot taken by the first attempt.
    """

    def refresh_and_read_pii() -> DataFrame:
        run_flows(warehouse, build_raw_flows(warehouse, flows.personal_flow))
        return warehouse.read(PII_CUSTOMER)

    snapshot_df = warehouse.remember(
        f"merges/{run_id}", lambda: personal.fingerprints(refresh_and_read_pii())
    )
    land(warehouse, inbox, [BILLING_FEED], run_id)
    raw_df = RawTable(warehouse, BILLING_RAW).read(history=False)
    return personal.merge_outcomes(
        refresh_and_read_pii(), snapshot_df, raw_df.where(col(RUN_ID) == run_id)
    )
