"""Streaming flows that incrementally update the finance tables as raw rows arrive."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.quality import accepted, rejected
from sluiceway.plans.finance import tables
from sluiceway.plans.finance.contractors import Contractor
from sluiceway.plans.finance.invoices import (
    VERSION_ORDER,
    flatten_lines,
    flatten_pages,
    get_latest_versions,
)
from sluiceway.plans.finance.vendors import distinct_vendors
from sluiceway.plans.finance.workorders import reconcile
from sluiceway.session import materialize
from sluiceway.storage.warehouse import Table
from sluiceway.streaming.flows import Flow, Increment, append_step, upsert_step


def invoice_flows(read_stream: Callable[[Table], DataFrame]) -> list[Flow]:
    """Build flows that append landed invoices to the header, line, vendor and quarantine tables.

    `read_stream` opens a raw table as a stream. Line items make up most of a page, so they are read
    only once, in a separate flow.
    """
    headers = flatten_pages(
        read_stream(tables.prune_page_schema(*tables.INVOICE_FIELDS))
    )
    header_steps = {
        tables.INVOICE_HEADER: append_step(accepted),
        tables.REJECT_INVOICE: append_step(rejected),
        tables.DIM_VENDOR: _append_vendors,
    }
    invoices = flatten_pages(
        read_stream(tables.prune_page_schema(lines=tables.LINE_FIELDS))
    )
    lines = flatten_lines(accepted(invoices))
    return [
        Flow("invoices", headers, header_steps),
        Flow("invoice_lines", lines, {tables.INVOICE_LINE_ITEM: append_step()}),
    ]


def work_order_flow(raw_tables: Mapping[Contractor, DataFrame]) -> Flow:
    """Build a flow that appends each landed report to the work order table or its quarantine."""
    steps = {
        tables.CONTRACTOR_WORKORDER: append_step(accepted),
        tables.REJECT_CONTRACTOR_WORKORDER: append_step(rejected),
    }
    return Flow(
        "work_orders", reconcile(raw_tables), steps, _contractor_ids(raw_tables)
    )


def current_invoice_flow(pages: DataFrame) -> Flow:
    """Build a flow that keeps only the latest version of each invoice's header and lines."""
    steps = {
        tables.CURRENT_INVOICE_HEADER: upsert_step(accepted),
        tables.CURRENT_INVOICE_LINE: _replace_lines,
    }
    return Flow("current_invoices", flatten_pages(pages), steps)


def current_work_order_flow(raw_tables: Mapping[Contractor, DataFrame]) -> Flow:
    """Build a flow that upserts the latest valid report of each work order."""
    steps = {tables.CURRENT_WORKORDER: upsert_step(accepted)}
    return Flow(
        "current_work_orders", reconcile(raw_tables), steps, _contractor_ids(raw_tables)
    )


def with_quarantine(flow: Flow, quarantine: Table) -> Flow:
    """Add a step that quarantines rejected rows, for warehouses where no other flow does so."""
    return replace(flow, steps={**flow.steps, quarantine: append_step(rejected)})


def _append_vendors(increment: Increment, table: Table) -> None:
    vendors = distinct_vendors(accepted(increment.rows))
    if not increment.is_first:
        vendors = join_null_safe(
            vendors, increment.before(table, vendors), table.key, "left_anti"
        )
    increment.append(table, vendors)


def _replace_lines(increment: Increment, table: Table) -> None:
    """Replace invoice lines. Runs after the header upsert, which decides if a version is stale."""
    versions = accepted(increment.rows).select(
        "invoice_id", *VERSION_ORDER, "line_items"
    )
    latest_df = get_latest_versions(versions)
    if not increment.is_first:
        headers = increment.after(
            tables.CURRENT_INVOICE_HEADER, increment.keys("invoice_id")
        )
        current_df = join_null_safe(
            latest_df, headers, ["invoice_id", *VERSION_ORDER], "left_semi"
        )
        latest_df = materialize(current_df, "reissued")
    increment.replace_groups(
        table, latest_df.select("invoice_id"), flatten_lines(latest_df)
    )


def _contractor_ids(raw_tables: Mapping[Contractor, DataFrame]) -> list[str]:
    return [contractor.id for contractor in raw_tables]
