"""Finance jobs. Each can be interrupted at any point and safely rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sluiceway.operators.joins import union_all
from sluiceway.plans.finance import flows, invoices, spend, tables, workorders
from sluiceway.plans.finance.contractors import CONTRACTORS, Contractor
from sluiceway.session import checkpoint
from sluiceway.sources.inboxes import Inbox
from sluiceway.storage.catalog import publish
from sluiceway.storage.raw_tables import RawTable
from sluiceway.storage.warehouse import Warehouse
from sluiceway.streaming.flows import Flow, run_flows
from sluiceway.streaming.landing import land


def run_finance(
    warehouse: Warehouse, inbox: Inbox, contractors: Sequence[Contractor] = CONTRACTORS
) -> None:
    """Land new ERP pages and contractor files, and update every finance table."""
    land(
        warehouse,
        inbox,
        [tables.ERP_FEED, *(contractor.feed for contractor in contractors)],
    )
    run_flows(warehouse, finance_flows(warehouse, contractors))
    publish_spend(warehouse)


def finance_flows(
    warehouse: Warehouse, contractors: Sequence[Contractor] = CONTRACTORS
) -> list[Flow]:
    """Build the flows that populate the finance job's validated and quarantine tables."""
    invoice_flows = flows.invoice_flows(
        lambda table: RawTable(warehouse, table).stream()
    )
    return [
        flows.work_order_flow(_open_report_streams(warehouse, contractors)),
        *invoice_flows,
    ]


def publish_spend(warehouse: Warehouse) -> None:
    """Overwrite the spend fact table, as a resent invoice changes how its earlier copies count."""
    sources = (
        tables.INVOICE_HEADER,
        tables.INVOICE_LINE_ITEM,
        tables.CONTRACTOR_WORKORDER,
    )
    warehouse.replace(
        tables.FCT_SPEND, spend.build_spend_fact(*map(warehouse.read, sources))
    )
    publish(warehouse, [tables.FCT_SPEND])


def run_contractors(
    warehouse: Warehouse, inbox: Inbox, contractors: Sequence[Contractor]
) -> None:
    """Run only the contractor steps of the finance job: land, reconcile and quarantine."""
    land(warehouse, inbox, [contractor.feed for contractor in contractors])
    run_flows(
        warehouse, [flows.work_order_flow(_open_report_streams(warehouse, contractors))]
    )


def refresh_current(
    warehouse: Warehouse,
    contractors: Sequence[Contractor] = CONTRACTORS,
    from_scratch: bool = False,
) -> None:
    """Upsert the rows landed by the finance job into the tables that keep one version per id."""
    run_flows(warehouse, current_flows(warehouse, contractors), from_scratch)


def current_flows(
    warehouse: Warehouse, contractors: Sequence[Contractor] = CONTRACTORS
) -> list[Flow]:
    """Build the flows that maintain the current version of each invoice and work order."""
    return [
        flows.current_invoice_flow(
            RawTable(warehouse, tables.ERP_INVOICE_RAW).stream()
        ),
        flows.current_work_order_flow(_open_report_streams(warehouse, contractors)),
    ]


def deduplicate_invoices(
    warehouse: Warehouse, accepted_invoices: DataFrame
) -> DataFrame:
    """Quarantine superseded invoice versions and return the deduplicated spend."""
    superseded_df = invoices.get_superseded_versions(
        invoices.with_totals(accepted_invoices)
    )
    warehouse.replace(tables.REJECT_INVOICE_VERSION, superseded_df)
    return spend.deduplicated_spend(accepted_invoices)


def replay_quarantine(
    warehouse: Warehouse,
    quarantined_df: DataFrame,
    contractors: Sequence[Contractor] = CONTRACTORS,
) -> DataFrame:
    """Reparse quarantined work orders and return them all, flagged with `is_recovered`.

    Recovered and unrecovered rows are written to separate tables.
    """
    replayed_df = checkpoint(
        workorders.reparse_quarantined(quarantined_df, contractors)
    )
    outcomes = {tables.RECOVERED_WORKORDER: True, tables.UNRECOVERED_WORKORDER: False}
    stored_dfs = []
    for table, is_recovered in outcomes.items():
        df = warehouse.replace(
            table, replayed_df.where(col("is_recovered") == is_recovered)
        )
        stored_dfs.append(df.withColumn("is_recovered", lit(is_recovered)))
    return union_all(stored_dfs)


def _open_report_streams(
    warehouse: Warehouse, contractors: Sequence[Contractor]
) -> dict[Contractor, DataFrame]:
    return {c: RawTable(warehouse, c.raw_table).stream() for c in contractors}
