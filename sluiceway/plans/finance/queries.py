"""Standalone finance tables, jobs and reports that run on the datasets in a directory.

Queries that write tables use a new scratch warehouse and return the written rows.
"""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.numbers import first_number
from sluiceway.operators.joins import union_all
from sluiceway.operators.quality import (
    REASON_COLUMN,
    REJECTED_AT_COLUMN,
    accepted,
    rejected,
)
from sluiceway.operators.sampling import stratified_sample
from sluiceway.plans.finance import (
    audits,
    cost_model,
    flows,
    jobs,
    spend,
    tables,
    vendors,
)
from sluiceway.plans.finance.contractors import ALL_CONTRACTORS, CONTRACTORS
from sluiceway.plans.finance.inputs import (
    AMOUNT_FIELDS,
    read_invoices,
    read_work_orders,
)
from sluiceway.plans.finance.invoices import flatten_lines, with_totals
from sluiceway.plans.finance.tables import INVOICE_FIELDS, LINE_FIELDS
from sluiceway.plans.finance.workorders import find_misparsed_costs
from sluiceway.plans.landing.deliveries import delivery_inbox
from sluiceway.sources.datasets import read_raw, stream_raw
from sluiceway.storage.warehouse import Warehouse
from sluiceway.streaming.flows import run_flows

_SAMPLE_ROWS_PER_REASON = 20


def finance_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the finance job on pending files in an empty warehouse and return `fct_spend`."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_finance(warehouse, delivery_inbox(data_dir))
    return warehouse.read(tables.FCT_SPEND)


def finance_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the finance job incrementally on top of existing history and return `fct_spend`."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    jobs.run_finance(warehouse, delivery_inbox(data_dir))
    return warehouse.read(tables.FCT_SPEND)


def onboard_contractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, parse and validate pending work orders from existing and new contractors."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_contractors(warehouse, delivery_inbox(data_dir), ALL_CONTRACTORS)
    output_tables = (tables.CONTRACTOR_WORKORDER, tables.REJECT_CONTRACTOR_WORKORDER)
    return union_all(
        warehouse.read(table, bookkeeping=True) for table in output_tables
    ).select(
        "contractor_id",
        "work_order_id",
        "zone",
        "description",
        "completion_date",
        "cost_sgd",
        REASON_COLUMN,
        "_source_file",
    )


def invoice_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one header per ingested invoice with an id, defaulting and flagging missing currency."""
    headers = accepted(read_invoices(spark, data_dir, *INVOICE_FIELDS))
    return Warehouse.scratch(spark).replace(tables.INVOICE_HEADER, headers)


def reject_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table for invoices without an id."""
    rejects = rejected(read_invoices(spark, data_dir, *INVOICE_FIELDS))
    return (
        Warehouse.scratch(spark)
        .replace(tables.REJECT_INVOICE, rejects)
        .drop(REJECTED_AT_COLUMN)
    )


def invoice_line_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted invoices into line items with line totals."""
    line_items = flatten_lines(
        accepted(read_invoices(spark, data_dir, lines=LINE_FIELDS))
    )
    return Warehouse.scratch(spark).replace(tables.INVOICE_LINE_ITEM, line_items)


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension from the distinct (id, name) pairs on accepted invoices."""
    pairs = vendors.distinct_vendors(accepted(read_invoices(spark, data_dir, "vendor")))
    return Warehouse.scratch(spark).replace(tables.DIM_VENDOR, pairs)


def contractor_workorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of valid work orders from all contractors in a common schema."""
    work_orders = _read_accepted_work_orders(spark, data_dir)
    return Warehouse.scratch(spark).replace(tables.CONTRACTOR_WORKORDER, work_orders)


def reject_contractor_workorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table for work orders with no id or an unparseable date or cost."""
    rejects = rejected(read_work_orders(spark, data_dir))
    stored = Warehouse.scratch(spark).replace(
        tables.REJECT_CONTRACTOR_WORKORDER, rejects
    )
    return stored.drop(REJECTED_AT_COLUMN)


def fct_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spend fact table: project invoice spend joined to contractor spend on zone."""
    invoices = _read_priced_invoices(spark, data_dir, "site_zone", "project_code")
    fact = spend.build_spend_fact_from_invoices(
        invoices, _read_accepted_work_orders(spark, data_dir)
    )
    return Warehouse.scratch(spark).replace(tables.FCT_SPEND, fact)


def spend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the additive spend table, with one row per project or contractor in each zone."""
    invoices = _read_priced_invoices(spark, data_dir, "site_zone", "project_code")
    totals = spend.additive_spend(invoices, _read_accepted_work_orders(spark, data_dir))
    return Warehouse.scratch(spark).replace(tables.SPEND_BY_SOURCE, totals)


def spend_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated spend per zone and project, quarantining superseded invoice versions."""
    invoices = _read_priced_invoices(spark, data_dir, *INVOICE_FIELDS)
    return jobs.deduplicate_invoices(Warehouse.scratch(spark), invoices)


def spend_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per zone and currency, and the portion whose currency was defaulted."""
    return spend.spend_per_currency(
        _read_priced_invoices(spark, data_dir, "site_zone", "currency")
    )


def spend_zone_project_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per zone, per project and overall, without double counting."""
    invoices = _read_priced_invoices(spark, data_dir, "site_zone", "project_code")
    return spend.spend_subtotals(invoices, _read_accepted_work_orders(spark, data_dir))


def contractor_ranking_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contractors by work order count within each zone."""
    return spend.rank_contractors(_read_accepted_work_orders(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total of each accepted invoice, including those excluded from spend totals."""
    return with_totals(_read_priced_invoices(spark, data_dir)).drop("_ingest_ts")


def vendor_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per vendor and currency, using one canonical name per vendor."""
    invoices = _read_priced_invoices(
        spark, data_dir, "vendor", "currency", "project_code"
    )
    return vendors.spend_per_vendor(invoices)


def vendor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor ids and names that do not map one-to-one."""
    return vendors.find_conflicts(accepted(read_invoices(spark, data_dir, "vendor")))


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor ids that are linked, directly or transitively, by shared names."""
    return vendors.resolve_vendor_groups(
        accepted(read_invoices(spark, data_dir, "vendor"))
    )


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice ids, invoice line numbers and work order ids."""
    invoices = accepted(read_invoices(spark, data_dir, lines=["line_no"]))
    return audits.repeated_keys(invoices, _read_accepted_work_orders(spark, data_dir))


def erp_extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ERP extract for missing pages, duplicate pages and record count mismatches."""
    return audits.check_extract_completeness(
        read_raw(spark, data_dir, tables.prune_page_schema())
    )


def invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose total, zone or project was revised, to explain changes in spend."""
    return audits.find_revisions(
        _read_priced_invoices(spark, data_dir, "site_zone", "project_code")
    )


def invoice_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines priced above twice the item's median unit cost, for vendor follow-up."""
    line_fields = ["description", *AMOUNT_FIELDS]
    return audits.find_price_outliers(
        accepted(read_invoices(spark, data_dir, "currency", lines=line_fields))
    )


def workorder_cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free-text charges that `first_number` misparses, e.g. credits or thousands separators."""
    free_text_contractors = [
        contractor for contractor in CONTRACTORS if contractor.read_cost is first_number
    ]
    return find_misparsed_costs(
        read_work_orders(spark, data_dir, free_text_contractors)
    )


def workorder_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined work orders with lenient parsing and return raw and recovered values."""
    quarantined = rejected(read_work_orders(spark, data_dir))
    return jobs.replay_quarantine(Warehouse.scratch(spark), quarantined).select(
        "contractor_id",
        "work_order_id",
        "raw_date",
        "raw_cost",
        REASON_COLUMN,
        "completion_date",
        "cost_sgd",
        "is_recovered",
        "_source_file",
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample quarantined work orders reproducibly, stratified by contractor and reason."""
    strata = ["contractor_id", REASON_COLUMN]
    detail_columns = ["zone", "description", "_source_file"]
    quarantined = rejected(read_work_orders(spark, data_dir)).select(
        *strata, *detail_columns
    )
    sample = stratified_sample(quarantined, strata, _SAMPLE_ROWS_PER_REASON)
    return sample.select(*strata, "sample_no", "stratum_rows", *detail_columns)


def workorder_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recent work orders with their predicted costs to help detect overcharges."""
    return cost_model.predict_costs(_read_accepted_work_orders(spark, data_dir))


def stream_invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert invoices from the ERP page stream and return the lines of each latest version."""
    warehouse = Warehouse.scratch(spark)
    upsert = flows.current_invoice_flow(
        stream_raw(spark, data_dir, tables.ERP_INVOICE_RAW)
    )
    run_flows(warehouse, [flows.with_quarantine(upsert, tables.REJECT_INVOICE)])
    return warehouse.read(tables.CURRENT_INVOICE_LINE)


def stream_workorder_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert from the contractor streams and return the latest valid report per work order."""
    warehouse = Warehouse.scratch(spark)
    streams = {c: stream_raw(spark, data_dir, c.raw_table) for c in CONTRACTORS}
    upsert = flows.current_work_order_flow(streams)
    run_flows(
        warehouse, [flows.with_quarantine(upsert, tables.REJECT_CONTRACTOR_WORKORDER)]
    )
    return warehouse.read(tables.CURRENT_WORKORDER)


def _read_priced_invoices(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return accepted(read_invoices(spark, data_dir, *fields, lines=AMOUNT_FIELDS))


def _read_accepted_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(read_work_orders(spark, data_dir))
