"""Finance table definitions and the ERP feed. Each contractor defines its own raw table."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from sluiceway.sources.feeds import JsonFeed
from sluiceway.storage.warehouse import (
    BRONZE,
    CHANGE,
    CHANGE_COLUMNS,
    GOLD,
    PROVENANCE_COLUMNS,
    REJECTION_COLUMNS,
    SILVER,
    Table,
    ddl,
    text_columns,
)

META_FIELDS = {
    "extract_id": "string",
    "page": "bigint",
    "total_pages": "bigint",
    "record_count": "bigint",
}
INVOICE_FIELDS = (
    text_columns("invoice_id", "cost_center")
    | {"vendor": "struct<id string, name string>"}
    | text_columns("site_zone", "currency", "invoice_date", "project_code")
)
LINE_FIELDS = {
    "line_no": "bigint",
    "description": "string",
    "qty": "bigint",
    "unit_cost": "double",
}


def prune_page_schema(*fields: str, lines: Collection[str] = ()) -> Table:
    """Return the raw ERP table pruned to `invoice_id` and the given invoice and line fields.

    Spark does not prune nested fields of an exploded array, so the read schema is pruned instead.
    Otherwise every report would scan the line descriptions, which make up most of the table.
    """
    data_type = _invoice_array_ddl(["invoice_id", *fields], lines)
    return replace(
        ERP_INVOICE_RAW, columns={**ERP_INVOICE_RAW.columns, "data": data_type}
    )


def _invoice_array_ddl(
    invoice_fields: Collection[str], line_fields: Collection[str]
) -> str:
    """Return the DDL type of a page's `data` column, limited to the given fields."""
    fields = {name: INVOICE_FIELDS[name] for name in invoice_fields}
    if line_fields:
        fields["line_items"] = _struct_array_ddl(
            {name: LINE_FIELDS[name] for name in line_fields}
        )
    return _struct_array_ddl(fields)


def _struct_array_ddl(fields: Mapping[str, str]) -> str:
    return f"array<struct<{ddl(fields)}>>"


_INVOICE_DETAILS = text_columns(
    "cost_center",
    "vendor_id",
    "vendor_name",
    "site_zone",
    "invoice_date",
    "project_code",
)
_HEADER_COLUMNS = (
    text_columns("invoice_id")
    | _INVOICE_DETAILS
    | {"currency": "string", "currency_is_inferred": "boolean"}
)
_LINE_COLUMNS = LINE_FIELDS | {"line_total": "double"}
_WORK_ORDER_COLUMNS = (
    text_columns("work_order_id", "zone", "description")
    | {"completion_date": "date", "cost_sgd": "double", "contractor_id": "string"}
    | PROVENANCE_COLUMNS
)
_REPLAY_COLUMNS = (
    text_columns(
        "contractor_id", "work_order_id", "raw_date", "raw_cost", "zone", "description"
    )
    | {"completion_date": "date", "cost_sgd": "double"}
    | REJECTION_COLUMNS
)

ERP_INVOICE_RAW = Table(
    "erp_invoice_raw",
    BRONZE,
    "One row per delivered ERP page, with its invoices and their lines still nested.",
    PROVENANCE_COLUMNS
    | {
        "meta": f"struct<{ddl(META_FIELDS)}>",
        "data": _invoice_array_ddl(INVOICE_FIELDS, LINE_FIELDS),
    },
)

ERP_FEED = JsonFeed("land_erp", ERP_INVOICE_RAW)

INVOICE_HEADER = Table(
    "invoice_header",
    SILVER,
    "One row per landed invoice that has an id, so an invoice sent twice has two. "
    "currency_is_inferred marks those whose currency was left out.",
    _HEADER_COLUMNS,
)

REJECT_INVOICE = Table(
    "reject_invoice",
    SILVER,
    "Landed invoices that have no id, with the page they came on.",
    _INVOICE_DETAILS | REJECTION_COLUMNS,
)

INVOICE_LINE_ITEM = Table(
    "invoice_line_item",
    SILVER,
    "The lines of every row of invoice_header, each with its total.",
    text_columns("invoice_id") | _LINE_COLUMNS,
)

DIM_VENDOR = Table(
    "dim_vendor",
    SILVER,
    "Each pairing of vendor id and name found on an accepted invoice.",
    text_columns("vendor_id", "vendor_name"),
    key=("vendor_id", "vendor_name"),
)

CONTRACTOR_WORKORDER = Table(
    "contractor_workorder",
    SILVER,
    "Every valid work-order report of every contractor in one shape, repeats included.",
    _WORK_ORDER_COLUMNS,
)

REJECT_CONTRACTOR_WORKORDER = Table(
    "reject_contractor_workorder",
    SILVER,
    "Work-order reports without an id, or whose date or cost cannot be read.",
    text_columns("zone", "description", "contractor_id") | REJECTION_COLUMNS,
    bookkeeping=text_columns("work_order_id", "raw_date", "raw_cost")
    | {"completion_date": "date", "cost_sgd": "double"},
)

FCT_SPEND = Table(
    "fct_spend",
    GOLD,
    "Invoice spend per zone and project, paired with contractor spend per zone and contractor. "
    "Totals repeat across the rows of a zone: do not sum them.",
    text_columns("zone", "project_code")
    | {
        "erp_spend": "double",
        "contractor_id": "string",
        "contractor_spend": "double",
        "workorder_count": "bigint",
    },
    key=("zone", "project_code", "contractor_id"),
)

SPEND_BY_SOURCE = Table(
    "spend_by_source",
    GOLD,
    "Spend with one row per project or contractor in a zone. Any rows may be summed.",
    text_columns("source", "zone", "project_code", "contractor_id")
    | {"spend": "double"},
)

CURRENT_INVOICE_HEADER = Table(
    "current_invoice_header",
    SILVER,
    "The version of each invoice that was landed last.",
    _HEADER_COLUMNS | PROVENANCE_COLUMNS | {"invoice_position": "int"},
    key=("invoice_id",),
    order=("_ingest_ts", "_source_file", "invoice_position"),
)

CURRENT_INVOICE_LINE = Table(
    "current_invoice_line",
    SILVER,
    "The lines of the versions in current_invoice_header.",
    {"invoice_id": "string", "line_position": "int"}
    | _LINE_COLUMNS
    | text_columns("_source_file"),
    bookkeeping=CHANGE_COLUMNS,
    key=("invoice_id", "line_position"),
    order=(CHANGE,),
)

REJECT_INVOICE_VERSION = Table(
    "reject_invoice_version",
    SILVER,
    "Invoice versions that a later one with the same id supersedes, with what they would add.",
    _HEADER_COLUMNS
    | {"invoice_total": "double", "invoice_position": "int"}
    | REJECTION_COLUMNS,
)

CURRENT_WORKORDER = Table(
    "current_workorder",
    SILVER,
    "The last valid report of each work order, whichever contractor sent it.",
    _WORK_ORDER_COLUMNS,
    key=("work_order_id",),
    order=(
        "_ingest_ts",
        "_source_file",
        "completion_date",
        "cost_sgd",
        "zone",
        "description",
        "contractor_id",
    ),
)

RECOVERED_WORKORDER = Table(
    "recovered_workorder",
    SILVER,
    "Quarantined work orders that more forgiving parsing can read, with the values that failed.",
    _REPLAY_COLUMNS,
)

UNRECOVERED_WORKORDER = Table(
    "reject_unrecovered_workorder",
    SILVER,
    "Quarantined work orders that even forgiving parsing cannot read, with the values that failed.",
    _REPLAY_COLUMNS,
)

# Tables published by the finance job.
FINANCE_TABLES = (
    INVOICE_HEADER,
    REJECT_INVOICE,
    INVOICE_LINE_ITEM,
    DIM_VENDOR,
    CONTRACTOR_WORKORDER,
    REJECT_CONTRACTOR_WORKORDER,
    FCT_SPEND,
)

# Optional current-state tables holding the latest version of each invoice and work order.
CURRENT_TABLES = (CURRENT_INVOICE_HEADER, CURRENT_INVOICE_LINE, CURRENT_WORKORDER)
