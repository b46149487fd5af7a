"""Flatten nested ERP pages into invoices and line items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    size,
    transform,
)

from sluiceway.functions.normalize import fill_empty
from sluiceway.operators.keyed import SUPERSEDED_COLUMN, flag_superseded, latest_per_key
from sluiceway.operators.quality import with_failure_reason, route_by_rules
from sluiceway.operators.shaping import explode_records
from sluiceway.plans.finance.tables import CURRENT_INVOICE_HEADER
from sluiceway.storage.warehouse import PROVENANCE_COLUMNS

DEFAULT_CURRENCY = "SGD"

# Columns that identify an invoice's versions and sort them from earliest to latest.
VERSION_ORDER = CURRENT_INVOICE_HEADER.order


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per invoice, setting `_dq_reason` if the id is missing.

    The pages may have been read with only a subset of the invoice fields.
    """
    invoices = explode_records(
        pages, "data", keep=list(PROVENANCE_COLUMNS), position="invoice_position"
    )
    derived_cols = {}
    if "vendor" in invoices.columns:
        derived_cols |= {
            "vendor_id": col("vendor.id"),
            "vendor_name": col("vendor.name"),
        }
    if "currency" in invoices.columns:
        currency, is_inferred = fill_empty(col("currency"), DEFAULT_CURRENCY)
        derived_cols |= {"currency": currency, "currency_is_inferred": is_inferred}
    invoices = invoices.withColumns(derived_cols).drop("vendor")
    return with_failure_reason(invoices, {"missing_invoice_id": isnull("invoice_id")})


def flatten_lines(invoices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode invoices into one row per line item, adding `line_position` and `line_total`.

    Each row retains the invoice's id, source file and `keep` columns.
    """
    lines = explode_records(
        invoices,
        "line_items",
        keep=["invoice_id", "_source_file", *keep],
        position="line_position",
    )
    return lines.withColumn("line_total", _line_total(lines))


def with_totals(invoices: DataFrame) -> DataFrame:
    """Replace each invoice's line items with `line_count`, `unpriced_lines` and `invoice_total`.

    Line items are nested in the invoice, so no join or shuffle is needed. The total is null
    if no line has both a quantity and a cost.
    """
    line_totals = col("_line_totals")
    non_null_totals = array_compact(line_totals)
    initial_value = lit(None).cast("double")
    total = aggregate(
        line_totals, initial_value, lambda acc, x: coalesce(acc + x, acc, x)
    )
    line_totals_df = invoices.withColumn(
        "_line_totals", coalesce(transform("line_items", _line_total), array())
    )
    return line_totals_df.withColumns(
        {
            "line_count": size(line_totals).cast("bigint"),
            "unpriced_lines": (size(line_totals) - size(non_null_totals)).cast(
                "bigint"
            ),
            "invoice_total": total,
        }
    ).drop("line_items", "_line_totals")


def get_latest_versions(invoices: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the most recently landed version for each invoice id."""
    return latest_per_key(invoices, ["invoice_id"], VERSION_ORDER, count_as)


def get_superseded_versions(invoices: DataFrame) -> DataFrame:
    """Return the versions that `get_latest_versions` drops, labelled for quarantine."""
    versions = flag_superseded(invoices, ["invoice_id"], VERSION_ORDER)
    return route_by_rules(
        versions, {"duplicate_invoice_id": col(SUPERSEDED_COLUMN)}
    ).rejected


def _line_total(line: Column | DataFrame) -> Column:
    return line["qty"] * line["unit_cost"]
