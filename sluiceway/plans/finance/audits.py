"""Finance data quality audits: extract completeness, key uniqueness and price stability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from sluiceway.operators.groups import compute_exact_medians
from sluiceway.operators.joins import join_null_safe, union_all
from sluiceway.operators.totals import summarize, with_group_totals
from sluiceway.plans.finance.invoices import VERSION_ORDER, flatten_lines, with_totals
from sluiceway.plans.finance.tables import (
    CONTRACTOR_WORKORDER,
    INVOICE_HEADER,
    INVOICE_LINE_ITEM,
)

# Differences below half a cent are treated as floating-point error from the order of summation.
_HALF_CENT = 0.005


def repeated_keys(invoices: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return the duplicate keys in tables whose keys should be unique."""
    keys_by_table = {
        INVOICE_HEADER: invoices.selectExpr("invoice_id AS key_id"),
        INVOICE_LINE_ITEM: invoices.selectExpr(
            "invoice_id AS key_id", "explode(line_items.line_no) AS line_no"
        ),
        CONTRACTOR_WORKORDER: work_orders.selectExpr("work_order_id AS key_id"),
    }
    all_keys = union_all(
        df.withColumn("table_name", lit(table.name))
        for table, df in keys_by_table.items()
    )
    counts = summarize(
        all_keys, ["table_name", "key_id", "line_no"], row_count=count("*")
    )
    return counts.where("row_count > 1")


def check_extract_completeness(pages: DataFrame) -> DataFrame:
    """Count missing pages, duplicate pages and record count mismatches per extract.

    The missing count is the expected number of pages minus those present. Missing pages are never
    enumerated, so an inflated `total_pages` adds no cost.
    """
    actual_count = coalesce(array_size("data"), lit(0))
    page_stats = summarize(
        pages.select("meta.*", actual_count.alias("held")),
        ["extract_id", "page"],
        files=count("*"),
        total_pages=F.max("total_pages"),
        miscounted=count_if(col("record_count") != col("held")),
    )
    page = col("page")
    expected_pages = col("expected_pages")
    return summarize(
        with_group_totals(
            page_stats, ["extract_id"], expected_pages=F.max("total_pages")
        ),
        ["extract_id"],
        file_count=F.sum("files"),
        expected_pages=F.max(expected_pages),
        missing_pages=F.max(when(expected_pages < 0, 0).otherwise(expected_pages))
        - count_if(page.between(1, expected_pages)),
        repeated_pages=count_if(page.isNotNull() & (col("files") > 1)),
        miscounted_files=F.sum("miscounted"),
    )


def find_revisions(invoices: DataFrame) -> DataFrame:
    """Return invoices whose first and latest versions differ in zone, project or total."""
    version = struct(*VERSION_ORDER, "site_zone", "project_code", "invoice_total")
    version_summary = summarize(
        with_totals(invoices),
        ["invoice_id"],
        version_count=count("*"),
        first=F.min(version),
        final=F.max(version),
    )
    first = col("first.invoice_total")
    final = col("final.invoice_total")
    total_changed = coalesce(
        F.abs(final - first) >= _HALF_CENT, ~first.eqNullSafe(final)
    )
    comparison_df = version_summary.where("version_count > 1").select(
        "invoice_id",
        "version_count",
        first.alias("first_total"),
        final.alias("final_total"),
        total_changed.alias("total_changed"),
        expr("first.site_zone IS DISTINCT FROM final.site_zone").alias("zone_changed"),
        expr("first.project_code IS DISTINCT FROM final.project_code").alias(
            "project_changed"
        ),
        "final._source_file",
    )
    return comparison_df.where("total_changed OR zone_changed OR project_changed")


def find_price_outliers(invoices: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return lines priced above `factor` times the median for their description and currency."""
    item_keys = ["description", "currency"]
    lines = flatten_lines(invoices, keep=["invoice_position", "currency"])
    priced_lines = lines.where(
        "description IS NOT NULL AND unit_cost > 0 AND NOT isnan(unit_cost)"
    )
    medians = compute_exact_medians(
        priced_lines, item_keys, "median_unit_cost", col("unit_cost")
    )
    is_outlier = col("unit_cost") - factor * col("median_unit_cost") >= _HALF_CENT
    outliers = join_null_safe(priced_lines, medians, item_keys).where(is_outlier)
    return outliers.select(
        "_source_file",
        "invoice_position",
        "line_position",
        "invoice_id",
        *item_keys,
        "unit_cost",
        "median_unit_cost",
    )
