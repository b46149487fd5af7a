"""Per-file audit reports on the data ingested into the raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    lit,
    substring_index,
)

from sluiceway.operators.joins import union_all
from sluiceway.operators.shaping import conform_to_schema, explode_records
from sluiceway.operators.totals import summarize
from sluiceway.sources.feeds import Feed
from sluiceway.storage.raw_tables import RUN_ID, RawTable
from sluiceway.storage.warehouse import Warehouse

# The payment and tax fields that the ERP system added to its pages over time.
_TERMS_AND_TAX_SCHEMA = """
    _source_file string,
    data array<struct<
        invoice_id string,
        payment_terms string,
        vendor struct<tax_registered boolean>,
        line_items array<struct<tax_rate string>>
    >>
"""


def file_receipts(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Count ingested rows per source file and run, directly from the raw tables."""
    raw_dfs = (RawTable(warehouse, feed.table).read(history=False) for feed in feeds)
    ingested_df = union_all(df.select("_source_file", RUN_ID) for df in raw_dfs)
    counts_df = summarize(ingested_df, ingested_df.columns, row_count=count("*"))
    return counts_df.withColumn("folder", substring_index("_source_file", "/", 1))


def run_receipt(warehouse: Warehouse, feeds: Sequence[Feed], run_id: str) -> DataFrame:
    """Count the files and rows ingested from each folder in the given run."""
    files_df = file_receipts(warehouse, feeds).where(col(RUN_ID) == run_id)
    return summarize(
        files_df, ["folder"], file_count=count("*"), row_count=F.sum("row_count")
    )


def page_receipts(pages_df: DataFrame) -> DataFrame:
    """Count invoices and line items per ingested page. Both counts are null if `data` is null."""
    zero = lit(0).cast("bigint")
    line_count = aggregate(
        "data.line_items", zero, lambda acc, items: acc + _length(items)
    )
    return pages_df.select(
        "_source_file",
        "meta.extract_id",
        "meta.page",
        array_size("data").cast("bigint").alias("invoice_count"),
        line_count.alias("line_count"),
    )


def extract_terms_and_tax(pages_df: DataFrame) -> DataFrame:
    """Extract each invoice's payment terms and tax fields, null if its page predates them."""
    pages_df = conform_to_schema(pages_df, _TERMS_AND_TAX_SCHEMA)
    invoices_df = explode_records(
        pages_df, "data", keep=["_source_file"], position="invoice_position"
    )
    return invoices_df.select(
        "_source_file",
        "invoice_position",
        "invoice_id",
        "payment_terms",
        "vendor.tax_registered",
        _length(array_compact("line_items.tax_rate")).alias("taxed_lines"),
    )


def _length(array: Column) -> Column:
    return coalesce(array_size(array), lit(0)).cast("bigint")
