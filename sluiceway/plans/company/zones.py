"""Map the zone spellings in bills, invoices and work orders to canonical zone names."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    nullif,
    struct,
    translate,
    trim,
    when,
)

from sluiceway.operators.joins import union_all
from sluiceway.operators.totals import summarize, with_group_totals
from sluiceway.session import checkpoint


def build_zone_mapping(
    bills: DataFrame, invoices: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Map each `raw_zone` to its most frequent spelling, `zone_name`, with row counts per source.

    Spellings belong to the same zone if they differ only in leading or trailing spaces and ASCII
    case. Aggregations match zones exactly, so a zone with several spellings has its totals split.
    Blank values map to no zone.
    """
    sources = {
        "bill_count": bills.select("service_zone"),
        "invoice_count": invoices.select("site_zone"),
        "workorder_count": work_orders.select("zone"),
    }
    zones = union_all(
        df.toDF("raw_zone").withColumn(n, lit(1)) for n, df in sources.items()
    )
    counts = summarize(
        zones, ["raw_zone"], rows=count("*"), **{n: count(n) for n in sources}
    )
    normalized = translate(
        trim("raw_zone"), string.ascii_uppercase, string.ascii_lowercase
    )
    sort_key = when(isnotnull("zone"), struct(-col("rows"), "raw_zone"))
    return with_group_totals(
        checkpoint(counts.withColumn("zone", nullif(normalized, lit("")))),
        ["zone"],
        zone_name=F.min(sort_key)["raw_zone"],
        spelling_count=count("zone"),
    )
