"""Billing coverage: distinct account and meter counts, and missing billing periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from sluiceway.functions.dates import month_to_index, index_to_month
from sluiceway.operators.totals import (
    TOTAL_KEY,
    expand_rollup_levels,
    summarize,
    summarize_salted,
)

# The theta sketch retains the 2^14 lowest hashes. It is exact up to that cardinality, with a 0.8%
# standard error above it. Unlike Spark's HLL sketch, its estimate is independent of row order.
_SKETCH_LG_NOM_ENTRIES = 14


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts and meters per zone, per month and overall in a single pass."""
    levels = {"zone": "service_zone", "period": "billing_period"}
    partial_sketches_df = summarize_salted(
        expand_rollup_levels([raw_df.withColumn("is_row", lit(True))], levels),
        TOTAL_KEY,
        rows=count("is_row"),
        accounts=_theta_sketch("account_id"),
        meters=_theta_sketch("meter_id"),
    )
    return summarize(
        partial_sketches_df,
        TOTAL_KEY,
        row_count=F.sum("rows"),
        approx_accounts=theta_sketch_estimate(
            theta_union_agg("accounts", _SKETCH_LG_NOM_ENTRIES)
        ),
        approx_meters=theta_sketch_estimate(
            theta_union_agg("meters", _SKETCH_LG_NOM_ENTRIES)
        ),
    )


def find_billing_gaps(bills_df: DataFrame) -> DataFrame:
    """Find ranges of consecutive unbilled months between each account's first and last bills.

    Months are deduplicated first and only valid months count, so the number of calendar months
    bounds the size of each window partition.
    """
    month = col("month")
    billed_months_df = bills_df.select(
        "account_id", month_to_index(col("billing_period")).alias("month")
    )
    previous_month = lag(month).over(Window.partitionBy("account_id").orderBy(month))
    gaps_df = billed_months_df.distinct().withColumn(
        "missing_months", month - previous_month - 1
    )
    return gaps_df.where("missing_months > 0").select(
        "account_id",
        index_to_month(month - col("missing_months")).alias("first_missing_period"),
        index_to_month(month - 1).alias("last_missing_period"),
        "missing_months",
    )


def _theta_sketch(column: str) -> Column:
    # Hash first because the sketch ignores empty strings, which count as IDs here.
    hashed = when(isnotnull(column), xxhash64(column))
    return theta_sketch_agg(hashed, _SKETCH_LG_NOM_ENTRIES)
