"""Reports that compare billing and finance data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sluiceway.functions.dates import (
    month_to_index,
    date_to_month,
    parse_date,
    to_utc_date,
    parse_month,
)
from sluiceway.operators.joins import union_all
from sluiceway.operators.quality import ACCEPTED, REASON_COLUMN
from sluiceway.operators.totals import summarize
from sluiceway.plans.billing.audits import count_billing_outcomes
from sluiceway.plans.billing.bills import billed_amount
from sluiceway.plans.finance.invoices import with_totals


def count_routing_outcomes(
    raw_billing: DataFrame, invoices: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Count records by source and outcome, which is either accepted or a quarantine reason.

    `invoices` and `work_orders` must be labelled and include both valid and rejected rows.
    """
    outcome = coalesce(REASON_COLUMN, lit(ACCEPTED))
    outcome_cols = [outcome.alias("outcome"), lit(1).alias("record_count")]
    sources = {
        "billing": count_billing_outcomes(raw_billing),
        "invoice": invoices.select(*outcome_cols),
        "workorder": work_orders.select(*outcome_cols),
    }
    combined_df = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    outcomes_df = summarize(
        combined_df, ["source", "outcome"], record_count=F.sum("record_count")
    )
    source_total = F.sum("record_count").over(Window.partitionBy("source"))
    return outcomes_df.withColumn("share", col("record_count") / source_total)


def compare_billed_to_spend(
    bills: DataFrame, invoices: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Sum billed amounts and spend by zone and month, keeping unknown zones and months as null.

    The three sources are unioned and then aggregated, which takes one shuffle and no join.
    """
    amounts = {
        "total_billed": bills.select("service_zone", _billed_month(), billed_amount()),
        "erp_spend": with_totals(invoices).select(
            "site_zone", _invoiced_month(), "invoice_total"
        ),
        "contractor_spend": work_orders.select("zone", _completed_month(), "cost_sgd"),
    }
    combined_df = union_all(
        df.toDF("zone", "year_month", name) for name, df in amounts.items()
    )
    return summarize(
        combined_df, ["zone", "year_month"], **{name: F.sum(name) for name in amounts}
    )


def summarize_landing_delays(
    bills: DataFrame, invoices: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Count records per source by the delay, in months, from event month to ingestion.

    `share_landed` is the cumulative share of records ingested within each delay, which shows how
    long to wait before closing a month. Records without a parseable month are excluded.
    """
    sources = {
        "billing": bills.withColumn("month", _billed_month()),
        "invoice": invoices.withColumn("month", _invoiced_month()),
        "workorder": work_orders.withColumn("month", _completed_month()),
    }
    ingest_date = to_utc_date(col("_ingest_ts")).alias("landed_on")
    combined_df = union_all(
        df.select(lit(name).alias("source"), "month", ingest_date)
        for name, df in sources.items()
    )
    daily_df = summarize(
        combined_df, ["source", "month", "landed_on"], records=F.count("month")
    )
    delay = month_to_index(date_to_month(col("landed_on"))) - month_to_index(
        col("month")
    )
    delays_df = summarize(
        daily_df.where("records > 0").withColumn("months_late", delay),
        ["source", "months_late"],
        record_count=F.sum("records"),
    )
    # Window partitions stay small because each source now has one row per month of delay.
    window = Window.partitionBy("source")
    count = F.sum("record_count")
    cumulative_share = count.over(window.orderBy("months_late")) / count.over(window)
    return delays_df.withColumn("share_landed", cumulative_share)


def _billed_month() -> Column:
    return parse_month(col("billing_period"))


def _invoiced_month() -> Column:
    return date_to_month(parse_date(col("invoice_date"), "yyyy-MM-dd"))


def _completed_month() -> Column:
    return date_to_month(col("completion_date"))
