"""Arrears reports: overdue balances by account and by age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from sluiceway.functions.dates import month_to_index, date_to_month, to_utc_date
from sluiceway.operators.totals import summarize
from sluiceway.plans.billing.bills import billed_amount, is_overdue
from sluiceway.plans.billing.personal import CONTACT_MASK
from sluiceway.session import checkpoint

# Maximum bill age in months (inclusive) for each age band.
_AGE_BANDS = {
    "up to 1 month": 1,
    "2 to 3 months": 3,
    "4 to 6 months": 6,
    "7 to 12 months": 12,
    "over 12 months": float("inf"),
}


def summarize_debtors(bills_df: DataFrame, pii_df: DataFrame) -> DataFrame:
    """Aggregate overdue bills per account, with the customer name and masked contact number."""
    overdue_df = summarize(
        bills_df.where(is_overdue()),
        ["account_id"],
        overdue_bills=count("*"),
        overdue_amount=F.sum(billed_amount()),
        oldest_period=F.min("billing_period"),
    )
    customers_df = pii_df.select(
        "account_id",
        "customer_name",
        CONTACT_MASK("contact_number").alias("masked_contact"),
    )
    return customers_df.join(overdue_df, "account_id")


def summarize_arrears_by_age(bills_df: DataFrame) -> DataFrame:
    """Aggregate overdue bills by zone and `age_band`; bills with an invalid period are `undated`.

    Age is measured from the latest ingestion month rather than the current date, so the report is
    reproducible.
    """
    monthly_df = checkpoint(
        summarize(
            bills_df,
            ["service_zone", "billing_period"],
            bills=count_if(is_overdue()),
            amount=F.sum(when(is_overdue(), billed_amount())),
            landed=F.max("_ingest_ts"),
        )
    )
    (as_of_month,) = monthly_df.select(
        month_to_index(date_to_month(to_utc_date(F.max("landed"))))
    ).first()
    age_months = lit(as_of_month) - month_to_index(col("billing_period"))
    band_exprs = [
        when(age_months <= max_age, band) for band, max_age in _AGE_BANDS.items()
    ]
    return summarize(
        monthly_df.where("bills > 0").withColumn(
            "age_band", coalesce(*band_exprs, lit("undated"))
        ),
        ["service_zone", "age_band"],
        overdue_bills=F.sum("bills"),
        overdue_amount=F.sum("amount"),
    )
