"""Billing models: overdue risk, expected consumption and zone forecasts.

Each model consists of a few grouped aggregates, so it trains in a fixed number of passes and needs
at most one row of state per account.
"""

import statistics

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    log,
    median,
    regr_slope,
    sequence,
    substring,
    when,
)

from sluiceway.functions.dates import month_to_index, index_to_month, parse_month
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.totals import estimate_log_medians, summarize
from sluiceway.plans.billing.bills import BILL_KEY, is_overdue
from sluiceway.session import checkpoint

# Models train on earlier periods and score this period onward.
FIRST_SCORED_PERIOD = "2024-10"

# Smoothing weight of the prior, expressed as a pseudo-count of bills.
_PRIOR_BILLS = 20
_SHARE_BANDS = 10
# Seasonal factors outside these bounds indicate bad data rather than seasonality.
_LOWEST_SEASON, _HIGHEST_SEASON = 0.1, 10.0


def overdue_risk(
    bills: DataFrame, first_scored_period: str = FIRST_SCORED_PERIOD
) -> DataFrame:
    """Predict the overdue probability of each bill from `first_scored_period` onward.

    Arrears tend to persist, and some accounts are prone to them, so the features are the statuses
    of the account's previous two bills and its overdue share to date. The prediction is the
    overdue rate of training bills with the same features, shrunk towards the rate for the last
    status alone, which is in turn shrunk towards the overall rate.
    """
    features_df = checkpoint(_build_payment_features(_filter_valid_months(bills)))
    is_scored = col("billing_period") >= first_scored_period
    feature_cols = ["last_overdue", "second_last_overdue", "share_band"]
    train_df = features_df.where(~is_scored)
    scored_df = features_df.where(is_scored)
    # Safe to broadcast: at most 3 x 3 x (_SHARE_BANDS + 2) rows, regardless of input size.
    feature_counts = checkpoint(
        summarize(
            train_df, feature_cols, bills=count("*"), overdue=count_if("is_overdue")
        )
    )

    (base_rate,) = feature_counts.agg(
        coalesce(F.sum("overdue") / F.sum("bills"), lit(0.5))
    ).first()
    scored_df = scored_df.withColumn("risk", lit(base_rate))
    risk = col("risk")
    for keys in (feature_cols[:1], feature_cols):
        counts = summarize(
            feature_counts, keys, bills=F.sum("bills"), overdue=F.sum("overdue")
        )
        smoothed = (col("overdue") + _PRIOR_BILLS * risk) / (
            col("bills") + _PRIOR_BILLS
        )
        scored_df = join_null_safe(scored_df, broadcast(counts), keys, "left")
        scored_df = scored_df.withColumn("risk", coalesce(smoothed, risk)).drop(
            "bills", "overdue"
        )
    return scored_df.select(*BILL_KEY, "is_overdue", risk.alias("overdue_probability"))


def estimate_consumption(
    bills: DataFrame, first_scored_period: str = FIRST_SCORED_PERIOD
) -> DataFrame:
    """Return estimated and actual consumption for each bill from `first_scored_period` onward.

    The estimate is the account's baseline times a monthly seasonal factor. Both use medians, which
    are robust to leaks and unit errors. Accounts without history fall back to the global baseline.
    Actual consumption is null when the reading is missing or negative.
    """
    reading = col("consumption_value_m3")
    readings_df = checkpoint(
        _filter_valid_months(bills).select(
            *BILL_KEY,
            substring("billing_period", 6, 2).cast("int").alias("month"),
            when(reading >= 0, reading).alias("actual_m3"),
        )
    )
    is_scored = col("billing_period") >= first_scored_period
    train_df = readings_df.where(~is_scored & isnotnull("actual_m3"))

    global_baseline, seasonal_factors = _fit_seasonality(train_df)
    factor = element_at(lit(seasonal_factors), col("month"))
    # An exact median is cheap here because each account has only one bill per month.
    baselines_df = summarize(
        train_df, ["account_id"], level=median(col("actual_m3") / factor)
    )
    estimate = coalesce("level", lit(global_baseline)) * factor
    estimate = when(estimate < float("inf"), estimate).otherwise(global_baseline)
    scored_df = readings_df.where(is_scored).join(baselines_df, "account_id", "left")
    return scored_df.select(*BILL_KEY, "actual_m3", estimate.alias("estimated_m3"))


def forecast_zones(
    summary: DataFrame, months_ahead: int = 3, min_months: int = 6
) -> DataFrame:
    """Forecast each zone's consumption by extrapolating a linear fit of its monthly totals."""
    month_index = month_to_index(col("billing_period"))
    total = col("total_consumption_m3")
    train_df = summary.select("service_zone", month_index.alias("x"), total.alias("y"))
    trends_df = summarize(
        train_df.dropna(subset=["x", "y"]),
        ["service_zone"],
        months_used=count("*"),
        last_x=F.max("x"),
        mean_x=avg("x"),
        mean_y=avg("y"),
        slope=regr_slope("y", "x"),
    ).where(col("months_used") >= min_months)
    forecast_months = sequence(col("last_x") + 1, col("last_x") + months_ahead)
    return trends_df.withColumn("x", explode(forecast_months)).select(
        "service_zone",
        index_to_month(col("x")).alias("forecast_period"),
        expr("mean_y + slope * (x - mean_x)").alias("forecast_m3"),
        "months_used",
    )


def _filter_valid_months(bills: DataFrame) -> DataFrame:
    return bills.where(parse_month(col("billing_period")).isNotNull())


def _build_payment_features(bills: DataFrame) -> DataFrame:
    """Return each bill's overdue label with features derived only from earlier bills.

    Window partitions stay small because each account has one bill per valid month.
    """
    window = Window.partitionBy("account_id").orderBy("billing_period")
    overdue = col("is_overdue")
    share = avg(overdue.cast("int")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return bills.select(*BILL_KEY, is_overdue().alias("is_overdue")).withColumns(
        {
            "last_overdue": lag(overdue).over(window),
            "second_last_overdue": lag(overdue, 2).over(window),
            "share_band": ceil(share * _SHARE_BANDS),
        }
    )


def _fit_seasonality(train_df: DataFrame) -> tuple[float, list[float]]:
    """Return the global baseline reading and the seasonal factors for January to December."""
    monthly_df = estimate_log_medians(
        train_df.where("actual_m3 > 0"), ["month"], log("actual_m3")
    )
    medians = dict(monthly_df.select("month", exp("median")).collect())
    if not medians:
        return 0.0, [1.0] * 12
    baseline = statistics.median_low(medians.values())
    ratios = (medians.get(month, baseline) / baseline for month in range(1, 13))
    return baseline, [
        min(max(ratio, _LOWEST_SEASON), _HIGHEST_SEASON) for ratio in ratios
    ]
