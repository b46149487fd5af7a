"""Anomaly detection and reference statistics for meter readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
)

from sluiceway.operators.groups import Groups
from sluiceway.operators.totals import summarize, summarize_salted

_BILL_COLUMNS = ("account_id", "billing_period", "service_zone", "consumption_value_m3")
_QUANTILES = {"p50_m3": 0.5, "p90_m3": 0.9, "p99_m3": 0.99}
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
_SKETCH_SIZE = 2000
# Prevents floating-point error from flagging a reading that is exactly at the threshold.
_TOLERANCE_M3 = 1e-6


def find_negative_readings(account_bills: Groups) -> DataFrame:
    """Return each negative reading with the account's previous valid reading."""
    is_suspect = col("is_suspect_reading")
    valid_reading = when(~is_suspect, struct("billing_period", "consumption_value_m3"))
    suspect_bills = (
        account_bills.with_running(
            "previous", F.max, valid_reading, order=col("billing_period")
        )
        .where(is_suspect)
        .with_total("account_suspect_count", F.count("*"))
    )
    return suspect_bills.rows().select(
        *_BILL_COLUMNS,
        col("previous.billing_period").alias("previous_period"),
        col("previous.consumption_value_m3").alias("previous_m3"),
        "account_suspect_count",
    )


def find_consumption_spikes(
    account_bills: Groups, factor: float = 3.0, min_readings: int = 6
) -> DataFrame:
    """Find readings above `factor` times the exact median of the account's positive readings."""
    reading = col("consumption_value_m3")
    positive_reading = when(reading > 0, reading)
    bills_with_stats = account_bills.with_median("median_m3", positive_reading)
    bills_with_stats = bills_with_stats.with_total(
        "readings", F.count(positive_reading)
    ).rows()
    is_spike = reading - factor * col("median_m3") > _TOLERANCE_M3
    spikes_df = bills_with_stats.where(is_spike & (col("readings") >= min_readings))
    return spikes_df.select(*_BILL_COLUMNS, "median_m3")


def estimate_zone_quantiles(bills: DataFrame) -> DataFrame:
    """Estimate percentiles of valid readings per zone using mergeable, bounded-size sketches."""
    reading = col("consumption_value_m3")
    sketch = kll_sketch_agg_double(when(reading >= 0, reading), _SKETCH_SIZE)
    partial_sketches_df = summarize_salted(bills, ["service_zone"], sketch=sketch)
    merged_sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    zones_df = summarize(partial_sketches_df, ["service_zone"], sketch=merged_sketch)
    count = kll_sketch_get_n_double("sketch")
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in _QUANTILES.items()
    ]
    return zones_df.where(count > 0).select(
        "service_zone", count.alias("reading_count"), *quantiles
    )
