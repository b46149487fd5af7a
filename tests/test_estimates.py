"""Tests that validate sketch estimates and samples against exact results."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from sluiceway.operators.profiling import find_frequent_values
from sluiceway.plans.billing import queries, sql
from sluiceway.plans.billing.coverage import estimate_distinct_counts
from sluiceway.plans.billing.readings import estimate_zone_quantiles
from sluiceway.plans.finance.queries import quarantine_review_sample
from sluiceway.plans.finance.sql import REJECT_CONTRACTOR_WORKORDER
from tests import awkward_data
from tests.comparing import rows, run_sql


@pytest.fixture(params=["awkward_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list, {("all", None): []})
    for row in run_sql("FROM billing_raw", data_dir).to_pylist():
        labels = {
            "zone": row["service_zone"],
            "period": row["billing_period"],
            "all": None,
        }
        for group in labels.items():
            groups[group].append(row)

    for level, label, count, *estimates in rows(
        queries.approx_distinct_accounts(spark, data_dir)
    ):
        group = groups.pop((level, label))
        exact = [
            len({row[name] for row in group} - {None})
            for name in ("account_id", "meter_id")
        ]
        assert count == len(group)
        assert estimates == pytest.approx(exact, rel=0.05)
    assert not groups


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    readings_by_zone = defaultdict(list)
    for bill in run_sql(sql.BILLING_TRANSACTION, data_dir).to_pylist():
        if bill["is_suspect_reading"] is False:
            bisect.insort(
                readings_by_zone[bill["service_zone"]], bill["consumption_value_m3"]
            )

    for zone, count, *estimates in rows(
        queries.approx_consumption_quantiles(spark, data_dir)
    ):
        readings = readings_by_zone.pop(zone)
        assert count == len(readings)
        for estimate, rank in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert estimate in readings
            assert bisect.bisect_left(readings, estimate) / count <= rank + 0.005
            assert bisect.bisect_right(readings, estimate) / count >= rank - 0.005
    assert not readings_by_zone


def test_hot_keys_include_every_value_in_at_least_one_percent_of_rows(spark, data_dir):
    raw_rows = run_sql("FROM billing_raw", data_dir).to_pylist()
    keys = ("account_id", "meter_id", "service_zone", "billing_period")
    exact = Counter(
        (name, row[name]) for row in raw_rows for name in keys if row[name] is not None
    )

    for name, value, estimate, total in rows(queries.approx_hot_keys(spark, data_dir)):
        count = exact.pop((name, value))
        assert total == len(raw_rows)
        assert count >= 0.005 * total >= abs(estimate - count)
    assert all(count < 0.01 * len(raw_rows) for count in exact.values())


def test_error_bounds_hold_when_sketch_capacity_is_exceeded(spark):
    row_id = col("id")
    account = when(row_id % 100 == 0, "bulk").when(row_id % 250 == 1, "lesser")
    raw_df = spark.range(100_000, numPartitions=4).select(
        account.otherwise(row_id.cast("string")).alias("account_id"),
        row_id.cast("string").alias("meter_id"),
    )
    ((_, value, estimate, _),) = rows(
        find_frequent_values(raw_df, raw_df.columns, share=0.01)
    )
    assert value == "bulk"
    assert 750 <= estimate <= 1000
    ((*_, account_count, meter_count),) = rows(estimate_distinct_counts(raw_df))
    assert (account_count, meter_count) == pytest.approx((98_602, 100_000), rel=0.05)
    bills_df = raw_df.selectExpr(
        "'East-1' AS service_zone", "double(meter_id) AS consumption_value_m3"
    )
    ((_, count, *quantiles),) = rows(estimate_zone_quantiles(bills_df))
    assert count == 100_000
    assert quantiles == pytest.approx([50_000, 90_000, 99_000], abs=500)


def test_review_sample_draws_up_to_twenty_rows_per_contractor_and_reason(
    spark, data_dir
):
    columns = ("zone", "description", "_source_file")
    strata = defaultdict(Counter)
    samples = defaultdict(list)
    for row in run_sql(REJECT_CONTRACTOR_WORKORDER, data_dir).to_pylist():
        strata[row["contractor_id"], row["_dq_reason"]][
            tuple(row[name] for name in columns)
        ] += 1

    for row in rows(quarantine_review_sample(spark, data_dir)):
        stratum, (row_number, stratum_size), values = row[:2], row[2:4], row[4:]
        samples[stratum].append(values)
        assert (row_number, stratum_size) == (
            len(samples[stratum]),
            strata[stratum].total(),
        )
    for stratum, population in strata.items():
        assert len(samples[stratum]) == min(20, population.total())
        assert Counter(samples[stratum]) <= population


def test_review_sample_is_independent_of_row_order(
    spark, awkward, awkward_dir, tmp_path
):
    for part in reversed(awkward_data.split(awkward, 3)):
        reordered_dir = awkward_data.append_part_file(tmp_path, part)
    sample = rows(quarantine_review_sample(spark, awkward_dir))
    assert rows(quarantine_review_sample(spark, reordered_dir)) == sample
