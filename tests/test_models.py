"""Test models on holdout months for accuracy against a constant baseline, leakage and coverage."""

import itertools
import math
import random
import re
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, when

from sluiceway.plans.billing import models, queries, sql
from sluiceway.plans.billing.bills import BILL_KEY, current_bills
from sluiceway.plans.billing.tables import BILLING_RAW
from sluiceway.plans.finance.cost_model import predict_costs
from sluiceway.plans.finance.queries import workorder_cost_model
from sluiceway.plans.finance.sql import CONTRACTOR_WORKORDER
from sluiceway.sources.datasets import read_raw
from tests.comparing import assert_tables_equal, create_df, sorted_tuples, rows, run_sql

_ORDERS_SCHEMA = """work_order_id string, description string, cost_sgd double, completion_date date,
    zone string, contractor_id string"""


def _train_test_bills(data_dir):
    """Split bills into training and holdout sets by billing period."""
    bills = run_sql(sql.BILLING_TRANSACTION, data_dir).to_pylist()
    bills = [
        b for b in bills if re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", b["billing_period"])
    ]
    train = [bill for bill in bills if bill["billing_period"] < "2024-10"]
    return train, [bill for bill in bills if bill["billing_period"] >= "2024-10"]


def _charged_orders(data_dir, date_filter):
    query = f"FROM ({CONTRACTOR_WORKORDER}) WHERE cost_sgd > 0 AND completion_date {date_filter}"
    return run_sql(query, data_dir)


def test_overdue_risk_beats_base_rate(spark, sample_dir):
    train, _ = _train_test_bills(sample_dir)
    base_rate = mean(bill["payment_status_clean"] == "OVERDUE" for bill in train)
    scored = queries.overdue_risk_model(spark, sample_dir).collect()
    brier_score = mean(
        (row.overdue_probability - row.is_overdue) ** 2 for row in scored
    )
    assert brier_score < mean((base_rate - row.is_overdue) ** 2 for row in scored)


def test_consumption_estimate_halves_median_baseline_error(spark, sample_dir):
    train, _ = _train_test_bills(sample_dir)
    baseline = median(
        b["consumption_value_m3"] for b in train if b["is_suspect_reading"] is False
    )
    scored = (
        queries.consumption_estimate_model(spark, sample_dir)
        .where("actual_m3 > 0")
        .collect()
    )
    error = median(abs(row.estimated_m3 - row.actual_m3) for row in scored)
    assert error <= 0.5 * median(abs(baseline - row.actual_m3) for row in scored)


def test_cost_model_beats_median_baseline(spark, sample_dir):
    baseline = median(
        _charged_orders(sample_dir, "< '2024-10-01'")["cost_sgd"].to_pylist()
    )
    scored = workorder_cost_model(spark, sample_dir).collect()
    error = median(
        abs(math.log(row.expected_cost_sgd / row.cost_sgd)) for row in scored
    )
    assert error <= 0.7 * median(
        abs(math.log(baseline / row.cost_sgd)) for row in scored
    )


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_every_holdout_row_gets_valid_prediction(spark, request, data):
    data_dir = request.getfixturevalue(data)
    statuses, readings = [], []
    for bill in _train_test_bills(data_dir)[1]:
        key = bill["account_id"], bill["billing_period"]
        reading = None if bill["is_suspect_reading"] else bill["consumption_value_m3"]
        statuses.append((*key, bill["payment_status_clean"] == "OVERDUE"))
        readings.append((*key, reading))

    risks = rows(queries.overdue_risk_model(spark, data_dir))
    assert [row[:3] for row in risks] == sorted_tuples(statuses)
    assert all(0 <= risk <= 1 for *_, risk in risks)

    estimates = rows(queries.consumption_estimate_model(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted_tuples(readings)
    assert all(0 <= estimate < math.inf for *_, estimate in estimates)

    costs = workorder_cost_model(spark, data_dir).toArrow()
    columns = ["contractor_id", "work_order_id", "completion_date", "cost_sgd"]
    assert_tables_equal(
        costs.select(columns),
        _charged_orders(data_dir, ">= '2024-10-01'").select(columns),
    )
    assert all(0 < cost < math.inf for cost in costs["expected_cost_sgd"].to_pylist())


@pytest.mark.parametrize(
    ("model", "answer", "forged"),
    [
        (models.overdue_risk, "payment_status_clean", "PAID"),
        (models.estimate_consumption, "consumption_value_m3", 1e6),
    ],
)
def test_no_target_leakage_from_current_or_later_months(
    spark, awkward_dir, model, answer, forged
):
    def score_november(df):
        scored_df = model(df).where("billing_period = '2024-11'")
        return scored_df.select(*BILL_KEY, scored_df.columns[-1])

    bills_df = current_bills(read_raw(spark, awkward_dir, BILLING_RAW))
    altered_target = when(col("billing_period") >= "2024-11", forged).otherwise(
        col(answer)
    )
    assert_tables_equal(
        score_november(bills_df.withColumn(answer, altered_target)),
        score_november(bills_df),
    )


def test_cost_model_learns_from_descriptions_despite_outliers(spark):
    costs = {
        "Flush main": [100, 105, 95, 100, 100],
        "Replace pump": [2000, 2100, 1900, 2000, 2],
    }
    train = [
        ("old", text, cost, date(2024, 1, 5)) for text in costs for cost in costs[text]
    ]
    descriptions = {
        "flush": "FLUSH MAIN",
        "pump": "replace pump",
        "null": None,
        "unseen": "Paint gate",
    }
    holdout = [
        (order_id, text, 1.0, date(2024, 10, 1))
        for order_id, text in descriptions.items()
    ]
    orders_df = create_df(
        spark, [(*order, None, "A") for order in train + holdout], _ORDERS_SCHEMA
    )

    predictions = dict(
        predict_costs(orders_df).select("work_order_id", "expected_cost_sgd").collect()
    )
    assert (predictions["flush"], predictions["pump"]) == pytest.approx(
        (100, 2000), rel=0.1
    )
    assert 100 < predictions["null"] == predictions["unseen"] < 2000


def test_cost_model_handles_high_cardinality_descriptions(spark):
    rng = random.Random(3)
    words = ("".join(letters) for letters in itertools.product("bcdfghk", repeat=4))
    prices = {f"Repair {word}": rng.lognormvariate(6, 1) for word in [*words][:1500]}
    orders = [
        ("W", text, price * rng.uniform(0.95, 1.05), date(2024, month, 1), "East", "A")
        for text, price in prices.items()
        for month in (1, 2, 3, 4, 11)
    ]
    scored = predict_costs(create_df(spark, orders, _ORDERS_SCHEMA)).collect()
    baseline = median(prices.values())
    error = median(
        abs(math.log(row.expected_cost_sgd / row.cost_sgd)) for row in scored
    )
    assert error <= 0.2 * median(
        abs(math.log(baseline / row.cost_sgd)) for row in scored
    )
