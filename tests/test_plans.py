"""Tests for the physical plan properties that large tables rely on for performance."""

import re

import pytest
from pyspark.sql import functions as F

from sluiceway.operators.joins import full_outer_join
from sluiceway.operators.quality import accepted
from sluiceway.operators.totals import with_group_totals
from sluiceway.plans.billing import accounts, bills
from sluiceway.plans.billing.queries import approx_distinct_accounts, approx_hot_keys
from sluiceway.plans.billing.tables import BILLING_RAW, PERSONAL_COLUMNS
from sluiceway.plans.finance import spend
from sluiceway.plans.finance.inputs import (
    AMOUNT_FIELDS,
    read_invoices,
    read_work_orders,
)
from sluiceway.plans.finance.invoices import with_totals
from sluiceway.plans.finance.queries import fct_spend, quarantine_review_sample
from sluiceway.sources.datasets import read_raw
from tests.comparing import rows


def _explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def _count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_current_bills_preaggregates_shuffles_once_and_prunes_pii(
    spark, sample_dir, capsys
):
    plan = _explain_plan(
        bills.current_bills(read_raw(spark, sample_dir, BILLING_RAW)), capsys
    )
    assert _count_shuffles(plan) == 1
    assert "partial_max" in plan
    assert "PushedFilters: [IsNotNull(account_id), IsNotNull(billing_period)]" in plan
    assert not any(name in plan for name in PERSONAL_COLUMNS)


def test_quarantine_filter_is_pushed_down(spark, sample_dir, capsys):
    rejected_df = accounts.route_accounts(
        read_raw(spark, sample_dir, BILLING_RAW)
    ).rejected
    assert "PushedFilters: [IsNull(account_id)]" in _explain_plan(rejected_df, capsys)


def test_sketches_prune_columns_and_merge_in_two_shuffles(spark, sample_dir, capsys):
    for query in (approx_distinct_accounts, approx_hot_keys):
        plan = _explain_plan(query(spark, sample_dir), capsys)
        assert _count_shuffles(plan) == 2
        assert not any(name in plan for name in PERSONAL_COLUMNS)


def test_stratified_sample_applies_partial_limit_before_shuffle(
    spark, sample_dir, capsys
):
    assert "row_number(), 20, Partial" in _explain_plan(
        quarantine_review_sample(spark, sample_dir), capsys
    )


def test_account_history_shuffles_once(spark, sample_dir, capsys):
    history_df = accounts.build_account_history(
        read_raw(spark, sample_dir, BILLING_RAW)
    )
    assert _count_shuffles(_explain_plan(history_df, capsys)) == 1


def test_invoice_totals_avoid_shuffle_and_prune_descriptions(spark, sample_dir, capsys):
    plan = _explain_plan(
        with_totals(read_invoices(spark, sample_dir, lines=AMOUNT_FIELDS)), capsys
    )
    assert _count_shuffles(plan) == 0
    assert "description" not in plan


def test_spend_fact_scans_pages_once_without_joining_invoices(
    spark, sample_dir, monkeypatch, capsys
):
    captured_dfs = []
    monkeypatch.setattr(spend, "checkpoint", lambda df: captured_dfs.append(df) or df)
    fct_spend(spark, sample_dir)
    plan = _explain_plan(captured_dfs[0], capsys)
    assert len(re.findall(r"^\(\d+\) Scan", plan, re.MULTILINE)) == 1
    assert _count_shuffles(plan) == 3 and "Join" not in plan


def test_rows_with_null_billing_period_are_not_ranked(spark, sample_dir, capsys):
    labelled_df = bills.label_bills(
        bills.select_bill_candidates(read_raw(spark, sample_dir, BILLING_RAW))
    )
    plan = _explain_plan(labelled_df, capsys)
    assert _count_shuffles(plan) == 1 and "IsNotNull(billing_period)" in plan


def test_work_order_validation_avoids_shuffle_and_reparsing(spark, sample_dir, capsys):
    plan = _explain_plan(accepted(read_work_orders(spark, sample_dir)), capsys)
    assert _count_shuffles(plan) == 0
    filters = re.findall(r"^Condition : (.*)", plan, re.MULTILINE)
    assert len(filters) == 3
    assert not any(
        re.search("regexp|rlike|cast", expr, re.IGNORECASE) for expr in filters
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: with_group_totals(df, ["key"], total=F.sum("id")),
        lambda df: full_outer_join(df, df.sparkSession.range(9).toDF("key"), "key"),
    ],
    ids=["group totals", "full outer"],
)
def test_joins_allow_aqe_skew_optimization(spark, configure, capsys, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    joined_df = join(
        spark.range(20_000, numPartitions=4).selectExpr("id", "least(id, 500) AS key")
    )
    joined_df.collect()
    assert "skew=true" in _explain_plan(joined_df, capsys)


def test_duplicate_invoices_multiply_totals_without_join_explosion(spark, empty_dir):
    duplicates_df = spark.range(300_000).selectExpr(
        "string(id div 300000) AS invoice_id"
    )
    headers_df = duplicates_df.selectExpr(
        "*", "'East-1' AS site_zone", "'P1' AS project_code"
    )
    lines_df = duplicates_df.selectExpr("*", "2D AS line_total")
    fact_df = spend.build_spend_fact(
        headers_df, lines_df, accepted(read_work_orders(spark, empty_dir))
    )
    assert rows(fact_df.select("erp_spend")) == [(2.0 * 300_000**2,)]
