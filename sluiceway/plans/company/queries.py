"""Standalone jobs and reports across billing and finance, run on the datasets in a directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.quality import accepted
from sluiceway.plans.billing.bills import select_bill_versions, current_bills
from sluiceway.plans.billing.jobs import run_billing
from sluiceway.plans.billing.tables import BILLING_FEED, BILLING_RAW
from sluiceway.plans.company import balances, environments, rebuild, zones
from sluiceway.plans.finance.contractors import CONTRACTORS
from sluiceway.plans.finance.inputs import (
    AMOUNT_FIELDS,
    read_invoices,
    read_work_orders,
)
from sluiceway.plans.finance.jobs import run_finance
from sluiceway.plans.finance.tables import ERP_FEED
from sluiceway.plans.landing.deliveries import delivery_inbox
from sluiceway.sources.datasets import read_raw
from sluiceway.storage.warehouse import Warehouse

_FEEDS = [BILLING_FEED, ERP_FEED, *(contractor.feed for contractor in CONTRACTORS)]
_RAW_TABLES = [feed.table for feed in _FEEDS]


def rebuild_all_tables_job(
    spark: SparkSession, data_dir: str, environment: str = "dev"
) -> DataFrame:
    """Rebuild all billing and finance tables from the landed data and return their row counts."""
    return rebuild.rebuild_all(Warehouse.scratch(spark, environment, history=data_dir))


def environment_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the pending files in dev and report how they would change each prod table."""
    live = Warehouse.scratch(spark, "prod", history=data_dir)
    rebuild.rebuild_all(live)
    trial = replace(live, environment="dev")
    environments.seed_trial_environment(live, trial)
    return environments.compare_environments(
        live, _run_billing_and_finance(trial, data_dir)
    )


def routing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by source and outcome, showing each is accepted or quarantined exactly once."""
    return balances.count_routing_outcomes(
        read_raw(spark, data_dir, BILLING_RAW),
        read_invoices(spark, data_dir),
        read_work_orders(spark, data_dir),
    )


def zone_month_billed_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amount billed with invoice and contractor spend, by zone and month."""
    return balances.compare_billed_to_spend(
        current_bills(read_raw(spark, data_dir, BILLING_RAW)),
        accepted(
            read_invoices(
                spark, data_dir, "site_zone", "invoice_date", lines=AMOUNT_FIELDS
            )
        ),
        accepted(read_work_orders(spark, data_dir)),
    )


def landing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landing delays by source, to determine when a month can be closed."""
    return balances.summarize_landing_delays(
        select_bill_versions(read_raw(spark, data_dir, BILLING_RAW)),
        accepted(read_invoices(spark, data_dir, "invoice_date")),
        accepted(read_work_orders(spark, data_dir)),
    )


def _run_billing_and_finance(warehouse: Warehouse, data_dir: str) -> Warehouse:
    run_billing(warehouse, delivery_inbox(data_dir))
    run_finance(warehouse, delivery_inbox(data_dir))
    return warehouse
