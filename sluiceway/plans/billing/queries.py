"""Standalone entry points for billing tables, jobs and reports over a data directory.

Queries that write tables use a fresh scratch warehouse and return the stored result.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from sluiceway.operators.joins import union_all
from sluiceway.operators.profiling import find_frequent_values, profile_columns
from sluiceway.operators.quality import (
    ACCEPTED,
    REASON_COLUMN,
    REJECTED_AT_COLUMN,
    evaluate_expectations,
    rejected,
)
from sluiceway.plans.billing import (
    accounts,
    arrears,
    audits,
    bills,
    coverage,
    flows,
    identity,
    jobs,
    maintenance,
    models,
    readings,
    tables,
)
from sluiceway.plans.landing.deliveries import delivery_inbox
from sluiceway.sources.datasets import read_raw, stream_raw
from sluiceway.storage.warehouse import PROVENANCE_COLUMNS, Warehouse
from sluiceway.streaming.flows import Flow, run_flows

RETENTION_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)


def billing_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the billing job as an initial load of the inbox files and return the summary."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_billing(warehouse, delivery_inbox(data_dir))
    return warehouse.read(tables.FCT_CONSUMPTION_BILLING)


def billing_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the billing job incrementally on new files and return the refreshed summary."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    jobs.run_billing(warehouse, delivery_inbox(data_dir))
    return warehouse.read(tables.FCT_CONSUMPTION_BILLING)


def billing_file_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload files redelivered under an already ingested name and return each bill's change."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    return maintenance.reload_files(
        warehouse, delivery_inbox(data_dir), run_id="resent-files"
    )


def pii_retention_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Erase PII for accounts inactive since before `cutoff` and return the erasure receipt."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    return maintenance.erase_inactive(warehouse, cutoff, run_id="retention")


def dim_customer_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension with each account's latest meter and zone, excluding PII."""
    df = accounts.get_current_accounts(_raw(spark, data_dir))
    return Warehouse.scratch(spark).replace(tables.DIM_CUSTOMER_ACCOUNT, df)


def reject_customer_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine billing rows with a missing account ID."""
    df = accounts.route_accounts(_raw(spark, data_dir)).rejected
    return (
        Warehouse.scratch(spark)
        .replace(tables.REJECT_CUSTOMER_RAW, df)
        .drop(REJECTED_AT_COLUMN)
    )


def billing_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the billing fact table with one standardised bill per account and month."""
    fact_df, _ = _publish_bills(spark, data_dir)
    return fact_df


def consumption_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the non-negative consumption expectation against the written fact table."""
    _, report_df = _publish_bills(spark, data_dir)
    return report_df


def reject_billing_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with no billing period and superseded duplicates of an account and month."""
    rejected_df = rejected(
        bills.label_bills(bills.select_bill_candidates(_raw(spark, data_dir)))
    )
    stored_df = Warehouse.scratch(spark).replace(
        tables.REJECT_BILLING_TRANSACTION, rejected_df
    )
    return stored_df.drop(REJECTED_AT_COLUMN)


def fct_consumption_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption, amounts, overdue accounts and suspect readings by zone and month."""
    df = bills.summarize_consumption(_read_current_bills(spark, data_dir))
    return Warehouse.scratch(spark).replace(tables.FCT_CONSUMPTION_BILLING, df)


def pii_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's current PII from the raw stream."""
    return _run_in_scratch_warehouse(
        spark, flows.personal_flow(_stream(spark, data_dir))
    ).read(tables.PII_CUSTOMER)


def pii_merge_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new files into the PII table and return it with each account's merge outcome."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    return jobs.merge_personal_details(
        warehouse, delivery_inbox(data_dir), run_id="waiting-files"
    )


def stream_billing_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows into the fact and quarantine tables and return each row with its outcome."""
    raw = _stream(spark, data_dir)
    warehouse = _run_in_scratch_warehouse(
        spark, flows.bill_routing_flow(raw), flows.missing_account_flow(raw)
    )
    target_tables = (
        tables.BILLING_TRANSACTION,
        tables.REJECT_CUSTOMER_RAW,
        tables.REJECT_BILLING_TRANSACTION,
    )
    return union_all(
        warehouse.read(table, bookkeeping=True) for table in target_tables
    ).select(
        *bills.BILL_KEY,
        "service_zone",
        "amount_billed",
        *PROVENANCE_COLUMNS,
        coalesce(REASON_COLUMN, lit(ACCEPTED)).alias("outcome"),
    )


def stream_consumption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly zone summary from a stream, retracting superseded bills."""
    flow = flows.with_summary(flows.bill_flow(_stream(spark, data_dir)))
    return _run_in_scratch_warehouse(spark, flow).read(tables.FCT_CONSUMPTION_BILLING)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily rule violations per zone from a stream, for alerting on bad exports."""
    flow = flows.quality_flow(_stream(spark, data_dir))
    return _run_in_scratch_warehouse(spark, flow).read(tables.BILLING_QUALITY_DAILY)


def billing_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined rows per source file to trace rejects to their delivery."""
    return audits.build_file_scorecard(_raw(spark, data_dir))


def billing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and lengths for each export column."""
    return profile_columns(_raw(spark, data_dir), tables.EXPORT_COLUMNS)


def billing_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicates by account and month as exact or conflicting."""
    return audits.profile_duplicates(_raw(spark, data_dir))


def billing_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit payment status and unit mappings, flagging unknown codes that use a default."""
    return audits.audit_code_mappings(_raw(spark, data_dir))


def billing_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bill amounts restated by a later delivery, to explain changes in published totals."""
    return audits.find_restatements(_raw(spark, data_dir))


def reject_account_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an account ID for rows missing one, based on other rows with the same meter."""
    return accounts.suggest_accounts(_raw(spark, data_dir))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's meter and zone history as validity intervals (SCD Type 2)."""
    return accounts.build_account_history(_raw(spark, data_dir))


def account_meter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared meters to reveal chains of house moves and misspelt account IDs."""
    return accounts.group_accounts_by_shared_meter(_raw(spark, data_dir))


def customer_identity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts to customers, allowing for variations in their personal details."""
    return identity.match_customers(_raw(spark, data_dir))


def arrears_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overdue amounts by zone and age band to show where collection lags."""
    return arrears.summarize_arrears_by_age(_read_current_bills(spark, data_dir))


def billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months between an account's bills, which may indicate unbilled consumption."""
    return coverage.find_billing_gaps(bills.select_bill_versions(_raw(spark, data_dir)))


def suspect_reading_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each negative reading with the account's previous valid reading."""
    return readings.find_negative_readings(
        bills.bills_by_account(_raw(spark, data_dir))
    )


def consumption_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings above three times the account's median, which suggest leaks or unit errors."""
    return readings.find_consumption_spikes(
        bills.bills_by_account(_raw(spark, data_dir))
    )


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption percentiles per zone, for setting reading thresholds."""
    return readings.estimate_zone_quantiles(_read_current_bills(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and meter counts per zone, per month and overall."""
    return coverage.estimate_distinct_counts(_raw(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that occur in at least 1% of rows, such as bulk accounts and placeholders."""
    keys = ["account_id", "meter_id", "service_zone", "billing_period"]
    return find_frequent_values(_raw(spark, data_dir), keys, share=0.01)


def overdue_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent bill's overdue probability from earlier payment history."""
    return models.overdue_risk(_read_current_bills(spark, data_dir))


def consumption_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption for each recent bill, for imputing missing and negative readings."""
    return models.estimate_consumption(_read_current_bills(spark, data_dir))


def zone_consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's consumption three months ahead from its trend."""
    return models.forecast_zones(
        bills.summarize_consumption(_read_current_bills(spark, data_dir))
    )


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, tables.BILLING_RAW)


def _read_current_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return bills.current_bills(_raw(spark, data_dir))


def _publish_bills(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    table = tables.BILLING_TRANSACTION
    fact_df = warehouse.replace(table, _read_current_bills(spark, data_dir))
    return fact_df, warehouse.report(
        table, evaluate_expectations(fact_df, bills.bill_expectations())
    )


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_raw(spark, data_dir, tables.BILLING_RAW)


def _run_in_scratch_warehouse(spark: SparkSession, *streams: Flow) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_flows(warehouse, streams)
    return warehouse
