"""Streaming flows that incrementally update the billing tables as raw rows arrive."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from sluiceway.operators.quality import expectation_counts
from sluiceway.plans.billing import accounts, audits, bills, personal, tables
from sluiceway.plans.billing.bills import BILL_KEY
from sluiceway.session import materialize
from sluiceway.storage.warehouse import Table
from sluiceway.streaming.flows import Flow, Increment, append_step, upsert_step


def account_flow(raw_df: DataFrame) -> Flow:
    """Build the flow that upserts the account dimension."""
    steps = {tables.DIM_CUSTOMER_ACCOUNT: upsert_step()}
    return Flow("accounts", accounts.select_account_versions(raw_df), steps)


def missing_account_flow(raw_df: DataFrame) -> Flow:
    """Build the flow that quarantines rows with no account ID."""
    rejected_df = accounts.route_accounts(raw_df).rejected
    quarantine_df = rejected_df.select(*tables.REJECT_CUSTOMER_RAW.stored_columns)
    return Flow(
        "missing_accounts", quarantine_df, {tables.REJECT_CUSTOMER_RAW: append_step()}
    )


def personal_flow(raw_df: DataFrame) -> Flow:
    """Build the flow that upserts the PII table. No other flow reads the PII columns."""
    steps = {tables.PII_CUSTOMER: upsert_step()}
    return Flow("personal_details", personal.personal_versions(raw_df), steps)


def quality_flow(raw_df: DataFrame) -> Flow:
    """Build the flow that counts rule violations.

    The stored counts are the only state, so late-arriving rows are never dropped.
    """
    steps = {tables.BILLING_QUALITY_DAILY: _append_violation_counts}
    return Flow("billing_quality", audits.flag_rule_violations(raw_df), steps)


def bill_routing_flow(raw_df: DataFrame) -> Flow:
    """Build the flow that upserts the billing fact and quarantines invalid or superseded rows."""
    steps = {
        tables.REJECT_BILLING_TRANSACTION: _quarantine_rejected_bills,
        tables.BILLING_TRANSACTION: _upsert_accepted_bills,
    }
    return Flow("bills", bills.select_bill_candidates(raw_df), steps)


def bill_flow(raw_df: DataFrame) -> Flow:
    """Build the billing fact upsert flow without quarantine. Use instead of `bill_routing_flow`."""
    steps = {
        tables.BILLING_TRANSACTION: append_step(
            partial(bills.current_bills, by_month=True)
        )
    }
    return Flow("bills", bills.select_bill_versions(raw_df), steps)


def with_summary(flow: Flow) -> Flow:
    """Extend a billing fact upsert flow to also maintain the summary by zone and month."""
    return replace(
        flow, steps={**flow.steps, tables.FCT_CONSUMPTION_BILLING: _refresh_summary}
    )


def _append_violation_counts(increment: Increment, table: Table) -> None:
    counts_df = increment.before(table, increment.keys(*table.key)).unionByName(
        increment.rows
    )
    increment.append(table, audits.count_daily_violations(counts_df))


def _label_candidate_bills(increment: Increment) -> DataFrame:
    """Label new rows and existing bills with the same keys with their rejection reason, if any."""
    candidates_df = increment.rows
    if not increment.is_first:
        existing_df = increment.before(
            tables.BILLING_TRANSACTION, increment.keys(*BILL_KEY)
        )
        candidates_df = materialize(
            existing_df.select(*candidates_df.columns), "rivals"
        ).unionByName(candidates_df)
    return bills.label_bills(candidates_df)


def _quarantine_rejected_bills(increment: Increment, table: Table) -> None:
    increment.append(table, increment.routed(_label_candidate_bills).rejected)


def _upsert_accepted_bills(increment: Increment, table: Table) -> None:
    increment.append(
        table,
        bills.standardize_bills(increment.routed(_label_candidate_bills).accepted),
    )


def _refresh_summary(increment: Increment, table: Table) -> None:
    """Recompute affected months in full; subtracting superseded bills would accumulate errors."""
    months = increment.keys("billing_period")
    affected_df = increment.after(tables.BILLING_TRANSACTION, months)
    totals_df = bills.summarize_consumption(
        affected_df, **expectation_counts(bills.bill_expectations())
    )
    increment.replace_groups(table, months, totals_df)
