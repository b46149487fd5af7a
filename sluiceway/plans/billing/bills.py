"""Deduplicate raw billing rows to one bill per account and month, and summarize the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from sluiceway.functions.normalize import convert_units, normalize_values
from sluiceway.functions.numbers import parse_number
from sluiceway.operators.groups import Groups
from sluiceway.operators.keyed import SUPERSEDED_COLUMN, flag_superseded, latest_per_key
from sluiceway.operators.quality import (
    REASON_COLUMN,
    RoutedRows,
    Rules,
    accepted,
    with_failure_reason,
    route_by_rules,
)
from sluiceway.operators.totals import summarize
from sluiceway.plans.billing.accounts import route_accounts
from sluiceway.plans.billing.tables import BILLING_TRANSACTION
from sluiceway.storage.warehouse import MONTH

MISSING_PERIOD = "missing_billing_period"
DUPLICATE_BILL = "duplicate_account_period"

# Uppercase spellings of each payment status. Unrecognized statuses default to overdue.
OVERDUE = "OVERDUE"
STATUS_SPELLINGS = {
    "PAID": ["PAID"],
    "PENDING": ["PEND", "PENDING"],
    OVERDUE: ["OVERDUE"],
}

# Units per cubic metre. Readings in any other unit are assumed to be in cubic metres.
BASE_UNIT = "m3"
UNITS_PER_M3 = {"L": 1000}

BILL_KEY = BILLING_TRANSACTION.key
BILL_ORDER = BILLING_TRANSACTION.order


def period_rules() -> Rules:
    """Return the second-stage validation rules, applied to rows with an account ID."""
    return {MISSING_PERIOD: isnull("billing_period")}


def bill_expectations() -> dict[str, Column]:
    """Return the warning-only expectations, which are reported but never reject a bill."""
    return {"no_negative_consumption": col("consumption_value_m3") >= 0}


def route_periods(raw_df: DataFrame) -> RoutedRows:
    """Split raw rows with an account ID by whether they have a billing period."""
    return route_by_rules(route_accounts(raw_df).accepted, period_rules())


def select_bill_candidates(raw_df: DataFrame) -> DataFrame:
    """Select the billing columns of rows with an account ID."""
    return route_accounts(raw_df).accepted.select(*BILL_KEY, *BILL_ORDER)


def select_bill_versions(raw_df: DataFrame) -> DataFrame:
    """Select the billing columns of rows with both an account ID and a billing period."""
    return route_periods(raw_df).accepted.select(*BILL_KEY, *BILL_ORDER)


def label_bills(candidates: DataFrame) -> DataFrame:
    """Return all candidates, setting `_dq_reason` on those that lack a period or are superseded.

    Rows without a billing period skip deduplication, so they are neither shuffled nor ranked.
    """
    checked_df = with_failure_reason(candidates, period_rules())
    ranked_df = flag_superseded(accepted(checked_df), BILL_KEY, BILL_ORDER)
    versions_df = with_failure_reason(
        ranked_df, {DUPLICATE_BILL: col(SUPERSEDED_COLUMN)}
    ).drop(SUPERSEDED_COLUMN)
    return versions_df.unionByName(checked_df.where(isnotnull(REASON_COLUMN)))


def standardize_bills(versions_df: DataFrame) -> DataFrame:
    """Normalize payment status, convert readings to cubic metres, and flag negative readings."""
    consumption_m3 = convert_units(
        parse_number(col("consumption_value")), col("consumption_unit"), UNITS_PER_M3
    )
    status = normalize_values(col("payment_status"), STATUS_SPELLINGS, default=OVERDUE)
    clean_columns = {
        "payment_status_clean": status,
        "consumption_value_m3": consumption_m3,
    }
    is_suspect = col("consumption_value_m3") < 0
    return versions_df.withColumns(clean_columns).withColumn(
        "is_suspect_reading", is_suspect
    )


def current_bills(raw_df: DataFrame, by_month: bool = False) -> DataFrame:
    """Return the latest version of each bill, standardized.

    `by_month` adds the `_month` partition column. It is derived from the key, so the groups are
    unchanged, but putting it first in the key leaves each task's rows sorted in write order.
    """
    versions_df = select_bill_versions(raw_df)
    key = BILL_KEY
    if by_month:
        versions_df = versions_df.withColumn(MONTH, BILLING_TRANSACTION.month_folder())
        key = (MONTH, *BILL_KEY)
    return standardize_bills(latest_per_key(versions_df, key, BILL_ORDER))


def bills_by_account(raw_df: DataFrame) -> Groups:
    """Group `current_bills` by account, for reports that compare bills within an account."""
    return Groups.of(select_bill_versions(raw_df), ["account_id"], reduce=current_bills)


def summarize_consumption(bills: DataFrame, **extra_measures: Column) -> DataFrame:
    """Aggregate bills by zone and month. A total is null if no bill has a parseable value."""
    return summarize(
        bills,
        ["service_zone", "billing_period"],
        total_consumption_m3=F.sum("consumption_value_m3"),
        total_billed=F.sum(billed_amount()),
        overdue_accounts=count_if(is_overdue()),
        total_accounts=count("*"),
        suspect_reading_count=F.sum(col("is_suspect_reading").cast("bigint")),
        **extra_measures,
    )


def billed_amount() -> Column:
    """Parse the billed amount, which is stored as the raw source string, into a number."""
    return parse_number(col("amount_billed"))


def is_overdue() -> Column:
    """Return whether a standardized bill is overdue. The result is never null."""
    return col("payment_status_clean") == OVERDUE
