"""Derive current accounts, account history and linked account groups from raw billing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from sluiceway.functions.normalize import has_text
from sluiceway.operators.components import find_connected_groups
from sluiceway.operators.groups import Groups
from sluiceway.operators.history import build_validity_intervals
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.keyed import latest_per_key
from sluiceway.operators.quality import RoutedRows, Rules, route_by_rules
from sluiceway.operators.totals import summarize
from sluiceway.plans.billing.tables import DIM_CUSTOMER_ACCOUNT
from sluiceway.session import checkpoint

MISSING_ACCOUNT = "missing_account_id"

_ATTRIBUTES = ("meter_id", "service_zone")
_ORDER = DIM_CUSTOMER_ACCOUNT.order


def account_rules() -> Rules:
    """Return the first-stage validation rules: downstream tables require an account ID."""
    return {MISSING_ACCOUNT: isnull("account_id")}


def route_accounts(raw_df: DataFrame) -> RoutedRows:
    """Split raw rows into accepted and rejected by whether they have an account ID."""
    return route_by_rules(raw_df, account_rules())


def select_account_versions(raw_df: DataFrame) -> DataFrame:
    """Select the account attributes of each accepted row, excluding PII and billing columns."""
    return route_accounts(raw_df).accepted.select("account_id", *_ORDER)


def get_current_accounts(raw_df: DataFrame) -> DataFrame:
    """Return each account's most recently ingested meter and zone, regardless of billing period."""
    return DIM_CUSTOMER_ACCOUNT.current(select_account_versions(raw_df))


def build_account_history(raw_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of `get_current_accounts`, with `valid_from` and `valid_to`."""

    def deduplicate_per_ingest(versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, ["account_id", "_ingest_ts"], _ORDER[1:])

    grouped_versions = Groups.of(
        select_account_versions(raw_df), ["account_id"], reduce=deduplicate_per_ingest
    )
    return build_validity_intervals(grouped_versions, "_ingest_ts", _ATTRIBUTES)


def group_accounts_by_shared_meter(raw_df: DataFrame) -> DataFrame:
    """Assign each account to a connected component of accounts linked by shared meters."""
    edges_df = checkpoint(_get_account_meter_pairs(raw_df))
    groups_df = checkpoint(find_connected_groups(edges_df, "account_id", "meter_id"))
    # All accounts on a meter are in the same group, so any of them identifies the meter's group.
    meters_df = summarize(
        edges_df.dropna(), ["meter_id"], account_id=F.min("account_id")
    )
    account_meters_df = summarize(meters_df, ["account_id"], meters=count("*")).join(
        groups_df, "account_id"
    )
    group_meters_df = summarize(account_meters_df, ["group_id"], meters=F.sum("meters"))
    return join_null_safe(groups_df, group_meters_df, ["group_id"], "left").select(
        "account_id",
        "group_id",
        col("group_size").alias("group_accounts"),
        coalesce("meters", lit(0)).alias("group_meters"),
    )


def suggest_accounts(raw_df: DataFrame) -> DataFrame:
    """Return rows missing an account ID, with a suggestion if the meter has exactly one account."""
    candidates_df = summarize(
        _get_account_meter_pairs(raw_df).where("meter_id IS NOT NULL"),
        ["meter_id"],
        candidates=count("*"),
        candidate=F.min("account_id"),
    )
    return join_null_safe(
        route_accounts(raw_df).rejected, candidates_df, ["meter_id"], "left"
    ).select(
        "meter_id",
        "billing_period",
        "_source_file",
        coalesce("candidates", lit(0)).alias("candidate_count"),
        when(col("candidates") == 1, col("candidate")).alias("suggested_account_id"),
    )


def _get_account_meter_pairs(raw_df: DataFrame) -> DataFrame:
    """Return distinct (account, meter) pairs, treating blank IDs as missing."""
    meter_id = col("meter_id")
    valid_df = raw_df.where(has_text(col("account_id")))
    return valid_df.select(
        "account_id", when(has_text(meter_id), meter_id).alias("meter_id")
    ).distinct()
