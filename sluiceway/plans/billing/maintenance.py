"""Maintenance jobs that modify previously ingested rows: file reloads and PII erasure.

Both update the raw table first and propagate the changes downstream, so a later rebuild gives
the same result. Retry an interrupted job with the same `run_id` so that its report compares
against the snapshot taken by the first attempt.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from sluiceway.operators.differences import diff_by_key
from sluiceway.operators.joins import join_null_safe, union_all
from sluiceway.operators.quality import accepted
from sluiceway.operators.totals import summarize
from sluiceway.plans.billing.bills import (
    BILL_KEY,
    BILL_ORDER,
    select_bill_candidates,
    label_bills,
)
from sluiceway.plans.billing.jobs import billing_flows, refresh_billing
from sluiceway.plans.billing.tables import (
    BILLING_FEED,
    BILLING_RAW,
    BILLING_TRANSACTION,
    ERASURE_RECEIPT,
    PERSONAL_COLUMNS,
    PII_CUSTOMER,
)
from sluiceway.sources.feeds import RESCUED_COLUMN
from sluiceway.sources.inboxes import Inbox
from sluiceway.storage.catalog import publish
from sluiceway.storage.raw_tables import RawTable
from sluiceway.storage.warehouse import Warehouse
from sluiceway.streaming.flows import run_flows, skip_ahead
from sluiceway.streaming.landing import land_again


def reload_files(warehouse: Warehouse, inbox: Inbox, run_id: str) -> DataFrame:
    """Reload files redelivered under an already ingested name, which regular runs skip.

    Removing a bill can restore another from quarantine, so the billing tables are rebuilt, but only
    if a file's records have changed. Returns each bill's `change_kind`, with its old and new amount
    and source file.
    """
    raw_table = RawTable(warehouse, BILLING_RAW)

    def refresh_and_read_bills() -> DataFrame:
        refresh_billing(warehouse)
        return warehouse.read(BILLING_TRANSACTION, bookkeeping=True).select(
            *BILL_KEY, *BILL_ORDER
        )

    def get_baseline_bills() -> DataFrame:
        if warehouse.increments(BILLING_TRANSACTION):
            return refresh_and_read_bills()
        # Use the raw table so that missing tables are built only once, from the corrected rows.
        return accepted(label_bills(select_bill_candidates(raw_table.read())))

    raw_table.settle()
    snapshot_df = warehouse.remember(f"reloads/{run_id}", get_baseline_bills)
    land_again(warehouse, inbox, BILLING_FEED, run_id)
    return diff_by_key(snapshot_df, refresh_and_read_bills(), BILL_KEY).selectExpr(
        *BILL_KEY,
        "change_kind",
        "old.amount_billed AS old_amount",
        "new.amount_billed AS new_amount",
        "old._source_file AS old_source_file",
        "new._source_file AS new_source_file",
    )


def erase_inactive(warehouse: Warehouse, cutoff: datetime, run_id: str) -> DataFrame:
    """Erase PII for accounts with no rows ingested since `cutoff` and return the erasure receipt.

    PII in rows without an account ID is erased if they were ingested before the cutoff. All rows,
    bills and totals are retained. Rescued data is also erased because it may contain PII.
    """
    raw_table = RawTable(warehouse, BILLING_RAW)
    is_before_cutoff = col("_ingest_ts") < lit(cutoff)
    raw_table.settle()
    refresh_billing(warehouse)

    def find_expired_accounts() -> DataFrame:
        accounts_df = summarize(
            raw_table.read(),
            ["account_id"],
            all_old=bool_and(is_before_cutoff),
            erased_rows=count_if(is_before_cutoff & _has_pii()),
        )
        return accounts_df.where("all_old OR account_id IS NULL").drop("all_old")

    expired_df = warehouse.remember(f"erasures/{run_id}", find_expired_accounts)
    pii_columns = [
        name
        for name in raw_table.read().columns
        if name in (*PERSONAL_COLUMNS, RESCUED_COLUMN)
    ]
    should_erase = is_before_cutoff & isnotnull("_expired")

    def flag_expired(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df, expired_df.toDF("account_id", "_expired"), ["account_id"], "left"
        )

    def find_affected_rows(df: DataFrame) -> DataFrame:
        return flag_expired(df).where(should_erase & coalesce(*pii_columns).isNotNull())

    def erase_pii(df: DataFrame) -> DataFrame:
        erased_columns = {name: when(~should_erase, col(name)) for name in pii_columns}
        return flag_expired(df).withColumns(erased_columns).drop("_expired")

    if not find_affected_rows(raw_table.read()).isEmpty():
        raw_table.revise(find_affected_rows, erase_pii)
        flows = billing_flows(warehouse)
        skip_ahead(
            warehouse, [flow for flow in flows if PII_CUSTOMER not in flow.steps]
        )
        run_flows(warehouse, [flow for flow in flows if PII_CUSTOMER in flow.steps])
    receipt_df = _build_erasure_receipt(
        raw_table.read(), expired_df, warehouse.read(PII_CUSTOMER)
    )
    stored_receipt_df = warehouse.replace(ERASURE_RECEIPT, receipt_df)
    publish(warehouse, [BILLING_RAW, ERASURE_RECEIPT])
    return stored_receipt_df


def _has_pii() -> Column:
    return coalesce(*PERSONAL_COLUMNS).isNotNull()


def _build_erasure_receipt(
    raw_df: DataFrame, expired_df: DataFrame, pii_df: DataFrame
) -> DataFrame:
    """Summarize each account's erased rows and the data remaining in the raw and PII tables."""
    input_dfs = [
        raw_df.select("account_id", _has_pii().alias("in_raw")),
        pii_df.select("account_id", _has_pii().alias("in_details")),
        expired_df,
    ]
    return summarize(
        union_all(input_dfs),
        ["account_id"],
        is_expired=isnotnull("account_id") & (count("erased_rows") > 0),
        raw_rows=count("in_raw"),
        erased_rows=coalesce(F.sum("erased_rows"), lit(0)),
        personal_rows=count_if("in_raw"),
        has_current_pii=count_if("in_details") > 0,
    )
