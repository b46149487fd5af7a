"""Billing table definitions and the CSV feed that loads the raw table."""

from sluiceway.sources.feeds import CsvFeed
from sluiceway.storage.warehouse import (
    BRONZE,
    CHANGE,
    CHANGE_COLUMNS,
    GOLD,
    PROVENANCE_COLUMNS,
    REJECTION_COLUMNS,
    SILVER,
    Table,
    text_columns,
)

PERSONAL_COLUMNS = ("customer_name", "address", "contact_number")
EXPORT_COLUMNS = (
    "account_id",
    "meter_id",
    "service_zone",
    *PERSONAL_COLUMNS,
    "billing_period",
    "amount_billed",
    "payment_status",
    "consumption_value",
    "consumption_unit",
    "tariff_code",
)

BILLING_RAW = Table(
    "billing_raw",
    BRONZE,
    "Every record of the billing export as it was delivered, in text. Holds personal data.",
    text_columns(*EXPORT_COLUMNS) | PROVENANCE_COLUMNS,
)

BILLING_FEED = CsvFeed("land_billing", BILLING_RAW)

DIM_CUSTOMER_ACCOUNT = Table(
    "dim_customer_account",
    SILVER,
    "The meter and zone last landed for each account. Free of personal data.",
    text_columns("account_id", "meter_id", "service_zone"),
    bookkeeping=PROVENANCE_COLUMNS,
    key=("account_id",),
    order=("_ingest_ts", "_source_file", "meter_id", "service_zone"),
)

PII_CUSTOMER = Table(
    "pii_customer",
    SILVER,
    "Each account's current name, address and contact number, kept apart from its bills. "
    "Only personal-data readers are shown the whole number.",
    text_columns("account_id", *PERSONAL_COLUMNS) | {"_ingest_ts": "timestamp"},
    key=("account_id",),
    order=("_ingest_ts", *PERSONAL_COLUMNS),
)

REJECT_CUSTOMER_RAW = Table(
    "reject_customer_raw",
    SILVER,
    "Billing records that name no account. Personal data is withheld; _source_file leads to it.",
    text_columns("meter_id", "service_zone", "billing_period") | REJECTION_COLUMNS,
    bookkeeping=text_columns("amount_billed"),
)

BILLING_TRANSACTION = Table(
    "billing_transaction",
    SILVER,
    "One bill per account and month, with a standard payment status and consumption in cubic "
    "metres. Negative readings stay and are marked as suspect.",
    text_columns(
        "account_id",
        "billing_period",
        "service_zone",
        "amount_billed",
        "payment_status_clean",
    )
    | {"consumption_value_m3": "double", "is_suspect_reading": "boolean"},
    bookkeeping=(
        text_columns("payment_status", "consumption_value", "consumption_unit")
        | PROVENANCE_COLUMNS
    ),
    key=("account_id", "billing_period"),
    # Keep the latest delivery. Rows from one file share provenance, so break ties on data columns.
    order=(
        "_ingest_ts",
        "_source_file",
        "service_zone",
        "amount_billed",
        "payment_status",
        "consumption_value",
        "consumption_unit",
    ),
    month="billing_period",
)

REJECT_BILLING_TRANSACTION = Table(
    "reject_billing_transaction",
    SILVER,
    "Records of known accounts that name no month, or that another record of the same account "
    "and month outranks. Personal data is withheld.",
    text_columns("account_id", "billing_period", "service_zone", "amount_billed")
    | REJECTION_COLUMNS,
)

FCT_CONSUMPTION_BILLING = Table(
    "fct_consumption_billing",
    GOLD,
    "Water used, amounts billed, overdue accounts and suspect readings per zone and month.",
    text_columns("service_zone", "billing_period")
    | {
        "total_consumption_m3": "double",
        "total_billed": "double",
        "overdue_accounts": "bigint",
        "total_accounts": "bigint",
        "suspect_reading_count": "bigint",
    },
    bookkeeping=CHANGE_COLUMNS
    | {
        "no_negative_consumption_passed": "bigint",
        "no_negative_consumption_failed": "bigint",
    },
    key=("service_zone", "billing_period"),
    order=(CHANGE,),
)

BILLING_QUALITY_DAILY = Table(
    "billing_quality_daily",
    SILVER,
    "How many billing records broke each rule, per day of landing and zone.",
    {
        "ingest_date": "date",
        "service_zone": "string",
        "row_count": "bigint",
        "missing_account_rows": "bigint",
        "missing_period_rows": "bigint",
        "unreadable_rows": "bigint",
        "negative_rows": "bigint",
    },
    key=("ingest_date", "service_zone"),
    # Counts increase monotonically, so the highest count identifies the latest version.
    order=("row_count",),
)

ERASURE_RECEIPT = Table(
    "erasure_receipt",
    SILVER,
    "What the last erasure took from each account, and what is left. Holds no personal value.",
    {"account_id": "string", "is_expired": "boolean"}
    | dict.fromkeys(("raw_rows", "erased_rows", "personal_rows"), "bigint")
    | {"has_current_pii": "boolean"},
    key=("account_id",),
)

# Tables published by the billing job.
BILLING_TABLES = (
    DIM_CUSTOMER_ACCOUNT,
    PII_CUSTOMER,
    REJECT_CUSTOMER_RAW,
    BILLING_TRANSACTION,
    REJECT_BILLING_TRANSACTION,
    FCT_CONSUMPTION_BILLING,
)
