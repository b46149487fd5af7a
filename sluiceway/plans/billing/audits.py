"""Data quality audits of raw billing rows: routing outcomes and issues that validation misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from sluiceway.functions.dates import to_utc_date
from sluiceway.functions.normalize import normalize_values
from sluiceway.functions.numbers import parse_number
from sluiceway.operators.joins import union_all
from sluiceway.operators.keyed import latest_per_key
from sluiceway.operators.quality import ACCEPTED, REASON_COLUMN, first_failure_reason
from sluiceway.operators.shaping import value_counts
from sluiceway.operators.totals import summarize
from sluiceway.plans.billing.accounts import MISSING_ACCOUNT, account_rules
from sluiceway.plans.billing.bills import (
    BASE_UNIT,
    BILL_KEY,
    BILL_ORDER,
    DUPLICATE_BILL,
    MISSING_PERIOD,
    OVERDUE,
    STATUS_SPELLINGS,
    UNITS_PER_M3,
    select_bill_versions,
    period_rules,
    route_periods,
)
from sluiceway.plans.billing.tables import EXPORT_COLUMNS
from sluiceway.session import materialize

# `tariff_code` was added to the export later, so a redelivery may have it when the original does not.
_COMPARED_COLUMNS = [
    name for name in EXPORT_COLUMNS if name not in (*BILL_KEY, "tariff_code")
]
_DAILY_KEY = ("ingest_date", "service_zone")


def count_billing_outcomes(raw_df: DataFrame) -> DataFrame:
    """Return additive partial `record_count` values per `outcome`, using keys without ranking."""
    key_counts_df = summarize(raw_df, BILL_KEY, rows=count("*"))
    reason = first_failure_reason({**account_rules(), **period_rules()})
    row_count = col("rows")
    outcome_counts = when(
        reason.isNull(),
        create_map(lit(ACCEPTED), lit(1), lit(DUPLICATE_BILL), row_count - 1),
    ).otherwise(create_map(reason, row_count))
    return key_counts_df.select(
        explode(outcome_counts).alias("outcome", "record_count")
    ).where("record_count > 0")


def build_file_scorecard(raw_df: DataFrame) -> DataFrame:
    """Count each source file's currently accepted rows and its rejected rows by reason."""
    reason = col(REASON_COLUMN)
    ingested_df = raw_df.select(
        "_source_file",
        first_failure_reason({**account_rules(), **period_rules()}).alias(
            REASON_COLUMN
        ),
        lit(False).alias("won"),
    )
    versions_df = select_bill_versions(raw_df).select(*BILL_KEY, *BILL_ORDER[:2])
    latest_df = latest_per_key(versions_df, BILL_KEY, BILL_ORDER[:2])
    file_counts_df = summarize(
        union_all(
            [ingested_df, latest_df.select("_source_file", lit(True).alias("won"))]
        ),
        ["_source_file"],
        row_count=count_if(~col("won")),
        missing_account_rows=count_if(reason == MISSING_ACCOUNT),
        missing_period_rows=count_if(reason == MISSING_PERIOD),
        accepted_rows=count_if("won"),
    )
    return file_counts_df.selectExpr(
        "* EXCEPT (accepted_rows)",
        "row_count - missing_account_rows - missing_period_rows - accepted_rows AS duplicate_rows",
        "accepted_rows",
        "(row_count - accepted_rows) / row_count AS reject_share",
    )


def profile_duplicates(raw_df: DataFrame) -> DataFrame:
    """Find duplicate (account, period) keys and classify them as exact or conflicting.

    Most keys are unique, so prefiltering on key hash counts avoids comparing their rows.
    """
    hashed_df = route_periods(raw_df).accepted.withColumn(
        "key_hash", xxhash64(*BILL_KEY)
    )
    duplicate_hashes_df = (
        summarize(hashed_df, ["key_hash"], copies=count("*"))
        .where("copies > 1")
        .drop("copies")
    )
    duplicates_df = summarize(
        hashed_df.join(
            materialize(duplicate_hashes_df, "repeated-keys"), "key_hash", "left_semi"
        ),
        BILL_KEY,
        row_count=count("*"),
        file_count=count_distinct("_source_file"),
        version_count=count_distinct(struct(*_COMPARED_COLUMNS)),
    ).where("row_count > 1")
    duplicate_kind = when(col("version_count") == 1, "exact").otherwise("conflicting")
    return duplicates_df.withColumn("duplicate_kind", duplicate_kind)


def find_restatements(raw_df: DataFrame) -> DataFrame:
    """Find bills whose current amount differs from the amount published at first ingestion."""
    ingest_ts, *tiebreakers = BILL_ORDER[: BILL_ORDER.index("amount_billed") + 1]
    first_and_final_df = summarize(
        select_bill_versions(raw_df),
        BILL_KEY,
        first=F.max(struct(-unix_micros(ingest_ts), ingest_ts, *tiebreakers)),
        final=F.max(struct(ingest_ts, *tiebreakers)),
    )
    amounts_df = first_and_final_df.where(
        "first.amount_billed IS DISTINCT FROM final.amount_billed"
    ).select(
        *BILL_KEY,
        col("first._ingest_ts").alias("first_ingest_ts"),
        col("final._ingest_ts").alias("final_ingest_ts"),
        parse_number(col("first.amount_billed")).alias("first_amount"),
        parse_number(col("final.amount_billed")).alias("final_amount"),
    )
    changed_df = amounts_df.where("first_amount IS DISTINCT FROM final_amount")
    return changed_df.selectExpr("*", "final_amount - first_amount AS amount_change")


def audit_code_mappings(raw_df: DataFrame) -> DataFrame:
    """List each raw payment status and unit, its mapped value, and whether a default was used."""
    raw_value = col("raw_value")
    is_status = col("column_name") == "payment_status"
    mapped_value = when(is_status, normalize_values(raw_value, STATUS_SPELLINGS)).when(
        raw_value.isin(BASE_UNIT, *UNITS_PER_M3), raw_value
    )
    return value_counts(raw_df, ["payment_status", "consumption_unit"]).select(
        "column_name",
        "raw_value",
        coalesce(mapped_value, when(is_status, OVERDUE).otherwise(BASE_UNIT)).alias(
            "treated_as"
        ),
        mapped_value.isNull().alias("is_unknown"),
        "row_count",
    )


def flag_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Return each row's ingest date, zone and a 0/1 flag per rule. A row can fail several rules."""
    consumption = parse_number(col("consumption_value"))
    conditions = {
        "row_count": lit(True),
        "missing_account_rows": account_rules()[MISSING_ACCOUNT],
        "missing_period_rows": period_rules()[MISSING_PERIOD],
        "unreadable_rows": consumption.isNull(),
        "negative_rows": (consumption < 0).eqNullSafe(True),
    }
    return raw_df.select(
        to_utc_date(col("_ingest_ts")).alias("ingest_date"),
        "service_zone",
        *(
            condition.cast("bigint").alias(name)
            for name, condition in conditions.items()
        ),
    )


def count_daily_violations(violations_df: DataFrame) -> DataFrame:
    """Sum `flag_rule_violations` output, or previously aggregated counts, by date and zone."""
    sums = {
        name: F.sum(name) for name in violations_df.columns if name not in _DAILY_KEY
    }
    return summarize(violations_df, _DAILY_KEY, **sums)
