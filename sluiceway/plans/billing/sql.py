"""DuckDB reference SQL that produces the expected results for the billing query tests."""

from sluiceway.plans.sql import (
    csv_field,
    csv_views,
    desc_nulls_last,
    connected_component_views,
    is_month,
    number,
    with_views,
)

_EXPORT_COLUMNS = (
    """account_id meter_id service_zone customer_name address contact_number
    billing_period amount_billed payment_status consumption_value consumption_unit tariff_code
    """.split()
)
_CONTENT_ORDER = desc_nulls_last(
    "_source_file",
    "service_zone",
    "amount_billed",
    "payment_status",
    "consumption_value",
    "consumption_unit",
)
_PERSONAL_ORDER = desc_nulls_last(
    "_ingest_ts", "customer_name", "address", "contact_number"
)
_ACCOUNT_ORDER = desc_nulls_last(
    "_ingest_ts", "_source_file", "meter_id", "service_zone"
)
_FIRST_DAY = (
    f"if({is_month('billing_period')}, try_cast(billing_period || '-01' AS DATE), NULL)"
)
_FIELDS = ", ".join(
    f"{csv_field(name)} AS {name}" for name in [*_EXPORT_COLUMNS, "read_type"]
)

DELIVERED_VIEWS = csv_views("billing_files") | {
    "delivered": f"SELECT {_FIELDS}, _source_file, _ingest_ts FROM billing_files_records"
}
_UNSEEN = "SELECT * FROM delivered WHERE _source_file NOT IN (SELECT _source_file FROM billing_raw)"


def _billing_views(landed: str) -> dict[str, str]:
    return {
        "landed": landed,
        "routed": f"""
            SELECT *, CASE
                WHEN account_id IS NULL THEN 'missing_account_id'
                WHEN billing_period IS NULL THEN 'missing_billing_period'
                WHEN row_number() OVER (PARTITION BY account_id, billing_period
                    ORDER BY _ingest_ts DESC, {_CONTENT_ORDER}) > 1 THEN 'duplicate_account_period'
                ELSE 'accepted' END AS outcome
            FROM landed""",
        "bills": f"""
            SELECT account_id, billing_period, service_zone, amount_billed,
                   CASE WHEN upper(payment_status) = 'PAID' THEN 'PAID'
                        WHEN upper(payment_status) IN ('PEND', 'PENDING') THEN 'PENDING'
                        ELSE 'OVERDUE' END AS payment_status_clean,
                   {number("consumption_value")} / if(consumption_unit = 'L', 1000, 1)
                       AS consumption_value_m3,
                   consumption_value_m3 < 0 AS is_suspect_reading
            FROM routed WHERE outcome = 'accepted'""",
        "zone_months": f"""
            SELECT service_zone, billing_period,
                   sum(consumption_value_m3) AS total_consumption_m3,
                   sum({number("amount_billed")}) AS total_billed,
                   count(*) FILTER (payment_status_clean = 'OVERDUE') AS overdue_accounts,
                   count(*) AS total_accounts,
                   sum(is_suspect_reading::INT)::BIGINT AS suspect_reading_count
            FROM bills GROUP BY ALL""",
        "details": f"""
            SELECT account_id, customer_name, address, contact_number, _ingest_ts
            FROM landed WHERE account_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {_PERSONAL_ORDER}) = 1""",
    }


BILLING_VIEWS = _billing_views("SELECT * FROM billing_raw")


def _with_billing_views(query: str, **views: str) -> str:
    return with_views(query, BILLING_VIEWS, views)


BILLING_CUSTOMER_JOB = with_views(
    "SELECT * FROM zone_months",
    DELIVERED_VIEWS,
    _billing_views("SELECT * FROM delivered"),
)

BILLING_INCREMENTAL_RUN = with_views(
    "SELECT * FROM zone_months",
    DELIVERED_VIEWS,
    _billing_views(
        f"SELECT * FROM (SELECT * FROM billing_raw UNION ALL BY NAME {_UNSEEN})"
    ),
)

BILLING_FILE_RELOAD_JOB = with_views(
    """
    SELECT account_id, billing_period,
           CASE WHEN old.bill IS NULL THEN 'added' WHEN new.bill IS NULL THEN 'removed'
                WHEN old.bill IS DISTINCT FROM new.bill THEN 'changed' ELSE 'unchanged'
           END AS change_kind,
           old.amount_billed AS old_amount, new.amount_billed AS new_amount,
           old._source_file AS old_source_file, new._source_file AS new_source_file
    FROM (FROM winners WHERE NOT is_after) old
    FULL JOIN (FROM winners WHERE is_after) new USING (account_id, billing_period)""",
    DELIVERED_VIEWS,
    {"winners": f"""
            SELECT *, (_ingest_ts, _source_file, service_zone, amount_billed, payment_status,
                       consumption_value, consumption_unit) AS bill
            FROM (SELECT *, false AS is_after FROM billing_raw
                  UNION ALL BY NAME
                  SELECT *, true AS is_after FROM billing_raw
                  WHERE _source_file NOT IN (SELECT file_path FROM billing_files)
                  UNION ALL BY NAME
                  SELECT *, true AS is_after FROM delivered
                  WHERE _source_file IN (SELECT _source_file FROM billing_raw))
            QUALIFY row_number() OVER (PARTITION BY is_after, account_id, billing_period
                        ORDER BY _ingest_ts DESC, {_CONTENT_ORDER}) = 1
                AND account_id IS NOT NULL AND billing_period IS NOT NULL"""},
)

PII_RETENTION_JOB = _with_billing_views("""
    SELECT account_id, account_id IS NOT NULL AND bool_and(is_due) AS is_expired,
           count(*) AS raw_rows, count(*) FILTER (is_personal AND is_due) AS erased_rows,
           count(*) FILTER (is_personal AND NOT is_due) AS personal_rows,
           coalesce(bool_or(is_named AND NOT is_due), false) AS has_current_pii
    FROM (SELECT account_id, coalesce(customer_name, address, contact_number) IS NOT NULL
                     AS is_personal,
                 epoch(if(account_id IS NULL, _ingest_ts,
                          max(_ingest_ts) OVER (PARTITION BY account_id)))
                     < epoch(TIMESTAMP '2024-02-01') AS is_due
          FROM billing_raw)
    LEFT JOIN (SELECT account_id, coalesce(customer_name, address, contact_number) IS NOT NULL
                   AS is_named FROM details) USING (account_id)
    GROUP BY account_id""")

DIM_CUSTOMER_ACCOUNT = f"""
    SELECT account_id, meter_id, service_zone FROM billing_raw WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {_ACCOUNT_ORDER}) = 1"""

REJECT_CUSTOMER_RAW = """
    SELECT meter_id, service_zone, billing_period, 'missing_account_id' AS _dq_reason,
           _source_file, _ingest_ts
    FROM billing_raw WHERE account_id IS NULL"""

BILLING_TRANSACTION = _with_billing_views("SELECT * FROM bills")

CONSUMPTION_EXPECTATION = _with_billing_views("""
    SELECT 'no_negative_consumption' AS expectation,
           count(*) FILTER (consumption_value_m3 >= 0) AS passed_rows,
           count(*) FILTER (consumption_value_m3 < 0) AS failed_rows,
           count(*) FILTER (consumption_value_m3 IS NULL) AS unknown_rows,
           count(*) AS written_rows
    FROM bills""")

REJECT_BILLING_TRANSACTION = _with_billing_views(
    """
    SELECT account_id, billing_period, service_zone, amount_billed, outcome AS _dq_reason,
           _source_file, _ingest_ts
    FROM routed WHERE outcome IN ('missing_billing_period', 'duplicate_account_period')"""
)

FCT_CONSUMPTION_BILLING = _with_billing_views("SELECT * FROM zone_months")

PII_CUSTOMER = _with_billing_views("SELECT * FROM details")

PII_MERGE_NEW_FILES = with_views(
    f"""
    SELECT account_id, customer_name, address, contact_number, _ingest_ts,
           CASE WHEN bool_and(is_new) OVER account THEN 'inserted'
                WHEN is_new THEN 'updated'
                WHEN bool_or(is_new) OVER account THEN 'stale'
                ELSE 'untouched' END AS merge_outcome
    FROM (SELECT *, false AS is_new FROM details
          UNION ALL BY NAME
          SELECT *, true AS is_new FROM ({_UNSEEN}) WHERE account_id IS NOT NULL)
    WINDOW account AS (PARTITION BY account_id)
    QUALIFY row_number() OVER (account ORDER BY {_PERSONAL_ORDER}, is_new) = 1""",
    DELIVERED_VIEWS,
    BILLING_VIEWS,
)

STREAM_BILLING_ROUTING = _with_billing_views("""
    SELECT account_id, billing_period, service_zone, amount_billed, _source_file, _ingest_ts,
           outcome
    FROM routed""")

STREAM_CONSUMPTION_SUMMARY = FCT_CONSUMPTION_BILLING

STREAM_QUALITY_MONITOR = f"""
    SELECT make_timestamp(epoch_us(_ingest_ts))::DATE AS ingest_date, service_zone,
           count(*) AS row_count,
           count(*) FILTER (account_id IS NULL) AS missing_account_rows,
           count(*) FILTER (billing_period IS NULL) AS missing_period_rows,
           count(*) FILTER ({number("consumption_value")} IS NULL) AS unreadable_rows,
           count(*) FILTER ({number("consumption_value")} < 0) AS negative_rows
    FROM billing_raw GROUP BY ALL"""

BILLING_FILE_SCORECARD = _with_billing_views("""
    SELECT _source_file, count(*) AS row_count,
           count(*) FILTER (outcome = 'missing_account_id') AS missing_account_rows,
           count(*) FILTER (outcome = 'missing_billing_period') AS missing_period_rows,
           count(*) FILTER (outcome = 'duplicate_account_period') AS duplicate_rows,
           count(*) FILTER (outcome = 'accepted') AS accepted_rows,
           count(*) FILTER (outcome <> 'accepted') / count(*) AS reject_share
    FROM routed GROUP BY ALL""")

BILLING_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({name} IS NULL) AS null_count,
           count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
           count(*) FILTER (trim({name}, ' ') NOT IN ('', {name})) AS padded_count,
           count(DISTINCT {name}) AS distinct_count,
           min(length({name}))::INT AS min_length, max(length({name}))::INT AS max_length
    FROM billing_raw""" for name in _EXPORT_COLUMNS)

BILLING_DUPLICATE_PROFILE = """
    SELECT account_id, billing_period, count(*) AS row_count,
           count(DISTINCT _source_file) AS file_count,
           count(DISTINCT [meter_id, service_zone, customer_name, address, contact_number,
                           amount_billed, payment_status, consumption_value, consumption_unit])
               AS version_count,
           if(version_count = 1, 'exact', 'conflicting') AS duplicate_kind
    FROM billing_raw WHERE account_id IS NOT NULL AND billing_period IS NOT NULL
    GROUP BY account_id, billing_period HAVING count(*) > 1"""

BILLING_CODE_AUDIT = """
    SELECT 'payment_status' AS column_name, payment_status AS raw_value,
           CASE WHEN upper(payment_status) = 'PAID' THEN 'PAID'
                WHEN upper(payment_status) IN ('PEND', 'PENDING') THEN 'PENDING'
                ELSE 'OVERDUE' END AS treated_as,
           coalesce(upper(payment_status) NOT IN ('PAID', 'PEND', 'PENDING', 'OVERDUE'), true)
               AS is_unknown,
           count(*) AS row_count
    FROM billing_raw GROUP BY payment_status
    UNION ALL
    SELECT 'consumption_unit', consumption_unit, if(consumption_unit = 'L', 'L', 'm3'),
           coalesce(consumption_unit NOT IN ('L', 'm3'), true), count(*)
    FROM billing_raw GROUP BY consumption_unit"""

BILLING_RESTATEMENTS = f"""
    SELECT *, final_amount - first_amount AS amount_change
    FROM (SELECT account_id, billing_period,
                 min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS final_ingest_ts,
                 first(amount ORDER BY _ingest_ts, {_CONTENT_ORDER}) AS first_amount,
                 first(amount ORDER BY _ingest_ts DESC, {_CONTENT_ORDER}) AS final_amount
          FROM (SELECT *, {number("amount_billed")} AS amount FROM billing_raw)
          WHERE account_id IS NOT NULL AND billing_period IS NOT NULL GROUP BY ALL)
    WHERE first_amount IS DISTINCT FROM final_amount"""

MASK_EXPOSURE_AUDIT = _with_billing_views("""
    SELECT account_id, length(contact_number)::INT AS contact_length, _ingest_ts
    FROM details WHERE length(contact_number) BETWEEN 1 AND 4""")

REJECT_ACCOUNT_TRACE = """
    SELECT meter_id, billing_period, _source_file, coalesce(candidates, 0) AS candidate_count,
           if(candidates = 1, candidate, NULL) AS suggested_account_id
    FROM billing_raw LEFT JOIN (
        SELECT meter_id, count(DISTINCT account_id) AS candidates, min(account_id) AS candidate
        FROM billing_raw WHERE trim(account_id, ' ') <> '' AND trim(meter_id, ' ') <> ''
        GROUP BY ALL) USING (meter_id)
    WHERE account_id IS NULL"""

ACCOUNT_HISTORY = f"""
    WITH states AS (
        SELECT * FROM billing_raw WHERE account_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY account_id, _ingest_ts ORDER BY {_ACCOUNT_ORDER}) = 1
    ), changes AS (
        SELECT * FROM states QUALIFY [meter_id, service_zone] IS DISTINCT FROM
            lag([meter_id, service_zone]) OVER (PARTITION BY account_id ORDER BY _ingest_ts))
    SELECT account_id, _ingest_ts AS valid_from,
           lead(_ingest_ts) OVER (PARTITION BY account_id ORDER BY _ingest_ts) AS valid_to,
           meter_id, service_zone
    FROM changes"""

ACCOUNT_METER_GROUPS = with_views(
    """
    SELECT member AS account_id, group_id, group_accounts, group_meters
    FROM groups JOIN (
        SELECT group_id, count(DISTINCT member) AS group_accounts,
               count(DISTINCT token) AS group_meters
        FROM groups JOIN links USING (member) GROUP BY ALL) USING (group_id)""",
    connected_component_views("""
        SELECT DISTINCT account_id AS member, if(trim(meter_id, ' ') <> '', meter_id, NULL) AS token
        FROM billing_raw WHERE trim(account_id, ' ') <> ''"""),
)

OVERDUE_CONTACT_LIST = _with_billing_views(f"""
    SELECT account_id, customer_name, 'XXXX' || right(contact_number, 4) AS masked_contact,
           count(*) AS overdue_bills, sum({number("amount_billed")}) AS overdue_amount,
           min(billing_period) AS oldest_period
    FROM bills JOIN details USING (account_id)
    WHERE payment_status_clean = 'OVERDUE' GROUP BY ALL""")

ARREARS_AGING = _with_billing_views(
    f"""
    SELECT service_zone,
           CASE WHEN age IS NULL THEN 'undated' WHEN age <= 1 THEN 'up to 1 month'
                WHEN age <= 3 THEN '2 to 3 months' WHEN age <= 6 THEN '4 to 6 months'
                WHEN age <= 12 THEN '7 to 12 months' ELSE 'over 12 months' END AS age_band,
           count(*) AS overdue_bills, sum({number("amount_billed")}) AS overdue_amount
    FROM aged WHERE payment_status_clean = 'OVERDUE' GROUP BY ALL""",
    latest="""
        SELECT make_timestamp(epoch_us(max(_ingest_ts)))::DATE AS landed_on
        FROM routed WHERE outcome = 'accepted'""",
    aged=f"SELECT *, date_diff('month', {_FIRST_DAY}, (FROM latest)) AS age FROM bills",
)

BILLING_GAPS = _with_billing_views(
    """
    SELECT account_id, strftime(earlier.month + INTERVAL 1 MONTH, '%Y-%m') AS first_missing_period,
           strftime(min(later.month) - INTERVAL 1 MONTH, '%Y-%m') AS last_missing_period,
           (date_diff('month', earlier.month, min(later.month)) - 1)::INT AS missing_months
    FROM billed earlier JOIN billed later USING (account_id) WHERE later.month > earlier.month
    GROUP BY account_id, earlier.month HAVING missing_months > 0""",
    billed=f"SELECT account_id, {_FIRST_DAY} AS month FROM bills",
)

SUSPECT_READING_REVIEW = _with_billing_views("""
    SELECT suspect.account_id, suspect.billing_period, suspect.service_zone,
           suspect.consumption_value_m3, sound.billing_period AS previous_period,
           sound.consumption_value_m3 AS previous_m3,
           count(*) OVER (PARTITION BY suspect.account_id) AS account_suspect_count
    FROM (SELECT * FROM bills WHERE consumption_value_m3 < 0) suspect
    ASOF LEFT JOIN (SELECT * FROM bills WHERE consumption_value_m3 >= 0) sound
        ON suspect.account_id = sound.account_id
        AND suspect.billing_period > sound.billing_period""")

CONSUMPTION_SPIKE_ALERTS = _with_billing_views("""
    SELECT account_id, billing_period, service_zone, consumption_value_m3, median_m3
    FROM bills JOIN (
        SELECT account_id, median(consumption_value_m3) AS median_m3
        FROM bills WHERE consumption_value_m3 > 0 GROUP BY ALL HAVING count(*) >= 6
    ) USING (account_id)
    WHERE consumption_value_m3 - 3 * median_m3 > 0.000001""")

ZONE_CONSUMPTION_FORECAST = _with_billing_views(
    """
    SELECT service_zone,
           printf('%04d-%02d', (last_x + ahead - 1) // 12, (last_x + ahead - 1) % 12 + 1)
               AS forecast_period,
           intercept + slope * (last_x + ahead) AS forecast_m3, months_used
    FROM fits, range(1, 4) AS steps(ahead)""",
    points=f"""
        SELECT service_zone, total_consumption_m3 AS y,
               12 * try_cast(billing_period[1:4] AS INT) + try_cast(billing_period[6:7] AS INT) AS x
        FROM zone_months WHERE {is_month("billing_period")} AND total_consumption_m3 IS NOT NULL""",
    fits="""
        SELECT service_zone, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
               max(x) AS last_x, count(*) AS months_used
        FROM points GROUP BY ALL HAVING count(*) >= 6""",
)
