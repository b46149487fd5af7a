"""DuckDB reference SQL that gives the tests the expected results of the cross-domain queries."""

from sluiceway.plans.billing import sql as billing
from sluiceway.plans.finance import sql as finance
from sluiceway.plans.sql import strict_date, is_month, number, with_views

_TABLES = (
    ("dim_customer_account", "silver", billing.DIM_CUSTOMER_ACCOUNT),
    ("pii_customer", "silver", billing.PII_CUSTOMER),
    ("reject_customer_raw", "silver", billing.REJECT_CUSTOMER_RAW),
    ("billing_transaction", "silver", billing.BILLING_TRANSACTION),
    ("reject_billing_transaction", "silver", billing.REJECT_BILLING_TRANSACTION),
    ("fct_consumption_billing", "gold", billing.FCT_CONSUMPTION_BILLING),
    ("invoice_header", "silver", finance.INVOICE_HEADER),
    ("reject_invoice", "silver", finance.REJECT_INVOICE),
    ("invoice_line_item", "silver", finance.INVOICE_LINE_ITEM),
    ("dim_vendor", "silver", finance.DIM_VENDOR),
    ("contractor_workorder", "silver", finance.CONTRACTOR_WORKORDER),
    ("reject_contractor_workorder", "silver", finance.REJECT_CONTRACTOR_WORKORDER),
    ("fct_spend", "gold", finance.FCT_SPEND),
)

REBUILD_ALL_TABLES_JOB = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{layer}' AS layer, count(*) AS row_count FROM ({query})"
    for name, layer, query in _TABLES
)

ROUTING_BALANCE = with_views(
    """
    SELECT source, outcome, count(*) AS record_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (SELECT 'billing' AS source, outcome FROM routed
          UNION ALL
          SELECT 'invoice', if(invoice_id IS NULL, 'missing_invoice_id', 'accepted') FROM elements
          UNION ALL
          SELECT 'workorder', coalesce(_dq_reason, 'accepted') FROM reports)
    GROUP BY source, outcome""",
    billing.BILLING_VIEWS,
    finance.FINANCE_VIEWS,
)

ZONE_MONTH_BILLED_VS_SPEND = with_views(
    f"""
    SELECT zone, year_month, sum(billed) AS total_billed, sum(total) AS erp_spend,
           sum(cost_sgd) AS contractor_spend
    FROM (SELECT service_zone AS zone, {number("amount_billed")} AS billed,
                 if({is_month("billing_period")}, billing_period, NULL) AS year_month FROM bills
          UNION ALL BY NAME
          SELECT site_zone AS zone, total,
                 strftime({strict_date("invoice_date", "%Y-%m-%d")}, '%Y-%m') AS year_month FROM invoices
          UNION ALL BY NAME
          SELECT zone, cost_sgd, strftime(completion_date, '%Y-%m') AS year_month FROM work_orders)
    GROUP BY ALL""",
    billing.BILLING_VIEWS,
    finance.FINANCE_VIEWS,
)

LANDING_DELAY_PROFILE = with_views(
    f"""
    SELECT source, months_late, count(*) AS record_count,
           sum(count(*)) OVER (PARTITION BY source ORDER BY months_late)
               / sum(count(*)) OVER (PARTITION BY source) AS share_landed
    FROM (SELECT source,
                 date_diff('month', about, make_timestamp(epoch_us(_ingest_ts))::DATE)::INT
                     AS months_late
          FROM (SELECT 'billing' AS source, _ingest_ts,
                       try_cast(billing_period || '-01' AS DATE) AS about
                FROM billing_raw WHERE account_id IS NOT NULL AND {is_month("billing_period")}
                UNION ALL
                SELECT 'invoice', _ingest_ts, {strict_date("invoice_date", "%Y-%m-%d")} FROM invoices
                UNION ALL
                SELECT 'workorder', _ingest_ts, completion_date FROM work_orders))
    WHERE months_late IS NOT NULL GROUP BY source, months_late""",
    finance.FINANCE_VIEWS,
)

DIM_ZONE = with_views(
    """
    SELECT raw_zone,
           if(zone IS NULL, NULL, first(raw_zone) OVER (PARTITION BY zone ORDER BY -uses, raw_zone))
               AS zone_name,
           count(zone) OVER (PARTITION BY zone) AS spelling_count,
           bill_count, invoice_count, workorder_count
    FROM (SELECT raw_zone, count(*) AS uses, count(bill) AS bill_count,
                 count(invoice) AS invoice_count, count(work) AS workorder_count,
                 nullif(translate(trim(raw_zone, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz'), '') AS zone
          FROM (SELECT service_zone AS raw_zone, 1 AS bill FROM bills
                UNION ALL BY NAME SELECT site_zone AS raw_zone, 1 AS invoice FROM invoices
                UNION ALL BY NAME SELECT zone AS raw_zone, 1 AS work FROM work_orders)
          GROUP BY raw_zone)""",
    billing.BILLING_VIEWS,
    finance.FINANCE_VIEWS,
)
