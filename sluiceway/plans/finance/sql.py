"""DuckDB reference SQL for the finance queries, used by tests to compute expected results."""

from sluiceway.plans.sql import (
    BLANK_PATTERN,
    csv_field,
    csv_views,
    strict_date,
    desc_nulls_last,
    connected_component_views,
    number,
    with_views,
)

# Each contractor's CSV header names for id, zone, description, date and cost.
_HEADERS = {
    "A": "work_order_id site_location work_description date_completed cost_sgd",
    "B": "wo_number location desc completiondate amount",
    "C": "id loc_id notes completed_on charge",
    "D": "ref_no area job_summary finished total_charge",
}
_REPORT_COLUMNS = """(work_order_id, zone, description, raw_date, raw_cost, contractor_id,
    _source_file, _ingest_ts)"""
_INVOICES_TYPE = """[{
    "invoice_id": "VARCHAR", "cost_center": "VARCHAR", "site_zone": "VARCHAR",
    "currency": "VARCHAR", "invoice_date": "VARCHAR", "project_code": "VARCHAR",
    "vendor": {"id": "VARCHAR", "name": "VARCHAR"},
    "line_items": [{
        "line_no": "BIGINT", "description": "VARCHAR", "qty": "BIGINT", "unit_cost": "DOUBLE"
    }]
}]"""
_FIRST_RUN = "regexp_extract(raw_cost, '[0-9.]+')"

PAGE_TEXT_VIEWS = {
    "page_texts": rf"""
        SELECT file_path, arrived_at, file_text,
               CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') THEN text END AS page
        FROM (SELECT *, regexp_replace(file_text, '^\x{{FEFF}}', '') AS text FROM erp_files)"""
}


def delivered_reports_sql(contractor_ids: str) -> str:
    """Build a SELECT that unions the given contractors' CSV records in a common column order."""
    selects = " UNION ALL ".join(
        f"""SELECT {", ".join(map(csv_field, _HEADERS[contractor_id].split()))}, '{contractor_id}',
                   _source_file, _ingest_ts
            FROM contractor_files_records
            WHERE starts_with(_source_file, 'land_contractor_{contractor_id.lower()}/')"""
        for contractor_id in contractor_ids
    )
    return f"SELECT * FROM ({selects}) AS delivered{_REPORT_COLUMNS}"


_DELIVERED_VIEWS = (
    csv_views("contractor_files")
    | PAGE_TEXT_VIEWS
    | {
        "new_reports": delivered_reports_sql("ABC"),
        "new_pages": f"""
            SELECT file_path AS _source_file, arrived_at AS _ingest_ts,
                   from_json(page -> 'data', '{_INVOICES_TYPE}') AS data
            FROM page_texts WHERE NOT regexp_full_match(file_text, '{BLANK_PATTERN}')""",
    }
)
_LANDED_VIEWS = {
    "old_pages": "SELECT _source_file, _ingest_ts, data FROM erp_invoice_raw",
    "old_reports": f"""
        SELECT * FROM (
            SELECT work_order_id, site_location, work_description, date_completed, cost_sgd,
                   contractor_id, _source_file, _ingest_ts FROM contractor_a_raw
            UNION ALL
            SELECT wo_number, location, desc_text, completiondate, amount,
                   contractor_id, _source_file, _ingest_ts FROM contractor_b_raw
            UNION ALL
            SELECT id, loc_id, notes, completed_on, charge,
                   contractor_id, _source_file, _ingest_ts FROM contractor_c_raw
        ) AS landed{_REPORT_COLUMNS}""",
}


def _finance_views(pages: str, reports: str) -> dict[str, str]:
    return {
        "elements": f"""
            SELECT _source_file, _ingest_ts, invoice_position::INT AS invoice_position,
                   invoice.invoice_id, invoice.cost_center, invoice.vendor.id AS vendor_id,
                   invoice.vendor.name AS vendor_name, invoice.site_zone, invoice.invoice_date,
                   invoice.project_code, coalesce(nullif(invoice.currency, ''), 'SGD') AS currency,
                   coalesce(invoice.currency, '') = '' AS currency_is_inferred, invoice.line_items,
                   list_sum([line.qty * line.unit_cost FOR line IN invoice.line_items]) AS total
            FROM (SELECT _source_file, _ingest_ts, unnest(data) AS invoice,
                         generate_subscripts(data, 1) AS invoice_position FROM {pages})""",
        "invoices": "SELECT * FROM elements WHERE invoice_id IS NOT NULL",
        "latest_invoices": f"""
            SELECT *, count(*) OVER (PARTITION BY invoice_id) AS versions FROM invoices
            QUALIFY row_number() OVER (PARTITION BY invoice_id
                ORDER BY {desc_nulls_last("_ingest_ts", "_source_file", "invoice_position")}) = 1""",
        "lines": """
            SELECT invoice_id, line_position::INT AS line_position, line.line_no, line.description,
                   line.qty, line.unit_cost, line.qty * line.unit_cost AS line_total,
                   _source_file, invoice_position
            FROM (SELECT invoice_id, _source_file, invoice_position, unnest(line_items) AS line,
                         generate_subscripts(line_items, 1) AS line_position FROM invoices)""",
        "reports": f"""
            SELECT *,
                   CASE contractor_id WHEN 'A' THEN {strict_date("raw_date", "%Y-%m-%d")}
                                      WHEN 'B' THEN {strict_date("raw_date", "%d/%m/%Y")}
                                      WHEN 'C' THEN {strict_date("raw_date", "%Y/%m/%d")}
                                      WHEN 'D' THEN {strict_date("raw_date", "%m-%d-%Y")}
                   END AS completion_date,
                   if(contractor_id IN ('C', 'D'), {number(_FIRST_RUN)}, {number("raw_cost")})
                       AS cost_sgd,
                   CASE WHEN work_order_id IS NULL THEN 'missing_work_order_id'
                        WHEN completion_date IS NULL THEN 'unparseable_completion_date'
                        WHEN cost_sgd IS NULL THEN 'unparseable_cost' END AS _dq_reason
            FROM {reports}""",
        "work_orders": """
            SELECT work_order_id, zone, description, completion_date, cost_sgd, contractor_id,
                   _source_file, _ingest_ts
            FROM reports WHERE _dq_reason IS NULL""",
        "contractor_totals": """
            SELECT zone, contractor_id, sum(cost_sgd) AS contractor_spend,
                   count(*) AS workorder_count
            FROM work_orders GROUP BY ALL""",
    }


def _union_unseen_files(kind: str) -> str:
    return f"""(SELECT * FROM old_{kind} UNION ALL SELECT * FROM new_{kind}
                WHERE _source_file NOT IN (SELECT _source_file FROM old_{kind}))"""


FINANCE_VIEWS = _LANDED_VIEWS | _finance_views("old_pages", "old_reports")


def _with_finance_views(query: str, **views: str) -> str:
    return with_views(query, FINANCE_VIEWS, views)


_SPEND = """
    SELECT * FROM (SELECT site_zone AS zone, project_code, sum(line_total) AS erp_spend
                   FROM invoices JOIN lines USING (invoice_id) GROUP BY ALL)
    FULL JOIN contractor_totals USING (zone)"""

FCT_SPEND = _with_finance_views(_SPEND)

FINANCE_SPEND_JOB = with_views(
    _SPEND, _DELIVERED_VIEWS, _finance_views("new_pages", "new_reports")
)

FINANCE_INCREMENTAL_RUN = with_views(
    _SPEND,
    _DELIVERED_VIEWS,
    _LANDED_VIEWS,
    _finance_views(_union_unseen_files("pages"), _union_unseen_files("reports")),
)

ONBOARD_CONTRACTOR = with_views(
    """
    SELECT contractor_id, work_order_id, zone, description, completion_date, cost_sgd, _dq_reason,
           _source_file
    FROM reports""",
    _DELIVERED_VIEWS | {"new_reports": delivered_reports_sql("ABCD")},
    _finance_views("new_pages", "new_reports"),
)

INVOICE_HEADER = _with_finance_views("""
    SELECT invoice_id, cost_center, vendor_id, vendor_name, site_zone, invoice_date, project_code,
           currency, currency_is_inferred
    FROM invoices""")

REJECT_INVOICE = _with_finance_views("""
    SELECT cost_center, vendor_id, vendor_name, site_zone, invoice_date, project_code,
           'missing_invoice_id' AS _dq_reason, _source_file, _ingest_ts
    FROM elements WHERE invoice_id IS NULL""")

INVOICE_LINE_ITEM = _with_finance_views(
    "SELECT invoice_id, line_no, description, qty, unit_cost, line_total FROM lines"
)

DIM_VENDOR = _with_finance_views("SELECT DISTINCT vendor_id, vendor_name FROM invoices")

CONTRACTOR_WORKORDER = _with_finance_views("SELECT * FROM work_orders")

REJECT_CONTRACTOR_WORKORDER = _with_finance_views("""
    SELECT zone, description, contractor_id, _dq_reason, _source_file, _ingest_ts
    FROM reports WHERE _dq_reason IS NOT NULL""")

SPEND_BY_SOURCE = _with_finance_views(
    """
    SELECT 'erp' AS source, site_zone AS zone, project_code, NULL::VARCHAR AS contractor_id,
           sum(total) AS spend
    FROM invoices WHERE len(line_items) > 0 GROUP BY site_zone, project_code
    UNION ALL
    SELECT 'contractor', zone, NULL, contractor_id, contractor_spend FROM contractor_totals"""
)

SPEND_DEDUPLICATED = _with_finance_views("""
    SELECT site_zone AS zone, project_code, count(*) AS invoice_count,
           sum(versions - 1)::BIGINT AS superseded_count, sum(total) AS erp_spend
    FROM latest_invoices GROUP BY ALL""")

SPEND_BY_CURRENCY = _with_finance_views("""
    SELECT site_zone AS zone, currency, count(*) AS invoice_count,
           count(*) FILTER (currency_is_inferred) AS inferred_invoices,
           sum(total) AS spend, sum(total) FILTER (currency_is_inferred) AS inferred_spend
    FROM invoices GROUP BY ALL""")

SPEND_ZONE_PROJECT_TOTALS = _with_finance_views(
    """
    SELECT total_level, total_label, coalesce(erp, 0) AS erp_spend,
           coalesce(contractor, 0) AS contractor_spend, erp_spend + contractor_spend AS total_spend
    FROM (SELECT 'zone', zone, sum(erp), sum(contractor) FROM amounts GROUP BY zone
          UNION ALL
          SELECT 'project', project_code, sum(total), 0 FROM invoices GROUP BY project_code
          UNION ALL
          SELECT 'all', NULL, sum(erp), sum(contractor) FROM amounts
    ) AS totals(total_level, total_label, erp, contractor)""",
    amounts="""
        SELECT site_zone AS zone, total AS erp, NULL::DOUBLE AS contractor FROM invoices
        UNION ALL
        SELECT zone, NULL, cost_sgd FROM work_orders""",
)

CONTRACTOR_RANKING_BY_ZONE = _with_finance_views("""
    SELECT zone, contractor_id, workorder_count, contractor_spend,
           workorder_count / sum(workorder_count) OVER (PARTITION BY zone) AS work_share,
           rank() OVER (PARTITION BY zone ORDER BY workorder_count DESC)::INT AS work_rank
    FROM contractor_totals""")

INVOICE_TOTALS = _with_finance_views("""
    SELECT _source_file, invoice_position, invoice_id, coalesce(len(line_items), 0) AS line_count,
           coalesce(len([1 FOR line IN line_items IF line.qty * line.unit_cost IS NULL]), 0)
               AS unpriced_lines,
           total AS invoice_total
    FROM invoices""")

_VENDOR_PAIRS = """
    SELECT vendor_id, vendor_name, count(*) AS invoice_count FROM invoices
    WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL GROUP BY ALL"""

VENDOR_SPEND_SUMMARY = _with_finance_views(
    """
    SELECT vendor_id, currency, usual_name AS vendor_name, count(*) AS invoice_count,
           count(DISTINCT project_code) AS project_count, sum(total) AS spend
    FROM invoices LEFT JOIN (
        SELECT vendor_id, first(vendor_name ORDER BY invoice_count DESC, vendor_name) AS usual_name
        FROM pairs GROUP BY ALL) USING (vendor_id)
    GROUP BY vendor_id, currency, usual_name""",
    pairs=_VENDOR_PAIRS,
)

VENDOR_CONFLICTS = _with_finance_views(
    """
    SELECT *, count(*) OVER (PARTITION BY vendor_id) AS names_of_id,
           count(*) OVER (PARTITION BY vendor_name) AS ids_of_name
    FROM pairs QUALIFY names_of_id > 1 OR ids_of_name > 1""",
    pairs=_VENDOR_PAIRS,
)

VENDOR_IDENTITY_GROUPS = _with_finance_views(
    """
    SELECT member AS vendor_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM groups""",
    **connected_component_views("""
        SELECT DISTINCT vendor_id AS member, nullif(lower(trim(vendor_name, ' ')), '') AS token
        FROM invoices WHERE vendor_id IS NOT NULL"""),
)

GRAIN_VIOLATIONS = _with_finance_views("""
    SELECT *, count(*) AS row_count
    FROM (SELECT 'invoice_line_item' AS table_name, invoice_id AS key_id, line_no FROM lines
          UNION ALL SELECT 'invoice_header', invoice_id, NULL FROM invoices
          UNION ALL SELECT 'contractor_workorder', work_order_id, NULL FROM work_orders)
    GROUP BY ALL HAVING count(*) > 1""")

ERP_EXTRACT_COMPLETENESS = """
    SELECT extract_id, file_count, expected_pages,
           if(expected_pages < 0, 0, expected_pages)
               - len([1 FOR page IN list_distinct(pages) IF page BETWEEN 1 AND expected_pages])
               AS missing_pages,
           len([1 FOR page IN list_distinct(pages)
                IF len([1 FOR other IN pages IF other = page]) > 1]) AS repeated_pages,
           miscounted_files
    FROM (SELECT meta.extract_id, count(*) AS file_count, max(meta.total_pages) AS expected_pages,
                 list(meta.page) AS pages,
                 count(*) FILTER (meta.record_count <> coalesce(len(data), 0)) AS miscounted_files
          FROM erp_invoice_raw GROUP BY ALL)"""

WORKORDER_COST_AUDIT = rf"""
    SELECT id AS work_order_id, charge, {number(_FIRST_RUN)} AS booked_cost,
           CASE WHEN len(runs) = 1
                 AND regexp_full_match(runs[1], '-?(\d+|\d{{1,3}}(,\d{{3}})+)(\.\d+)?')
                THEN replace(runs[1], ',', '')::DOUBLE END AS careful_cost,
           _source_file
    FROM (SELECT *, charge AS raw_cost, regexp_extract_all(charge, '-?[.,]*\d[\d.,]*') AS runs
          FROM contractor_c_raw)
    WHERE booked_cost IS DISTINCT FROM careful_cost"""

WORKORDER_QUARANTINE_REPLAY = _with_finance_views(
    f"""
    SELECT * EXCLUDE (_source_file),
           work_order_id IS NOT NULL AND completion_date IS NOT NULL AND cost_sgd IS NOT NULL
               AS is_recovered,
           _source_file
    FROM (SELECT contractor_id, work_order_id, raw_date, raw_cost, _dq_reason,
                 coalesce({strict_date("bare_date", "%Y-%m-%d")}, {strict_date("bare_date", "%d/%m/%Y")},
                          {strict_date("bare_date", "%Y/%m/%d")}) AS completion_date,
                 coalesce(cost_sgd, {number("bare_cost")}) AS cost_sgd, _source_file
          FROM stripped)""",
    stripped=r"""
        SELECT *, trim(raw_date, ' ') AS bare_date,
               array_to_string(list_transform(pieces, lambda piece, place:
                   if(place = 1 OR regexp_matches(piece, '^\d{3}(\D|$)'), piece, ',' || piece)
               ), '') AS bare_cost
        FROM (SELECT *, split(raw_cost.replace('approx.', '').replace('SGD', '').replace('S$', '')
                              .replace('$', '').replace(' ', ''), ',') AS pieces
              FROM reports WHERE _dq_reason IS NOT NULL)""",
)

STREAM_INVOICE_UPSERT = _with_finance_views("""
    SELECT * EXCLUDE (invoice_position)
    FROM lines SEMI JOIN latest_invoices USING (_source_file, invoice_position)""")

_REPORT_ORDER = (
    "_ingest_ts _source_file completion_date cost_sgd zone description contractor_id"
)

STREAM_WORKORDER_UPSERT = _with_finance_views(f"""
    SELECT * FROM work_orders
    QUALIFY row_number() OVER (PARTITION BY work_order_id
        ORDER BY {desc_nulls_last(*_REPORT_ORDER.split())}) = 1""")

INVOICE_REVISIONS = _with_finance_views(
    """
    SELECT invoice_id, versions AS version_count, earliest.total AS first_total,
           latest.total AS final_total,
           coalesce(abs(final_total - first_total) >= 0.005,
                    (first_total IS NULL) <> (final_total IS NULL)) AS total_changed,
           earliest.site_zone IS DISTINCT FROM latest.site_zone AS zone_changed,
           earliest.project_code IS DISTINCT FROM latest.project_code AS project_changed,
           latest._source_file
    FROM earliest JOIN latest_invoices latest USING (invoice_id)
    WHERE total_changed OR zone_changed OR project_changed""",
    earliest="""
        SELECT * FROM invoices QUALIFY row_number() OVER (
            PARTITION BY invoice_id ORDER BY _ingest_ts, _source_file, invoice_position) = 1""",
)

INVOICE_PRICE_OUTLIERS = _with_finance_views("""
    SELECT _source_file, invoice_position, line_position, invoice_id, description, currency,
           unit_cost,
           median(unit_cost) OVER (PARTITION BY description, currency) AS median_unit_cost
    FROM lines JOIN invoices USING (_source_file, invoice_position, invoice_id)
    WHERE description IS NOT NULL AND unit_cost > 0 AND NOT isnan(unit_cost)
    QUALIFY unit_cost - 2 * median_unit_cost >= 0.005""")
