"""DuckDB reference SQL that tests use to verify the results of the landing queries."""

from sluiceway.plans.finance.sql import PAGE_TEXT_VIEWS, delivered_reports_sql
from sluiceway.plans.sql import BLANK_PATTERN, csv_views, with_views

_CSV_VIEWS = csv_views("billing_files") | csv_views("contractor_files")
_IS_EMPTY = f"regexp_full_match(replace(file_text, chr(65279), ''), '{BLANK_PATTERN}')"

LAND_CONTRACTOR_CSV = with_views(
    f"""
    SELECT contractor_id, work_order_id AS raw_id, zone AS raw_zone, description AS raw_description,
           raw_date, raw_cost, _source_file
    FROM ({delivered_reports_sql("ABC")})""",
    csv_views("contractor_files"),
)

CSV_SCHEMA_DRIFT = with_views(
    """
    SELECT folder, column_name, count(*) AS files_with,
           max(folder_files) - count(*) AS files_without,
           min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
           count(DISTINCT list_position(names, column_name)) AS position_count
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers) GROUP BY ALL""",
    _CSV_VIEWS,
    {
        "headers": """
            SELECT *, split_part(file_path, '/', 1) AS folder,
                   count(*) OVER (PARTITION BY folder) AS folder_files
            FROM (FROM billing_files_headers UNION ALL FROM contractor_files_headers)"""
    },
)

_CSV_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{table}', file_path,
           CASE WHEN {_IS_EMPTY} THEN 'empty_file' WHEN ragged > 0 THEN 'ragged_records' END, ragged
    FROM {table} LEFT JOIN (
        SELECT _source_file AS file_path, count(*) AS ragged FROM {table}_records
        WHERE len(fields) <> len(names) GROUP BY ALL) USING (file_path)"""
    for table in ("billing_files", "contractor_files")
)

LANDING_QUARANTINE = with_views(
    f"""
    SELECT * FROM (
        SELECT 'erp_files' AS source_table, file_path,
               CASE WHEN {_IS_EMPTY} THEN 'empty_file'
                    WHEN page IS NULL THEN 'unparseable_page'
                    WHEN json_type(page, 'data') IS DISTINCT FROM 'ARRAY' THEN 'missing_data'
               END AS _dq_reason,
               NULL::BIGINT AS bad_records
        FROM page_texts
        UNION ALL {_CSV_CHECKS})
    WHERE _dq_reason IS NOT NULL""",
    _CSV_VIEWS,
    PAGE_TEXT_VIEWS,
)
