"""Shared helpers for each domain's `sql` module.

Those modules define DuckDB reference queries over views named after the input datasets, favoring
simplicity over scalability. Only the tests use them, to verify job output, so they deliberately
share no code or constants with the jobs.
"""

BLANK_PATTERN = r"[\s\x0B\x85\p{Z}]*"


def with_views(query: str, *views: dict[str, str]) -> str:
    """Build a complete statement by prepending `views` to `query` as CTEs."""
    ctes = {name: body for group in views for name, body in group.items()}
    definitions = ",\n".join(f"{name} AS ({body})" for name, body in ctes.items())
    return f"WITH RECURSIVE {definitions}\n{query}"


def desc_nulls_last(*columns: str) -> str:
    """Return an ORDER BY list that sorts each column descending with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def number(expr: str) -> str:
    """Return SQL that parses `expr` as a finite double, or yields null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def strict_date(expr: str, pattern: str) -> str:
    """Return SQL that parses `expr` as a date, or yields null if it does not round-trip."""
    parsed = f"try_strptime({expr}, '{pattern}')::DATE"
    return f"""CASE WHEN strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0
        THEN {parsed} END"""


def is_month(expr: str) -> str:
    """Return a SQL predicate that checks whether `expr` is exactly a `yyyy-MM` month."""
    return rf"regexp_full_match({expr}, '\d{{4}}-(0[1-9]|1[0-2])')"


def csv_views(table: str) -> dict[str, str]:
    """Return CTEs that parse CSV into `<table>_headers` (`names`) and `<table>_records` (`fields`)."""
    return {
        f"{table}_lines": rf"""
            SELECT file_path, arrived_at,
                   row_number() OVER (PARTITION BY file_path ORDER BY place) AS line_no,
                   [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
                    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                   ] AS fields
            FROM (SELECT file_path, arrived_at, generate_subscripts(lines, 1) AS place,
                         regexp_replace(unnest(lines), '\r$', '') AS line
                  FROM (SELECT *,
                               split(regexp_replace(file_text, '^\x{{FEFF}}', ''), chr(10)) AS lines
                        FROM {table}))
            WHERE NOT regexp_full_match(line, '{BLANK_PATTERN}')""",
        f"{table}_headers": f"""
            SELECT file_path, arrived_at, [lower(name) FOR name IN fields] AS names
            FROM {table}_lines WHERE line_no = 1""",
        f"{table}_records": f"""
            SELECT file_path AS _source_file, arrived_at AS _ingest_ts, names, fields
            FROM {table}_lines JOIN {table}_headers USING (file_path, arrived_at)
            WHERE line_no > 1""",
    }


def csv_field(name: str) -> str:
    """Return SQL that looks up a record's value by lowercase header name."""
    return f"fields[list_position(names, '{name}')]"


def connected_component_views(edges_sql: str) -> dict[str, str]:
    """Return CTEs that map each `member` to a `group_id` in `groups`, given `member`-`token` edges."""
    return {
        "links": edges_sql,
        "reach": """
            SELECT member, member AS reached FROM links
            UNION
            SELECT reach.member, theirs.member
            FROM reach JOIN links ours ON ours.member = reach.reached
                       JOIN links theirs USING (token)""",
        "groups": "SELECT member, min(reached) AS group_id FROM reach GROUP BY ALL",
    }
