"""Column expressions for parsing CSV text with a header line and one record per line.

Spark's CSV reader binds fields by position using one schema for all files, so an extra column in
one file silently shifts the others. These expressions let each file be parsed by its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

_NON_WHITESPACE_PATTERN = r"(?U)\S"
_EMPTY_FILE_PATTERN = r"(?U)\A[\s\uFEFF]*+\z"
# Matches an optional BOM and leading blank lines, then the header and its line ending.
_HEADER_PATTERN = r"(?U)\A\uFEFF?(?:\s*\n)?([^\n]*?)\r?(?:\n|\z)"
# Matches a quoted field, or else everything up to the next comma, so malformed quoting still parses.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Use SQL templates: plans repeat these for every column, which is slow to build with the Column API.
_SPLIT_FIELDS_SQL = f"""
    CASE WHEN contains({{0}}, '"') THEN regexp_extract_all({{0}} || ',', '{_FIELD_PATTERN}', 1)
         ELSE split({{0}}, ',') END"""
_UNQUOTE_FIELD_SQL = """
    CASE WHEN {0} IN ('', '""') THEN NULL
         WHEN startswith({0}, '"') AND endswith({0}, '"')
             THEN replace(substr({0}, 2, length({0}) - 2), '""', '"')
         ELSE {0} END"""


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return ~line.rlike(_NON_WHITESPACE_PATTERN)


def is_empty_file(text: Column) -> Column:
    """Check whether a file contains nothing but whitespace or a byte-order mark."""
    return text.rlike(_EMPTY_FILE_PATTERN)


def header_line(text: Column) -> Column:
    """Return the first non-blank line of a file, or a blank string if there is none."""
    return regexp_extract(text, _HEADER_PATTERN, 1)


def split_body_lines(text: Column) -> Column:
    """Split the text after the header on line feeds, keeping blank lines."""
    return split(regexp_replace(text, _HEADER_PATTERN, ""), "\n")


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def field_count(line: Column) -> Column:
    """Count the fields in a line. Commas inside quotes are not delimiters."""
    return regexp_count(concat(line, lit(",")), lit(_FIELD_PATTERN))


def split_fields(column: str) -> Column:
    """Split the CSV line in `column` into raw fields, preserving quotes."""
    return expr(_SPLIT_FIELDS_SQL.format(column))


def unquote_field(field_sql: str) -> Column:
    """Unquote a field given as a SQL expression and unescape doubled quotes; null if empty."""
    return expr(_UNQUOTE_FIELD_SQL.format(field_sql))


def parse_header_names(column: str) -> Column:
    """Parse the header in `column` into lowercase names, in order. Empty names become null."""
    return expr(
        f"transform({_SPLIT_FIELDS_SQL.format(column)}, name -> lower({_UNQUOTE_FIELD_SQL.format('name')}))"
    )
