"""Date and month parsing and conversion. Results do not depend on the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    try_to_date,
    unix_seconds,
    when,
)

# Fixed-width regex for each supported date format token.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d{2}",
    "dd": r"\d{2}",
}
_MONTH_PATTERN = r"\A\d{4}-(?:0[1-9]|1[0-2])\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, *formats: str) -> Column:
    """Parse a valid date that exactly matches one of the formats, or return null.

    The date must be zero-padded with no surrounding text. Formats may combine `yyyy`, `MM` or
    `MMM`, `dd` and separators.
    """
    return coalesce(
        *(when(text.rlike(_shape(fmt)), try_to_date(text, fmt)) for fmt in formats)
    )


def _shape(date_format: str) -> str:
    tokens = [match.group() for match in re.finditer(r"(.)\1*", date_format)]
    if any(token.isalpha() and token not in _FORMAT_TOKEN_PATTERNS for token in tokens):
        raise ValueError(
            f"{date_format!r} may only combine {', '.join(_FORMAT_TOKEN_PATTERNS)}"
        )
    return (
        r"\A"
        + "".join(
            _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
        )
        + r"\z"
    )


def parse_month(text: Column) -> Column:
    """Return the text if it is exactly a valid `yyyy-MM` month, otherwise null."""
    return when(text.rlike(_MONTH_PATTERN), text)


def date_to_month(date: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return date.cast("string").substr(1, 7)


def month_to_index(text: Column) -> Column:
    """Convert a `yyyy-MM` month to a sequential month index, or null if it is invalid."""
    year = text.substr(1, 4).cast("int")
    month = text.substr(6, 2).cast("int")
    return when(text.rlike(_MONTH_PATTERN), 12 * year + month - 1)


def index_to_month(month_index: Column) -> Column:
    """Convert a month index to `yyyy-MM`. Inverse of `month_to_index`."""
    text = format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)
    return when(month_index.isNotNull(), text)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
