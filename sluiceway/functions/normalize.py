"""Normalization of codes, units and missing values across inconsistent sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, upper, when


def normalize_values(
    text: Column,
    aliases_by_code: Mapping[str, Sequence[str]],
    default: str | None = None,
) -> Column:
    """Map text to its canonical code, ignoring case. Aliases must be given in uppercase.

    Null and unrecognized values map to `default`. Omit it to distinguish them from known codes.
    """
    upper_text = upper(text)
    code_exprs = [
        when(upper_text.isin(*aliases), code)
        for code, aliases in aliases_by_code.items()
    ]
    return coalesce(*code_exprs, lit(default))


def convert_units(value: Column, unit: Column, divisors: Mapping[str, float]) -> Column:
    """Convert a value to the base unit, leaving it unchanged if its unit has no exact match."""
    divisor_exprs = [when(unit == code, divisor) for code, divisor in divisors.items()]
    return value / coalesce(*divisor_exprs, lit(1))


def fill_empty(text: Column, default: str) -> tuple[Column, Column]:
    """Fill null or empty text with `default`. Return the result and a flag marking filled rows."""
    is_defaulted = text.isNull() | (text == "")
    return when(is_defaulted, default).otherwise(text), is_defaulted


def has_text(text: Column) -> Column:
    """Check whether the value contains a non-space character; false for null."""
    return text.isNotNull() & (trim(text) != "")
