"""Numeric parsers, from strict to lenient. Unparseable text returns null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

# A plain cast would also accept NaN, Infinity, 1d, hexadecimal floats and surrounding tabs.
_DECIMAL_CHARACTERS = "0123456789.-+eE "
_NUMERIC_RUN_PATTERN = r"[\d.]+"
# This many digits cannot overflow a double, so most values skip the overflow check's second parse.
_MAX_SAFE_DIGITS = 308
_SINGLE_AMOUNT_PATTERN = (
    r"\A\D*?(-?(?<![.,])(?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d++)?)(?![.,])\D*+\z"
)
_THOUSANDS_SEPARATOR_PATTERN = r",(?=\d{3}(?!\d))"

# Tokens to strip from manually entered amounts, in removal order.
_AMOUNT_NOISE_TOKENS = ("approx.", "SGD", "S$", "$", " ")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    number = text.try_cast("double")
    has_only_decimal_chars = ltrim(text, lit(_DECIMAL_CHARACTERS)) == ""
    return when(has_only_decimal_chars & (F.abs(number) < math.inf), number)


def first_number(text: Column) -> Column:
    """Parse the first run of digits and dots: `SGD 45.50` gives 45.5, but `$1,234.50` gives 1."""
    number = regexp_extract(text, _NUMERIC_RUN_PATTERN, 0).try_cast("double")
    return when((octet_length(text) <= _MAX_SAFE_DIGITS) | (number < math.inf), number)


def sole_amount(text: Column) -> Column:
    """Parse the only number in the text, allowing a sign and thousands separators.

    Text with multiple numbers (`2 x 80`) or an ambiguous one (`12,34`) returns null.
    """
    amount = regexp_extract(text, _SINGLE_AMOUNT_PATTERN, 1)
    return parse_number(replace(amount, lit(",")))


def undecorated_number(text: Column) -> Column:
    """Parse a number after stripping currency symbols, spaces and thousands separators."""
    for token in _AMOUNT_NOISE_TOKENS:
        text = replace(text, lit(token))
    return parse_number(regexp_replace(text, _THOUSANDS_SEPARATOR_PATTERN, ""))
