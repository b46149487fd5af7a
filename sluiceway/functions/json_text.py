"""Column expressions for validating and parsing JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    substr,
    transform,
    try_parse_json,
    when,
)

# Disable the non-standard JSON extensions that Spark's parser allows by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Session config for parsing: keys are case-sensitive and duplicate keys are allowed.
JSON_KEY_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_OBJECT_START_PATTERN = r"\A\s*+\{"


def strip_bom(text: Column) -> Column:
    """Strip the leading byte-order mark that some editors add and JSON parsers reject."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is exactly one valid JSON object.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel, which parses as the second element only if there is none.
    """
    wrapped = concat(lit("["), text, lit(',{"_end":"reached"}]'))
    parsed = from_json(wrapped, "array<struct<_end: string>>", STRICT_JSON)
    trailing_values = F.slice(parsed["_end"], 2, 2)
    return text.rlike(_OBJECT_START_PATTERN) & trailing_values.eqNullSafe(
        array(lit("reached"))
    )


def parse_object(text: Column) -> Column:
    """Parse the text as a variant if it satisfies `is_json_object`, otherwise return null.

    Requires the `JSON_KEY_CONF` session config. Validates and parses in one pass, using a sentinel
    array element to detect trailing content.
    """

    def extract_single_value(elements: Column) -> Column:
        is_single_value = (size(elements) == 2) & (
            get(elements, 1).try_cast("string") == "reached"
        )
        return when(is_single_value, get(elements, 0))

    wrapped = try_parse_json(concat(lit("["), text, lit(',"reached"]')))
    parsed = transform(array(wrapped.try_cast("array<variant>")), extract_single_value)[
        0
    ]
    return when(text.rlike(_OBJECT_START_PATTERN), parsed)


def has_array_field(text: Column, key: str) -> Column:
    """Check whether a JSON object has an array of any element type at `key`."""
    return from_json(text, f"`{key}` array<string>", STRICT_JSON)[key].isNotNull()
