"""Tests for column expressions, using synthetic malformed values and PII."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, lit, size, struct

from sluiceway.functions import csv_text, dates, identity, json_text, normalize, numbers
from sluiceway.functions.quoting import quote_name, quote_literal
from tests.comparing import create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression's result for each input string."""

    def check_cases(build_expr, cases):
        df = create_df(spark, zip(cases), "text string")
        assert dict(df.select("text", build_expr(col("text"))).collect()) == cases

    return check_cases


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"5": 5, " 5 ": 5, "+7": 7, "-.75": -0.75, "380.": 380, "2E-2": 0.02}
    invalid = [
        None,
        "",
        ".",
        "1e",
        "1 2",
        "\t8",
        "8\n",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
    ]
    check(
        numbers.parse_number,
        valid | dict.fromkeys([*invalid, "0x1p3", "1,250.5", "１２"]),
    )


def test_first_number_parses_first_run_of_digits_and_dots(check):
    valid = {"SGD 45.50": 45.5, "$1,234.50": 1, "-50.00": 50, "1e3": 1, "380.": 380}
    check(
        numbers.first_number,
        valid | dict.fromkeys([None, "approx. 45", "1.2.3", "9" * 400]),
    )


def test_sole_amount_parses_signs_and_separators_and_rejects_ambiguous_input(check):
    valid = {
        "$1,234.50": 1234.5,
        "SGD -50.00": -50,
        "approx. 45": 45,
        "45 incl. tax": 45,
    }
    check(
        numbers.sole_amount,
        valid | dict.fromkeys(["12,34", "2 x 80", "2e3", ".75", "5."]),
    )


def test_undecorated_number_strips_currency_formatting(check):
    cases = {"approx. S$1,234.50": 1234.5, "SGD - 5": -5, "12,34": None, "1,2345": None}
    check(numbers.undecorated_number, cases)


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid = [
        None,
        "29/02/2023",
        "5/1/2024",
        "2024-01-05",
        " 05/01/2024",
        "05/01/2024 10:00",
    ]
    cases = {"29/02/2024": date(2024, 2, 29)} | dict.fromkeys([*invalid, "01/01/0000"])
    check(lambda text: dates.parse_date(text, "dd/MM/yyyy"), cases)


def test_parse_date_accepts_multiple_formats(check):
    cases = {
        "2024-01-05": date(2024, 1, 5),
        "05 Jan 2024": date(2024, 1, 5),
        "05.01.2024": None,
    }
    check(lambda text: dates.parse_date(text, "yyyy-MM-dd", "dd MMM yyyy"), cases)


def test_parse_date_raises_on_unsupported_format(spark):
    with pytest.raises(ValueError, match="may only combine"):
        dates.parse_date(lit(""), "d/M/yy")


def test_month_index_crosses_year_boundary(check):
    cases = {"2024-12": "2025-01", "2024-01": "2024-02"}
    cases |= dict.fromkeys([None, "2024-13", "2024-1", "0000-00", "2024-05\n"])
    check(lambda text: dates.index_to_month(dates.month_to_index(text) + 1), cases)


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Singapore"})
    df = create_df(spark, [[datetime(2024, 1, 31, 23, 59, tzinfo=UTC)]], "at timestamp")
    assert df.select(dates.to_utc_date(col("at"))).first()[0] == date(2024, 1, 31)


def test_normalize_values_is_case_insensitive_and_does_not_trim(check):
    aliases = {"PAID": ["PAID"], "PENDING": ["PEND", "PENDING"]}
    cases = {
        "paid": "PAID",
        "Pend": "PENDING",
        "Paid ": "OTHER",
        "": "OTHER",
        None: "OTHER",
    }
    check(lambda text: normalize.normalize_values(text, aliases, "OTHER"), cases)
    check(
        lambda text: normalize.normalize_values(text, aliases),
        {"paid": "PAID", "x": None},
    )


def test_convert_units_requires_exact_unit_match(check):
    cases = {"L": 1.5, "l": 1500, "m3": 1500, None: 1500}
    check(lambda unit: normalize.convert_units(lit(1500.0), unit, {"L": 1000}), cases)


def test_fill_empty_replaces_only_nulls_and_empty_strings(check):
    cases = {
        None: ("SGD", True),
        "": ("SGD", True),
        " ": (" ", False),
        "usd": ("usd", False),
    }
    check(lambda text: struct(*normalize.fill_empty(text, "SGD")), cases)


def test_csv_fields_round_trip(spark):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('0a ,"\\é', k=rng.randrange(5))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        cases[buffer.getvalue()] = [field or None for field in fields]
    lines_df = create_df(spark, zip(cases), "line string")
    lines_df = lines_df.withColumn("fields", csv_text.split_fields("line"))
    values = array(*(csv_text.unquote_field(f"fields[{index}]") for index in range(4)))
    assert dict(lines_df.select("line", values).collect()) == cases


def test_csv_splitting_handles_long_fields_and_unclosed_quotes(check):
    cases = {'1,"' + 'a"",' * 50_000 + '",3': 3, '1,"open,3': 3, ",,": 3}
    check(lambda _: size(csv_text.split_fields("text")), cases)
    check(csv_text.field_count, cases)


def test_header_is_first_non_blank_line(check):
    check(
        csv_text.header_line,
        {"\ufeff \r\n\nA,b \r\n1,2": "A,b ", "Only": "Only", "": ""},
    )
    check(lambda _: csv_text.parse_header_names("text"), {'"A",,b ': ["a", None, "b "]})


def test_is_json_object_accepts_only_well_formed_objects(check):
    valid = json.dumps({"a": [1, {"b": "}"}], "_end": None}, indent=1)
    invalid = [valid[:length] for length in range(len(valid))]
    invalid += [valid + suffix for suffix in ("x", "}", "]", ",", ",{}", valid)]
    invalid += ["null", "[{}]", "{'a': 1}", '{"a": NaN}', '{"a": 01}']
    check(
        json_text.is_json_object,
        dict.fromkeys(invalid, False) | {valid: True, " {}\n": True},
    )


def test_pii_is_normalized_for_matching(check):
    names = ["Ada Vell", "VELL, Ada", 'Adá "Zix" Vell', " ada  vell. "]
    check(
        identity.comparable_name,
        dict.fromkeys(names, "ada vell") | {"N/A": None, "": None},
    )
    addresses = ["1 Mill Road, #01-02", "1 MILL RD 1-2 (rear gate)"]
    check(identity.comparable_address, dict.fromkeys(addresses, "1 mill rd 1 2"))
    phones = dict.fromkeys(
        ["0123-4567", "+999 0123 4567", "01234567 ext. 9"], "01234567"
    )
    check(identity.comparable_phone, phones | dict.fromkeys(["123", "00000000", None]))


def test_quoted_identifiers_and_literals_round_trip(spark):
    text = "it's a `b`.c \\"
    assert (
        spark.sql(f"SELECT {quote_literal(text)} AS {quote_name(text)}").first()[text]
        == text
    )
