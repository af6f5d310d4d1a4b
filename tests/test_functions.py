import math
import re
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmill.functions import contacts, readings, text, times
from tests import support
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def assert_parses(spark, parser, cases):
    assert dict(zip(cases, evaluate(spark, parser, list(cases)))) == cases


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with support.settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_strict_integer_parsing(spark, any_ansi_mode):
    valid = {
        "7": 7,
        "007": 7,
        "+7": 7,
        "\u00a0-7\t": -7,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "7.0",
        "1e3",
        "abc",
        "",
        " ",
        "7 7",
        "٧",
        "\x017",
        "7L",
        "9223372036854775808",
        None,
    ]
    assert_parses(spark, readings.strict_integer, valid | dict.fromkeys(invalid))


def test_lenient_integer_parsing_is_exact(spark, any_ansi_mode):
    valid = {
        "7.0": 7,
        "7.": 7,
        "1e3": 1000,
        ".5e1": 5,
        "-120e-1": -12,
        "-0.0": 0,
        "0e99999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "1" + "0" * 60 + "e-60": 1,
    }
    invalid = [
        "1.5",
        "0.95",
        "1e-400",
        "1e-99999999",
        "1e99999999",
        "1e19",
        "1." + "0" * 60 + "1",
        ".",
        "e1",
        None,
    ]
    assert_parses(spark, readings.lenient_integer, valid | dict.fromkeys(invalid))


def test_number_parsing_accepts_only_finite_decimal_literals(spark, any_ansi_mode):
    valid = {"12": 12.0, "-.5": -0.5, "1.5e+03": 1500.0, " 5.\n": 5.0, "1e-999": 0.0}
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "1f",
        "0x10",
        "1,200.50",
        "$5",
        "-",
        "",
        None,
    ]
    assert_parses(spark, readings.number, valid | dict.fromkeys(invalid))
    assert_parses(spark, readings.money, {"3": 3.0, "NaN": 0.0, None: 0.0})


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[019]{0,21}\.?[05]{0,3}([eE][+-]?[012]{0,2})?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_numeric_parsers_match_exact_arithmetic(spark, values):
    def parse_fraction(value):
        return (
            Fraction(value)
            if re.fullmatch(r" ?[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value)
            else None
        )

    numbers = [parse_fraction(value) for value in values]
    expected_ints = [
        n if n is not None and n.denominator == 1 and -(2**63) <= n < 2**63 else None
        for n in numbers
    ]
    expected_floats = [
        float(v) if n is not None and math.isfinite(float(v)) else None
        for v, n in zip(values, numbers)
    ]
    assert evaluate(spark, readings.lenient_integer, values) == expected_ints
    assert evaluate(spark, readings.number, values) == expected_floats


def test_timestamp_parsing(spark, any_ansi_mode):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30\t": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:01Z": datetime(2024, 3, 10, 2, 30, 1),
        "2024-03-10T02:30:01.9999999999-23:59": datetime(2024, 3, 10, 2, 30, 1, 999999),
        "0001-01-01": datetime.min,
    }
    invalid = [
        "2023-02-29",
        "2024",
        "2024-1-1",
        "2024-01-01T",
        "2024-01-01 24:00",
        "2024-01-01 10:00:60",
        "2024-01-01Z",
        "2024-01-01 10:00Z",
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00:00 UTC",
        "0000-01-01",
        "01/02/2024",
        "",
        None,
    ]
    assert_parses(spark, readings.instant, valid | dict.fromkeys(invalid))


def test_timestamp_parsing_with_explicit_format(spark):
    cases = {
        " 03/04/2024": datetime(2024, 3, 4),
        "03/10/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    cases |= dict.fromkeys(
        [
            "3/4/2024",
            "02/30/2024",
            "03.04.2024",
            "03/04/2024 10:00",
            "03/04/2024T10:00:00",
            None,
        ]
    )
    assert_parses(
        spark,
        lambda value: times.parse_timestamp_with_format(value, "MM/DD/YYYY"),
        cases,
    )


def test_boolean_parsing(spark):
    assert_parses(
        spark,
        readings.flag,
        {"TRUE": True, "yes": True, "1": True, "y": False, "1.0": False, None: False},
    )
    assert_parses(
        spark,
        readings.truthy,
        {"0": False, "-0.0": False, " False": False, "no": True, "": True, None: True},
    )


def test_whitespace_stripping_and_truncation(spark):
    assert_parses(
        spark,
        text.strip,
        {"\u00a0\t a b\u3000\n": "a b", " ": "", "\u200ba": "\u200ba", None: None},
    )
    assert_parses(
        spark,
        lambda value: text.fit(value, 4),
        {"  abcd": "ab", "\ta ": "\ta", "😀" * 5: "😀" * 4},
    )


def test_email_validators_differ_on_edge_cases(spark):
    # Email addresses are synthetic.
    emails = ["a@bc.test", "a@q.test", "a@@bc.test", "a b@bc.test", "a@bc.test\n", None]
    assert evaluate(spark, contacts.is_well_formed_email, emails) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(spark, contacts.looks_like_email, emails) == [
        True,
        False,
        True,
        False,
        True,
        False,
    ]


def test_phone_validators_differ_on_edge_cases(spark):
    # Phone numbers are synthetic.
    phones = ["+9995550100", "+999 555 010", "tel:999123", "٩٩٩١٢٣", None]
    assert evaluate(spark, contacts.is_well_formed_phone, phones) == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert evaluate(spark, contacts.looks_like_phone, phones) == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    origin = datetime(2024, 3, 10)
    hour = timedelta(hours=1)
    timestamps = [origin + 3 * hour - timedelta.resolution, origin + 3 * hour]
    assert evaluate(
        spark,
        lambda ts: times.periods_since(ts, hour, origin),
        timestamps,
        "timestamp_ntz",
    ) == [2, 3]
    assert evaluate(spark, times.format_seconds, timestamps[:1], "timestamp_ntz") == [
        "2024-03-10 02:59:59"
    ]
