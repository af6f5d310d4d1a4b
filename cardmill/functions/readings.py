"""Parsers that convert raw strings to typed columns.

Unless noted otherwise, parsers ignore surrounding whitespace, parse each value independently and return
null for invalid input. They never raise, regardless of ANSI mode. Spark's casts are too permissive for
amounts (`NaN`, `1d`) and timestamps (a bare year), so input is validated with a regex first. Regex
extraction costs more than casting, so values in the common format are cast directly.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.functions.text import normalize

# Strings that parse as boolean true.
TRUE_VALUES = ("true", "1", "yes")

_PADDING = r"\p{IsWhite_Space}*+"
_INTEGER = r"([+-]?+\d++)"
_NUMBER = r"([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)"
# The empty second group matches only when seconds are present, which a time zone suffix requires.
_TIME = r"((?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?())?)?)(?:\2(?:Z|[+-]\d\d:\d\d))?"

# Fast-path patterns for the common formats, without surrounding whitespace.
_PLAIN_INTEGER = r"\A\d++\z"
_PLAIN_NUMBER = r"\A-?\d++\.?\d*+\z"
_PLAIN_TIME = r"\A[12]\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def strict_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer: `007` gives 7 and `7.0` gives null."""
    return _extract_literal(text, _PLAIN_INTEGER, _INTEGER).try_cast("bigint")


def lenient_integer(text: Column) -> Column:
    """Parse any number that is exactly a 64-bit integer: `7`, `7.0` and `0.7e1` all give 7."""
    integral_value = F.get(
        F.transform(_extract_full_match(text, _NUMBER), _cast_if_integral), 0
    )
    return F.coalesce(
        F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint")), integral_value
    )


def number(text: Column) -> Column:
    """Parse a decimal literal with an optional exponent as a finite double."""
    value_array = F.array(
        _extract_literal(text, _PLAIN_NUMBER, _NUMBER).try_cast("double")
    )
    # Filtering infinities with a comparison would reference the value twice, so Spark would parse it twice.
    return F.get(F.array_remove(F.array_remove(value_array, math.inf), -math.inf), 0)


def money(text: Column) -> Column:
    """Parse a number, defaulting to 0 for null or invalid input."""
    return F.zeroifnull(number(text))


def instant(text: Column) -> Column:
    """Parse an ISO date with an optional time, truncated to microseconds. Any time zone suffix is ignored."""
    return _extract_literal(text, _PLAIN_TIME, _TIME).try_cast("timestamp_ntz")


def flag(text: Column) -> Column:
    """Return true only for `TRUE_VALUES`, ignoring case. Nulls and whitespace-padded values are false."""
    return F.coalesce(F.lower(text).isin(*TRUE_VALUES), F.lit(False))


def truthy(text: Column) -> Column:
    """Return false only for zero or `false`. Everything else, including null and `no`, is true."""
    return ~(number(text).eqNullSafe(0.0) | normalize(text).eqNullSafe("false"))


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return an array with the first capture group if `pattern` fully matches, ignoring surrounding whitespace."""
    return F.regexp_extract_all(text, F.lit(rf"\A{_PADDING}{pattern}{_PADDING}\z"))


def _extract_literal(text: Column, fast_path_pattern: str, pattern: str) -> Column:
    """Return the string to cast: `text` itself on the fast path, otherwise the group `pattern` captures, or null."""
    return F.when(text.rlike(fast_path_pattern), text).otherwise(
        F.get(_extract_full_match(text, pattern), 0)
    )


def _cast_if_integral(literal: Column) -> Column:
    """Cast an integral literal to bigint via decimal, since a double loses precision for ids above 2**53.

    A value is integral if and only if rounding to the nearest integer preserves its significant digits.
    """
    is_abs_below_one = F.abs(literal.try_cast("double")) < 1
    rounded = F.when(is_abs_below_one, 0).otherwise(
        literal.try_cast("decimal(19,0)").try_cast("bigint")
    )
    significant_digits = F.btrim(
        F.regexp_replace(literal, r"[eE].*|\.", ""), F.lit("+-0")
    )
    return F.when(
        F.btrim(rounded.cast("string"), F.lit("-0")) == significant_digits, rounded
    )
