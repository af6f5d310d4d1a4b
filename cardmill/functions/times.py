"""Helpers for `timestamp_ntz` values, independent of the session time zone and daylight saving transitions."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.functions.readings import instant
from cardmill.functions.text import strip

# Non-ISO date formats declared by source systems, keyed by name.
DATE_FORMATS = {"month_first": "MM/DD/YYYY", "day_first": "DD.MM.YYYY"}


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal, discarding any time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def periods_since(
    time: Column, period: timedelta, origin: datetime = datetime.min
) -> Column:
    """Count the complete periods from `origin` to `time`, which must not precede `origin`."""
    return F.call_function("div", time - timestamp_ntz_literal(origin), F.lit(period))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def format_seconds(time: Column) -> Column:
    """Text such as `2024-04-10 06:05:09`; a fraction is cut off."""
    return F.substring(time.cast("string"), 1, len("YYYY-MM-DD HH:MM:SS"))


def parse_timestamp_with_format(text: Column, date_format: str) -> Column:
    """Parse a date in a format built from `YYYY`, `MM` and `DD`, optionally followed by ` HH:MM:SS`."""
    text = strip(text)
    date_pattern = "".join(
        r"\d" if char in "YMD" else rf"\Q{char}\E" for char in date_format
    )
    date_parts = (
        F.substring(text, date_format.index(token) + 1, len(token))
        for token in ("YYYY", "MM", "DD")
    )
    iso_text = F.concat(
        F.concat_ws("-", *date_parts), F.substr(text, F.lit(len(date_format) + 1))
    )
    return F.when(
        text.rlike(rf"\A{date_pattern}(?: \d\d:\d\d:\d\d)?\z"), instant(iso_text)
    )


def parse_timestamps_by_format(
    text: Column, date_formats: Mapping[str, str] = DATE_FORMATS
) -> dict[str, Column]:
    """Return a parsed timestamp column per format, in priority order: `iso`, then each declared format."""
    return {"iso": instant(text)} | {
        name: parse_timestamp_with_format(text, fmt)
        for name, fmt in date_formats.items()
    }
