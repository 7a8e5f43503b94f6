"""Mixed-format date parsing and calendar attributes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    quarter,
    substring_index,
    trim,
    trunc,
    weekday,
    when,
    year,
)

from fundlake.functions import ColumnOrName, as_column

# Date formats that occur in the feeds. Year-first strings are never parsed as day-first.
DATE_FORMATS = {"iso": "yyyy-M-d", "dashes": "d-M-yyyy", "slashes": "d/M/yyyy"}

# Dates outside this range are sentinel values such as 31-12-9999. The range also caps every daily time
# series at 213,301 rows, which makes a per-fund window over dates safe at any scale.
FIRST_DAY, LAST_DAY = "1678-01-01", "2261-12-31"

_FIELD_DIGITS = {"yyyy": r"\d{4}", "M": r"\d\d?", "d": r"\d\d?"}


def _split_date_format(date_format: str) -> tuple[list[str], str]:
    """Split a date format into its ordered field names and its separator."""
    separator = date_format.lstrip("yMd")[:1]
    fields = date_format.split(separator) if separator else []
    if sorted(fields) != sorted(_FIELD_DIGITS):
        raise ValueError(
            f"A date format joins yyyy, M and d with one separator, unlike {date_format!r}"
        )
    return fields, separator


def matches_date_format(text: ColumnOrName, date_format: str) -> Column:
    """Return whether the text matches the format, ignoring surrounding spaces. It need not be a valid date."""
    fields, separator = _split_date_format(date_format)
    pattern = re.escape(separator).join(_FIELD_DIGITS[field] for field in fields)
    return as_column(text).rlike(rf"^ *{pattern} *\z")


def _to_year_month_day(text: Column, date_format: str) -> Column:
    if date_format == DATE_FORMATS["iso"]:
        return text
    (first, second, third), separator = _split_date_format(date_format)
    parts = {
        first: substring_index(text, separator, 1),
        second: substring_index(substring_index(text, separator, 2), separator, -1),
        third: substring_index(text, separator, -1),
    }
    return concat_ws("-", parts["yyyy"], parts["M"], parts["d"])


def parse_date(
    text: ColumnOrName, formats: Sequence[str] = tuple(DATE_FORMATS.values())
) -> Column:
    """Parse the text with the first matching format, returning null for invalid or out-of-range dates.

    The fields are reordered to year-month-day and cast, which is twice as fast as trying a formatter per format
    and does not depend on the session's time parser policy.
    """
    trimmed = trim(text)
    candidates = [
        when(matches_date_format(text, fmt), _to_year_month_day(trimmed, fmt))
        for fmt in formats
    ]
    parsed = coalesce(*candidates).try_cast("date")
    return when(parsed.between(FIRST_DAY, LAST_DAY), parsed)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer yyyyMMdd key, which sorts chronologically."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def year_from_date_key(key: ColumnOrName) -> Column:
    """Extract the year from a date key."""
    return (as_column(key) / 10000).cast("int")


def month_from_date_key(key: ColumnOrName) -> Column:
    """Extract the month (1 to 12) from a date key."""
    return (as_column(key) / 100).cast("int") % 100


def date_from_date_key(key: ColumnOrName) -> Column:
    """Convert a date key to a date, avoiding a join with the date dimension."""
    return make_date(
        year_from_date_key(key), month_from_date_key(key), as_column(key) % 100
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Convert a date to a sequential month index, in which consecutive months differ by one."""
    return year(date_col) * 12 + F.month(date_col)


def month_number_to_date(month: ColumnOrName) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    zero_based_month = as_column(month) - 1
    return make_date(floor(zero_based_month / 12), zero_based_month % 12 + 1, lit(1))


def calendar_attributes(date_col: ColumnOrName) -> dict[str, Column]:
    """Return a date's calendar parts, English month and weekday names, and 0/1 flags, keyed by column name."""
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "day": dayofmonth(date_col),
        "day_of_week": F.date_format(date_col, "EEEE"),
        "is_weekend": (weekday(date_col) >= 5).cast("int"),
        "is_month_end": (as_column(date_col) == last_day(date_col)).cast("int"),
    }
