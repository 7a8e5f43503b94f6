"""Numeric parsing of feed text, with basic validation and rounding helpers."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, when

from fundlake.functions import ColumnOrName, as_column

NAV_PLACES = 4

# Spark's cast alone would also accept NaN, Infinity, 1d and hexadecimal floats.
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse ASCII numeric text as a finite double, or null if invalid. Never returns NaN."""
    text = as_column(text).cast("string")
    number = when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return when(number.between(-sys.float_info.max, sys.float_info.max), number)


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is positive, otherwise null."""
    number = as_column(number)
    return when(number > 0, number)


def any_out_of_range(
    numbers: Iterable[ColumnOrName], lower_bound: float, upper_bound: float
) -> Column:
    """Check whether any number is outside the inclusive bounds. Nulls are treated as in range."""
    out_of_range = [
        ~as_column(number).between(lower_bound, upper_bound) for number in numbers
    ]
    return coalesce(reduce(or_, out_of_range), lit(False))


def has_variation(number: ColumnOrName) -> Column:
    """Check whether a group's values differ. Avoids variance, which can be positive from rounding error alone."""
    return F.min(number) < F.max(number)


def nav_ticks(nav: ColumnOrName) -> Column:
    """Convert a four-decimal NAV to an integer number of 0.0001 ticks, on which double arithmetic is exact."""
    return rint(as_column(nav) * 10.0**NAV_PLACES)


def round_nav(nav: ColumnOrName) -> Column:
    """Round half to even at four decimal places. Prices that need no rounding skip the decimal arithmetic."""
    nav = as_column(nav)
    return when(nav_ticks(nav) / 10.0**NAV_PLACES == nav, nav).otherwise(
        bround(nav, NAV_PLACES)
    )
