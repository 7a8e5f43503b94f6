"""Exact decimal arithmetic, so that results do not depend on summation order.

Measures are stored as doubles, and these functions take and return doubles. Internally, each value is cast back to
its original decimal, which a double preserves for up to 15 digits, and summed at scale 10. Digits beyond that scale
and values of extreme magnitude fall back to floating point, so they are neither dropped nor able to fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, try_mod, when

from fundlake.functions import ColumnOrName, as_column

# Eleven digits below Spark's maximum precision, leaving headroom to sum, and to add two sums, without losing scale.
_EXACT_DECIMAL_TYPE = "decimal(27,10)"
_SMALLEST, _LARGEST = 1e-6, 1e16

# An aggregate function that computes an exact sum.
SumFunction = Callable[[Column], Column]


def _is_extreme_magnitude(value: Column) -> Column:
    return ~F.abs(value).between(_SMALLEST, _LARGEST) & (value != 0)


def _try_cast_decimal(value: Column, decimal_type: str) -> Column:
    """Cast to `decimal_type`, returning null if the value is out of range."""
    return when(~_is_extreme_magnitude(value), value).try_cast(decimal_type)


def _try_cast_decimal_lossless(value: Column) -> Column:
    """Cast to decimal, returning null if the value is out of range or would lose precision."""
    return when(
        ~_is_extreme_magnitude(value)
        & (value.try_cast(_EXACT_DECIMAL_TYPE).cast("double") == value),
        value,
    ).try_cast(_EXACT_DECIMAL_TYPE)


def split_for_exact_sum(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a value into a decimal and a double residual, which is 0 unless the value is extreme or exceeds scale 10."""
    value = as_column(value)
    is_extreme = _is_extreme_magnitude(value)
    decimal = when(is_extreme, 0).otherwise(value).cast(_EXACT_DECIMAL_TYPE)
    # Monetary amounts have at most four decimal places, so they skip the cast back to double.
    may_lose_precision = is_extreme | (rint(value * 1e4) / 1e4 != value)
    return decimal, when(may_lose_precision, value - decimal.cast("double")).otherwise(
        0.0
    )


def exact_sum(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the exact sum as an aggregate, or as a window function if `over` is given. Null if there are no values."""
    decimal_sum, residual_sum = (
        F.sum(part) if over is None else F.sum(part).over(over)
        for part in split_for_exact_sum(value)
    )
    return decimal_sum.cast("double") + residual_sum


def fits_scale_four(value: ColumnOrName) -> Column:
    """Check whether the value has at most eleven integer digits and four decimal places."""
    value = as_column(value)
    return (F.abs(value) < 1e11) & (rint(value * 1e4) / 1e4 == value)


def exact_sum_scale_four(value: ColumnOrName) -> Column:
    """Compute the `exact_sum` aggregate without decimal overhead. All values must satisfy `fits_scale_four`.

    Integer parts and ten-thousandths are summed separately as integers, which doubles add without rounding error.
    """
    value = as_column(value)
    integer_part = rint(value)
    return (F.sum(integer_part) * 1e4 + F.sum(rint((value - integer_part) * 1e4))) / 1e4


def exact_sum_if(
    condition: Column, value: ColumnOrName, sum_func: SumFunction = exact_sum
) -> Column:
    """Sum the value over the rows that match the condition, returning 0 if none match."""
    return coalesce(sum_func(when(condition, as_column(value))), lit(0.0))


def exact_sums(*columns: str) -> list[Column]:
    """Return an `exact_sum` aggregate for each column, aliased to the column's name."""
    return [exact_sum(name).alias(name) for name in columns]


def exact_net(
    added: Iterable[ColumnOrName], subtracted: Iterable[ColumnOrName] = ()
) -> Column:
    """Return the row-wise sum of `added` minus `subtracted`. Amounts that cancel give exactly 0."""
    terms = [*map(as_column, added), *[-as_column(value) for value in subtracted]]
    return coalesce(
        reduce(add, map(_try_cast_decimal_lossless, terms)).cast("double"),
        reduce(add, terms),
    )


def exact_market_value(units: ColumnOrName, price: ColumnOrName) -> Column:
    """Multiply units by price, each with four decimal places."""
    units, price = as_column(units), as_column(price)
    product = _try_cast_decimal(units, "decimal(22,4)") * _try_cast_decimal(
        price, "decimal(15,4)"
    )
    return coalesce(product.cast("double"), units * price)


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName, scale: int) -> Column:
    """Round the exact quotient half away from zero to `scale` decimal places (at most six). Null for a zero divisor.

    Floating point is sufficient unless the quotient is very large or close to a rounding tie, so only those rows use
    the slower decimal division. Spark's decimal quotient is already rounded, and double rounding can turn 0.00499999999
    into 0.01. To avoid this, the remainder is subtracted first, truncating the quotient to `scale + 1` decimal places.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    quotient = try_divide(dividend, divisor)
    scaled = quotient * 10.0**scale
    is_float_safe = (F.abs(scaled) < 1e12) & (F.abs(scaled - rint(scaled)) < 0.499)

    decimal_dividend = _try_cast_decimal_lossless(dividend)
    decimal_divisor = _try_cast_decimal_lossless(divisor)
    remainder = try_mod(
        decimal_dividend, decimal_divisor * lit(Decimal(1).scaleb(-scale - 1))
    )
    return coalesce(
        when(is_float_safe, rint(scaled).cast("long") / 10.0**scale),
        F.round(try_divide(decimal_dividend - remainder, decimal_divisor), scale).cast(
            "double"
        ),
        F.round(quotient, scale),
    )


def rounded_percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Return 100 * part / total, rounded half away from zero."""
    return F.round(rounded_ratio(part, total, scale + 2) * 100, scale)
