"""Multi-precision arithmetic for numbers that exceed Spark's maximum decimal precision.

A wide decimal is an array of 16-digit *limbs*, most significant first. Only the first limb can be negative, so Spark
compares and sorts equal-width arrays in numeric order. Limbs are summed as decimals, then carries are propagated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import add, sub

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    reverse,
    rpad,
    sequence,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from fundlake.functions import ColumnOrName, as_column

_LIMB_DIGITS = 16
_LIMB_BASE = 10**_LIMB_DIGITS
_UNNORMALIZED_LIMB_TYPE = "decimal(38,0)"
# Headroom for a sum over Spark's maximum row count.
_SPARE_DIGITS = 19
# Infinity is encoded as a number larger than any sum of finite doubles, which casts back to infinity.
_INFINITE_EXPONENT = 330


def _to_scientific_notation(value: Column) -> Column:
    """Format a double in scientific notation, using the fewest significant digits (at least 15) that round-trip."""
    candidates = [format_string(f"%.{places}e", value) for places in (14, 15, 16)]
    finite_text = coalesce(
        *[when(text.cast("double") == value, text) for text in candidates[:-1]],
        candidates[-1],
    )
    return when(value == math.inf, f"1.0e+{_INFINITE_EXPONENT}").otherwise(finite_text)


def _to_unnormalized_limbs(number: ColumnOrName) -> Column:
    return as_column(number).cast(f"array<{_UNNORMALIZED_LIMB_TYPE}>")


def propagate_carries(limbs: Column) -> Column:
    """Normalize an array of limbs of any magnitude and sign into a wide decimal."""

    def merge_limb(acc: Column, limb: Column) -> Column:
        total = limb + acc.carry
        remainder = pmod(total, lit(_LIMB_BASE))
        carry = ((total - remainder) / _LIMB_BASE).cast(_UNNORMALIZED_LIMB_TYPE)
        return struct(
            carry.alias("carry"),
            concat(array(remainder.cast("long")), acc.limbs).alias("limbs"),
        )

    def apply_final_carry(acc: Column) -> Column:
        scaled_carry = acc.carry.cast("long") * _LIMB_BASE
        return transform(
            acc.limbs,
            lambda limb, index: when(index == 0, limb + scaled_carry).otherwise(limb),
        )

    initial = struct(
        lit(0).cast(_UNNORMALIZED_LIMB_TYPE).alias("carry"),
        array().cast("array<long>").alias("limbs"),
    )
    return aggregate(reverse(limbs), initial, merge_limb, apply_final_carry)


@dataclass(frozen=True)
class WideDecimal:
    """A fixed-point type with `width` limbs and `places` digits after the decimal point."""

    width: int
    places: int

    @classmethod
    def for_sums(cls, max_value: float, places: int) -> WideDecimal:
        """Return a type wide enough for any sum of values up to `max_value`."""
        integer_digits = (
            _INFINITE_EXPONENT + 1
            if math.isinf(max_value)
            else len(str(int(max_value)))
        )
        return cls(
            math.ceil((integer_digits + places + _SPARE_DIGITS) / _LIMB_DIGITS), places
        )

    def zero(self) -> Column:
        """Return 0 as a wide decimal."""
        return array_repeat(lit(0).cast("long"), self.width)

    def of(self, value: ColumnOrName) -> Column:
        """Convert a non-negative double with at most `places` decimal places to a wide decimal. Null becomes 0."""

        def parse_limbs(text: Column) -> Column:
            length = substring_index(text, "e", -1).cast("int") + 1 + self.places
            digits = rpad(
                translate(substring_index(text, "e", 1), ".", ""), length, "0"
            )
            return regexp_extract_all(
                lpad(digits, self.width * _LIMB_DIGITS, "0"),
                lit(f".{{{_LIMB_DIGITS}}}"),
                0,
            )

        # Bind the text to a lambda variable with `transform` so that it is formatted only once.
        return transform(
            array(_to_scientific_notation(coalesce(as_column(value), lit(0.0)))),
            parse_limbs,
        )[0].cast("array<long>")

    def summable(self, number: ColumnOrName) -> list[Column]:
        """Return the limbs as decimal columns. An array of their sums can be passed to `propagate_carries`."""
        return [
            as_column(number)[index].cast(_UNNORMALIZED_LIMB_TYPE)
            for index in range(self.width)
        ]

    def sum(self, number: ColumnOrName) -> Column:
        """Sum wide decimals across rows, returning 0 if there are no values."""
        return propagate_carries(
            array(*[coalesce(F.sum(limb), lit(0)) for limb in self.summable(number)])
        )

    def net(
        self, added: Sequence[ColumnOrName], subtracted: Iterable[ColumnOrName] = ()
    ) -> Column:
        """Return the row-wise sum of `added` minus `subtracted`."""
        total = _to_unnormalized_limbs(added[0])
        for operands, op in ((added[1:], add), (subtracted, sub)):
            for operand in operands:
                total = zip_with(total, _to_unnormalized_limbs(operand), op)
        return propagate_carries(total)

    def times(
        self, right_type: WideDecimal, left: ColumnOrName, right: ColumnOrName
    ) -> tuple[WideDecimal, Column]:
        """Multiply `left` (of this type) by `right` (of `right_type`) and return the product's type and value."""
        result_type, left = WideDecimal(
            self.width + right_type.width, self.places + right_type.places
        ), as_column(left)

        def compute_limb(index: Column) -> Column:
            terms = transform(
                _to_unnormalized_limbs(right),
                lambda limb, right_index: limb * get(left, index - right_index),
            )
            return aggregate(
                terms,
                lit(0).cast(_UNNORMALIZED_LIMB_TYPE),
                lambda acc, term: coalesce(acc + term, acc),
            )

        return result_type, propagate_carries(
            transform(sequence(lit(-1), lit(result_type.width - 2)), compute_limb)
        )

    def to_double(self, number: ColumnOrName) -> Column:
        """Convert a wide decimal to the nearest double."""
        number = as_column(number)
        is_negative = number[0] < 0
        magnitude = when(is_negative, self.net([self.zero()], [number])).otherwise(
            number
        )
        digits = array_join(
            transform(
                magnitude, lambda limb: lpad(limb.cast("string"), _LIMB_DIGITS, "0")
            ),
            "",
        )
        return concat(
            when(is_negative, "-").otherwise(""), digits, lit(f"e-{self.places}")
        ).cast("double")
