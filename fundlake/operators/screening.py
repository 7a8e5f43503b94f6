"""Row-level validation: parsing text columns, assigning reject reasons and counting rule violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

REASON_COL = "reason"

# Maps each rule name to its violation condition, in evaluation order.
# As with a SQL CHECK constraint, a condition that evaluates to null is not a violation.
Rules = Mapping[str, Column]


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(or_, [col(name).isNull() for name in columns])


def with_columns_once(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression only once regardless of downstream filters.

    Predicate pushdown inlines an expression into every filter pushed through a projection, which more than doubles
    the cost of parsing. Filters on a generator's output are not pushed down, so a one-row generator acts as a barrier.
    """
    other_cols = [name for name in df.columns if name not in exprs]
    return df.withColumns(dict(exprs)).select(
        *other_cols, inline(array(struct(*exprs)))
    )


def with_reject_reason(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a `reason` column with the name of the first violated rule, or null if the row is valid."""
    return df.withColumn(
        REASON_COL,
        coalesce(*[when(is_violated, name) for name, is_violated in rules.items()]),
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the `reason` column."""
    return validated_df.filter(col(REASON_COL).isNull()).drop(REASON_COL)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their `reason`."""
    return validated_df.filter(col(REASON_COL).isNotNull())


def passes_all_rules(rules: Rules) -> Column:
    """Return a condition that is true for valid rows, as a conjunction whose terms Spark can push down separately."""
    return reduce(
        and_, [~is_violated.eqNullSafe(True) for is_violated in rules.values()]
    )


def count_matches(conditions: Mapping[str, Column]) -> list[Column]:
    """Return aggregates that count the rows matching each condition in a single pass."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def sum_counts(*count_cols: str) -> list[Column]:
    """Return aggregates that sum each count column under its original name, defaulting to 0 for empty input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
