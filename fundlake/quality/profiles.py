"""Column profiling for raw feeds. All rows are counted, including duplicates.

Date and label columns have low cardinality, so the profiles aggregate by distinct value first and parse each value
only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    inline,
    lit,
    month,
    struct,
    when,
)

from fundlake.cleaning.transactions import LABEL_SYNONYMS
from fundlake.functions.dates import DATE_FORMATS, matches_date_format, parse_date
from fundlake.functions.numbers import parse_number
from fundlake.functions.text import is_missing, null_if_missing, standardize_label
from fundlake.operators.screening import with_columns_once
from fundlake.sources.feeds import POSITION_COL


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated `count` column over rows that match `condition`."""
    return F.sum(when(condition, col("count")).otherwise(0))


def profile_missing_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts of nulls, missing-value tokens and distinct non-missing values for each column."""
    strings_df = raw_df.select(*[col(name).cast("string") for name in columns])
    value_counts_df = (
        strings_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so that every column appears in the profile even when the feed is empty.
    zeros_df = raw_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    value = col("value")
    return (
        value_counts_df.union(zeros_df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            _count_rows_where(value.isNull()).alias("null_rows"),
            _count_rows_where(value.isNotNull() & is_missing(value)).alias(
                "token_rows"
            ),
            count_if(~is_missing(value)).alias("distinct_values"),
        )
    )


def profile_date_formats(raw_df: DataFrame, column: str) -> DataFrame:
    """Return the row count, date range and number of rows with ambiguous day/month order for each date format."""
    day = col("day")
    format_name = coalesce(
        *[
            when(matches_date_format(column, fmt), name)
            for name, fmt in DATE_FORMATS.items()
        ]
    )
    format_label = (
        when(is_missing(column), "missing")
        .when(day.isNull(), "invalid")
        .otherwise(format_name)
    )
    return (
        raw_df.groupBy(column)
        .count()
        .withColumn("day", parse_date(column))
        .groupBy(format_label.alias("date_form"))
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(
                (dayofmonth(day) <= 12) & (dayofmonth(day) != month(day))
            ).alias("swappable_rows"),
            F.min(day).alias("min_date"),
            F.max(day).alias("max_date"),
        )
    )


def profile_numeric_coercion(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count numeric, missing, unparseable and non-positive values per column, and report the numeric range."""

    def build_column_profile(name: str) -> Column:
        number = col(f"{name}_number")
        return struct(
            lit(name).alias("column_name"),
            count(number).alias("number_rows"),
            count_if(is_missing(name)).alias("missing_rows"),
            count_if(number.isNull() & ~is_missing(name)).alias("coerced_rows"),
            count_if(number <= 0).alias("non_positive_rows"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )

    typed_df = with_columns_once(
        raw_df, {f"{name}_number": parse_number(name) for name in columns}
    )
    return typed_df.agg(
        array(*map(build_column_profile, columns)).alias("profiles")
    ).select(inline("profiles"))


def profile_label_spellings(raw_transactions_df: DataFrame) -> DataFrame:
    """List each raw value of both label columns with its standard value (null if unmapped), count and first position."""
    standard_value = coalesce(
        *[
            when(col("column_name") == name, standardize_label("raw_value", synonyms))
            for name, synonyms in LABEL_SYNONYMS.items()
        ]
    )
    return (
        raw_transactions_df.groupBy(*LABEL_SYNONYMS)
        .agg(count("*").alias("count"), F.min(POSITION_COL).alias(POSITION_COL))
        .unpivot(["count", POSITION_COL], list(LABEL_SYNONYMS), "column_name", "text")
        .groupBy("column_name", null_if_missing("text").alias("raw_value"))
        .agg(F.sum("count").alias("row_count"), F.min(POSITION_COL).alias("first_pos"))
        .select(
            "column_name",
            "raw_value",
            standard_value.alias("standard_value"),
            "row_count",
            "first_pos",
        )
    )
