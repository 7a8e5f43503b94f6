"""Build the star schema's dimension and fact tables from the fund master and the cleaned feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from fundlake.functions import built_once
from fundlake.functions.dates import calendar_attributes, date_key, parse_date
from fundlake.operators.ordered import number_rows
from fundlake.operators.screening import (
    REASON_COL,
    Rules,
    filter_accepted,
    passes_all_rules,
    filter_rejected,
    with_reject_reason,
)
from fundlake.operators.selection import union_all
from fundlake.sources.feeds import POSITION_COL
from fundlake.warehouse.schema import DIM_DATE, DIM_FUND, Fact


@built_once
def _parse_launch_date() -> Column:
    return parse_date("launch_date")


def to_dim_fund_rows(keyed_master_df: DataFrame) -> DataFrame:
    """Conform master rows that already have a `fund_key` to `dim_fund`. The master is trusted and not cleaned."""
    return DIM_FUND.conform(
        keyed_master_df.withColumn("launch_date", _parse_launch_date())
    )


def build_dim_fund(master_df: DataFrame) -> DataFrame:
    """Build `dim_fund`, assigning surrogate keys from 1 in master file order."""
    return to_dim_fund_rows(number_rows(master_df, [POSITION_COL], "fund_key"))


def build_dim_date(date_dfs: Iterable[DataFrame]) -> DataFrame:
    """Build `dim_date` from the distinct dates in the given single-column DataFrames. Gaps are not filled."""
    dates_df = union_all(df.toDF("full_date") for df in date_dfs).distinct().dropna()
    return DIM_DATE.conform(
        dates_df.withColumns(
            {"date_key": date_key("full_date"), **calendar_attributes("full_date")}
        )
    )


def with_dimension_keys(
    fact: Fact, clean_df: DataFrame, dim_fund_df: DataFrame
) -> DataFrame:
    """Add `date_key` and the fund dimension's columns to cleaned rows. Fund columns are null for unknown funds."""
    fund_columns = [name for name in dim_fund_df.columns if name != "amfi_code"]
    return (
        clean_df.drop(*fund_columns)
        .join(dim_fund_df, "amfi_code", "left")
        .withColumn("date_key", date_key(fact.date))
    )


def _load_rules(fact: Fact) -> Rules:
    return {"known_fund": col("fund_key").isNull(), **fact.row_rules}


@built_once
def is_loadable(fact: Fact) -> Column:
    """Return a predicate that is true for rows from `with_dimension_keys` that pass the fact's load rules."""
    return passes_all_rules(_load_rules(fact))


def validate_for_load(
    fact: Fact, clean_df: DataFrame, dim_fund_df: DataFrame
) -> DataFrame:
    """Add both dimension keys to cleaned rows and record the first violated constraint in `reason`."""
    return with_reject_reason(
        with_dimension_keys(
            fact, clean_df, dim_fund_df.select("amfi_code", "fund_key")
        ),
        _load_rules(fact),
    )


def assign_primary_keys(
    fact: Fact, validated_df: DataFrame, first_key: int = 1
) -> DataFrame:
    """Assign sequential primary keys. Rejected rows sort last, so the keys of accepted rows have no gaps."""
    required_columns = {
        *fact.columns,
        *fact.key_order,
        "amfi_code",
        fact.date,
        POSITION_COL,
        REASON_COL,
    }
    projected_df = validated_df.select(
        *[name for name in validated_df.columns if name in required_columns]
    )
    return number_rows(
        projected_df,
        [col(REASON_COL).isNotNull(), *fact.key_order],
        fact.key,
        start=first_key,
    )


def split_fact_and_quarantine(
    fact: Fact, keyed_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `assign_primary_keys` into fact rows and quarantine rows."""
    return fact.conform(filter_accepted(keyed_df)), filter_rejected(keyed_df).drop(
        fact.key, *fact.parents
    )


def assign_keys_and_split(
    fact: Fact, validated_df: DataFrame, first_key: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the keyed fact rows and the quarantine rows, evaluating `validated_df` only once.

    Quarantine-only columns are set to null in accepted rows to reduce the amount of data sorted.
    """
    quarantine_columns = [
        name
        for name in ("amfi_code", fact.date, POSITION_COL)
        if name not in fact.key_order
    ]
    pruned_df = validated_df.withColumns(
        {
            name: when(col(REASON_COL).isNotNull(), col(name))
            for name in quarantine_columns
        }
    )
    return split_fact_and_quarantine(
        fact, assign_primary_keys(fact, pruned_df, first_key)
    )
