"""SCD Type 2 fund history and merger resolution, derived from the fund master and its change events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from fundlake.operators.graphs import resolve_chains
from fundlake.operators.selection import keep_last, union_all

TRACKED_COLUMNS = ("scheme_name", "fund_house", "category", "plan_type")


def build_fund_versions(
    funds_df: DataFrame,
    changes_df: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per fund and period of unchanged `tracked_columns`.

    The master row is the initial version and has a null `valid_from`. `valid_to` is exclusive, and null for the
    current version. Same-day changes are deduplicated first, keeping the highest `change_id`, so that each
    fund's window partition holds at most one row per day.
    """
    states_df = changes_df.select(
        "amfi_code",
        col("effective_date").alias("valid_from"),
        "change_id",
        *tracked_columns,
    )
    daily_states_df = keep_last(states_df, ["amfi_code", "valid_from"], ["change_id"])
    fund_window = Window.partitionBy("amfi_code").orderBy("valid_from")
    state = struct(*tracked_columns)
    return (
        union_all([funds_df.select("amfi_code", *tracked_columns), daily_states_df])
        .withColumn("differs", ~state.eqNullSafe(lag(state).over(fund_window)))
        .filter("differs")
        .select(
            "amfi_code",
            row_number().over(fund_window).alias("version_no"),
            *tracked_columns,
            "valid_from",
            lead("valid_from").over(fund_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def resolve_merger_survivors(funds_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Resolve each known fund code to the surviving fund of its merger chain, with the chain length in `hops`.

    Only the latest merger of each fund is used. Chains that reach a cycle yield nulls and set `is_cyclic`.
    """
    mergers_df = changes_df.filter(col("merged_into").isNotNull())
    successors_df = keep_last(
        mergers_df, ["amfi_code"], ["effective_date", "change_id"]
    )
    chains_df = resolve_chains(
        successors_df.select(
            col("amfi_code").alias("node"), col("merged_into").alias("next")
        )
    )
    codes_df = union_all(
        [
            funds_df.select("amfi_code"),
            changes_df.select("amfi_code"),
            mergers_df.select("merged_into").toDF("amfi_code"),
        ]
    )
    is_unmerged = col("node").isNull()
    return (
        codes_df.distinct()
        .join(chains_df, col("amfi_code") == col("node"), "left")
        .select(
            "amfi_code",
            when(is_unmerged, col("amfi_code"))
            .otherwise(col("end"))
            .alias("survivor_code"),
            when(is_unmerged, 0).otherwise(col("hops")).cast("int").alias("hops"),
            (~is_unmerged & col("end").isNull()).alias("is_cyclic"),
        )
    )
