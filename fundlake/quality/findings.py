"""Data quality checks that depend on the cleaning rules or the fund master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    min_by,
    when,
)

from fundlake.cleaning import NAV, TRANSACTIONS
from fundlake.cleaning.cleaner import Cleaner
from fundlake.cleaning.transactions import KYC_STATUSES, TRANSACTION_TYPES
from fundlake.functions.dates import parse_date
from fundlake.functions.numbers import parse_number
from fundlake.functions.text import null_if_missing
from fundlake.operators.constraints import count_rule_violations
from fundlake.operators.screening import (
    REASON_COL,
    filter_accepted,
    sum_counts,
    any_null,
    with_columns_once,
)
from fundlake.operators.selection import union_all
from fundlake.sources.feeds import POSITION_COL, Feed
from fundlake.warehouse.schema import Fact
from fundlake.warehouse.star import validate_for_load


def parse_raw_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Parse the date and measure columns and null out missing-value tokens, without dropping or repairing rows."""
    typed_df = with_columns_once(
        raw_df,
        {feed.date: parse_date(feed.date), feed.measure: parse_number(feed.measure)},
    )
    return typed_df.withColumns(
        {
            name: null_if_missing(name)
            for name, dtype in typed_df.dtypes
            if dtype == "string"
        }
    )


def count_constraint_violations(
    cleaner: Cleaner, typed_df: DataFrame, master_df: DataFrame
) -> DataFrame:
    """Count the feed rows that violate each type of warehouse constraint. Nulls violate only `not_null`."""
    required_cols = ["amfi_code", cleaner.feed.date, cleaner.feed.measure]
    label_rules = {}
    if cleaner is TRANSACTIONS:
        required_cols += [
            "transaction_id",
            "investor_id",
            "transaction_type",
            "kyc_status",
        ]
        label_rules = {
            "type_allowed": ~col("transaction_type").isin(*TRANSACTION_TYPES),
            "kyc_allowed": ~col("kyc_status").isin(*KYC_STATUSES),
        }
    rules = {
        "not_null": any_null(required_cols),
        "positive": col(cleaner.feed.measure) <= 0,
        "known_fund": col("amfi_code").isNotNull() & col("in_master").isNull(),
        **label_rules,
    }
    joined_df = typed_df.join(
        master_df.select("amfi_code", lit(True).alias("in_master")), "amfi_code", "left"
    )
    return count_rule_violations(joined_df, rules, unique=cleaner.keys)


def count_load_outcomes(
    fact: Fact, clean_df: DataFrame, funds_df: DataFrame
) -> DataFrame:
    """Count cleaned rows and distinct fund codes by `outcome`: `loaded` or the first constraint they would violate."""
    outcome = coalesce(REASON_COL, lit("loaded"))
    return (
        validate_for_load(fact, clean_df, funds_df)
        .groupBy(lit(fact.name).alias("table_name"), outcome.alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("amfi_code").alias("fund_codes"),
        )
    )


def find_duplicate_records(cleaner: Cleaner, raw_df: DataFrame) -> DataFrame:
    """Return each duplicate key with its count of distinct measure values and the position of the retained row."""
    measure = cleaner.feed.measure
    accepted_position = when(col(REASON_COL).isNull(), col(POSITION_COL))
    summary_aggs = {
        "copies": count("*"),
        "distinct_values": count_distinct(measure),
        "first_pos": F.min(POSITION_COL),
        "last_pos": F.max(POSITION_COL),
    }
    first_valid_aggs = {
        POSITION_COL: F.min(accepted_position),
        measure: min_by(measure, accepted_position),
    }
    key_summary_df = (
        cleaner.screen(raw_df)
        .filter(~any_null(cleaner.keys))
        .groupBy(*cleaner.keys)
        .agg(
            *[
                expr.alias(name)
                for name, expr in (summary_aggs | first_valid_aggs).items()
            ]
        )
    )
    duplicates_df = cleaner.repair(key_summary_df).filter(col("copies") > 1)
    return duplicates_df.select(
        *cleaner.keys, *summary_aggs, accepted_position.alias("kept_pos")
    )


def compute_feed_coverage(
    master_df: DataFrame,
    nav_df: DataFrame,
    transactions_df: DataFrame,
    performance_df: DataFrame,
) -> DataFrame:
    """Report per-feed row counts, NAV gaps and name mismatches for each fund code in the master or a cleaned feed."""
    names_df = master_df.select("amfi_code", col("scheme_name").alias("master_name"))
    previous_date = lag("nav_date").over(
        Window.partitionBy("amfi_code").orderBy("nav_date")
    )
    nav_summary_df = (
        nav_df.withColumn("gap", datediff("nav_date", previous_date))
        .join(names_df, "amfi_code", "left")
        .groupBy("amfi_code")
        .agg(
            count("*").alias("nav_rows"),
            F.max("nav_date").alias("nav_date"),
            F.max("gap").alias("gap"),
            count_if(col("scheme_name") != col("master_name")).alias(
                "name_mismatch_rows"
            ),
        )
    )
    feed_summaries = [
        master_df.select("amfi_code", lit(True).alias("listed")),
        nav_summary_df,
        transactions_df.groupBy("amfi_code").agg(count("*").alias("transaction_rows")),
        performance_df.groupBy("amfi_code").agg(count("*").alias("performance_rows")),
    ]
    return (
        union_all(feed_summaries)
        .filter(col("amfi_code").isNotNull())
        .groupBy("amfi_code")
        .agg(
            (count("listed") > 0).alias("in_master"),
            *sum_counts("nav_rows", "transaction_rows", "performance_rows"),
            F.max("nav_date").alias("last_nav_date"),
            F.max("gap").alias("longest_nav_gap_days"),
            *sum_counts("name_mismatch_rows"),
        )
    )


def trace_fill_lineage(raw_nav_df: DataFrame) -> DataFrame:
    """Return each imputed NAV with its cause, fill direction, source date and gap in days."""
    repaired_df = filter_accepted(NAV.repair(NAV.first_copies(NAV.screen(raw_nav_df))))
    offset_days = datediff("nav_date", "priced_on")
    return repaired_df.filter(offset_days != 0).select(
        "amfi_code",
        "nav_date",
        "nav",
        when(col("sent_nav").isNull(), "no_number")
        .otherwise("non_positive")
        .alias("cause"),
        when(offset_days > 0, "forward").otherwise("backward").alias("direction"),
        col("priced_on").alias("source_date"),
        F.abs(offset_days).alias("gap_days"),
    )
