"""Data quality report entry points that read from a directory of raw feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundlake.cleaning import CLEANERS, PERFORMANCE
from fundlake.cleaning.cleaner import Cleaner
from fundlake.cleaning.performance import MEASURES
from fundlake.operators.selection import union_all
from fundlake.quality import findings, profiles, uploads
from fundlake.scratch import materialize
from fundlake.sources.feeds import (
    BRANCH_UPLOAD_LINES,
    FUND_MASTER,
    INVESTOR_TRANSACTIONS,
    NAV_HISTORY,
    read_feed,
)
from fundlake.warehouse.schema import FACTS
from fundlake.warehouse.views import FeedWarehouse


def _profile_each_feed(
    spark: SparkSession,
    data_dir: str,
    profile_feed: Callable[[Cleaner, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `profile_feed` to each of the three raw feeds and union the results, with a leading `feed` column."""
    return union_all(
        profile_feed(cleaner, read_feed(spark, data_dir, cleaner.feed)).select(
            lit(cleaner.feed.name).alias("feed"), "*"
        )
        for cleaner in CLEANERS
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, missing-value tokens and distinct values in every raw column."""
    profile_df = _profile_each_feed(
        spark,
        data_dir,
        lambda cleaner, df: profiles.profile_missing_values(df, cleaner.feed.content),
    )
    return materialize(profile_df)


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats used in each feed, with counts of invalid and ambiguous dates."""
    return _profile_each_feed(
        spark,
        data_dir,
        lambda cleaner, df: profiles.profile_date_formats(df, cleaner.feed.date),
    )


def numeric_coercion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values of each raw measure parse as numbers and how many are coerced to null."""

    def profile_measures(cleaner: Cleaner, raw_df: DataFrame) -> DataFrame:
        return profiles.profile_numeric_coercion(
            raw_df, MEASURES if cleaner is PERFORMANCE else [cleaner.feed.measure]
        )

    return _profile_each_feed(spark, data_dir, profile_measures)


def label_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every spelling of transaction type and KYC status to help identify unmapped values."""
    return profiles.profile_label_spellings(
        read_feed(spark, data_dir, INVESTOR_TRANSACTIONS)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed that violate warehouse constraints, before and after cleaning."""
    master_df = read_feed(spark, data_dir, FUND_MASTER)

    def count_violations(cleaner: Cleaner, raw_df: DataFrame) -> DataFrame:
        stages = {
            "raw": findings.parse_raw_feed(cleaner.feed, raw_df),
            "clean": cleaner.clean(raw_df),
        }
        return union_all(
            findings.count_constraint_violations(cleaner, df, master_df).withColumn(
                "stage", lit(stage)
            )
            for stage, df in stages.items()
        )

    return _profile_each_feed(spark, data_dir, count_violations).select(
        "stage", "feed", "rule", "violations"
    )


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows each fact table would load or quarantine, by constraint, without writing them."""
    funds_df = FeedWarehouse(spark, data_dir).funds
    clean_feeds = {
        cleaner: cleaner.clean(read_feed(spark, data_dir, cleaner.feed))
        for cleaner in CLEANERS
    }
    return union_all(
        findings.count_load_outcomes(fact, clean_feeds[fact.source], funds_df)
        for fact in FACTS
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, whether their values conflict, and which row deduplication retained."""

    def find_duplicates(cleaner: Cleaner, raw_df: DataFrame) -> DataFrame:
        return findings.find_duplicate_records(cleaner, raw_df).withColumnRenamed(
            cleaner.feed.date, "record_date"
        )

    key_cols = ["feed", "transaction_id", "amfi_code", "record_date"]
    conflicts_df = _profile_each_feed(spark, data_dir, find_duplicates)
    return conflicts_df.select(
        *key_cols, "copies", "distinct_values", "first_pos", "last_pos", "kept_pos"
    )


def fund_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cleaned feeds against the master for unknown codes, funds without data, NAV gaps and name mismatches."""
    clean_feeds = [
        cleaner.clean(read_feed(spark, data_dir, cleaner.feed)) for cleaner in CLEANERS
    ]
    return findings.compute_feed_coverage(
        read_feed(spark, data_dir, FUND_MASTER), *clean_feeds
    )


def nav_fill_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source of every imputed NAV to help identify stale values."""
    return findings.trace_fill_lineage(read_feed(spark, data_dir, NAV_HISTORY))


def branch_upload_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every branch upload with its valid line count and any earlier upload it duplicates or revises."""
    return uploads.build_upload_register(
        read_feed(spark, data_dir, BRANCH_UPLOAD_LINES)
    )


def reconcile_branch_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest valid version of each uploaded transaction against the main feed."""
    latest_df = uploads.get_latest_versions(
        read_feed(spark, data_dir, BRANCH_UPLOAD_LINES)
    )
    return uploads.reconcile_with_feed(
        latest_df, read_feed(spark, data_dir, INVESTOR_TRANSACTIONS)
    )
