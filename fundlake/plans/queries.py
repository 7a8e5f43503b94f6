"""Batch job entry points that read from a directory of raw feeds.

Each job writes its tables to `output_dir`, or to the shared scratch directory if none is given. Any table it
returns is read back from that location.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundlake.cleaning import NAV, PERFORMANCE, TRANSACTIONS
from fundlake.cleaning.cleaner import Cleaner
from fundlake.operators.selection import union_all
from fundlake.plans import clean, load, merges
from fundlake.plans.release import release_quarantines
from fundlake.scratch import scratch_dir
from fundlake.session import job_settings
from fundlake.sources.csv_lines import parse_csv_lines
from fundlake.sources.feeds import (
    ARRIVAL_COL,
    BRANCH_CSV_LINES,
    FUND_CHANGES,
    FUND_MASTER,
    INVESTOR_TRANSACTIONS,
    NAV_CORRECTIONS,
    NAV_HISTORY,
    feed_bytes,
    read_branch_lines,
    read_feed,
)
from fundlake.sources.store import Store
from fundlake.warehouse.dictionary import publish_dictionary
from fundlake.warehouse.history import build_fund_versions
from fundlake.warehouse.schema import (
    DIM_DATE,
    DIM_FUND,
    FACT_AUM,
    FACT_NAV,
    FACT_PERFORMANCE,
    FACT_TRANSACTIONS,
    FACTS,
    Fact,
)
from fundlake.warehouse.views import StoredWarehouse


def _clean_single_feed(cleaner: Cleaner, data_dir: str, store: Store) -> DataFrame:
    with job_settings(
        store.spark, input_bytes=feed_bytes(store.spark, data_dir, cleaner.feed)
    ):
        clean.write_clean_feeds(
            store, clean.read_raw_feeds(store.spark, data_dir, [cleaner])
        )
    return store.read(cleaner.output).select(*cleaner.columns)


def _ensure_dim_fund(data_dir: str, store: Store) -> None:
    if DIM_FUND.name not in store:
        load.stage_dim_fund(store, read_feed(store.spark, data_dir, FUND_MASTER))


def _load_single_fact(fact: Fact, data_dir: str, store: Store) -> DataFrame:
    """Overwrite one fact table. Existing dimension keys are preserved, so the other fact tables stay valid."""
    _ensure_dim_fund(data_dir, store)
    clean_df = fact.source.clean(read_feed(store.spark, data_dir, fact.source.feed))
    with job_settings(
        store.spark, input_bytes=feed_bytes(store.spark, data_dir, fact.source.feed)
    ):
        load.stage_fact(store, fact, clean_df)
    store.publish()
    return store.read(fact.name)


def clean_nav_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the NAV feed by fund and date, and fill invalid values from the same fund's time series."""
    return _clean_single_feed(NAV, data_dir, Store.at(spark, output_dir))


def clean_investor_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize labels and deduplicate the transaction feed, keeping the first valid record per transaction."""
    return _clean_single_feed(TRANSACTIONS, data_dir, Store.at(spark, output_dir))


def clean_scheme_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the performance feed by fund and date, and flag implausible returns and fees."""
    return _clean_single_feed(PERFORMANCE, data_dir, Store.at(spark, output_dir))


def clean_all_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all three feeds and return an audit table that accounts for every raw row."""
    return clean.write_clean_feeds(
        Store.at(spark, output_dir), clean.read_raw_feeds(spark, data_dir)
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row rejected during cleaning, with the first rule it failed."""
    return clean.write_rejected_rows(
        Store.at(spark, output_dir), clean.read_raw_feeds(spark, data_dir)
    )


def read_branch_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest branch transaction files into a single raw table, quarantining malformed lines."""
    store = Store.at(spark, output_dir)
    parsed_df = parse_csv_lines(
        read_branch_lines(spark, data_dir), INVESTOR_TRANSACTIONS.content
    )
    records_df = store.replace("branch_transactions", parsed_df)
    store.replace(
        "quarantine_branch_lines",
        records_df.filter("is_malformed").select(*BRANCH_CSV_LINES.columns),
    )
    store.publish()
    return records_df.drop("line_text")


def clean_branch_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the main feed's cleaning rules to branch transactions, in order of file name and line number."""
    clean_df = clean.write_branch_transactions(
        Store.at(spark, output_dir), read_branch_lines(spark, data_dir)
    )
    return clean_df.select(*TRANSACTIONS.columns)


def load_dim_fund(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fund dimension, assigning surrogate keys in master file order. Existing fact tables stay valid."""
    store = Store.at(spark, output_dir)
    load.stage_dim_fund(store, read_feed(spark, data_dir, FUND_MASTER))
    store.publish()
    return store.read(DIM_FUND.name)


def load_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the date dimension with every date found in the cleaned feeds or existing fact tables."""
    store = Store.at(spark, output_dir)
    raw_feeds = clean.read_raw_feeds(spark, data_dir)
    load.stage_dim_date(
        store,
        load.get_fact_sources(
            {cleaner: cleaner.clean(df) for cleaner, df in raw_feeds.items()}
        ),
    )
    for fact in FACTS:
        if fact.name in store:
            load.extend_dim_date(store, store.read(fact.name))
    store.publish()
    return store.read(DIM_DATE.name)


def load_fact_nav(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily NAV fact table."""
    return _load_single_fact(FACT_NAV, data_dir, Store.at(spark, output_dir))


def load_fact_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the transaction fact table."""
    return _load_single_fact(FACT_TRANSACTIONS, data_dir, Store.at(spark, output_dir))


def load_fact_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the performance fact table with returns, fees and their anomaly flags."""
    return _load_single_fact(FACT_PERFORMANCE, data_dir, Store.at(spark, output_dir))


def load_fact_aum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the assets under management (AUM) fact table."""
    return _load_single_fact(FACT_AUM, data_dir, Store.at(spark, output_dir))


def merge_late_nav_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2026-01-01",
) -> DataFrame:
    """Load prices received before `cutoff`, merge the late-arriving rows, and return the changes from that merge."""
    store = Store.at(spark, output_dir)
    raw_df = read_feed(spark, data_dir, NAV_HISTORY)
    is_late = (col(ARRIVAL_COL) >= cutoff).eqNullSafe(True)
    merges.merge_raw_prices(store, raw_df.filter(~is_late))
    return merges.merge_raw_prices(store, raw_df.filter(is_late))


def merge_nav_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge price restatements and withdrawals into the NAV fact table, loading it first if it does not exist."""
    store = Store.at(spark, output_dir)
    if FACT_NAV.name not in store:
        _load_single_fact(FACT_NAV, data_dir, store)
    merges.merge_corrections(store, read_feed(spark, data_dir, NAV_CORRECTIONS))
    return merges.read_prices_with_lineage(store)


def upsert_dim_fund(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the fund change feed into the fund dimension, loading the dimension first if it does not exist."""
    store = Store.at(spark, output_dir)
    _ensure_dim_fund(data_dir, store)
    return merges.upsert_funds(store, read_feed(spark, data_dir, FUND_CHANGES))


def fund_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each fund's name, fund house, category and plan."""
    store = Store.at(spark, output_dir)
    versions_df = build_fund_versions(
        read_feed(spark, data_dir, FUND_MASTER),
        read_feed(spark, data_dir, FUND_CHANGES),
    )
    history_df = store.replace("dim_fund_history", versions_df)
    store.publish()
    return history_df
