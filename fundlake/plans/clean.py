"""Cleaning job: write cleaned feeds as CSV, with an audit that accounts for every raw row."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
)

from fundlake.cleaning import CLEANERS, TRANSACTIONS
from fundlake.cleaning.cleaner import Cleaner
from fundlake.operators.screening import REASON_COL
from fundlake.operators.selection import union_all
from fundlake.scratch import materialize, scratch_scope, scratch_table
from fundlake.session import run_concurrently
from fundlake.sources.csv_lines import parse_csv_lines
from fundlake.sources.feeds import POSITION_COL, branch_transactions, read_feed
from fundlake.sources.store import GZIP_CSV, Store

AUDIT_TABLE = "cleaning_audit"
AUDIT_LOG = "cleaning_log"
BRANCH_TRANSACTIONS = "clean_branch_transactions"
BRANCH_QUARANTINE = "rejected_branch_transactions"
BRANCH_AUDIT = "branch_cleaning_audit"

# Feeds above this row count are too large for a spreadsheet anyway, so they are gzipped to a quarter of the size.
MAX_UNCOMPRESSED_ROWS_SETTING = "spark.fundlake.maxPlainCsvRows"
DEFAULT_MAX_UNCOMPRESSED_ROWS = 1_000_000

# Maps each feed's cleaner to its raw or cleaned DataFrame.
Feeds = Mapping[Cleaner, DataFrame]

logger = logging.getLogger(__name__)


def read_raw_feeds(
    spark: SparkSession, data_dir: str, cleaners: Sequence[Cleaner] = CLEANERS
) -> Feeds:
    """Read the raw feed for each cleaner. A missing feed fails here, before anything is written."""
    reads = [partial(read_feed, spark, data_dir, cleaner.feed) for cleaner in cleaners]
    return dict(zip(cleaners, run_concurrently(spark, reads)))


def read_clean_feeds(store: Store) -> Feeds:
    """Read the three feeds written by `write_clean_feeds` into scratch tables, so the files are parsed only once."""
    reads = [
        partial(scratch_table, store.read(cleaner.output), cleaner.output)
        for cleaner in CLEANERS
    ]
    return dict(zip(CLEANERS, run_concurrently(store.spark, reads)))


def write_clean_feeds(store: Store, raw_feeds: Feeds) -> DataFrame:
    """Clean the raw feeds, atomically overwrite the previous output and audit, and return the new audit."""
    max_uncompressed_rows = int(
        store.spark.conf.get(
            MAX_UNCOMPRESSED_ROWS_SETTING, str(DEFAULT_MAX_UNCOMPRESSED_ROWS)
        )
    )

    def trace_feed(cleaner: Cleaner) -> DataFrame:
        return scratch_table(cleaner.trace(raw_feeds[cleaner]), "traced")

    def export_feed(cleaner: Cleaner) -> None:
        file_format = (
            GZIP_CSV if traced_feeds[cleaner].count() > max_uncompressed_rows else "csv"
        )
        store.replace(
            cleaner.output, cleaner.for_export(traced_feeds[cleaner]), file_format
        )

    def audit_feeds() -> None:
        _write_audit(
            store, union_all(cleaner.audit(df) for cleaner, df in traced_feeds.items())
        )

    with scratch_scope(store.spark):
        traced_feeds = dict(
            zip(
                raw_feeds,
                run_concurrently(
                    store.spark, [partial(trace_feed, cleaner) for cleaner in raw_feeds]
                ),
            )
        )
        run_concurrently(
            store.spark,
            [*[partial(export_feed, cleaner) for cleaner in raw_feeds], audit_feeds],
        )
    store.publish()
    return store.read(AUDIT_TABLE)


def write_branch_transactions(store: Store, lines_df: DataFrame) -> DataFrame:
    """Parse, clean and write the transactions in uploaded CSV lines, and return the stored result.

    All other data lines are quarantined with their file name, line number and reject reason. The audit counts
    every data line.
    """
    parsed_df = materialize(parse_csv_lines(lines_df, TRANSACTIONS.feed.content))
    lineage_cols = ["file_name", "line_no"]
    raw_df = branch_transactions(parsed_df)
    malformed_df = parsed_df.filter("is_malformed")
    traced_df = materialize(TRANSACTIONS.trace(raw_df.drop(*lineage_cols)))
    rejected_df = TRANSACTIONS.rejected(raw_df).join(
        raw_df.select(POSITION_COL, *lineage_cols), POSITION_COL
    )
    quarantine_df = union_all(
        [
            malformed_df.select(
                *lineage_cols, lit("malformed").alias(REASON_COL), "line_text"
            ),
            rejected_df,
        ]
    )
    metrics_df = TRANSACTIONS.count(traced_df).withColumn(
        "malformed", malformed_df.agg(count("*")).scalar()
    )
    audit_df = metrics_df.withColumn("raw_rows", col("raw_rows") + col("malformed"))
    writes = [
        partial(
            store.replace,
            BRANCH_TRANSACTIONS,
            TRANSACTIONS.for_export(traced_df),
            "csv",
        ),
        partial(store.replace, BRANCH_QUARANTINE, quarantine_df),
        partial(
            store.replace,
            BRANCH_AUDIT,
            audit_df.unpivot([], None, "metric", "row_count"),
        ),
    ]
    stored_df, *_ = run_concurrently(store.spark, writes)
    store.publish()
    return stored_df


def _write_audit(store: Store, metrics_df: DataFrame) -> None:
    """Write the audit metrics (at most ten per feed) to a table, a text file and the application log."""
    audit_df = store.replace(AUDIT_TABLE, metrics_df)
    sorted_df = audit_df.coalesce(1).sortWithinPartitions(
        "feed", monotonically_increasing_id()
    )
    lines_df = sorted_df.select(
        format_string("%-22s %-21s %15d", "feed", "metric", "row_count").alias("value")
    )
    for line in store.replace(AUDIT_LOG, lines_df, "text").collect():
        logger.info(line.value)


def write_rejected_rows(store: Store, raw_feeds: Feeds) -> DataFrame:
    """Overwrite each feed's quarantine table with its rejected raw rows, and return a combined rejection report."""

    def write_quarantine(cleaner: Cleaner) -> DataFrame:
        stored_df = store.replace(
            f"rejected_{cleaner.feed.name}", cleaner.rejected(raw_feeds[cleaner])
        )
        return stored_df.select(
            lit(cleaner.feed.name).alias("feed"),
            POSITION_COL,
            REASON_COL,
            "duplicate_of",
        )

    rejected_dfs = run_concurrently(
        store.spark, [partial(write_quarantine, cleaner) for cleaner in raw_feeds]
    )
    store.publish()
    return union_all(rejected_dfs)
