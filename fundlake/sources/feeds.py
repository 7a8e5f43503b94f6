"""Schemas and Parquet/CSV readers for the source feeds.

Dates and measures are declared as strings because they are parsed in the cleaning stage.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from fundlake.operators.joins import broadcast_if_small
from fundlake.operators.ordered import number_rows
from fundlake.scratch import materialize_scoped
from fundlake.sources import files
from fundlake.sources.csv_lines import find_headers, read_lines, split_by_header
from fundlake.sources.csv_records import read_records

POSITION_COL = "feed_pos"
ARRIVAL_COL = "received_at"

# Quarantine directory for malformed CSV records. If unset, a malformed record fails the job.
MALFORMED_DIR_SETTING = "spark.fundlake.malformedRecordsDir"


class FeedError(ValueError):
    """Raised when a feed is missing, lacks a required column, has malformed records, or cannot be delivered."""


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed definition: its name, column types, record date column and primary measure column."""

    name: str
    columns: Mapping[str, str]
    date: str | None = None
    measure: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def content(self) -> list[str]:
        """The payload column names, excluding ingestion metadata."""
        return [
            name for name in self.columns if name not in (POSITION_COL, ARRIVAL_COL)
        ]


FUND_MASTER = Feed(
    "fund_master",
    {
        "amfi_code": "bigint",
        "scheme_name": "string",
        "fund_house": "string",
        "category": "string",
        "plan_type": "string",
        "launch_date": "string",
        POSITION_COL: "bigint",
    },
)
NAV_HISTORY = Feed(
    "nav_history",
    {
        POSITION_COL: "bigint",
        "amfi_code": "bigint",
        "scheme_name": "string",
        "nav_date": "string",
        "nav": "string",
        ARRIVAL_COL: "timestamp_ntz",
    },
    date="nav_date",
    measure="nav",
)
INVESTOR_TRANSACTIONS = Feed(
    "investor_transactions",
    {
        POSITION_COL: "bigint",
        "transaction_id": "string",
        "investor_id": "string",
        "amfi_code": "bigint",
        "transaction_type": "string",
        "amount": "string",
        "transaction_date": "string",
        "kyc_status": "string",
        "state": "string",
        ARRIVAL_COL: "timestamp_ntz",
    },
    date="transaction_date",
    measure="amount",
)
SCHEME_PERFORMANCE = Feed(
    "scheme_performance",
    {
        POSITION_COL: "bigint",
        "amfi_code": "bigint",
        "period_end_date": "string",
        "returns_1y_pct": "string",
        "returns_3y_pct": "string",
        "returns_5y_pct": "string",
        "expense_ratio_pct": "string",
        "aum_cr": "string",
        ARRIVAL_COL: "timestamp_ntz",
    },
    date="period_end_date",
    measure="aum_cr",
)
NAV_CORRECTIONS = Feed(
    "nav_corrections",
    {
        "correction_id": "bigint",
        "amfi_code": "bigint",
        "nav_date": "string",
        "nav": "string",
        "change_type": "string",
        "issued_at": "timestamp_ntz",
    },
)
FUND_CHANGES = Feed(
    "fund_changes",
    {
        "change_id": "bigint",
        "amfi_code": "bigint",
        "effective_date": "date",
        "scheme_name": "string",
        "fund_house": "string",
        "category": "string",
        "plan_type": "string",
        "launch_date": "string",
        "merged_into": "bigint",
    },
)
BRANCH_CSV_LINES = Feed(
    "branch_csv_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
)
BRANCH_UPLOAD_LINES = Feed(
    "branch_upload_lines",
    {
        "upload_id": "bigint",
        "file_name": "string",
        ARRIVAL_COL: "timestamp_ntz",
        "line_no": "bigint",
        "line_text": "string",
    },
)

FACT_FEEDS = (NAV_HISTORY, INVESTOR_TRANSACTIONS, SCHEME_PERFORMANCE)


def feed_path(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Return the path of the file or directory `<feed>.parquet`, falling back to `<feed>.csv`."""
    for path in (f"{data_dir}/{feed.name}.parquet", f"{data_dir}/{feed.name}.csv"):
        if files.exists(spark, path):
            return path
    raise FeedError(f"{data_dir} holds neither {feed.name}.parquet nor {feed.name}.csv")


def feed_bytes(spark: SparkSession, data_dir: str, feed: Feed) -> int:
    """Return the total size of the feed's files in bytes."""
    return files.size_in_bytes(spark, feed_path(spark, data_dir, feed))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed at `feed_path`, matching columns by name and ignoring undeclared ones.

    CSV may omit `received_at`, and without `feed_pos` its rows are numbered in file order. Malformed CSV records are
    never dropped silently: they fail the job with a file and line, or are quarantined if `MALFORMED_DIR_SETTING` is set.
    """
    path = feed_path(spark, data_dir, feed)
    return (
        _read_csv(spark, path, feed)
        if path.endswith(".csv")
        else _read_parquet(spark, path, feed)
    )


def read_branch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from the files under `branch_uploads`, or from the landing table if that directory is missing."""
    uploads_dir = f"{data_dir}/branch_uploads"
    if files.exists(spark, uploads_dir):
        return read_lines(spark, uploads_dir)
    return read_feed(spark, data_dir, BRANCH_CSV_LINES)


def branch_transactions(parsed_lines: DataFrame) -> DataFrame:
    """Convert well-formed upload lines to a raw transaction feed, numbered in `file_name` and `line_no` order."""
    records = parsed_lines.filter(~col("is_malformed")).drop("line_text")
    order_cols = ["file_name", "line_no"]
    return cast_to_feed_schema(
        number_rows(records, order_cols, POSITION_COL),
        INVESTOR_TRANSACTIONS,
        *order_cols,
    )


def _require_columns(
    actual_cols: list[str], required_cols: list[str], path: str
) -> None:
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise FeedError(f"{path} lacks the required columns {', '.join(missing_cols)}")


def _read_parquet(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    _require_columns(
        spark.read.parquet(path).columns,
        [name for name in feed.columns if name != ARRIVAL_COL],
        path,
    )
    return spark.read.schema(feed.schema).parquet(path)


def _check_headers(headers: DataFrame, path: str, feed: Feed) -> bool:
    """Validate each file's required columns, and return whether `feed_pos` is present. It must be in all or none."""
    names = array_compact(coalesce("names", array()))
    header = struct("file_name", names.alias("names"))
    has_position = array_contains(names, POSITION_COL)
    is_incomplete = size(array_except(lit(feed.content), names)) > 0
    examples = [
        F.min(when(condition, header))
        for condition in (is_incomplete, has_position, ~has_position)
    ]
    incomplete, with_position, without_position = headers.agg(*examples).first()
    if not (with_position or without_position):
        raise FeedError(f"{path} has no header")
    if incomplete:
        _require_columns(incomplete.names, feed.content, incomplete.file_name)
    if with_position and without_position:
        _require_columns(
            without_position.names, [POSITION_COL], without_position.file_name
        )
    return bool(with_position)


def _quarantine_malformed(malformed: DataFrame, feed: Feed) -> None:
    """Write any malformed records to the quarantine directory, raising `FeedError` if none is configured."""
    count, first = malformed.agg(
        F.count("*"), F.min(struct("file_name", "line_no"))
    ).first()
    if not count:
        return
    message = f"{feed.name} has {count} malformed records, the first in line {first.line_no} of {first.file_name}"
    quarantine_dir = malformed.sparkSession.conf.get(MALFORMED_DIR_SETTING, None)
    if not quarantine_dir:
        raise FeedError(
            f"{message}. To go on without them, name a folder for them in {MALFORMED_DIR_SETTING}"
        )
    path = f"{quarantine_dir}/{feed.name}-{uuid.uuid4().hex[:12]}"
    malformed.select("file_name", "line_no", "line_text").write.parquet(path)
    logging.getLogger(__name__).warning("%s. They are kept in %s", message, path)


def _parse_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Parse CSV records, keeping the raw text of malformed ones. Include `feed_pos` only if the files have it."""
    records = read_records(spark, path)
    headers = broadcast_if_small(find_headers(records))
    has_positions = _check_headers(headers, path, feed)
    parsed = split_by_header(
        records,
        headers,
        [name for name in feed.columns if has_positions or name != POSITION_COL],
    )
    return parsed.withColumn("line_text", when(col("is_malformed"), col("line_text")))


def _read_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    parsed = materialize_scoped(
        spark, partial(_parse_csv, spark, path, feed), feed.name
    )
    is_malformed = col("is_malformed")
    _quarantine_malformed(parsed.filter(is_malformed), feed)
    well_formed = parsed.filter(~is_malformed)
    if POSITION_COL in feed.columns and POSITION_COL not in parsed.columns:
        well_formed = number_rows(well_formed, ["file_name", "line_no"], POSITION_COL)
    return cast_to_feed_schema(well_formed, feed)


def cast_to_feed_schema(df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Cast string columns to their declared types. Invalid values become null, but `feed_pos` is cast strictly."""

    def cast_column(name: str, data_type: str) -> Column:
        value = col(name) if name in df.columns else lit(None)
        if name == POSITION_COL:
            return value.cast(data_type)
        # Tools that store nullable integer columns as floats write the code 8 as 8.0.
        return (
            regexp_replace(value, r"\.0*\z", "") if data_type == "bigint" else value
        ).try_cast(data_type)

    return df.select(
        *[
            cast_column(name, data_type).alias(name)
            for name, data_type in feed.columns.items()
        ],
        *extra_cols,
    )
