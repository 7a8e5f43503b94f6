"""Summarize the branch upload log and reconcile its transactions against the main feed.

Branches re-upload files, unchanged or corrected and under any name, and also report transactions already in the main
feed. Lines are parsed in their input partitions and partially aggregated before each shuffle, so a hot upload, file
name or transaction ID does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from fundlake.cleaning import TRANSACTIONS
from fundlake.operators.joins import join_group_summary
from fundlake.operators.screening import REASON_COL, count_matches
from fundlake.operators.selection import keep_first, keep_last
from fundlake.scratch import materialize
from fundlake.sources.csv_lines import parse_csv_lines
from fundlake.sources.feeds import ARRIVAL_COL, POSITION_COL, cast_to_feed_schema

UPLOAD = "upload_id"
TRANSACTION = "transaction_id"
_VALUE_COLUMNS = [name for name in TRANSACTIONS.columns if name != TRANSACTION]


def validate_uploads(lines_df: DataFrame) -> DataFrame:
    """Parse each data line to the main feed's schema and add its rejection `reason`, if any.

    `digest` hashes the raw transaction fields regardless of column order, or the whole line if it is malformed.
    """
    parsed_df = parse_csv_lines(lines_df, TRANSACTIONS.columns, UPLOAD)
    is_malformed = col("is_malformed")
    hash_input = when(is_malformed, col("line_text")).otherwise(
        to_json(struct(*TRANSACTIONS.columns))
    )
    hashed_df = parsed_df.withColumn("digest", sha2(hash_input, 256))
    raw_df = cast_to_feed_schema(
        hashed_df, TRANSACTIONS.feed, UPLOAD, "line_no", "is_malformed", "digest"
    ).drop(POSITION_COL)
    return TRANSACTIONS.screen(raw_df).withColumn(
        REASON_COL, when(is_malformed, "malformed").otherwise(col(REASON_COL))
    )


def _checksum() -> Column:
    """Aggregate the first 120 bits of each line's `digest` into an order-independent checksum."""
    parts = [
        conv(substring("digest", start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16)
    ]
    return concat_ws(":", *map(F.sum, parts))


def build_upload_register(lines_df: DataFrame) -> DataFrame:
    """Return one row per upload with its first line's file name and arrival time, line counts by outcome and `status`.

    An upload is a `repeat` if an earlier upload has the same records, ignoring row and column order. Otherwise it is a
    `revision` if an earlier upload has the same file name. `same_content_as` and `same_name_as` reference the earliest
    match, with arrival time ties broken by the lowest upload ID. Uploads without data lines are `empty`, and all
    others are `new`.
    """
    reason = col(REASON_COL)
    outcomes = {
        "data_lines": lit(True),
        "malformed_lines": reason == "malformed",
        "rejected_lines": reason != "malformed",
        "valid_lines": reason.isNull(),
    }
    summary_df = (
        validate_uploads(lines_df)
        .groupBy(UPLOAD)
        .agg(*count_matches(outcomes), _checksum().alias("checksum"))
    )
    metadata_df = keep_first(
        lines_df.select(UPLOAD, "line_no", "file_name", ARRIVAL_COL),
        [UPLOAD],
        ["line_no"],
    )
    register_df = uploads_df = materialize(
        metadata_df.join(summary_df, UPLOAD, "left").fillna(0, list(outcomes))
    )
    for join_key, name in (
        ("checksum", "same_content_as"),
        ("file_name", "same_name_as"),
    ):
        earliest_df = (
            uploads_df.dropna(subset=join_key)
            .groupBy(join_key)
            .agg(F.min(struct(ARRIVAL_COL, UPLOAD))[UPLOAD].alias(name))
        )
        register_df = join_group_summary(
            register_df, earliest_df, [join_key], "left"
        ).withColumn(name, nullif(name, UPLOAD))
    status = (
        when(col("data_lines") == 0, "empty")
        .when(col("same_content_as").isNotNull(), "repeat")
        .when(col("same_name_as").isNotNull(), "revision")
        .otherwise("new")
    )
    output_cols = [
        UPLOAD,
        "file_name",
        ARRIVAL_COL,
        *outcomes,
        "same_content_as",
        "same_name_as",
    ]
    return register_df.select(*output_cols, status.alias("status"))


def get_latest_versions(lines_df: DataFrame) -> DataFrame:
    """Deduplicate the upload log by transaction ID, adding `times_sent` and whether valid versions differ.

    Valid lines take precedence over invalid ones, so a bad re-upload cannot overwrite a valid record. Ties are broken
    by latest arrival time, then highest upload ID, then lowest line number. Lines without a transaction ID are dropped.
    """
    is_valid = col(REASON_COL).isNull()
    validated_df = validate_uploads(lines_df).dropna(subset=TRANSACTION)
    candidates_df = validated_df.withColumns(
        {"is_valid": is_valid, "earliness": -col("line_no")}
    )
    valid_version = when(is_valid, struct(*_VALUE_COLUMNS))
    summary_aggs = {
        "times_sent": count("*"),
        "was_revised": ~F.min(valid_version).eqNullSafe(F.max(valid_version)),
    }
    latest_df = keep_last(
        candidates_df,
        [TRANSACTION],
        ["is_valid", ARRIVAL_COL, UPLOAD, "earliness"],
        **summary_aggs,
    )
    return latest_df.select(
        *TRANSACTIONS.columns, UPLOAD, "line_no", ARRIVAL_COL, REASON_COL, *summary_aggs
    )


def reconcile_with_feed(latest_df: DataFrame, raw_feed_df: DataFrame) -> DataFrame:
    """Compare the output of `get_latest_versions` with the raw transaction feed and assign each row a `status`.

    The status is `invalid` if the branches sent no valid record, `branch_only` if the ID is missing from the feed, and
    `mends_feed` if the feed has only invalid records for it. Otherwise the cleaned feed row at `feed_pos` is either
    `confirmed` or `contradicted`, with mismatches listed in `differing_columns`. Null branch values are not treated
    as mismatches.
    """
    validated_df = TRANSACTIONS.screen(raw_feed_df).dropna(subset=TRANSACTION)
    is_rejected = col(REASON_COL).isNotNull()
    feed_df = validated_df.select(
        TRANSACTION,
        POSITION_COL,
        is_rejected.alias("feed_refused"),
        struct(*_VALUE_COLUMNS).alias("fed"),
    )
    joined_df = latest_df.join(
        keep_first(feed_df, [TRANSACTION], ["feed_refused", POSITION_COL]),
        TRANSACTION,
        "left",
    )

    def flag_mismatch(name: str) -> Column:
        return when(
            col(name).isNotNull() & ~col(name).eqNullSafe(col("fed")[name]), name
        )

    mismatches = nullif(concat_ws(",", *map(flag_mismatch, _VALUE_COLUMNS)), lit(""))
    status = (
        when(is_rejected, "invalid")
        .when(col(POSITION_COL).isNull(), "branch_only")
        .when(col("feed_refused"), "mends_feed")
        .when(mismatches.isNull(), "confirmed")
        .otherwise("contradicted")
    )
    differing_columns = when(status == "contradicted", mismatches).alias(
        "differing_columns"
    )
    return joined_df.select(
        *latest_df.columns, POSITION_COL, status.alias("status"), differing_columns
    )
