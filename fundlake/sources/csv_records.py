"""Read raw CSV of any size in parallel input splits, with support for multiline quoted values.

Only a line with an odd number of quotes can start or end a multiline record, so only those lines are processed in
order. Two of them delimit a record if the first opens a field and the next closes it. An unmatched quote invalidates
only its own line. Each file has its own header and may mix LF and CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from fundlake.operators.joins import broadcast_if_small
from fundlake.operators.running import WindowedGroups, compute_running_aggregates
from fundlake.sources.csv_lines import FIELD_PATTERN, QUOTED_TEXT_PATTERN, read_lines

# Quotes spanning more lines than this are treated as unmatched, and both lines are reported as malformed.
MAX_RECORD_LINES = 100_000


def _find_multiline_records(
    odd_lines: DataFrame, groups: type[WindowedGroups]
) -> DataFrame:
    """Map each line (`file_name`, `line_no`) of a multiline record to the record's first line number, `first_no`."""
    by_file = groups(odd_lines, ["file_name"], ["line_no"])
    line_no = col("line_no")
    previous = col("previous")
    ranked = by_file.sums_before(by_file.rows, rank=lit(1))
    can_pair = (
        previous["may_open"]
        & col("may_close")
        & (line_no - previous["line_no"] < MAX_RECORD_LINES)
    )
    lagged = by_file.latest_before(ranked, previous=struct("line_no", "may_open"))
    # In a chain of lines that can each pair with the previous one, every second line closes a record.
    chained = by_file.maxima_before(
        lagged, chain_start=when(~can_pair.eqNullSafe(True), col("rank"))
    )
    closing_lines = chained.filter(
        can_pair & ((col("rank") - col("chain_start")) % 2 == 1)
    )
    line_numbers = explode(sequence(previous["line_no"], line_no))
    return closing_lines.select(
        "file_name",
        previous["line_no"].alias("first_no"),
        line_numbers.alias("line_no"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as one (`file_name`, `line_no`, `line_text`) row per record, numbered by its first line."""
    lines = read_lines(spark, path, "\n")
    text = col("line_text")
    join_keys = ["file_name", "line_no"]
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    odd_lines = lines.filter(quote_count % 2 == 1).select(
        *join_keys,
        text.rlike(rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z').alias(
            "may_open"
        ),
        text.rlike(rf'\A{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z').alias(
            "may_close"
        ),
    )
    multiline = broadcast_if_small(
        compute_running_aggregates(odd_lines, ["file_name"], _find_multiline_records)
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged = (
        lines.join(multiline, join_keys)
        .groupBy("file_name", "first_no")
        .agg(array_join(sorted_lines, "\n"))
    )
    records = lines.join(multiline, join_keys, "left_anti").union(merged)
    without_trailing_cr = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return records.withColumn("line_text", without_trailing_cr)
