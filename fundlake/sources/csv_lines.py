"""Parse untrusted CSV uploads, where each file has its own header and any line may be malformed.

Spark's CSV reader requires the same header in all files, and an unclosed quote can consume the lines after it. Here
each record is exactly one line, so lines can be parsed in any partition and a malformed line affects no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    trim,
    when,
)

from fundlake.functions.text import null_if_missing
from fundlake.operators.joins import broadcast_if_small, join_group_summary
from fundlake.operators.selection import keep_first
from fundlake.scratch import scratch_table

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",]*+)'
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files as rows of (`file_name`, `line_no`, `line_text`), with 1-based line numbers.

    Lines are delimited by `line_sep`, which defaults to any of LF, CRLF and CR. The files are scanned once, in input
    splits, and line numbers are derived from the line count of each split.
    """
    scanned = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line_text"),
    )
    lines = scratch_table(scanned, "lines")
    keys = ["file_name", "block"]
    last_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    splits = lines.groupBy(*keys).agg(
        count("*").alias("lines"), F.max("row").alias("last_row")
    )
    joined = lines.join(
        broadcast_if_small(
            splits.select(*keys, (last_no - col("last_row")).alias("shift"))
        ),
        keys,
    )
    return joined.select(
        "file_name", (col("row") + col("shift")).alias("line_no"), "line_text"
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is invalid."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({FIELD_PATTERN})"))
    return when(line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), fields)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(trim("line_text") != "")


def find_headers(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Parse each file's first non-blank line into `header_no` and column `names` (null if the quoting is invalid)."""
    names = transform(
        _split_fields(regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "")), _unquote
    )
    header_lines = keep_first(_drop_blank_lines(lines), [file_col], ["line_no"])
    return header_lines.select(
        file_col, col("line_no").alias("header_no"), names.alias("names")
    )


def split_by_header(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    file_col: str = "file_name",
) -> DataFrame:
    """Parse data rows of (`file_col`, `line_no`, `line_text`), adding `columns` as raw strings and `is_malformed`.

    Blank lines are skipped. Empty unquoted fields, columns missing from the header and missing trailing fields are
    null. A line is malformed, and all its values are null, if it has more fields than the header, or if it or the
    header has invalid quoting.
    """
    indices = [
        (array_position("names", name) - 1).cast("int").alias(name) for name in columns
    ]
    layouts = headers.select(
        file_col, "header_no", array_size("names"), struct(*indices)
    )
    return (
        join_group_summary(
            _drop_blank_lines(lines),
            layouts.toDF(file_col, "header_no", "width", "at"),
            [file_col],
        )
        .filter(col("line_no") > col("header_no"))
        .withColumn("fields", _split_fields(col("line_text")))
        .withColumn("fields", when(array_size("fields") <= col("width"), col("fields")))
        .withColumns(
            {name: _unquote(get("fields", col("at")[name])) for name in columns}
        )
        .select(*lines.columns, *columns, col("fields").isNull().alias("is_malformed"))
    )


def parse_csv_lines(
    lines: DataFrame, columns: Sequence[str], file_col: str = "file_name"
) -> DataFrame:
    """Apply `split_by_header` with each file's own header, and normalize missing values to null."""
    records = split_by_header(lines, find_headers(lines, file_col), columns, file_col)
    return records.withColumns({name: null_if_missing(name) for name in columns})
