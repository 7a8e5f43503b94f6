"""Read and write CSV files with headers, using a dialect that round-trips any string unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV is not splittable, so Spark reads each file in one task. This limit keeps files to about 100 MB.
MAX_FILE_RECORDS = 1_000_000

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GZIP_OPTIONS = {"compression": "gzip"}

_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    # Validate each file's header against the schema instead of relying on column order.
    "enforceSchema": False,
    # Unquoted empty fields are always null. Using a sentinel that never occurs in text keeps "" as an empty string.
    "nullValue": "\uffff",
}


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> None:
    """Write size-limited CSV files with ISO dates to a new directory. File names sort in row order."""
    rows.write.options(
        **_DIALECT_OPTIONS,
        **(_GZIP_OPTIONS if compress else {}),
        maxRecordsPerFile=MAX_FILE_RECORDS,
    ).csv(path)


def read_typed_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files with an explicit schema, failing fast on any header or value that does not match."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(paths)
    )
