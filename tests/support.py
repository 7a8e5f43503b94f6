"""Test helpers for building small feeds and comparing results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fundlake.definitions import build_definition_sql
from fundlake.sources import feeds

ALL_FEEDS = (
    feeds.FUND_MASTER,
    *feeds.FACT_FEEDS,
    feeds.NAV_CORRECTIONS,
    feeds.FUND_CHANGES,
    feeds.BRANCH_CSV_LINES,
    feeds.BRANCH_UPLOAD_LINES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

# Valid synthetic defaults for columns that a test does not set.
_VALID_DEFAULTS = {
    "amfi_code": 1,
    "scheme_name": "Alpha",
    "nav_date": "2024-01-02",
    "nav": "10",
    "investor_id": "I1",
    "transaction_type": "SIP",
    "amount": "100",
    "transaction_date": "2024-01-02",
    "kyc_status": "Verified",
    "period_end_date": "2024-01-31",
    "returns_1y_pct": "1",
    "returns_3y_pct": "3",
    "returns_5y_pct": "5",
    "expense_ratio_pct": "1",
    "aum_cr": "100",
    "change_type": "upsert",
    "received_at": datetime(2024, 2, 1),
    "issued_at": datetime(2024, 2, 1),
}


def make_feed_table(feed: feeds.Feed, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table for a feed, filling omitted columns with valid defaults. Positions and IDs start at 1."""
    filled_rows = [
        {**_VALID_DEFAULTS, "feed_pos": n, "transaction_id": f"T{n}", **row}
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        filled_rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in feed.columns.items()}),
    )


def make_feed_df(
    spark: SparkSession, feed: feeds.Feed, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_feed_table(feed, rows), feed.schema)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    fields = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(records(" ".join(fields), *rows), arrow_schema), schema
    )


def write_feeds(data_dir: Path, **rows: list[dict]) -> str:
    """Write every feed to a directory as Parquet. Unspecified feeds are written as empty tables."""
    data_dir.mkdir(exist_ok=True)
    for feed in ALL_FEEDS:
        pq.write_table(
            make_feed_table(feed, rows.get(feed.name, [])),
            data_dir / f"{feed.name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the feeds in a directory."""
    with duckdb.connect() as connection:
        for feed in ALL_FEEDS:
            connection.execute(
                f"CREATE VIEW {feed.name} AS SELECT * FROM '{data_dir}/{feed.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(
    data_dir: str | Path, name: str, columns: str = "*"
) -> list[dict]:
    """Run the named SQL definition and return its rows."""
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({build_definition_sql(name)})"
    ).to_pylist()


def group_rows_by(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def to_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted with nulls first."""
    return sorted(
        to_tuples(rows, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].null_count == expected[name].null_count
        ), f"nulls in {name} differ"
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-10, atol=1e-13, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual[name].to_pylist(), expected[name].to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
