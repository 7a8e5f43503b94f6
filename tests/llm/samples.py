"""Small test corpora. All texts, names, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

_SYLLABLES = "an be ci do el fa gu hi jo ka lu me no pé qua ri so tü va wen".split()
_VOCABULARY = [
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 4)) for n in range(3000)
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]

# Names that collide with the operators' output or intermediate columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "ids",
    "n_tokens",
    "kept",
    "key",
    "_key",
    "_fields",
    "_row",
    "_slice",
    "_metadata",
    "rest",
    "locator",
    "fingerprint",
    "count",
    "stays",
    "shard",
    "record",
    "value",
    "n_replaced",
    "spans",
    "a.b",
    "c `d`",
)


def generate_prose(seed: int, word_count: int = 200) -> str:
    """Generate sentences of synthetic words whose frequencies follow a Zipf distribution."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _FREQUENCIES, k=word_count)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_rows() -> list[Row]:
    """Return rows with null, empty, blank and very long texts, unusual characters, and null, duplicate and extreme ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, "Two  Words"),
        (6, generate_prose(1)),
        (6, generate_prose(1)),
        (6, generate_prose(2)),
        (None, generate_prose(1)),
        (None, generate_prose(3)),
        (None, None),
        (-7, generate_prose(1).replace(" ", " \r\n")),
        (2**62, generate_prose(4, 60_000)),
        (
            8,
            "naïve 🙂 日本語  x  y\x00z\x85 İI it's  <|endoftext|>  \n <|endoftext|>, we'll  　  go.\n\n",
        ),
        (9, "ab " * 500),
        (10, "x" * 40_000),
        (11, "same line\nother line\nsame line\n \n \nsame line\r"),
    ]


def make_documents_table(rows: Iterable[Row]) -> pa.Table:
    rows = list(rows)
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], "string"),
        }
    )


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with a column for each of `CONFLICTING_COLUMN_NAMES`, set to its own name."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(make_documents_table(rows))
        .coalesce(3)
        .withColumns(extra_columns)
    )


def rows_of(result: DataFrame, *replaced: str) -> list[dict]:
    """Collect `result` as a list of dicts.

    Asserts that column names are unique, that all `CONFLICTING_COLUMN_NAMES` are present, and that those not in
    `replaced` have their original values.
    """
    assert len(set(result.columns)) == len(result.columns) and set(
        CONFLICTING_COLUMN_NAMES
    ) <= set(result.columns)
    rows = result.toArrow().to_pylist()
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced
    )
    return rows


def bag(rows: Iterable[dict], *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
