"""Tests for Bloom-filtered joins against exact set membership, with well-sized and undersized filters."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fundlake.llm.sieve import MAX_PAGES, BloomFilteredTable
from tests.llm.samples import (
    bag,
    documents,
    edge_case_rows,
    rows_of,
    uses_python_workers,
)
from tests.support import make_df


def ids(df) -> list[int]:
    return sorted(df.toArrow()["id"].to_pylist())


@pytest.mark.parametrize(
    ("max_pages", "passing"),
    [(MAX_PAGES, range(30_000, 30_400)), (1, range(75_000, 90_001))],
)
def test_joins_are_exact_regardless_of_false_positive_rate(spark, max_pages, passing):
    df = spark.range(90_000).withColumns({"page": lit("own"), "bits": lit("own")})
    bloom_table = BloomFilteredTable(spark.range(0, 90_000, 3), "id", max_pages)
    assert bloom_table.suspects(df).count() in passing
    assert ids(bloom_table.matching(df)) == list(range(0, 90_000, 3))
    assert ids(bloom_table.unlisted(df)) == [key for key in range(90_000) if key % 3]


@pytest.mark.parametrize("listed", [[], [None, 6, -7, 99]])
def test_duplicate_keys_all_match_and_null_keys_never_match(spark, listed):
    docs = documents(spark, edge_case_rows())
    bloom_table = BloomFilteredTable(
        make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in listed]), "doc_id"
    )
    expected = Counter(
        row for row in edge_case_rows() if row[0] is not None and row[0] in listed
    )
    assert bag(rows_of(bloom_table.matching(docs)), "doc_id", "text") == expected
    assert (
        bag(rows_of(bloom_table.unlisted(docs)), "doc_id", "text")
        == Counter(edge_case_rows()) - expected
    )


def test_only_bloom_filter_is_broadcast_and_applied_before_shuffle(spark):
    matched_df = BloomFilteredTable(spark.range(5), "id").matching(spark.range(100))
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
    )
    assert plan.count("BroadcastExchange") == 1 and not uses_python_workers(matched_df)
