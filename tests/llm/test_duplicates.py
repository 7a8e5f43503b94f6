"""Tests for exact and near-duplicate removal against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from fundlake.llm.components import find_connected_components
from fundlake.llm.exact_dedup import (
    ExactDeduplicator,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from fundlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.brute_force import reference_components, reference_fingerprint
from tests.llm.samples import (
    bag,
    documents,
    make_documents_table,
    edge_case_rows,
    generate_prose,
    rows_of,
    uses_python_workers,
)
from tests.support import make_df, to_tuples


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[ \t-\r]+", " ", text or "")


def lowest_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def assert_exact_groups(actual: list[dict], input_rows: list[tuple]) -> None:
    groups = {}
    for doc_id, text in input_rows:
        groups.setdefault(normalize_whitespace(text), []).append(doc_id)
    expected = Counter(
        (doc_id, lowest_id(ids), len(ids)) for ids in groups.values() for doc_id in ids
    )
    assert bag(actual, "doc_id", "keep_id", "group_size") == expected
    assert Counter(row["doc_id"] for row in actual if row["kept"]) == Counter(
        map(lowest_id, groups.values())
    )


def test_exact_groups_handle_edge_cases_and_special_characters_in_path(
    wide_spark, tmp_path
):
    path = tmp_path / "odd [1], 100%.parquet"
    pq.write_table(make_documents_table(edge_case_rows()), path, row_group_size=4)
    result_df = exact_duplicate_groups(wide_spark, str(path))
    actual = result_df.toArrow().to_pylist()
    assert_exact_groups(actual, edge_case_rows())
    digests = [
        (doc_id, hashlib.sha256(normalize_whitespace(text).encode()).hexdigest())
        for doc_id, text in edge_case_rows()
    ]
    assert bag(actual, "doc_id", "digest") == Counter(
        digests
    ) and not uses_python_workers(result_df)


def test_state_persists_across_restarts_and_hash_collisions_do_not_merge_groups(
    wide_spark, tmp_path
):
    batches = [
        [(5, "a b"), (6, "c d"), (7, "a  b")],
        [(1, "a\tb"), (8, "c d"), (9, "e f"), (10, "longer")],
    ]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    assert (
        ExactDeduplicator(wide_spark, str(input_dir), output_dir).result().collect()
        == []
    )
    for batch_id, rows in enumerate(batches):
        pq.write_table(make_documents_table(rows), input_dir / f"{batch_id}.parquet")
        job = ExactDeduplicator(
            wide_spark,
            str(input_dir),
            output_dir,
            digest=lambda text: length(text).cast("string"),
        )
        job.catch_up()
    assert_exact_groups(job.result().toArrow().to_pylist(), sum(batches, []))
    original_ids = dict(to_tuples(job.store().read(job.table), "doc_id", "original_id"))
    assert original_ids == {1: 5, 5: 5, 6: 5, 7: 5, 8: 5, 9: 5, 10: 10}


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    deduplicated = rows_of(drop_exact_duplicates(documents(spark, edge_case_rows())))
    assert Counter(
        normalize_whitespace(row["text"]) for row in deduplicated
    ) == Counter({normalize_whitespace(text) for _, text in edge_case_rows()})
    assert bag(deduplicated, "doc_id", "text") <= Counter(edge_case_rows()) and {
        -7,
        1,
    } <= {row["doc_id"] for row in deduplicated}


def test_near_duplicate_groups_match_brute_force(spark):
    rows = edge_case_rows() + [
        (100 + n, f"{generate_prose(n % 3 + 50, 3000)} {generate_prose(n, n % 9)}")
        for n in range(15)
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(set(fingerprints), 2)
    min_ids = {
        value: lowest_id(
            row[0]
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in groups[value]
        )
        for value in groups
    }
    result_df = near_duplicate_groups(documents(spark, rows))
    actual = [
        (doc_id, value % 2**64, root) for doc_id, value, root in to_tuples(result_df)
    ]
    assert Counter(actual) == Counter(
        (row[0], value, min_ids[value]) for row, value in zip(rows, fingerprints)
    )
    assert max(map(len, groups.values())) > 1


def test_drop_near_duplicates_keeps_one_full_row_per_group(wide_spark):
    duplicates = [(20, generate_prose(20))] * 3
    deduplicated = rows_of(
        drop_near_duplicates(documents(wide_spark, edge_case_rows()[:12] + duplicates))
    )
    expected = [edge_case_rows()[index] for index in (0, 3, 4, 7, 9, 11)] + duplicates[
        :1
    ]
    assert bag(deduplicated, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 40), (4, 1000)])
def test_bucket_splitting_and_chain_limits_preserve_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    values = {0, -1, -(2**63), 2**63 - 1}
    for centre, size in (
        (rng.getrandbits(64), 300),
        (rng.getrandbits(64), 40),
        (0, 30),
    ):
        for _ in range(size):
            flip_mask = sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
            )
            values.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    actual = to_tuples(
        find_connected_components(
            build_fingerprint_edges(fingerprints_df, max_distance, max_bucket)
        )
    )
    groups = reference_components(values, max_distance)
    assert sorted(actual) == sorted(
        (value, min(group)) for value, group in groups.items() if value != min(group)
    )


def test_connected_components_handle_long_paths_across_partitions(wide_spark):
    nodes = random.Random(1).sample(range(1000), 120)
    paths = [nodes[:100], nodes[100:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    actual = to_tuples(
        find_connected_components(
            make_df(wide_spark, "node bigint, parent bigint", edges)
        )
    )
    assert sorted(actual) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


def test_near_duplicate_groups_handle_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
