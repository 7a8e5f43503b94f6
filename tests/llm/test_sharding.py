"""Tests for slot assignment, shard rebalancing and slot map versioning."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fundlake.llm.sharding import (
    assign_shards,
    balance,
    read_slot_map,
    rebalance,
    with_slots,
    write_shards,
)
from tests.llm.samples import (
    bag,
    documents,
    edge_case_rows,
    rows_of,
    uses_python_workers,
)
from tests.support import group_rows_by, to_tuples


@pytest.mark.parametrize("shards", [23, 24, 25])
def test_rebalancing_keeps_data_movement_near_minimum(shards):
    rng = random.Random(1)
    loads = [rng.randint(500, 1500) for _ in range(4096)]
    old_owners = balance(loads, 24)
    new_owners = balance(loads, shards, old_owners)
    shard_loads = [
        sum(load for load, owner in zip(loads, new_owners) if owner == shard)
        for shard in range(shards)
    ]
    assert max(shard_loads) - min(shard_loads) <= 0.001 * sum(loads) / shards
    moved_load = sum(
        load for load, old, new in zip(loads, old_owners, new_owners) if old != new
    )
    assert moved_load <= 1.5 * abs(shards - 24) * sum(loads) / 24


def test_edge_case_rows_get_contiguous_positions(wide_spark, tmp_path):
    slotted_df = with_slots(documents(wide_spark, edge_case_rows()))
    result_df = assign_shards(slotted_df, rebalance(slotted_df, str(tmp_path), 3))
    rows = rows_of(result_df, "shard")
    assert bag(rows, "doc_id", "size") == Counter(
        (n, len((text or "").encode()) + 8) for n, text in edge_case_rows()
    )
    for shard_rows in group_rows_by(rows, "shard").values():
        assert sorted(row["position"] for row in shard_rows) == list(
            range(len(shard_rows))
        )
    assert {row["shard"] for row in rows} == {0, 1, 2} and not uses_python_workers(
        result_df
    )


def test_slot_map_versions_stay_readable_and_skewed_keys_are_balanced(spark, tmp_path):
    rows = [(n, "a copy") for n in range(1500)] + [
        (None, f"text {n}") for n in range(1500)
    ]
    slotted_df = with_slots(documents(spark, rows).select("doc_id", "text"))
    maps_dir = str(tmp_path / "maps")
    map_v1 = rebalance(slotted_df, maps_dir, 4)
    map_v2 = rebalance(slotted_df, maps_dir, 5)
    assert [read_slot_map(spark, maps_dir, version) for version in (1, None, 3)] == [
        map_v1,
        map_v2,
        None,
    ]
    write_shards(slotted_df, map_v2, str(tmp_path / "shards"))
    sizes = dict(
        to_tuples(
            spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").sum("size")
        )
    )
    assert len(sizes) == 5 and sum(sizes.values()) == sum(map_v2.loads)
    assert max(sizes.values()) <= 1.01 * min(sizes.values())
    with pytest.raises(ValueError, match="slots"):
        rebalance(slotted_df, maps_dir, 5, slots=8192)


def test_empty_input_yields_uniform_slot_map(spark, tmp_path):
    slotted_df = with_slots(documents(spark, []))
    slot_map = rebalance(slotted_df, str(tmp_path), 8)
    assert (
        set(Counter(slot_map.owners).values()) == {512}
        and assign_shards(slotted_df, slot_map).collect() == []
    )
