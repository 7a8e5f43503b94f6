"""Hash sharding with a fixed number of virtual slots.

Each record hashes permanently to one of a few thousand slots, and a small, versioned map assigns slots to shards.
Rebalancing by size or changing the shard count updates that map and moves whole slots, so records in other slots are
unaffected. Only one total per slot is collected to the driver, and the map is applied as a literal to avoid a join.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, length, lit, pmod, struct, xxhash64

from fundlake.llm.corpus import text_bytes
from fundlake.operators.ordered import with_group_row_number
from fundlake.sources import files

# Bytes a record takes up in a shard in addition to its text.
RECORD_OVERHEAD = 8
DEFAULT_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping, with each slot's size in bytes at the time of assignment."""

    version: int
    shards: int
    owners: Sequence[int]
    loads: Sequence[int]


def read_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version from `map_dir`, defaulting to the latest. Return None if it does not exist."""
    pattern = "*" if version is None else f"{version:06d}"
    path = files.last_glob_match(spark, f"{map_dir}/{pattern}.json")
    return SlotMap(**json.loads(files.read_text(spark, path))) if path else None


def with_slots(docs: DataFrame, slots: int = DEFAULT_SLOTS) -> DataFrame:
    """Add each record's `size` in bytes and its `virtual_slot`, overwriting those columns if present.

    The hash covers both the id and the full text, so duplicate texts and null or duplicate ids do not cause skew.
    Only rows that match on both are guaranteed to share a slot. Null text is treated as empty.
    """
    size = length(text_bytes()).cast("long") + RECORD_OVERHEAD
    slot = pmod(xxhash64(col("doc_id").cast("long"), text_bytes()), lit(slots))
    return docs.withColumns({"size": size, "virtual_slot": slot.cast("int")})


def _find_best_slot_swap(
    source_slots: list[int], target_slots: list[int], loads: Sequence[int], gap: int
) -> tuple[int, int | None] | None:
    """Return the slot move that best narrows the load gap, falling back to a swap, or None if neither helps."""
    for swap_options in (
        [(0, None)],
        sorted((loads[slot], slot) for slot in target_slots),
    ):
        sizes = [size for size, _ in swap_options]
        swaps_by_gap = {}
        for slot in source_slots:
            ideal_index = bisect(sizes, loads[slot] - gap / 2)
            for size, target_slot in swap_options[
                max(ideal_index - 1, 0) : ideal_index + 1
            ]:
                swaps_by_gap.setdefault(
                    abs(gap - 2 * (loads[slot] - size)), (slot, target_slot)
                )
        if swaps_by_gap and min(swaps_by_gap) < gap:
            return swaps_by_gap[min(swaps_by_gap)]
    return None


def balance(
    loads: Sequence[int],
    num_shards: int,
    owners: Sequence[int] = (),
    tolerance: float = 0.001,
) -> list[int]:
    """Return a load-balanced shard assignment for each slot, preserving as much of `owners` as possible.

    Unassigned slots go to the least loaded shard, largest first. Other shards then move or swap slots with the least
    loaded one until none exceeds it by more than `tolerance` times the mean load, or no move or swap helps. Ties go
    to the lower index.
    """
    shard_slots = [[] for _ in range(num_shards)]
    unassigned = []
    for slot, owner in enumerate(owners or [num_shards] * len(loads)):
        (shard_slots[owner] if owner < num_shards else unassigned).append(slot)
    totals = [sum(loads[slot] for slot in slots) for slots in shard_slots]

    def move_slot(slot: int, source: int | None, target: int) -> None:
        if source is not None:
            shard_slots[source].remove(slot)
            totals[source] -= loads[slot]
        shard_slots[target].append(slot)
        totals[target] += loads[slot]

    def try_swap(source: int, target: int) -> bool:
        gap = totals[source] - totals[target]
        swap = gap > tolerance * sum(totals) / num_shards and _find_best_slot_swap(
            shard_slots[source], shard_slots[target], loads, gap
        )
        if swap:
            move_slot(swap[0], source, target)
            if swap[1] is not None:
                move_slot(swap[1], target, source)
        return bool(swap)

    for slot in sorted(unassigned, key=lambda slot: -loads[slot]):
        # Distribute empty slots by slot count so that future records spread evenly.
        weights = totals if loads[slot] else [len(slots) for slots in shard_slots]
        move_slot(slot, None, weights.index(min(weights)))
    while True:
        least_loaded, *other_shards = sorted(range(num_shards), key=totals.__getitem__)
        if not any(try_swap(source, least_loaded) for source in reversed(other_shards)):
            return [
                shard
                for _, shard in sorted(
                    (slot, shard)
                    for shard in range(num_shards)
                    for slot in shard_slots[shard]
                )
            ]


def rebalance(
    docs: DataFrame, map_dir: str, num_shards: int, slots: int = DEFAULT_SLOTS
) -> SlotMap:
    """Rebalance the latest map in `map_dir` using the current slot sizes, and save it as the next version.

    `docs` must come from `with_slots`. Earlier versions remain readable. Empty input gives a map with an equal number
    of slots per shard.
    """
    spark = docs.sparkSession
    previous_map = read_slot_map(spark, map_dir) or SlotMap(0, num_shards, [], [])
    bytes_by_slot = dict(docs.groupBy("virtual_slot").agg(F.sum("size")).collect())
    if (
        len(previous_map.owners) not in (0, slots)
        or max(bytes_by_slot, default=0) >= slots
    ):
        raise ValueError(
            f"The records and the maps in {map_dir} must all have {slots} slots"
        )
    loads = [bytes_by_slot.get(slot, 0) for slot in range(slots)]
    new_map = SlotMap(
        previous_map.version + 1,
        num_shards,
        balance(loads, num_shards, previous_map.owners),
        loads,
    )
    files.create_text_file(
        spark, f"{map_dir}/{new_map.version:06d}.json", json.dumps(asdict(new_map))
    )
    return new_map


def _lookup_shard(slot_map: SlotMap) -> Column:
    # Serialize the list as JSON so it reaches the JVM in a single call.
    return from_json(lit(json.dumps(slot_map.owners)), "array<int>")[
        col("virtual_slot")
    ]


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's `shard`, its contiguous zero-based `position` in that shard, and the `map_version` used.

    `docs` must come from `with_slots`. Records are ordered by slot, id and size, and ties get adjacent positions. Each
    shard is numbered in slices rather than by a single task. The three output columns are overwritten if present, and
    all other columns are preserved. Empty input gives empty output.
    """
    order_cols = ["virtual_slot", "doc_id", "size"]
    sharded = docs.select(
        _lookup_shard(slot_map).alias("shard"), *order_cols, struct("*").alias("record")
    )
    numbered = with_group_row_number(sharded, ["shard"], order_cols, "number")
    new_fields = {
        "shard": col("shard"),
        "position": col("number") - 1,
        "map_version": lit(slot_map.version),
    }
    record = col("record")
    for name, value in new_fields.items():
        record = record.withField(name, value)
    return numbered.select(record.alias("record")).select("record.*")


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write `with_slots` output as a new Parquet dataset partitioned by shard. Parallel tasks write whole slots."""
    sharded = docs.withColumn("shard", _lookup_shard(slot_map)).repartitionByRange(
        "shard", "virtual_slot"
    )
    sharded.sortWithinPartitions(
        "shard", "virtual_slot", "doc_id", "size"
    ).write.partitionBy("shard").parquet(path)
