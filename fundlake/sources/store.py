"""A file-based table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing it and cannot coordinate writes across tables. Each write here
therefore goes to a new subdirectory, and a versioned manifest in `_commits` then lists the subdirectories that make
up each table. Readers use the latest manifest, so they never see output from a failed or running job. Files are
never deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from fundlake.operators.joins import join_null_safe
from fundlake.operators.selection import keep_last, union_all
from fundlake.scratch import scratch_dir
from fundlake.session import job_settings
from fundlake.sources import files
from fundlake.sources.csv_files import read_typed_csv, write_csv

DELETED_COL = "_deleted"
PARTITION_COL = "_partition"
_VERSION_COL = "_version"

GZIP_CSV = "csv.gz"
_CSV_FORMATS = ("csv", GZIP_CSV)

# Patches are merged on every read, so they are compacted once their count exceeds this limit.
MAX_PATCHES = 32
# Once the number of appended parts exceeds this limit, the smaller half is compacted into one part.
MAX_PARTS = 32


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a Parquet table, used for partition pruning and data skipping.

    Each value of the SQL expression `partition` gets a subdirectory. It must produce a bounded set of integers and,
    if the table receives upserts, reference only key columns. Files and rows in a partition are sorted by `order`.
    `compression` defaults to the session's codec.
    """

    partition: str
    order: Sequence[str]
    compression: str | None = None


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's metadata: `parts` hold its base rows, and `patches` hold later changes, matched by `keys`.

    `highest_key` is the primary key high-water mark, and `measured` lists the directories already scanned for it.
    """

    file_format: str
    schema: dict
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    keys: Sequence[str] = ()
    partition: str | None = None
    order: Sequence[str] = ()
    compression: str | None = None
    highest_key: int = 0
    measured: Sequence[str] = ()


class Store:
    """A snapshot of a directory's committed tables, plus this instance's uncommitted writes.

    Writes become visible to other readers only after `publish`. To roll them back, discard the instance. `properties`
    holds small JSON values that are committed with the tables, such as stream progress or model parameters.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        latest_commit_path = files.last_glob_match(spark, f"{root}/_commits/*.json")
        commit = (
            json.loads(files.read_text(spark, latest_commit_path))
            if latest_commit_path
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.properties: dict = commit.get("properties", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in commit.get("tables", {}).items()
        }

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Store:
        """Open the store at `root`, or an empty store in the shared scratch directory if no root is given."""
        return cls(spark, root or scratch_dir(spark, "store"))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self) -> dict[str, list[str]]:
        """Return each table's active directories. Any others belong to superseded versions or aborted jobs."""
        return {
            name: self._paths([*entry.parts, *entry.patches])
            for name, entry in self._tables.items()
        }

    def read(self, name: str, partition_filter: Column | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame.

        If the table has a `Layout`, partitions are pruned by `partition_filter`, a predicate on `PARTITION_COL`.
        """
        entry = self._entry(name)
        rows = self._scan(
            entry, entry.parts, StructType.fromJson(entry.schema), partition_filter
        )
        if not entry.patches:
            return rows
        patches = self._read_patches(entry, entry.patches, partition_filter)
        latest_rows = (
            keep_last(patches, entry.keys, [_VERSION_COL])
            .filter(~col(DELETED_COL))
            .select(*rows.columns)
        )
        return join_null_safe(
            rows, patches.select(*entry.keys), entry.keys, "left_anti"
        ).unionByName(latest_rows)

    def read_near(self, name: str, rows: DataFrame) -> DataFrame:
        """Read only the partitions that `rows` map to, or the whole table if it is unpartitioned."""
        partition_expr = self._entry(name).partition
        if partition_expr is None:
            return self.read(name)
        partition_values = [
            row[0]
            for row in rows.select(expr(partition_expr).cast("int"))
            .distinct()
            .collect()
        ]
        return self.read(name, col(PARTITION_COL).isin(partition_values))

    def next_key(self, name: str, key: str) -> int:
        """Return the primary key's high-water mark plus one, starting at 1. Each directory is scanned at most once."""
        if name not in self:
            return 1
        entry = self._tables[name]
        folders = [*entry.parts, *entry.patches]
        if unscanned := [folder for folder in folders if folder not in entry.measured]:
            stored_rows = self._read_patches(entry, unscanned).filter(
                ~col(DELETED_COL).eqNullSafe(True)
            )
            max_key = max(
                entry.highest_key, stored_rows.agg(F.max(key)).first()[0] or 0
            )
            entry = self._tables[name] = replace(
                entry, highest_key=max_key, measured=folders
            )
        return entry.highest_key + 1

    def replace(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        layout: Layout | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot. Later appends and upserts reuse `layout`."""
        entry = _ManifestEntry(
            file_format, rows.schema.jsonValue(), **(asdict(layout) if layout else {})
        )
        self._tables[name] = replace(entry, parts=[self._write(name, rows, entry)])
        return self.read(name)

    def append(self, name: str, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append rows, matching columns by name. New columns extend the schema and are null in existing rows.

        `layout` applies only if this call creates the table.
        """
        entry = self._tables.get(name)
        if entry is None:
            self.replace(name, rows, layout=layout)
            return
        rows = self.read(name).limit(0).unionByName(rows, allowMissingColumns=True)
        entry = self._tables[name] = replace(entry, schema=rows.schema.jsonValue())
        if entry.patches:
            # A row appended as a base part could be masked by a tombstone for its key in an earlier patch.
            self.upsert(name, rows, entry.keys)
            return
        self._tables[name] = replace(
            entry, parts=[*entry.parts, self._write(name, rows, entry)]
        )
        if len(entry.parts) >= MAX_PARTS:
            self._merge_parts(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        layout: Layout | None = None,
    ) -> None:
        """Upsert one row per key, writing only those rows. A row with `DELETED_COL` set to true deletes its key.

        `layout` applies only if this call creates the table.
        """
        if DELETED_COL not in rows.columns:
            rows = rows.withColumn(DELETED_COL, lit(False))
        entry = self._tables.get(name)
        if entry is None:
            self.replace(
                name, rows.filter(~col(DELETED_COL)).drop(DELETED_COL), layout=layout
            )
            return
        patch = self._write(
            name,
            rows.withColumn(_VERSION_COL, lit(len(entry.patches)).cast("long")),
            entry,
        )
        self._tables[name] = replace(
            entry, patches=[*entry.patches, patch], keys=list(keys)
        )
        if len(entry.patches) >= MAX_PATCHES:
            self._merge_patches(name)

    def compact(self, name: str) -> None:
        """Rewrite all of a table's parts and patches as a single part."""
        entry = self._entry(name)
        self._tables[name] = replace(
            entry, parts=[self._write(name, self.read(name), entry)], patches=()
        )

    def forget(self, name: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its data files."""
        self._tables.pop(name, None)

    def publish(self) -> None:
        """Atomically commit all pending writes, making them visible to readers."""
        tables = {name: asdict(entry) for name, entry in self._tables.items()}
        commit = {
            "version": self.version + 1,
            "properties": self.properties,
            "tables": tables,
        }
        files.create_text_file(
            self.spark,
            f"{self.root}/_commits/{self.version + 1:012d}.json",
            json.dumps(commit),
        )
        self.version += 1

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self:
            raise MissingTableError(f"{self.root} has no table {name}")
        return self._tables[name]

    def _scan(
        self,
        entry: _ManifestEntry,
        folders: Sequence[str],
        schema: StructType,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        if entry.file_format in _CSV_FORMATS:
            return read_typed_csv(self.spark, self._paths(folders), schema)
        if entry.partition is None:
            return (
                self.spark.read.schema(schema)
                .format(entry.file_format)
                .load(self._paths(folders))
            )
        # Spark's partition discovery supports only one root path at a time.
        reader = self.spark.read.schema(schema.add(PARTITION_COL, "integer"))
        rows = union_all(reader.parquet(path) for path in self._paths(folders))
        return (
            rows if partition_filter is None else rows.filter(partition_filter)
        ).drop(PARTITION_COL)

    def _read_patches(
        self,
        entry: _ManifestEntry,
        folders: Sequence[str],
        partition_filter: Column | None = None,
    ) -> DataFrame:
        schema = (
            StructType.fromJson(entry.schema)
            .add(DELETED_COL, "boolean")
            .add(_VERSION_COL, "long")
        )
        return self._scan(entry, folders, schema, partition_filter)

    def _merge_parts(self, name: str) -> None:
        """Compact the smaller half of the parts into one, avoiding a rewrite of the bulk of the table."""
        entry = self._tables[name]
        by_size = sorted(
            entry.parts,
            key=lambda part: files.size_in_bytes(self.spark, f"{self.root}/{part}"),
        )
        small_parts = by_size[: MAX_PARTS // 2 + 1]
        large_parts = by_size[MAX_PARTS // 2 + 1 :]
        merged_part = self._write(
            name,
            self._scan(entry, small_parts, StructType.fromJson(entry.schema)),
            entry,
        )
        self._tables[name] = replace(entry, parts=[*large_parts, merged_part])

    def _merge_patches(self, name: str) -> None:
        """Compact the whole table if the patches reach a quarter of the base size, otherwise only the patches."""
        entry = self._tables[name]
        patch_bytes, base_bytes = (
            sum(files.size_in_bytes(self.spark, path) for path in self._paths(folders))
            for folders in (entry.patches, entry.parts)
        )
        if 4 * patch_bytes >= base_bytes:
            self.compact(name)
            return
        self._tables[name] = replace(entry, patches=())
        self.upsert(
            name,
            keep_last(
                self._read_patches(entry, entry.patches), entry.keys, [_VERSION_COL]
            ),
            entry.keys,
        )

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _write(self, name: str, rows: DataFrame, entry: _ManifestEntry) -> str:
        folder = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        with job_settings(self.spark):
            if entry.file_format in _CSV_FORMATS:
                write_csv(rows, path, compress=entry.file_format == GZIP_CSV)
            elif entry.partition is None:
                rows.write.format(entry.file_format).save(path)
            else:
                with_partition = rows.withColumn(
                    PARTITION_COL, expr(entry.partition).cast("int")
                )
                ordered = with_partition.orderBy(PARTITION_COL, *entry.order)
                ordered.write.parquet(
                    path, partitionBy=PARTITION_COL, compression=entry.compression
                )
        return folder
