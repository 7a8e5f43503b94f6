"""Streaming exact deduplication, so a corpus can grow without reprocessing existing documents.

State is stored in RocksDB with no TTL and contains no text. For each digest it holds the id and *locator* (file path
and row index) of the first document seen. When another document has the same digest, both texts are fetched by
locator and compared in full, so a hash collision never merges different texts. The state is an aggregate that each
task partially computes before the shuffle: even a text with a billion copies contributes only one row per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    regexp_replace,
    sha2,
    struct,
)

from fundlake.llm.corpus import restore_columns, text_or_empty, nest_columns
from fundlake.llm.sieve import BloomFilteredTable
from fundlake.operators.joins import join_group_summary
from fundlake.operators.selection import union_all
from fundlake.scratch import scratch_dir, write_scratch_files, scratch_table
from fundlake.sources import files
from fundlake.sources.feeds import Feed, FeedError
from fundlake.sources.store import Store
from fundlake.streaming.job import StreamJob

DOCUMENTS = Feed("documents", {"doc_id": "bigint", "text": "string"})


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space, without trimming."""
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " ")


def sha256_hex(text: Column) -> Column:
    """Return the hex-encoded SHA-256 hash of `text`. This is the default digest function."""
    return sha2(text, 256)


def _row_location() -> Column:
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def _dedup_sort_keys() -> list[Column]:
    """Return the sort keys for ranking duplicates: `doc_id` with nulls last, then `locator`."""
    return [col("doc_id").isNull().alias("no_id"), col("doc_id"), col("locator")]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class ExactDeduplicator(StreamJob):
    """Streams documents from a Parquet file or directory and stores each one's deduplication result in `output_dir`.

    Documents are duplicates if their full `normalized_text` is equal. Each result references the `original`, the first
    document seen with that digest, which never changes. Source files must stay in place, as later matches reread them.
    """

    feeds, table = (DOCUMENTS,), "verdicts"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str,
        digest: Callable[[Column], Column] = sha256_hex,
    ):
        super().__init__(spark, source, output_dir)
        self.digest = digest

    def inbox(self, feed: Feed) -> str:
        """Return the source path as a glob, since file streams accept directories and globs but not plain file paths."""
        parent_dir, separator, name = _escape_glob(
            self.inbox_dir.rstrip("/")
        ).rpartition("/")
        return parent_dir + separator + "{" + name.replace(",", r"\,") + "}"

    def transform(self, docs: DataFrame) -> DataFrame:
        # Both branches below reuse this shuffle of narrow rows, so the texts are scanned only once.
        shuffled = (
            self._digests(docs)
            .select("digest", struct(*_dedup_sort_keys()).alias("arrival"))
            .repartition("arrival")
        )
        new_docs = shuffled.select("arrival.doc_id", "arrival.locator", "digest")
        # The batch timestamp prevents a later document with a lower id from replacing the original.
        timestamped = new_docs.withColumn("seen_at", current_timestamp())
        originals = timestamped.groupBy("digest").agg(
            F.min(struct("seen_at", *_dedup_sort_keys())).alias("original")
        )
        return union_all([new_docs, originals])

    def apply(self, store: Store, batch: DataFrame) -> None:
        is_state = col("original").isNotNull()
        state = batch.filter(is_state).select(
            "digest",
            col("original.doc_id").alias("original_id"),
            col("original.locator").alias("original"),
        )
        matched = scratch_table(
            batch.filter(~is_state).drop("original").join(state, "digest"), "matched"
        )
        collisions = self._mismatches(matched.filter(col("locator") != col("original")))
        store.append(self.table, matched.join(collisions, "locator", "left"))

    def result(self) -> DataFrame:
        """Return one row per processed document: `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`.

        Exactly one row per duplicate group is `kept`: the one with the lowest id, regardless of arrival order. Null
        ids sort last, and ties are broken by file order. Null text is treated as empty. Other source columns are not
        read, and empty input returns no rows.
        """
        store = self.store()
        group_keys = ["original", "variant"]
        results = store.read(self.table) if self.table in store else self._no_verdicts()
        aggregations = [
            F.min(struct(*_dedup_sort_keys())).alias("keeper"),
            count("*").alias("group_size"),
        ]
        return join_group_summary(
            results, results.groupBy(*group_keys).agg(*aggregations), group_keys
        ).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _digests(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            "doc_id",
            _row_location().alias("locator"),
            self.digest(normalized_text()).alias("digest"),
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(DOCUMENTS.schema).parquet(
            *[_escape_glob(unquote(path)) for path in paths]
        )

    def _no_verdicts(self) -> DataFrame:
        return self._digests(self._read([])).withColumns(
            {"original": col("locator"), "variant": lit("")}
        )

    def _mismatches(self, candidates: DataFrame) -> DataFrame:
        """Return the `locator` of each candidate whose text differs from its original's, with that text as `variant`."""
        originals = candidates.select("original", "original").distinct()
        lookup = BloomFilteredTable(
            candidates.select("locator", "original").union(originals), "locator"
        )
        # Read only the files containing a required row. Collecting paths is safe, as Spark already lists all files.
        docs = self._read(
            [
                row.file
                for row in lookup.listed.select("locator.file").distinct().collect()
            ]
        )
        fetched = lookup.matching(docs.select(_row_location().alias("locator"), "text"))
        texts = scratch_table(fetched.withColumn("text", normalized_text()), "fetched")
        is_original = col("locator") == col("original")
        candidate_texts = texts.filter(~is_original).withColumnRenamed(
            "text", "variant"
        )
        text_pairs = candidate_texts.join(
            texts.filter(is_original).drop("locator"), "original"
        )
        return text_pairs.filter(col("variant") != col("text")).select(
            "locator", "variant"
        )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Run a new `ExactDeduplicator` on a Parquet file or directory and return its result."""
    if not files.exists(spark, source):
        raise FeedError(f"There are no documents at {source}")
    job = ExactDeduplicator(spark, source, scratch_dir(spark, "dedup"))
    job.catch_up()
    return job.result()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group from `exact_duplicate_groups`, preserving the input columns.

    The stream requires a file source, so the rows are first staged in the shared scratch directory.
    """
    spark = docs.sparkSession
    staging_path = write_scratch_files(nest_columns(docs), "landing")
    duplicates = BloomFilteredTable(
        exact_duplicate_groups(spark, staging_path)
        .filter(~col("kept"))
        .select("locator"),
        "locator",
    )
    staged_docs = spark.read.parquet(staging_path).withColumn(
        "locator", _row_location()
    )
    return restore_columns(duplicates.unlisted(staged_docs), docs.columns)
