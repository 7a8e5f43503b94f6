"""Base class for streaming jobs that read from an inbox directory and commit each micro-batch exactly once."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundlake.operators.selection import union_all
from fundlake.scratch import scratch_scope, scratch_table
from fundlake.session import STREAM_DEFAULTS, job_settings
from fundlake.sources.feeds import Feed
from fundlake.sources.store import Store

MAX_BATCH_BYTES_SETTING = "spark.fundlake.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 256 << 30

_LAST_BATCH = "last_batch"


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per feed per micro-batch. A single file may exceed this limit."""
    return int(spark.conf.get(MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)))


class StreamJob(ABC):
    """Streams Parquet files from `inbox_dir/<feed>` and maintains tables in `output_dir`.

    Each micro-batch's writes are committed atomically with its batch ID. If Spark replays the batch after a failure,
    the ID shows whether it was already committed, giving exactly-once semantics. There is no watermark, so late rows
    are never dropped.
    """

    feeds: Sequence[Feed]
    table: str

    def __init__(self, spark: SparkSession, inbox_dir: str, output_dir: str):
        self.spark = spark
        self.inbox_dir = inbox_dir
        self.output_dir = output_dir

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan over the raw streams of `feeds`. It runs in update output mode."""

    @abstractmethod
    def apply(self, store: Store, batch: DataFrame) -> None:
        """Apply one micro-batch of `transform` output to the store, without committing it."""

    def result(self) -> DataFrame:
        """Read the latest committed version of the job's main `table`."""
        return self.store().read(self.table)

    def store(self) -> Store:
        """Open the job's output store at its latest commit."""
        return Store(self.spark, self.output_dir)

    def inbox(self, feed: Feed) -> str:
        """Return the feed's input directory, where files are expected to arrive in feed order."""
        return f"{self.inbox_dir}/{feed.name}"

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start the query from its checkpoint, passing `trigger_options` to `DataStreamWriter.trigger`.

        A backlog is processed in micro-batches limited by `max_batch_bytes`, oldest files first.
        """
        options = {"maxBytesPerTrigger": max_batch_bytes(self.spark)}
        streams = [
            self.spark.readStream.load(
                self.inbox(feed), "parquet", feed.schema, **options
            )
            for feed in self.feeds
        ]
        # The query keeps a copy of the session config from when it starts.
        with job_settings(self.spark, STREAM_DEFAULTS):
            return (
                self.transform(*streams)
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.output_dir}/_stream")
                .foreachBatch(self._store_batch)
                .trigger(**trigger_options)
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    @staticmethod
    def with_stored(
        store: Store, table: str, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Union `rows` with the table's existing rows for the same non-null keys, ready for aggregation."""
        if table not in store:
            return rows
        rows = scratch_table(rows, "arrived")
        stored_rows = store.read_near(table, rows).join(
            rows.select(*keys).distinct(), list(keys), "left_semi"
        )
        return union_all([rows, stored_rows])

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Materialize even a replayed batch, because evaluating it is what updates Spark's state store.
            materialized = scratch_table(batch, "batch")
            store = self.store()
            last_committed_id = store.properties.get(_LAST_BATCH, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"The stream's saved progress in {self.output_dir} is older than its tables"
                )
            if batch_id > last_committed_id:
                self.apply(store, self._in_own_session(materialized))
                store.properties[_LAST_BATCH] = batch_id
                store.publish()

    def _in_own_session(self, batch: DataFrame) -> DataFrame:
        """Rebind the batch to the job's session for skew handling, as a stateful stream's session disables AQE."""
        view_name = f"batch_{uuid.uuid4().hex}"
        batch.createGlobalTempView(view_name)
        try:
            return self.spark.table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)
