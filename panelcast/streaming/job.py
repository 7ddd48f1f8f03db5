"""Base class for streaming jobs, and helpers for replaying a stored table through a job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from panelcast.session import unless_set
from panelcast.sources import files

Trigger = Mapping[str, Any]

# Process all available data, then stop. Use {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# RocksDB keeps state on disk rather than on the heap; changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    STATE_STORE: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job whose micro-batches update stored tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. New and updated output rows form the micro-batches passed to `apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query, using the RocksDB state store unless the session configures another provider."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # The query copies the session configuration when it starts.
        with unless_set(stream_df.sparkSession, _STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def submit_batch(df: DataFrame, job: StreamJob, batch_name: str) -> None:
    """Write a batch to the job's inbox, unless already committed under that name, and process all pending data."""
    inbox_dir = f"{job.folder}/inbox"
    if not files.exists(job.spark, f"{inbox_dir}/{batch_name}/_SUCCESS"):
        df.write.mode("append").parquet(f"{inbox_dir}/{batch_name}")
    job.catch_up(job.spark.readStream.schema(df.schema).parquet(f"{inbox_dir}/*"))


def replay(
    source_df: DataFrame, job: StreamJob, batch_filters: Sequence[Column]
) -> DataFrame:
    """Replay a stored table through a job, as a backfill or test run, and return the job's result.

    Each filter selects one batch of rows. The job is resumed for each batch, and no batch is submitted twice.
    """
    for batch_number, condition in enumerate(batch_filters, 1):
        submit_batch(source_df.filter(condition), job, f"replay-{batch_number}")
    return job.read()


def hash_bucket_filters(column: str, n_buckets: int = 3) -> list[Column]:
    """Return one filter per hash bucket of `column`. Each row matches exactly one, and the buckets are unordered."""
    return [
        pmod(xxhash64(column), lit(n_buckets)) == bucket for bucket in range(n_buckets)
    ]
