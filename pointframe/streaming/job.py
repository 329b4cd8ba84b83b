"""Base class for streaming jobs, providing checkpointing and idempotent micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pointframe import storage
from pointframe.runtime import cached, scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that updates the tables under ``out_dir`` with exactly-once semantics.

    On restart, Spark replays the unfinished batch with the same batch id. ``store`` therefore writes through
    the tables of ``pointframe.sources.incremental``, and reads them only as of a given batch.

    No job sets a watermark, because rows may arrive arbitrarily late and must still be processed.
    Streaming state holds only the ids seen so far, on disk in RocksDB unless the session configures another provider.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = storage.qualify(spark, out_dir)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def _store_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), cached(batch_df):
            # Stateful operators must process the whole batch once, even on a replay where every table is already written.
            batch_df.count()
            self.store(batch_df, batch_id)

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", f"{self.out_dir}/position"
        )
        writer = writer.foreachBatch(self._store_cached).trigger(
            **(trigger or {"processingTime": "1 minute"})
        )
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        # A query copies the session config when it starts, so the provider can be unset afterwards.
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()
