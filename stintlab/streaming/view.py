"""Base class and shared helpers for live tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stintlab.keys import SESSION_KEYS
from stintlab.operators.skew import salted_join
from stintlab.sources.versioned import KeyedTable, collect_bucket_ids
from stintlab.sources.workspace import cached, configured

# Up to this many session IDs are pushed down as an IN filter, which lets Parquet skip row groups.
MAX_LISTED_SESSIONS = 200
# Late rows are never dropped, so state grows without bound. RocksDB keeps it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def trigger(every: str | None) -> dict:
    """Return trigger options: a processing-time interval if `every` is set, else `availableNow`."""
    return {"processingTime": every} if every else {"availableNow": True}


class LiveView(ABC):
    """A live table that stores its data and its streaming checkpoint in one folder.

    Each micro-batch reads the versions before its batch ID and writes with that ID as the version,
    so replaying a batch after a restart is idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `update`."""

    @abstractmethod
    def update(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the stored table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, or with `availableNow` if it is unset."""
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with configured(self.spark, STATE_SETTINGS):
            return writer.trigger(**trigger(every)).foreachBatch(self._apply).start()

    def follow(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the table."""
        self.start(*streams, every=every).awaitTermination()
        return self.read()

    def _apply(self, batch: DataFrame, version: int) -> None:
        # Views that use stateful aggregation write their batch directly, so they need no cache.
        cache_context = cached(batch) if self.output_mode == "append" else nullcontext()
        # Stateful queries disable AQE and with it rebalancing, so each task would write a file to
        # every bucket. Re-enabling it is safe here because the streaming plan is already fixed.
        with configured(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), cache_context:
            self.update(batch, version)


class BatchScope:
    """Prunes stored tables to the rows that one micro-batch can affect.

    On the first batch all stored rows come from that batch, so there is nothing to prune.
    """

    def __init__(self, batch: DataFrame, is_first: bool = False):
        self._batch, self._is_first = batch, is_first

    def read(
        self,
        table: KeyedTable,
        before: int,
        keys: Sequence[str] = SESSION_KEYS,
        spread_by: str = "driver",
    ) -> DataFrame:
        """Read the affected rows prior to version `before`, scanning only the batch's buckets."""
        if self._is_first:
            return table.read(before)
        return self.rows(table.read(before, self._buckets), keys, spread_by)

    def rows(
        self,
        df: DataFrame,
        keys: Sequence[str] = SESSION_KEYS,
        spread_by: str = "driver",
    ) -> DataFrame:
        """Filter `df` to the rows that match the batch on `keys`, which must include the session."""
        if len(self._sessions) <= MAX_LISTED_SESSIONS:
            df = df.filter(col("session_id").isin(self._sessions))
            if keys == SESSION_KEYS:
                return df
        batch_keys = self._batch.select(*keys).distinct()
        matched = salted_join(df, batch_keys, keys, "semi", spread_by=[spread_by])
        return matched.select(*df.columns)

    @cached_property
    def _buckets(self) -> set[int]:
        return collect_bucket_ids(self._batch)

    @cached_property
    def _sessions(self) -> list[int]:
        """The batch's session IDs, capped at `MAX_LISTED_SESSIONS + 1` to detect overflow."""
        sessions = self._batch.select(*SESSION_KEYS).distinct()
        return [row.session_id for row in sessions.take(MAX_LISTED_SESSIONS + 1)]
