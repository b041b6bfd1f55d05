"""An append-only feed of laps in event-time order, using bounded state.

Laps arrive in publication order, so the watermark is based on `published_at`. A lap is accepted only
if it was published within the allowed delay. Once the watermark passes a lap's event time plus that
delay, no earlier lap can still be accepted, and the lap is emitted as final.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    timestamp_micros,
    try_add,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from stintlab.functions.laps import is_racing_lap
from stintlab.keys import DRIVER_KEYS, LAP_KEYS
from stintlab.operators.skew import join_sessions
from stintlab.sources.workspace import configured, matching_paths
from stintlab.streaming import car_feed
from stintlab.streaming.car_feed import EMITTED, FEED_COLUMNS, MISSED, NO_TIME, TOO_LATE
from stintlab.streaming.view import STATE_SETTINGS, trigger

cloudpickle.register_pickle_by_value(car_feed)

ALLOWED_DELAY_S, IDLE_S = 600.0, 3600.0
# Laps may arrive out of publication order by up to this much.
WATERMARK_DELAY = "10 seconds"
# Number of shards for per-car state. It must not change when resuming from a checkpoint.
NUM_SHARDS = 1024

FEED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEED_COLUMNS.items()
)
_STORED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in car_feed.STORED_COLUMNS.items()
)


class OrderedLaps:
    """Builds an ordered feed from a lap stream and a static sessions table.

    Each racing lap is written to `folder/feed` exactly once, partitioned by `status`. After `idle_s`
    without a lap, a car's state is evicted and its sequence numbers restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sessions: DataFrame,
        allowed_delay_s: float = ALLOWED_DELAY_S,
        idle_s: float = IDLE_S,
    ):
        self._spark = spark
        self._folder = folder
        self._checkpoint = f"{folder}/checkpoint"
        self._starts = sessions.select(
            "session_id", _to_epoch_micros("start_time").alias("start_us")
        )
        self._allowed_us = round(allowed_delay_s * 1e6)
        self._idle_us = round(idle_s * 1e6)

    def start(self, laps: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, or with `availableNow` if it is unset."""
        time_limits_us = self._allowed_us, self._idle_us

        def update_shard_state(_shard, batches, state):
            return car_feed.advance(batches, state, *time_limits_us)

        sharded_laps = (
            self._timed(laps)
            .fillna(0, ["event_us", "delay_us"])
            .selectExpr(
                "*",
                f"coalesce(unix_micros(published), {2**63 - 1}) AS published_us",
                f"pmod(xxhash64({', '.join(DRIVER_KEYS)}), {NUM_SHARDS}) AS shard",
            )
        )
        by_shard = sharded_laps.withWatermark("published", WATERMARK_DELAY).groupBy(
            "shard"
        )
        feed = by_shard.applyInPandasWithState(
            update_shard_state,
            FEED_SCHEMA,
            car_feed.STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        writer = feed.writeStream.partitionBy("status").trigger(**trigger(every))
        writer = writer.option("checkpointLocation", self._checkpoint)
        with configured(self._spark, STATE_SETTINGS):
            return writer.start(f"{self._folder}/feed", "parquet")

    def flush(self, laps: DataFrame) -> None:
        """After the query has stopped, emit pending laps and reconcile the feed against `laps`.

        A lap that arrived so far out of publication order that the watermark dropped it gets the
        status 'missed'. The state store is not modified. If the query is later resumed, its feed
        supersedes the flushed output.
        """
        batch_id = self._last_batch("offsets")
        if batch_id != self._last_batch("commits"):
            raise RuntimeError(
                "the stream stopped within a batch; resume it before flushing"
            )
        if batch_id is None:
            return
        drain = partial(car_feed.drain, idle_us=self._idle_us)
        pending = self._shards().mapInPandas(drain, FEED_SCHEMA)
        seen = self._read(f"{self._folder}/feed").union(pending)
        missed = self._timed(laps).join(seen, LAP_KEYS, "anti").distinct()
        missed = missed.selectExpr(
            *LAP_KEYS, "delay_us / 1e6 AS delay_s", f"'{MISSED}' AS status"
        )
        writer = pending.unionByName(missed, allowMissingColumns=True).write
        with configured(self._spark, STATE_SETTINGS):
            writer.parquet(f"{self._folder}/flushed/{batch_id}", "overwrite")

    def read(self) -> DataFrame:
        """Return all laps emitted or rejected so far."""
        flushed_path = f"{self._folder}/flushed/{self._last_batch('offsets')}"
        feed = self._read(f"{self._folder}/feed")
        return (
            feed.union(self._read(flushed_path))
            if matching_paths(self._spark, flushed_path)
            else feed
        )

    def cars(self) -> DataFrame:
        """Return one row per car in the state store, with its `waiting` and `recent` laps."""
        sequence_no = col("sequence_no")
        lap = array(*car_feed.LAP_SORT_COLUMNS)

        def collect_sorted_laps(condition: Column) -> Column:
            return sort_array(collect_list(when(condition, lap)))

        laps = self._shards().mapInPandas(car_feed.stored_laps, _STORED_SCHEMA)
        return (
            laps.where(sequence_no != car_feed.SET_ASIDE)
            .groupBy(*DRIVER_KEYS)
            .agg(
                collect_sorted_laps(sequence_no == car_feed.WAITING).alias("waiting"),
                collect_sorted_laps(sequence_no != car_feed.WAITING).alias("recent"),
                F.max(sequence_no).alias("sequence_no"),
            )
        )

    def _shards(self) -> DataFrame:
        state_rows = self._spark.read.format("statestore").load(self._checkpoint)
        return state_rows.select("value.groupState.*")

    def _timed(self, laps: DataFrame) -> DataFrame:
        event_us = try_add("start_us", try_multiply("clock_ms", lit(1000)))
        delay_us = try_subtract(_to_epoch_micros("published_at"), event_us)
        status = when(delay_us.isNull(), NO_TIME).when(
            delay_us > self._allowed_us, TOO_LATE
        )
        return join_sessions(laps.where(is_racing_lap()), self._starts, "left").select(
            *LAP_KEYS,
            "lap_time_ms",
            timestamp_micros(_to_epoch_micros("published_at")).alias("published"),
            event_us.alias("event_us"),
            delay_us.alias("delay_us"),
            status.otherwise(EMITTED).alias("status"),
        )

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_COLUMNS)

    def _last_batch(self, log_name: str) -> int | None:
        """Return the latest batch ID in the offset or commit log. Spark retains only 100 per log."""
        entries = matching_paths(self._spark, f"{self._checkpoint}/{log_name}/[0-9]*")
        return max((int(entry.rpartition("/")[2]) for entry in entries), default=None)


def _to_epoch_micros(column_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds, regardless of the session time zone."""
    since_epoch = col(column_name) - expr("TIMESTAMP_NTZ '1970-01-01'")
    return (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")
