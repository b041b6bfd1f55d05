"""Streaming join of each lap to its nearest weather sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.functions.laps import is_racing_lap
from stintlab.keys import LAP_KEYS, SESSION_KEYS
from stintlab.operators.skew import join_sessions
from stintlab.operators.weather import (
    deduplicate_samples,
    compute_sample_spans,
    with_nearest_weather,
)
from stintlab.sources.versioned import KeyedTable
from stintlab.streaming.view import LiveView, BatchScope

WEATHER_COLUMNS = ("track_temp", "air_temp", "rainfall")

_SAMPLES_SCHEMA = """
    session_id bigint, clock_ms bigint, track_temp double, air_temp double, rainfall boolean"""
_MATCHES_SCHEMA = """
    session_id bigint, driver string, lap_number int, clock_ms bigint, sample_clock_ms bigint,
    track_temp double, air_temp double, rainfall boolean"""


class LapWeather(LiveView):
    """Joins a lap stream to a weather stream, either of which may lag behind the other.

    A stream-stream join cannot retract a match, so both streams are unioned into one query. Each
    batch matches its new laps and rematches stored laps in the time range its new samples affect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._samples = KeyedTable(
            spark, f"{folder}/samples", _SAMPLES_SCHEMA, ["session_id", "clock_ms"]
        )
        self._matches = KeyedTable(
            spark, f"{folder}/matches", _MATCHES_SCHEMA, LAP_KEYS
        )

    def prepare(self, laps: DataFrame, weather: DataFrame) -> DataFrame:
        racing_laps = laps.filter(is_racing_lap()).selectExpr(
            *LAP_KEYS, "clock_ms", "true AS is_lap"
        )
        samples = weather.selectExpr(*self._samples.columns, "false AS is_lap")
        return racing_laps.unionByName(samples, allowMissingColumns=True)

    def update(self, batch: DataFrame, version: int) -> None:
        new_laps = batch.filter("is_lap")
        new_samples = batch.filter("NOT is_lap")
        upserted_samples = self._samples.upsert(
            version, deduplicate_samples(new_samples, WEATHER_COLUMNS)
        )
        scope = BatchScope(batch)
        samples = scope.read(self._samples, version + 1, spread_by="clock_ms")

        new_spans = compute_sample_spans(samples).join(
            upserted_samples, self._samples.key, "semi"
        )
        affected_ranges = new_spans.groupBy(*SESSION_KEYS).agg(
            F.min("from_ms").alias("from_ms"), F.max("until_ms").alias("until_ms")
        )
        existing = join_sessions(scope.read(self._matches, version), affected_ranges)
        existing = existing.filter("clock_ms BETWEEN from_ms AND until_ms")
        laps = (
            new_laps.select(*LAP_KEYS, "clock_ms")
            .union(existing.select(*LAP_KEYS, "clock_ms"))
            .distinct()
        )
        self._matches.replace(
            version, existing, with_nearest_weather(laps, samples, WEATHER_COLUMNS)
        )

    def read(self) -> DataFrame:
        return self._matches.read().drop("clock_ms")
