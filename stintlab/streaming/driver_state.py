"""The live race view: every lap with its trend, position, gaps, temperatures and tire outlook."""

from pyspark.sql import DataFrame, SparkSession

from stintlab.functions.laps import is_racing_lap
from stintlab.functions.numbers import ms_to_seconds
from stintlab.keys import DRIVER_KEYS, SESSION_LAP_KEYS, LAP_KEYS
from stintlab.operators import pace
from stintlab.operators.standings import with_positions
from stintlab.operators.weather import TEMPERATURE_COLUMNS, with_nearest_weather
from stintlab.sources.versioned import SHARD_COLUMNS, KeyedTable, repartition_by_shard
from stintlab.streaming.view import LiveView, BatchScope

_CAR_SCHEMA = """
    session_id bigint, driver string, lap_number int, clock_ms bigint, lap_time_ms bigint,
    compound string, tire_age int, track_temp double, air_temp double, degradation_rate double,
    is_latest boolean"""
_FIELD_SCHEMA = """
    session_id bigint, driver string, lap_number int, position int, gap_ahead_s double,
    gap_behind_s double"""


class DriverState(LiveView):
    """Maintains driver state from a lap stream and a static weather table.

    A new lap only affects its own car's trends and the positions for the same session and lap
    number. These are stored in separate tables, so each is recomputed only for the affected keys.
    """

    def __init__(self, spark: SparkSession, folder: str, weather: DataFrame):
        super().__init__(spark, folder)
        self._weather = weather
        self._by_car = KeyedTable(spark, f"{folder}/by_car", _CAR_SCHEMA, LAP_KEYS)
        self._by_field = KeyedTable(
            spark, f"{folder}/by_field", _FIELD_SCHEMA, LAP_KEYS
        )

    def prepare(self, laps: DataFrame) -> DataFrame:
        racing_laps = laps.filter(is_racing_lap())
        return racing_laps.select(
            *LAP_KEYS, "clock_ms", "lap_time_ms", "compound", "tire_age"
        )

    def update(self, batch: DataFrame, version: int) -> None:
        scope = BatchScope(batch, is_first=not version)

        existing = scope.read(self._by_car, version, DRIVER_KEYS)
        laps = batch.unionByName(existing.select(*batch.columns))
        weather = scope.rows(self._weather, spread_by="clock_ms")
        sharded_laps = repartition_by_shard(
            with_nearest_weather(laps, weather, TEMPERATURE_COLUMNS), counted=laps
        )
        car_laps = sharded_laps.distinct().withColumns(
            {
                "degradation_rate": pace.live_trend(SHARD_COLUMNS),
                "is_latest": pace.is_latest_lap(SHARD_COLUMNS),
            }
        )
        self._by_car.replace(version, existing, car_laps)

        existing = scope.read(self._by_field, version, SESSION_LAP_KEYS)
        lap_times = scope.read(self._by_car, version + 1, SESSION_LAP_KEYS).select(
            *LAP_KEYS, "lap_time_ms"
        )
        self._by_field.replace(version, existing, with_positions(lap_times))

    def read(self) -> DataFrame:
        next_version = self._by_field.next_version()
        laps = self._by_car.read(before=next_version).join(
            self._by_field.read(before=next_version), LAP_KEYS
        )
        return pace.with_tire_outlook(laps).select(
            *LAP_KEYS,
            ms_to_seconds("lap_time_ms").alias("lap_time_s"),
            *("compound", "tire_age", "degradation_rate"),
            *("position", "gap_ahead_s", "gap_behind_s"),
            *TEMPERATURE_COLUMNS,
            *("cliff_lap", "pit_lap", "pit_probability", "is_latest"),
        )
