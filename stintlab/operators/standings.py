"""Car positions and gaps within a session, scalable to any field size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from stintlab.functions.numbers import holds, ms_to_seconds
from stintlab.functions.tires import is_wet
from stintlab.keys import (
    DRIVER_KEYS,
    SESSION_LAP_KEYS,
    SESSION_KEYS,
    lap_ordered_window,
)
from stintlab.operators import ordering, pace
from stintlab.operators.skew import join_sessions
from stintlab.operators.weather import TEMPERATURE_COLUMNS, with_nearest_weather


def with_positions(laps: DataFrame, by: str = "lap_time_ms") -> DataFrame:
    """Add `position`, `gap_to_leader_s`, `gap_ahead_s` and `gap_behind_s` per session and lap.

    Ordering by `lap_time_ms` ranks single-lap pace; ordering by `clock_ms` gives the running order.
    The `by` column must not be null. Ties are broken by ascending driver, so positions are unique.
    """
    ranked = ordering.with_ordered_scan(
        laps,
        SESSION_LAP_KEYS,
        [by, "driver"],
        place=ordering.place(),
        leader=ordering.first(by),
        ahead=ordering.lag_non_null(by),
        behind=ordering.lead_non_null(by),
    )
    time_ms = col(by)
    return ranked.select(
        *laps.columns,
        col("place").cast("int").alias("position"),
        ms_to_seconds(time_ms - col("leader")).alias("gap_to_leader_s"),
        ms_to_seconds(time_ms - col("ahead")).alias("gap_ahead_s"),
        ms_to_seconds(col("behind") - time_ms).alias("gap_behind_s"),
    )


def compute_running_order(laps: DataFrame) -> DataFrame:
    """Return the running order after each lap with a `clock_ms`, and `places_gained` on that lap."""
    ranked = with_positions(laps.filter("clock_ms IS NOT NULL"), by="clock_ms")
    driver_window = lap_ordered_window(DRIVER_KEYS)
    is_consecutive = lag("lap_number").over(driver_window) + 1 == col("lap_number")
    places_gained = lag("position").over(driver_window) - col("position")
    return ranked.withColumn("places_gained", when(is_consecutive, places_gained))


def build_entry_lists(laps: DataFrame) -> DataFrame:
    """Return each session's drivers with their `ordinal` in sort order and the `field_size`."""
    drivers = laps.select(*DRIVER_KEYS).distinct()
    entries = ordering.with_ordered_scan(
        drivers,
        SESSION_KEYS,
        ["driver"],
        ordinal=ordering.place(),
        field_size=ordering.size(),
    )
    return entries.withColumn("ordinal", col("ordinal").cast("int"))


def with_session_length(df: DataFrame, laps: DataFrame) -> DataFrame:
    """Add `total_laps`, the maximum lap number in `laps` for each row's session."""
    session_lengths = laps.groupBy(*SESSION_KEYS).agg(
        F.max("lap_number").alias("total_laps")
    )
    return join_sessions(df, session_lengths, "left")


def build_car_snapshots(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each car's tire, position, gaps, temperatures and trend as of its latest lap."""
    latest_laps = (
        with_positions(laps)
        .withColumns(
            {"degradation_rate": pace.snapshot_trend(), "latest": pace.is_latest_lap()}
        )
        .filter("latest")
    )
    latest_laps = with_nearest_weather(latest_laps, weather, TEMPERATURE_COLUMNS)
    return with_session_length(latest_laps, laps).select(
        *DRIVER_KEYS,
        col("lap_number").alias("current_lap"),
        "total_laps",
        ms_to_seconds("lap_time_ms").alias("lap_time_s"),
        "compound",
        "tire_age",
        "position",
        "gap_ahead_s",
        "gap_behind_s",
        *TEMPERATURE_COLUMNS,
        "degradation_rate",
        holds(is_wet()).alias("wet_warning"),
    )
