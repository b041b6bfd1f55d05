"""Backtest pit recommendations against actual pit stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from stintlab.keys import STINT_KEYS
from stintlab.operators.skew import join_sessions

TOLERANCE_LAPS = 2


def compare_practice_to_race(
    practice_fits: DataFrame, race_stints: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compare race stops to the break-even lap from the driver's last practice on that compound.

    `practice_fits` must have a `breakeven_lap`; `race_stints` comes from `summarize_stint_endings`.
    """
    join_keys = ["event_id", "driver", "compound"]
    session_info = sessions.select("session_id", "event_id", "session_name")
    predictions = (
        join_sessions(practice_fits.filter("breakeven_lap IS NOT NULL"), session_info)
        .groupBy(*join_keys)
        .agg(
            F.max(struct("session_name", "session_id", "breakeven_lap")).alias(
                "practice"
            )
        )
    )
    error = col("practice.breakeven_lap") - col("stint_lap")
    return (
        join_sessions(race_stints.filter("pitted"), session_info)
        .join(predictions, join_keys)
        .select(
            *STINT_KEYS,
            "compound",
            col("practice.session_id").alias("practice_session_id"),
            col("practice.breakeven_lap").alias("predicted_stint_lap"),
            col("stint_lap").alias("actual_stint_lap"),
            error.alias("error_laps"),
            (F.abs(error) <= TOLERANCE_LAPS).alias("within_two"),
        )
    )


def compare_stops_to_windows(windows: DataFrame, stints: DataFrame) -> DataFrame:
    """Count the stops from `summarize_stint_endings` before, inside and after each pit window."""
    join_keys = ["session_id", "compound"]
    stops_per_lap = (
        stints.filter("pitted")
        .groupBy(*join_keys, "pit_lap")
        .agg(count("*").alias("n"))
    )
    miss_laps_sql = "greatest(window_start - pit_lap, pit_lap - window_end, 0)"
    return (
        windows.join(stops_per_lap, join_keys, "left")
        .groupBy(*join_keys, "window_start", "window_end")
        .agg(
            expr("coalesce(sum(n), 0) AS stops"),
            expr("sum(if(pit_lap < window_start, n, 0)) AS early"),
            expr(
                "sum(if(pit_lap BETWEEN window_start AND window_end, n, 0)) AS inside"
            ),
            expr("sum(if(pit_lap > window_end, n, 0)) AS late"),
            expr(f"sum(n * {miss_laps_sql}) / sum(n) AS mean_miss_laps"),
        )
    )
