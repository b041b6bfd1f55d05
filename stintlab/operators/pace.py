"""Lap-by-lap pace features and aggregates for each car.

The operators expect deduplicated racing laps and use only the rows present, so missing laps are
skipped. If laps are already partitioned by columns that keep each car in one partition, pass those
columns as `within` to avoid a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lag,
    lead,
    least,
    lit,
    min_by,
    nth_value,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from stintlab.functions import tires
from stintlab.functions.numbers import ms_to_seconds
from stintlab.keys import DRIVER_KEYS, STINT_KEYS, lap_ordered_window, with_full_frame

ROLLING_LAPS = 3
# By this lap of a stint the tires are warm, so it sets the baseline.
BASELINE_LAP = 5
TREND_LAPS = 5
CLIFF_THRESHOLD_MS = 500


def with_pace_features(laps: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `lap_time_s`, `rolling_avg_s`, `baseline_s`, `delta_s` and `degradation_s`.

    The rolling mean spans stints. The baseline is the stint's fifth lap, or its first in a
    shorter stint; it is null for laps without a stint.
    """
    lap_time_ms = col("lap_time_ms")
    has_stint = col("stint").isNotNull()
    rolling_window = lap_ordered_window([*DRIVER_KEYS, *within]).rowsBetween(
        1 - ROLLING_LAPS, 0
    )
    stint_window = lap_ordered_window([*STINT_KEYS, *within])
    baseline_ms = coalesce(
        nth_value(lap_time_ms, BASELINE_LAP).over(with_full_frame(stint_window)),
        first(lap_time_ms).over(with_full_frame(stint_window)),
    )
    # Apply the per-car window first so that the per-stint windows reuse its shuffle.
    return laps.withColumns(
        {
            "lap_time_s": ms_to_seconds(lap_time_ms),
            "rolling_avg_s": ms_to_seconds(avg(lap_time_ms).over(rolling_window)),
        }
    ).withColumns(
        {
            "baseline_s": when(has_stint, ms_to_seconds(baseline_ms)),
            "delta_s": when(has_stint, ms_to_seconds(lap_time_ms - baseline_ms)),
            "degradation_s": when(
                has_stint,
                ms_to_seconds(lap_time_ms - lag(lap_time_ms).over(stint_window)),
            ),
        }
    )


def snapshot_trend(within: Sequence[str] = ()) -> Column:
    """Return the lap time trend over the current lap and up to four preceding laps."""
    return _lap_time_trend(newest=0, needs=2, within=within)


def training_trend() -> Column:
    """Return the lap time trend over up to five preceding laps, requiring at least three."""
    return _lap_time_trend(newest=1, needs=3)


def request_trend() -> Column:
    """Return the lap time trend over the five preceding laps, requiring all five."""
    return _lap_time_trend(newest=1, needs=TREND_LAPS)


def live_trend(within: Sequence[str] = ()) -> Column:
    """Return the lap time trend over the range from `lap_number - 5` to the current lap."""
    trend_window = lap_ordered_window([*DRIVER_KEYS, *within]).rangeBetween(
        -TREND_LAPS, 0
    )
    delta_ms = col("lap_time_ms") - first("lap_time_ms").over(trend_window)
    return ms_to_seconds(delta_ms) / count("*").over(trend_window)


def _lap_time_trend(newest: int, needs: int, within: Sequence[str] = ()) -> Column:
    """Return (last - first lap time) / lap count (not intervals); 0 with under `needs` laps."""
    car_window = lap_ordered_window([*DRIVER_KEYS, *within])
    oldest_offset = newest + TREND_LAPS - 1
    first_time_ms = coalesce(
        lag("lap_time_ms", oldest_offset).over(car_window),
        first("lap_time_ms").over(car_window),
    )
    lap_count = least(row_number().over(car_window) - newest, lit(TREND_LAPS))
    delta_ms = lag("lap_time_ms", newest).over(car_window) - first_time_ms
    return when(lap_count >= needs, ms_to_seconds(delta_ms) / lap_count).otherwise(0.0)


def is_latest_lap(within: Sequence[str] = ()) -> Column:
    """Return whether the row has the car's highest lap number."""
    return lead("lap_number").over(lap_ordered_window([*DRIVER_KEYS, *within])).isNull()


def with_tire_outlook(laps: DataFrame) -> DataFrame:
    """Add the `tires.forecast_tire_life` columns for each lap's tire."""
    return laps.withColumns(
        tires.forecast_tire_life(laps.compound, laps.tire_age, laps.lap_number)
    )


def cliff_drop(
    time_ms_col: str,
    partition_cols: Sequence[str],
    threshold_ms: int = CLIFF_THRESHOLD_MS,
) -> Column:
    """Return the lap time increase over the previous row if above the threshold, else null."""
    drop_ms = col(time_ms_col) - lag(time_ms_col).over(
        lap_ordered_window(partition_cols)
    )
    return when(drop_ms > threshold_ms, drop_ms)


def find_first_cliffs(
    laps: DataFrame, threshold_ms: int = CLIFF_THRESHOLD_MS
) -> DataFrame:
    """Find each stint's first tire cliff, if any: a lap-to-lap slowdown above `threshold_ms`."""
    pace_drops = laps.filter("stint IS NOT NULL").withColumn(
        "drop_ms", cliff_drop("lap_time_ms", STINT_KEYS, threshold_ms)
    )
    cliff_lap = when(col("drop_ms").isNotNull(), col("lap_number"))
    return pace_drops.groupBy(*STINT_KEYS).agg(
        count("*").alias("laps"),
        F.min(cliff_lap).alias("cliff_lap"),
        min_by("tire_age", cliff_lap).alias("cliff_tire_age"),
        ms_to_seconds(min_by("drop_ms", cliff_lap)).alias("drop_s"),
    )


def aggregate_car_pace(laps: DataFrame) -> DataFrame:
    """Compute each car's lap count and the mean, best and sample stddev of its lap times."""
    return laps.groupBy(*DRIVER_KEYS).agg(
        count("*").alias("laps"),
        ms_to_seconds(avg("lap_time_ms")).alias("avg_s"),
        ms_to_seconds(F.min("lap_time_ms")).alias("best_s"),
        ms_to_seconds(stddev_samp("lap_time_ms")).alias("std_s"),
    )


def aggregate_stint_pace(laps: DataFrame) -> DataFrame:
    """Compute each stint's mean pace and the car's overall pace, which includes null-stint laps."""
    stints = laps.groupBy(*STINT_KEYS).agg(
        min_by("compound", "lap_number").alias("compound"),
        count("*").alias("stint_laps"),
        F.sum("lap_time_ms").alias("total_ms"),
        F.min("lap_time_ms").alias("best_ms"),
        F.min("lap_number").alias("lap_number"),
    )
    car_window = with_full_frame(lap_ordered_window(DRIVER_KEYS))
    car_lap_count = F.sum("stint_laps").over(car_window)
    return stints.select(
        *STINT_KEYS,
        "compound",
        "stint_laps",
        ms_to_seconds(col("total_ms") / col("stint_laps")).alias("stint_avg_s"),
        car_lap_count.alias("driver_laps"),
        ms_to_seconds(F.sum("total_ms").over(car_window) / car_lap_count).alias(
            "driver_avg_s"
        ),
        ms_to_seconds(F.min("best_ms").over(car_window)).alias("driver_best_s"),
    ).filter("stint IS NOT NULL")


def collect_lap_history(laps: DataFrame) -> DataFrame:
    """Collect each car's (`lap_number`, `lap_time_ms`) structs into a sorted `history` array."""
    lap_times = collect_list(struct("lap_number", "lap_time_ms"))
    return laps.groupBy(*DRIVER_KEYS).agg(sort_array(lap_times).alias("history"))
