"""Batch dashboard lookups over a table of requests.

Sessions and drivers are matched exactly. Unmatched requests produce no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    zip_with,
)

from stintlab.functions.numbers import ms_to_seconds
from stintlab.keys import DRIVER_KEYS
from stintlab.operators.pace import aggregate_car_pace, collect_lap_history
from stintlab.operators.skew import join_requests


def with_both_cars(
    requests: DataFrame,
    per_car: DataFrame,
    other: str = "other_driver",
    how: str = "inner",
) -> DataFrame:
    """Join the `per_car` rows of `driver` and the `other` driver as structs `own` and `other`."""
    value_struct = struct(
        *(name for name in per_car.columns if name not in DRIVER_KEYS)
    )
    for side, driver_col in (("own", "driver"), ("other", other)):
        lookup = per_car.select(
            "session_id", col("driver").alias(driver_col), value_struct.alias(side)
        )
        requests = join_requests(requests, lookup, ["session_id", driver_col], how)
    return requests


def get_requested_laps(requests: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the car's laps from `start_lap` to `end_lap`. A null or 0 bound is ignored."""
    in_range = """
        (coalesce(start_lap, 0) = 0 OR lap_number >= start_lap)
        AND (coalesce(end_lap, 0) = 0 OR lap_number <= end_lap)"""
    bounds = requests.select("request_id", *DRIVER_KEYS, "start_lap", "end_lap")
    return (
        join_requests(bounds, laps, DRIVER_KEYS)
        .filter(in_range)
        .drop("start_lap", "end_lap")
    )


def get_requested_stints(requests: DataFrame, stints: DataFrame) -> DataFrame:
    """Return the car's requested stint, or all its stints if the request's `stint` is null."""
    stint_requests = requests.select(
        "request_id", *DRIVER_KEYS, col("stint").alias("wanted")
    )
    joined = join_requests(stint_requests, stints, DRIVER_KEYS)
    return joined.filter("wanted IS NULL OR wanted = stint").drop("wanted")


def resolve_lap_number(requests: DataFrame, laps: DataFrame) -> DataFrame:
    """Resolve `lap_number` to `current_lap` if the car has that lap, else to its latest lap."""
    lap_numbers = laps.groupBy(*DRIVER_KEYS).agg(
        collect_set("lap_number").alias("laps")
    )
    return join_requests(requests, lap_numbers, DRIVER_KEYS).selectExpr(
        "request_id",
        *DRIVER_KEYS,
        "if(array_contains(laps, current_lap), current_lap, array_max(laps)) AS lap_number",
    )


def compare_driver_pace(requests: DataFrame, laps: DataFrame) -> DataFrame:
    """Return both drivers' pace, the differences (first minus second) and dashboard scores."""
    return with_both_cars(requests, aggregate_car_pace(laps).drop("std_s")).selectExpr(
        "request_id",
        "own.laps AS laps_1",
        "own.avg_s AS avg_1",
        "own.best_s AS best_1",
        "other.laps AS laps_2",
        "other.avg_s AS avg_2",
        "other.best_s AS best_2",
        "own.avg_s - other.avg_s AS avg_diff",
        "own.best_s - other.best_s AS best_diff",
        "100 - own.avg_s / 100 AS speed_score_1",
        "100 - other.avg_s / 100 AS speed_score_2",
        "100 - own.best_s / 100 AS best_score_1",
        "100 - other.best_s / 100 AS best_score_2",
        "10 * own.laps / own.avg_s AS pace_score_1",
        "10 * other.laps / other.avg_s AS pace_score_2",
    )


def align_driver_laps(requests: DataFrame, laps: DataFrame) -> DataFrame:
    """Align both drivers' laps by position in their lap histories, for charting.

    A missing lap misaligns the two histories, so `same_lap_delta_s` also compares the drivers
    on the row's lap number.
    """
    histories = with_both_cars(requests, collect_lap_history(laps)).selectExpr(
        "request_id", "own.history AS own", "other.history AS other"
    )

    def compare_laps(own: Column, other: Column) -> Column:
        lap_number = coalesce(own.lap_number, other.lap_number)
        same_lap_delta_ms = try_element_at("own_times", lap_number) - try_element_at(
            "other_times", lap_number
        )
        return struct(
            lap_number.alias("lap_number"),
            ms_to_seconds(own.lap_time_ms).alias("time_1"),
            ms_to_seconds(other.lap_time_ms).alias("time_2"),
            ms_to_seconds(own.lap_time_ms - other.lap_time_ms).alias("delta_s"),
            ms_to_seconds(same_lap_delta_ms).alias("same_lap_delta_s"),
        )

    return (
        histories.withColumns(
            {f"{side}_times": map_from_entries(side) for side in ("own", "other")}
        )
        .select(
            "request_id",
            posexplode(zip_with("own", "other", compare_laps)).alias("place", "line"),
        )
        .selectExpr("request_id", "place + 1 AS row_no", "line.*")
    )
