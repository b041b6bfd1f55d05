"""Validate strategy requests and enrich them with the data needed to answer them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from stintlab.functions.laps import DEFAULT_LAP_TIME_S, DEFAULT_POSITION, PIT_LOSS_S
from stintlab.functions.numbers import holds, ms_to_seconds
from stintlab.functions.signals import extract_position
from stintlab.functions.tires import DRY_COMPOUNDS
from stintlab.keys import DRIVER_KEYS, STINT_KEYS
from stintlab.operators.lookups import with_both_cars
from stintlab.operators.pace import TREND_LAPS
from stintlab.operators.skew import join_requests, semi_join_on_keys
from stintlab.operators.stints import MIN_STINT_LAPS

MAX_HORIZON_LAPS = 20

# Per-column validation rules as SQL predicates. A rule that evaluates to null is a violation.
_CAR_KEY_RULES = {
    "session_id": "session_id IS NOT NULL",
    "driver": "driver IS NOT NULL",
}
PIT_RULES = _CAR_KEY_RULES | {
    "current_lap": "current_lap > 0",
    "total_laps": "total_laps > 0",
    "current_compound": f"current_compound IN {DRY_COMPOUNDS}",
    "tire_age": "tire_age >= 0",
    "track_temp": "nanvl(track_temp, NULL) IS NOT NULL",
    "air_temp": "nanvl(air_temp, NULL) IS NOT NULL",
}
UNDERCUT_RULES = _CAR_KEY_RULES | {
    "driver_ahead": "driver_ahead IS NOT NULL",
    "gap_seconds": "nanvl(gap_seconds, NULL) > 0",
    "your_tire_age": "your_tire_age >= 0",
    "their_tire_age": "their_tire_age >= 0",
}
STINT_RULES = _CAR_KEY_RULES | {"stint": "stint IS NULL OR stint > 0"}


def with_violations(requests: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a `valid` flag and `violations`, the sorted names of the columns that fail validation."""
    violations = [
        when(~holds(expr(rule)), column) for column, rule in sorted(rules.items())
    ]
    all_rules_pass = expr(" AND ".join(f"({rule})" for rule in rules.values()))
    return requests.withColumns(
        {
            "valid": holds(all_rules_pass),
            "violations": array_compact(array(*violations)),
        }
    )


def filter_valid_requests(requests: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the requests that pass every validation rule."""
    return with_violations(requests, rules).filter("valid").select(*requests.columns)


def with_undercut_evidence(requests: DataFrame, stints: DataFrame) -> DataFrame:
    """Add both cars' latest stint and degradation from `compute_stint_wear`, plus the pit loss."""
    latest_stints = stints.groupBy(*DRIVER_KEYS).agg(
        F.max("stint").alias("stint"),
        max_by("degradation_per_lap_s", "stint").alias("wear"),
    )
    return with_both_cars(
        requests, latest_stints, other="driver_ahead", how="left"
    ).select(
        *requests.columns,
        col("own.stint").alias("your_stint"),
        col("other.stint").alias("their_stint"),
        coalesce("own.wear", lit(0.0)).alias("your_degradation"),
        coalesce("other.wear", lit(0.0)).alias("their_degradation"),
        lit(PIT_LOSS_S).alias("pit_loss_s"),
    )


def with_pit_evidence(
    requests: DataFrame, laps: DataFrame, pit_windows: DataFrame
) -> DataFrame:
    """Enrich each valid pit request with its car's racing lap history and pit window.

    Adds the number of measured `stints` (`status` is 'no_data' if there are none), the
    `earlier_laps_ms` before the requested lap with their `last_lap_s` and `trend`, the
    `position` parsed from `race_context`, the remaining forecast `horizon` in laps, and the
    pit window for the current compound. `race_context` is parsed and dropped before the joins.
    """
    lap_times = collect_list(struct("lap_number", "lap_time_ms"))
    stints = (
        semi_join_on_keys(laps, requests, DRIVER_KEYS)
        .groupBy(*STINT_KEYS)
        .agg(lap_times.alias("laps"))
    )
    is_measured = col("stint").isNotNull() & (size("laps") >= MIN_STINT_LAPS)
    car_histories = stints.groupBy(*DRIVER_KEYS).agg(
        sort_array(flatten(collect_list("laps"))).alias("history"),
        count_if(is_measured).alias("stints"),
    )
    pit_windows = pit_windows.selectExpr(
        "session_id", "compound AS current_compound", "window_start", "window_end"
    )

    laps_left = greatest(col("total_laps") - col("current_lap"), lit(0))
    enriched = requests.withColumns(
        {
            "position": coalesce(
                extract_position("race_context"), lit(DEFAULT_POSITION)
            ),
            "horizon": least(laps_left, lit(MAX_HORIZON_LAPS)),
        }
    ).drop("race_context")
    enriched = join_requests(
        enriched, pit_windows, ["session_id", "current_compound"], "left"
    )

    earlier_laps = F.filter("history", lambda lap: lap.lap_number < col("current_lap"))
    last_lap_ms = try_element_at("earlier_laps_ms", lit(-1))
    trend_start_ms = try_element_at("earlier_laps_ms", lit(-TREND_LAPS))
    return (
        join_requests(enriched, car_histories, DRIVER_KEYS, "left")
        .withColumn("earlier_laps_ms", coalesce(earlier_laps["lap_time_ms"], array()))
        .withColumns(
            {
                "status": when(col("stints") > 0, "ok").otherwise("no_data"),
                "stints": coalesce("stints", lit(0)),
                "last_lap_s": coalesce(
                    ms_to_seconds(last_lap_ms), lit(DEFAULT_LAP_TIME_S)
                ),
                "trend": coalesce(
                    ms_to_seconds(last_lap_ms - trend_start_ms) / TREND_LAPS, lit(0.0)
                ),
            }
        )
        .drop("history")
    )
