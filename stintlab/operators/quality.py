"""Volume and data quality metrics for timing data. Expects raw laps, before deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from stintlab.functions.laps import is_racing_lap
from stintlab.functions.tires import is_dry, is_wet
from stintlab.keys import DRIVER_KEYS, LAP_KEYS, SESSION_KEYS, STINT_KEYS
from stintlab.operators.distributions import add_overall_group
from stintlab.operators.skew import join_sessions

LATE_THRESHOLD_MS = 60_000
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def compute_session_quality(
    laps: DataFrame, sessions: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count duplicate, missing, late and invalid laps for every session in `laps` or `sessions`."""
    checked_cols = [
        "clock_ms",
        "lap_time_ms",
        "stint",
        "compound",
        "tire_age",
        "published_at",
    ]
    deduplicated = laps.groupBy(*LAP_KEYS, *checked_cols).count()
    published_ms = (col("published_at") - col("start_time")).cast(
        "decimal(20,6)"
    ) * 1000
    count_exprs = {
        "laps": count("*"),
        "repeats": F.sum("count") - count("*"),
        "untimed": count_if(col("lap_time_ms").isNull()),
        "out_of_range": count_if(~is_racing_lap()),
        "no_tire": F.expr(
            "count_if(stint IS NULL OR compound IS NULL OR tire_age IS NULL)"
        ),
        "odd_compound": count_if(~is_dry() & ~is_wet()),
        "missing_laps": F.expr("max(lap_number) - count(*) - min(lap_number) + 1"),
        "late_laps": count_if(published_ms - col("clock_ms") > LATE_THRESHOLD_MS),
    }
    session_counts = (
        join_sessions(deduplicated, sessions.select("session_id", "start_time"), "left")
        .groupBy(*DRIVER_KEYS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(*SESSION_KEYS)
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return (
        sessions.selectExpr("session_id", "true AS known")
        .join(session_counts, SESSION_KEYS, "full")
        .join(
            weather.selectExpr("session_id", "true AS has_weather").distinct(),
            SESSION_KEYS,
            "left",
        )
        .fillna({"known": False, "has_weather": False} | dict.fromkeys(count_exprs, 0))
    )


def estimate_counts(laps: DataFrame, by: str) -> DataFrame:
    """Count rows and estimate distinct drivers, stints and laps, per value of `by` and overall.

    A single pass builds HyperLogLog sketches per group, which are merged for the overall counts.
    """
    key_hashes = {
        "drivers": xxhash64("driver"),
        "stints": when(col("stint").isNotNull(), xxhash64(*STINT_KEYS)),
        "laps": xxhash64(*LAP_KEYS),
    }
    sketches = laps.groupBy(col(by).alias("scope")).agg(
        count("*").alias("rows"),
        *(
            hll_sketch_agg(key_hash, SKETCH_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    # Union each sketch with itself: a raw sketch's estimate depends on input order; a union's does not.
    estimates = [
        hll_sketch_estimate(hll_union_agg(hll_union(name, name))).alias(name)
        for name in key_hashes
    ]
    grouped_sketches = add_overall_group(sketches, "scope").groupBy("scope")
    return grouped_sketches.agg(F.sum("rows").alias("delivered_rows"), *estimates)
