"""Stint summaries, tire degradation and pit windows.

A stint is all of a car's laps with the same stint number. Laps with a null stint are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    mode,
    regr_slope,
    rint,
    row_number,
    try_divide,
    when,
)

from stintlab.functions.numbers import ms_to_seconds
from stintlab.functions.tires import is_dry
from stintlab.keys import STINT_KEYS, lap_ordered_window
from stintlab.operators.distributions import exact_quantiles

# A stint's first laps are on cold tires, so they are excluded from wear measurements.
WARM_UP_LAPS = 2
MIN_STINT_LAPS = WARM_UP_LAPS + 1

# A stint that loses more than WEAR_THRESHOLD_S per lap should end at CRITICAL_FRACTION of its
# length, plus or minus WINDOW_MARGIN_LAPS.
WEAR_THRESHOLD_S = 0.15
CRITICAL_FRACTION = 0.7
WINDOW_MARGIN_LAPS = 3


def summarize_stints(laps: DataFrame) -> DataFrame:
    """Return each stint's first compound, lap range, lap count and mean lap time."""
    return (
        _stints(laps)
        .groupBy(*STINT_KEYS)
        .agg(
            min_by("compound", "lap_number").alias("compound"),
            *_lap_range_aggs(),
            count("*").alias("laps_completed"),
            ms_to_seconds(avg("lap_time_ms")).alias("avg_lap_time_s"),
        )
    )


def summarize_stint_endings(laps: DataFrame) -> DataFrame:
    """Return each stint's most frequent compound, and whether and when it ended in a pit stop."""
    stints = (
        _stints(laps)
        .groupBy(*STINT_KEYS)
        .agg(
            mode("compound", deterministic=True).alias("compound"),
            *_lap_range_aggs(),
            max_by(col("pit_in_ms").isNotNull(), "lap_number").alias("pitted"),
        )
    )
    return stints.selectExpr(
        "*",
        "if(pitted, end_lap, NULL) AS pit_lap",
        "if(pitted, end_lap - start_lap, NULL) AS stint_lap",
    )


def compute_stint_wear(laps: DataFrame, avg_columns: Sequence[str] = ()) -> DataFrame:
    """Compute lap time degradation for each stint of three or more racing laps.

    Wear is measured on clean (post-warm-up) laps in three ways: last minus first lap time, that
    difference per clean lap, and the least-squares slope on tire age. `opening_s` is the mean of
    the first three laps. Each column in `avg_columns` is averaged over all laps as `avg_<name>`.
    """
    numbered = _stints(laps).withColumn(
        "row", row_number().over(lap_ordered_window(STINT_KEYS))
    )
    lap_time = col("lap_time_ms")
    row_num = col("row")
    clean_time = when(row_num > WARM_UP_LAPS, lap_time)
    first_ms = F.max(when(row_num == WARM_UP_LAPS + 1, lap_time))
    last_ms = max_by(lap_time, row_num)
    stints = numbered.groupBy(*STINT_KEYS).agg(
        min_by("compound", row_num).alias("compound"),
        count("*").alias("total_laps"),
        count(clean_time).alias("clean_laps"),
        ms_to_seconds(first_ms).alias("first_clean_s"),
        ms_to_seconds(last_ms).alias("last_clean_s"),
        ms_to_seconds(last_ms - first_ms).alias("total_degradation_s"),
        try_divide(ms_to_seconds(last_ms - first_ms), count(clean_time)).alias(
            "degradation_per_lap_s"
        ),
        coalesce(ms_to_seconds(regr_slope(clean_time, "tire_age")), lit(0.0)).alias(
            "linear_rate"
        ),
        *(avg(name).alias(f"avg_{name}") for name in avg_columns),
        *_lap_range_aggs(),
        ms_to_seconds(avg(when(row_num <= MIN_STINT_LAPS, lap_time))).alias(
            "opening_s"
        ),
    )
    return stints.filter(col("total_laps") >= MIN_STINT_LAPS)


def find_pit_windows(
    stints: DataFrame, threshold_s: float = WEAR_THRESHOLD_S
) -> DataFrame:
    """Return the pit window per session and compound, given `compute_stint_wear` output.

    Only stints that lost more than `threshold_s` per lap are included; a compound with none gets
    no window. The comparison uses whole nanoseconds, so floating-point error cannot push a loss
    exactly at the threshold over it.
    """
    degradation_ns = rint(col("total_degradation_s") * 1e9)
    exceeds_threshold = degradation_ns > round(threshold_s * 1e9) * col("clean_laps")
    critical_lap = floor(col("start_lap") + col("total_laps") * CRITICAL_FRACTION)
    center_lap = floor(avg(critical_lap))
    return (
        stints.filter(col("compound").isNotNull() & exceeds_threshold)
        .groupBy("session_id", "compound")
        .agg(
            count("*").alias("stints"),
            greatest(center_lap - WINDOW_MARGIN_LAPS, lit(1))
            .cast("int")
            .alias("window_start"),
            (center_lap + WINDOW_MARGIN_LAPS).cast("int").alias("window_end"),
        )
    )


def aggregate_wear_by_circuit(stints: DataFrame) -> DataFrame:
    """Aggregate dry-tire wear by circuit, season and compound, with the season-over-season change.

    Expects `compute_stint_wear` output with `avg_track_temp` and the session's `circuit` and `season`.
    """
    keys = ["circuit", "season", "compound"]
    dry_stints = stints.filter(is_dry() & col("circuit").isNotNull())
    medians = exact_quantiles(
        dry_stints, keys, "degradation_per_lap_s", {"median_degradation_s": 0.5}
    )
    means = dry_stints.groupBy(*keys).agg(
        count_distinct("session_id").alias("races"),
        count("*").alias("stints"),
        avg("degradation_per_lap_s").alias("mean_degradation_s"),
        avg("total_laps").alias("mean_stint_laps"),
        avg("avg_track_temp").alias("mean_track_temp"),
    )
    mean_wear = col("mean_degradation_s")
    season_window = Window.partitionBy("circuit", "compound").orderBy("season")
    return means.join(medians, keys).select(
        *keys,
        "races",
        "stints",
        mean_wear,
        "median_degradation_s",
        "mean_stint_laps",
        "mean_track_temp",
        (mean_wear - lag(mean_wear).over(season_window)).alias("change_s"),
    )


def _stints(laps: DataFrame) -> DataFrame:
    return laps.filter("stint IS NOT NULL")


def _lap_range_aggs() -> list[Column]:
    return [
        F.min("lap_number").alias("start_lap"),
        F.max("lap_number").alias("end_lap"),
    ]
