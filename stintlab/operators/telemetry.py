"""Assign car telemetry samples to laps and aggregate them per lap."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    min_by,
    sequence,
)

from stintlab.functions.numbers import nan_to_null, ms_to_seconds
from stintlab.keys import DRIVER_KEYS, LAP_KEYS, with_running_frame

CHANNELS = ("speed", "rpm", "gear", "throttle", "brake", "drs")
KMH_PER_MPS = 3.6
# Slightly longer than a lap, so each sample joins to two or three candidate laps.
BUCKET_MS = 120_000


def assign_samples_to_laps(samples: DataFrame, laps: DataFrame) -> DataFrame:
    """Assign each distinct sample to a lap, adding `lap_offset_ms` and `distance_m` from lap start.

    A lap covers the half-open interval [`clock_ms - lap_time_ms`, `clock_ms`). Samples outside any
    lap are dropped. Where laps overlap, the sample is assigned to the lowest lap number.

    The interval join is an equi-join on car and time bucket. Laps are first clipped to their car's
    telemetry time range, which drops most of them and bounds the bucket count for the rest.
    """
    sample_bounds = samples.groupBy(*DRIVER_KEYS).agg(
        F.min("clock_ms").alias("first_ms"), F.max("clock_ms").alias("last_ms")
    )
    clipped_start = greatest("start_ms", "first_ms")
    clipped_end = least(col("end_ms") - 1, "last_ms")
    lap_intervals = (
        laps.selectExpr(
            *LAP_KEYS, "clock_ms - lap_time_ms AS start_ms", "clock_ms AS end_ms"
        )
        .join(sample_bounds, DRIVER_KEYS)
        .filter((col("start_ms") < col("end_ms")) & (clipped_start <= clipped_end))
        .withColumn(
            "bucket", explode(sequence(_bucket(clipped_start), _bucket(clipped_end)))
        )
    )
    # A single aggregation removes both duplicate samples and extra matches from overlapping laps.
    lap_samples = (
        samples.withColumns(
            {name: nan_to_null(name) for name in ("speed", "rpm", "throttle")}
        )
        .withColumn("bucket", _bucket(col("clock_ms")))
        .join(lap_intervals, [*DRIVER_KEYS, "bucket"])
        .filter("start_ms <= clock_ms AND clock_ms < end_ms")
        .groupBy(*DRIVER_KEYS, "clock_ms", *CHANNELS)
        .agg(
            F.min("lap_number").alias("lap_number"),
            (col("clock_ms") - min_by("start_ms", "lap_number")).alias("lap_offset_ms"),
        )
    )
    elapsed_s = ms_to_seconds(
        col("lap_offset_ms") - lag("lap_offset_ms", 1, 0).over(_lap_window())
    )
    step_m = coalesce(col("speed") / KMH_PER_MPS * elapsed_s, lit(0.0))
    return lap_samples.withColumn("step_m", step_m).select(
        *DRIVER_KEYS,
        *("clock_ms", "lap_number", "lap_offset_ms"),
        *CHANNELS,
        F.sum("step_m").over(with_running_frame(_lap_window())).alias("distance_m"),
    )


def summarize_laps(lap_samples: DataFrame, laps: DataFrame) -> DataFrame:
    """Aggregate `assign_samples_to_laps` output to one row per lap, joined with its tire data.

    Throttle values outside 0..100 are treated as sensor faults and ignored.
    """
    previous_gear = last("gear", ignorenulls=True).over(
        _lap_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = (
        lap_samples.withColumn("shifted", col("gear") != previous_gear)
        .groupBy(*LAP_KEYS)
        .agg(
            count("*").alias("samples"),
            F.max("speed").alias("max_speed"),
            avg("speed").alias("mean_speed"),
            expr(
                "avg(throttle) FILTER (WHERE throttle BETWEEN 0 AND 100) AS mean_throttle"
            ),
            avg(col("brake").cast("int")).alias("brake_share"),
            count_if("shifted").alias("gear_changes"),
            (F.max("clock_ms") - F.min("clock_ms")).alias("covered_ms"),
        )
    )
    return (
        laps.select(*LAP_KEYS, "compound", "tire_age", "lap_time_ms")
        .join(summaries, LAP_KEYS)
        .withColumn("covered_share", col("covered_ms") / col("lap_time_ms"))
        .drop("covered_ms", "lap_time_ms")
    )


def _bucket(clock_ms: Column) -> Column:
    return floor(clock_ms / BUCKET_MS)


def _lap_window() -> WindowSpec:
    return Window.partitionBy(*LAP_KEYS).orderBy("clock_ms")
