"""Driving styles: how a driver trades pace against tire wear.

Style metrics are fixed-precision decimals, so their differences can be compared with the
classification thresholds without floating-point error.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from stintlab.functions import styles
from stintlab.functions.numbers import round_half_up, ms_to_seconds
from stintlab.keys import DRIVER_KEYS, SESSION_KEYS
from stintlab.operators.lookups import with_both_cars
from stintlab.operators.pace import aggregate_car_pace
from stintlab.operators.skew import join_requests, join_sessions
from stintlab.operators.stints import compute_stint_wear

DIFF_COLUMNS = {
    "pace_diff": "avg_pace",
    "degradation_diff": "avg_degradation",
    "consistency_diff": "pace_consistency",
    "stint_length_diff": "avg_stint_length",
}


def compute_style_metrics(laps: DataFrame) -> DataFrame:
    """Compute style metrics for every car with a stint long enough to measure wear."""
    return _build_style_metrics(laps, _aggregate_wear_by_car(laps))


def compare_styles_to_field(laps: DataFrame) -> DataFrame:
    """Compare each car's pace and wear with the means over all laps and stints in its session."""
    wear = _aggregate_wear_by_car(laps)
    field_pace = laps.groupBy(*SESSION_KEYS).agg(
        ms_to_seconds(avg("lap_time_ms")).alias("field_pace")
    )
    field_wear = wear.groupBy(*SESSION_KEYS).agg(
        expr("sum(wear_s * total_stints) / sum(total_stints) AS field_degradation")
    )
    joined = join_sessions(
        _build_style_metrics(laps, wear), field_pace.join(field_wear, SESSION_KEYS)
    )
    pace_diff = col("avg_pace") - col("field_pace")
    wear_diff = col("avg_degradation") - col("field_degradation")
    return joined.select(
        *DRIVER_KEYS,
        "field_pace",
        "field_degradation",
        pace_diff.alias("pace_vs_field"),
        wear_diff.alias("degradation_vs_field"),
        styles.classify_style_vs_field(pace_diff, wear_diff).alias("style"),
    )


def with_lowest_wear_rival(metrics: DataFrame) -> DataFrame:
    """Add `baseline`, the metrics of the other driver in the session with the lowest wear.

    The baseline is always one of the session's two lowest-wear drivers. Spark applies the top-two
    limit in every task before the shuffle, which avoids a full sort of a large field.
    """
    wear_window = Window.partitionBy(*SESSION_KEYS).orderBy("avg_degradation", "driver")
    driver_metrics = struct("driver", *DIFF_COLUMNS.values())
    top_two = (
        metrics.withColumn("rank", row_number().over(wear_window))
        .filter("rank <= 2")
        .groupBy(*SESSION_KEYS)
        .agg(
            min_by(driver_metrics, "rank").alias("best"),
            max_by(driver_metrics, "rank").alias("runner_up"),
        )
        .filter("best.driver != runner_up.driver")
    )
    return join_sessions(metrics, top_two).select(
        *metrics.columns, expr("if(driver = best.driver, runner_up, best) AS baseline")
    )


def compare_with_baseline(metrics: DataFrame) -> DataFrame:
    """Return each car's metrics minus its `baseline` metrics, and the estimated strategy impact."""
    diffs = metrics.selectExpr(
        *DRIVER_KEYS,
        "baseline.driver AS baseline_driver",
        *(
            f"{metric} - baseline.{metric} AS {name}"
            for name, metric in DIFF_COLUMNS.items()
        ),
    )
    return diffs.withColumns(
        styles.estimate_strategy_impact(col("pace_diff"), col("degradation_diff"))
    )


def compare_requested_drivers(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare each request's `driver` with its `other_driver`, defaulting to the lowest-wear rival.

    Returns a `status` and, when it is 'ok', the `baseline_driver`, metric differences, strategy
    impact and both style labels. `own` and `other` contain the two cars' metrics.
    """
    default_baselines = with_lowest_wear_rival(metrics).selectExpr(
        *DRIVER_KEYS, "baseline.driver AS gentlest"
    )
    resolved_requests = join_requests(
        requests, default_baselines, DRIVER_KEYS, "left"
    ).selectExpr(
        "request_id",
        *DRIVER_KEYS,
        "coalesce(other_driver, gentlest) AS baseline_driver",
    )
    status = (
        when(col("own").isNull(), "no_driver_data")
        .when(col("other").isNull(), "no_baseline_data")
        .otherwise("ok")
    )
    diffs = {
        name: expr(f"own.{metric} - other.{metric}")
        for name, metric in DIFF_COLUMNS.items()
    }
    pace_diff = diffs["pace_diff"]
    wear_diff = diffs["degradation_diff"]
    result_columns = {
        "baseline_driver": col("baseline_driver"),
        **diffs,
        **styles.estimate_strategy_impact(pace_diff, wear_diff),
        "style": styles.classify_style_vs_driver(pace_diff, wear_diff),
        "baseline_style": styles.classify_style_vs_driver(-pace_diff, -wear_diff),
    }
    return with_both_cars(
        resolved_requests, metrics, other="baseline_driver", how="left"
    ).select(
        "request_id",
        status.alias("status"),
        *(
            when(status == "ok", value).alias(name)
            for name, value in result_columns.items()
        ),
        *DRIVER_KEYS,
        "own",
        "other",
    )


def label_pairs(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Label the styles of each request's `driver` and `other_driver` relative to each other."""
    pace_diff = col("pace_diff")
    wear_diff = col("degradation_diff")
    return (
        with_both_cars(requests, metrics)
        .selectExpr(
            "request_id",
            "driver",
            "other_driver",
            "own.avg_pace - other.avg_pace AS pace_diff",
            "own.avg_degradation - other.avg_degradation AS degradation_diff",
        )
        .withColumns(
            {
                "style": styles.classify_style_vs_driver(pace_diff, wear_diff),
                "other_style": styles.classify_style_vs_driver(-pace_diff, -wear_diff),
                "reading": styles.reading(pace_diff, wear_diff),
                "badges": styles.badges(pace_diff, wear_diff),
            }
        )
    )


def _aggregate_wear_by_car(laps: DataFrame) -> DataFrame:
    return (
        compute_stint_wear(laps)
        .groupBy(*DRIVER_KEYS)
        .agg(
            avg("degradation_per_lap_s").alias("wear_s"),
            avg("total_laps").alias("stint_laps"),
            avg("opening_s").alias("opening_s"),
            count("*").alias("total_stints"),
        )
    )


def _build_style_metrics(laps: DataFrame, wear: DataFrame) -> DataFrame:
    return wear.join(aggregate_car_pace(laps), DRIVER_KEYS).select(
        *DRIVER_KEYS,
        round_half_up("avg_s", 3).alias("avg_pace"),
        round_half_up("std_s", 3).alias("pace_consistency"),
        round_half_up("wear_s", 4).alias("avg_degradation"),
        round_half_up("stint_laps", 1).alias("avg_stint_length"),
        round_half_up("opening_s", 3).alias("new_tire_attack"),
        "total_stints",
    )
