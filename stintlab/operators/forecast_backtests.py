"""Backtests of stint forecasts against actual stints.

Forecasters are trained and selected on one-step-ahead predictions from actual laps. Stint forecasts
are autoregressive, so a small bias can compound with every step; only a backtest reveals that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, sqrt, try_divide

from stintlab.keys import STINT_KEYS, lap_ordered_window, with_full_frame
from stintlab.operators import forecasts, metrics
from stintlab.operators.requests import MAX_HORIZON_LAPS
from stintlab.operators.sequences import filter_target_laps, with_previous_lap


def build_stint_requests(
    laps: DataFrame, max_laps: int = MAX_HORIZON_LAPS
) -> DataFrame:
    """Build a forecast request from the first lap of each stint that has enough history.

    Like any request, it needs ten prior laps of the car, the last of which gives `baseline_s`.
    The `horizon` runs from `current_lap` to the stint's last lap, capped at `max_laps`. Laps
    with a null stint are used only as history.
    """
    stint_window = with_full_frame(lap_ordered_window(STINT_KEYS))
    lap_number = col("lap_number")
    remaining_laps = (
        F.max(lap_number).over(stint_window).cast("bigint") - lap_number + 1
    )
    laps_with_horizon = with_previous_lap(laps).withColumns(
        {
            "current_lap": F.min(lap_number).over(stint_window),
            "horizon": least(remaining_laps, lit(max_laps)).cast("int"),
        }
    )
    first_laps = filter_target_laps(laps_with_horizon).filter(
        "stint IS NOT NULL AND lap_number = current_lap"
    )
    return first_laps.withColumnRenamed("prev_lap_s", "baseline_s").drop(
        "lap_number", "lap_time_s"
    )


def join_actual_laps(forecast: DataFrame, laps: DataFrame) -> DataFrame:
    """Explode the `times` forecast for `build_stint_requests` and join each lap's `actual_s`.

    `steady_s` is the steady-wear prediction from the same baseline. Unmatched steps are dropped.
    """
    steady_prediction = forecasts.steady_wear(col("baseline_s"))(
        None, None, col("step")
    )
    predictions = forecasts.by_step(forecast, col("times")).select(
        *(*STINT_KEYS, "lap_number", "split", "step"),
        col("predicted").alias("predicted_s"),
        steady_prediction.alias("steady_s"),
    )
    actuals = laps.selectExpr(*STINT_KEYS, "lap_number", "lap_time_s AS actual_s")
    return predictions.join(actuals, [*STINT_KEYS, "lap_number"])


def summarize_forecast_errors(
    backtest: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute forecast error and bias for each group of `join_actual_laps` rows.

    `bias_s` is positive when lap times are overestimated. `skill` is the relative MAE reduction
    versus steady wear: 1 if perfect, negative if worse, and null if steady wear was exact.
    """
    mae = avg("abs_error_s")
    steady_mae = avg(F.abs(col("steady_s") - col("actual_s")))
    grouped_errors = metrics.with_errors(backtest).groupBy(*group_cols)
    return grouped_errors.agg(
        count("*").alias("laps"),
        mae.alias("mae"),
        sqrt(avg(col("error_s") ** 2)).alias("rmse"),
        avg("error_s").alias("bias_s"),
        steady_mae.alias("steady_mae"),
        (1 - try_divide(mae, F.round(steady_mae, 9))).alias("skill"),
    )
