"""Long runs: consecutive accurate laps, corrected for fuel and fitted by linear regression."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    map_from_arrays,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from stintlab.functions.laps import PIT_LOSS_S
from stintlab.functions.numbers import TOLERANCE, ms_to_seconds
from stintlab.keys import (
    DRIVER_KEYS,
    LAP_KEYS,
    STINT_KEYS,
    lap_ordered_window,
    with_running_frame,
)

TIRE_SET_KEY = [*STINT_KEYS, "compound"]
RUN_KEY = [*DRIVER_KEYS, "start_lap", "stint", "compound"]

# Fuel burned per lap, and lap time gained per kilogram burned.
FUEL_BURN_KG = 1.6
SECONDS_PER_KG = 0.05
FUEL_BURN_VARIANTS = {"low": 1.4, "mid": 1.6, "high": 1.8}

MIN_FIT_LAPS = 3
PROJECTED_LAPS = 40


def run_laps(laps: DataFrame) -> DataFrame:
    """Return the accurate laps on a known tire set, each with the `start_lap` of its run.

    A missing or inaccurate lap, or a change of stint or compound, ends a run.
    """
    tire_set_window = lap_ordered_window(TIRE_SET_KEY)
    lap = col("lap_number")
    return (
        laps.filter("is_accurate AND stint IS NOT NULL AND compound IS NOT NULL")
        .withColumn(
            "start_lap", when(~lap.eqNullSafe(lag(lap).over(tire_set_window) + 1), lap)
        )
        .withColumn(
            "start_lap", F.max("start_lap").over(with_running_frame(tire_set_window))
        )
    )


def find_runs(laps: DataFrame) -> DataFrame:
    """Return one row per run, with its `end_lap` and number of `laps`."""
    return run_laps(laps).groupBy(*RUN_KEY).agg(*_run_extent_aggs())


def get_longest_runs(runs: DataFrame) -> DataFrame:
    """Return each car's longest run, breaking ties by lowest stint, compound, then start lap."""
    rank_window = Window.partitionBy(*DRIVER_KEYS).orderBy(
        desc("laps"), "stint", "compound", "start_lap"
    )
    return (
        runs.withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )


def get_run_laps(laps: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the laps of the given runs, matched by tire set, `start_lap` and `end_lap`."""
    joined = laps.join(runs.select(*RUN_KEY, "end_lap"), TIRE_SET_KEY)
    return joined.filter("lap_number BETWEEN start_lap AND end_lap").drop("end_lap")


def with_fuel_correction(laps: DataFrame, burn_kg: float = FUEL_BURN_KG) -> DataFrame:
    """Add back the time gained from fuel burn since `start_lap`, which would mask tire wear."""
    stint_lap = col("lap_number") - col("start_lap")
    gain_ms = round(burn_kg * SECONDS_PER_KG * 1000, 9)
    corrected_ms = col("lap_time_ms") + stint_lap * gain_ms
    return laps.withColumns(
        {
            "stint_lap": stint_lap,
            "fuel_used_kg": stint_lap * burn_kg,
            "lap_time_s": ms_to_seconds("lap_time_ms"),
            "corrected_ms": corrected_ms,
            "corrected_s": ms_to_seconds(corrected_ms),
        }
    )


def fit_runs(laps: DataFrame, burn_kg: float = FUEL_BURN_KG) -> DataFrame:
    """Fit a least-squares regression of fuel-corrected lap time on `stint_lap` for each run.

    `intercept`, `slope` and `r2` are null for runs with fewer than three `timed_laps`. `r2` is
    also null when the corrected times are constant.
    """
    y, x = "corrected_ms", "stint_lap"
    has_enough_laps = count(y) >= MIN_FIT_LAPS
    has_variance = F.max(y) > F.min(y)
    return (
        with_fuel_correction(run_laps(laps), burn_kg)
        .groupBy(*RUN_KEY)
        .agg(
            *_run_extent_aggs(),
            count(y).alias("timed_laps"),
            when(has_enough_laps, ms_to_seconds(regr_intercept(y, x))).alias(
                "intercept"
            ),
            when(has_enough_laps, ms_to_seconds(regr_slope(y, x))).alias("slope"),
            when(has_enough_laps & has_variance, least(regr_r2(y, x), lit(1.0))).alias(
                "r2"
            ),
        )
    )


def compute_residuals(laps: DataFrame, burn_kg: float = FUEL_BURN_KG) -> DataFrame:
    """Return the fitted value and residual for each timed lap of a fitted run."""
    y = "corrected_ms"
    x = "stint_lap"
    run_window = Window.partitionBy(*RUN_KEY)
    fitted_ms = regr_intercept(y, x).over(run_window) + regr_slope(y, x).over(
        run_window
    ) * col(x)
    residual = col("corrected_s") - col("fitted_s")
    return (
        with_fuel_correction(run_laps(laps), burn_kg)
        .filter("lap_time_ms IS NOT NULL")
        .withColumns(
            {
                "fitted_s": ms_to_seconds(fitted_ms),
                "timed_laps": count("*").over(run_window),
            }
        )
        .filter(col("timed_laps") >= MIN_FIT_LAPS)
        .select(*LAP_KEYS, "start_lap", "stint_lap", "corrected_s", "fitted_s")
        .withColumn(
            "residual_s", when(F.abs(residual) > TOLERANCE, residual).otherwise(0.0)
        )
    )


def with_breakeven(
    fits: DataFrame, pit_loss_s: float = PIT_LOSS_S, horizon: int = PROJECTED_LAPS
) -> DataFrame:
    """Add `breakeven_lap`, where cumulative wear loss reaches the pit loss, and `breakeven_loss_s`.

    Both are null if breakeven is not reached within `horizon` laps.
    """
    slope = col("slope")
    # The positive root of slope * k * (k + 1) / 2 = pit loss.
    root = (sqrt(1 + try_divide(lit(8 * (pit_loss_s - TOLERANCE)), slope)) - 1) / 2
    lap = when((slope > 0) & (root <= horizon), ceil(root).cast("int"))
    return fits.withColumns(
        {"breakeven_lap": lap, "breakeven_loss_s": _cumulative_loss(lap)}
    )


def project_breakeven_curves(
    fits: DataFrame, pit_loss_s: float = PIT_LOSS_S, horizon: int = PROJECTED_LAPS
) -> DataFrame:
    """Project each fit's time loss for every `stint_lap` from 0 to `horizon`."""
    lap = col("stint_lap")
    return (
        with_breakeven(fits.filter("slope IS NOT NULL"), pit_loss_s, horizon)
        .withColumn("stint_lap", explode(sequence(lit(0), lit(horizon))))
        .withColumns(
            {
                "lap_loss_s": col("slope") * lap + 0.0,
                "cumulative_loss_s": _cumulative_loss(lap),
                "is_breakeven": lap.eqNullSafe(col("breakeven_lap")),
            }
        )
    )


def expand_fuel_burn_variants(
    fits: DataFrame,
    variants: Mapping[str, float] = FUEL_BURN_VARIANTS,
    baseline_kg: float = FUEL_BURN_KG,
) -> DataFrame:
    """Return one row per fit and fuel burn variant, with `slope` adjusted for that burn rate.

    The fuel correction is linear in the lap, so it only shifts the slope and no refit is needed.
    """
    burn_rates = map_from_arrays(lit(list(variants)), lit(list(variants.values())))
    slope_shift = SECONDS_PER_KG * (col("burn_kg") - baseline_kg)
    return (
        fits.filter("slope IS NOT NULL")
        .select(
            *DRIVER_KEYS,
            "start_lap",
            explode(burn_rates).alias("variant", "burn_kg"),
            "slope",
        )
        .withColumn("slope", col("slope") + slope_shift)
    )


def _run_extent_aggs() -> list[Column]:
    return [F.max("lap_number").alias("end_lap"), count("*").alias("laps")]


def _cumulative_loss(lap: Column) -> Column:
    """Return the cumulative loss through `lap`. Adding 0.0 normalizes negative zero."""
    return col("slope") * lap * (lap + 1) / 2 + 0.0
