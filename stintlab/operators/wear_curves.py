"""Tire wear curve fitting and model selection for long runs, excluding laps in traffic.

Every fit is a closed-form expression over Spark's regression aggregates. All of them group within
a tire set, so one shuffle of the laps serves all models and runs. Only the exponential growth rate
needs a grid search, which runs on a single row per run.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    inline,
    lit,
    pandas_udf,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    try_divide,
    when,
)

from stintlab.functions.numbers import TOLERANCE, ms_to_seconds
from stintlab.operators import runs
from stintlab.operators.runs import MIN_FIT_LAPS, RUN_KEY
from stintlab.operators.traffic import CLEAN_GAP_MS, WIDE_GAP_MS, is_in_clean_air

DURABLE_COMPOUNDS = ("MEDIUM", "HARD")
LONG_RUN_LAPS = 8
# The traffic filter is necessary if it raises R^2 by more than NECESSARY_GAIN, and optional if it
# changes R^2 by less than OPTIONAL_CHANGE.
NECESSARY_GAIN, OPTIONAL_CHANGE = 0.10, 0.05

WARM_UP_LAPS, END_LAPS = 3, 2
MIN_CURVE_LAPS = 4
GROWTH_RATES = [hundredths / 100 for hundredths in range(-100, 101) if hundredths]
GOOD_R2 = 0.70
GOOD_EXPONENTIAL_R2 = 0.75
MARGINAL_R2 = 0.60
FALLBACK_WEAR_S = 0.08


def get_long_run_laps(laps: DataFrame) -> DataFrame:
    """Return the fuel-corrected laps of long runs on durable tires, with the `run_laps` count."""
    durable_laps = runs.run_laps(laps.where(col("compound").isin(*DURABLE_COMPOUNDS)))
    with_run_length = durable_laps.withColumn(
        "run_laps", count("*").over(Window.partitionBy(*RUN_KEY))
    )
    return runs.with_fuel_correction(
        with_run_length.where(col("run_laps") >= LONG_RUN_LAPS)
    )


def refit_in_clean_air(laps: DataFrame) -> DataFrame:
    """Fit a linear model to each long run, both on all laps and on clean-air laps only.

    Expects `with_gap_ahead` output. `best_gap_ms` is the gap threshold that gives the better fit,
    and `verdict` indicates whether traffic filtering is needed.
    """
    fits = (
        get_long_run_laps(laps)
        .groupBy(*RUN_KEY)
        .agg(
            *_linear_fit_aggs("timed_laps", "", lit(True)),
            *_linear_fit_aggs("clean_laps", "clean_", is_in_clean_air(CLEAN_GAP_MS)),
            *_linear_fit_aggs("wide_laps", "wide_", is_in_clean_air(WIDE_GAP_MS)),
        )
    )
    r2_gain = col("clean_r2") - col("r2")
    verdict = (
        when(r2_gain.isNull(), "unfit")
        .when(r2_gain > NECESSARY_GAIN + TOLERANCE, "necessary")
        .when(F.abs(r2_gain) < OPTIONAL_CHANGE - TOLERANCE, "optional")
        .otherwise("unclear")
    )
    wide_is_better = col("wide_r2") > col("clean_r2") + TOLERANCE
    best_gap = when(wide_is_better, WIDE_GAP_MS).otherwise(CLEAN_GAP_MS)
    valid_fits = fits.where("slope IS NOT NULL")
    return valid_fits.withColumns({"best_gap_ms": best_gap, "verdict": verdict})


def choose_curves(laps: DataFrame) -> DataFrame:
    """Select the simplest wear model (`form`) that adequately fits each long run.

    Expects `with_gap_ahead` output. A run's first three laps, last two laps and laps in traffic are
    excluded from the fit. With x as the stint lap, the models are a + b x, a + b x + c x^2, and
    a + b exp(c x). `a`, `b` and `c` are the selected model's coefficients, and `wear_s` is its mean
    increase per lap. `marginal` flags a model that meets only the lower `MARGINAL_R2` threshold.
    """
    x = col("stint_lap")
    run_window = Window.partitionBy(*RUN_KEY)
    in_fit_range = x.between(WARM_UP_LAPS, col("run_laps") - 1 - END_LAPS)
    fitted_x = when(col("y").isNotNull(), x)
    points = (
        get_long_run_laps(laps)
        .withColumn("y", when(in_fit_range & is_in_clean_air(), col("corrected_ms")))
        .withColumns(
            {
                "first_x": F.min(fitted_x).over(run_window),
                "last_x": F.max(fitted_x).over(run_window),
            }
        )
        .select(*RUN_KEY, "stint_lap", "y", "first_x", "last_x")
    )
    fits = _fit_polynomials(points).join(_fit_exponentials(points), RUN_KEY, "left")

    min_laps_by_form = {
        "linear": MIN_FIT_LAPS,
        "quadratic": MIN_CURVE_LAPS,
        "exponential": MIN_CURVE_LAPS,
    }
    r2 = {
        form: when(
            col("varies") & (col("fitted_laps") >= min_laps), _share(col(form)["r2"])
        )
        for form, min_laps in min_laps_by_form.items()
    }
    selection_rules = [
        ("linear", r2["linear"] > GOOD_R2 + TOLERANCE, False),
        ("quadratic", r2["quadratic"] > GOOD_R2 + TOLERANCE, False),
        ("exponential", r2["exponential"] > GOOD_EXPONENTIAL_R2 + TOLERANCE, False),
        ("linear", r2["linear"] >= MARGINAL_R2 - TOLERANCE, True),
        ("quadratic", r2["quadratic"] >= MARGINAL_R2 - TOLERANCE, True),
    ]

    def apply_rule(fallback: Column, rule: tuple) -> Column:
        form, condition, is_marginal = rule
        curve = (
            col(form)
            .withField("form", lit(form))
            .withField("marginal", lit(is_marginal))
        )
        return when(condition, curve).otherwise(fallback)

    return fits.withColumn(
        "chosen", reduce(apply_rule, reversed(selection_rules), lit(None))
    ).select(
        *RUN_KEY,
        "fitted_laps",
        *(value.alias(f"{form}_r2") for form, value in r2.items()),
        coalesce("chosen.form", lit("fallback")).alias("form"),
        coalesce("chosen.marginal", lit(False)).alias("marginal"),
        coalesce("chosen.wear_s", lit(FALLBACK_WEAR_S)).alias("wear_s"),
        *("chosen.a", "chosen.b", "chosen.c"),
    )


def _linear_fit_aggs(count_name: str, prefix: str, condition: Column) -> list[Column]:
    y = when(condition, col("corrected_ms"))
    x = "stint_lap"
    has_enough_laps = count(y) >= MIN_FIT_LAPS
    return [
        count(y).alias(count_name),
        when(has_enough_laps, ms_to_seconds(regr_slope(y, x))).alias(f"{prefix}slope"),
        when(has_enough_laps & (F.max(y) > F.min(y)), _share(regr_r2(y, x))).alias(
            f"{prefix}r2"
        ),
    ]


def _fit_polynomials(points: DataFrame) -> DataFrame:
    """Fit the `linear` and `quadratic` curves on u = x - `first_x` and v = u^2 for precision."""
    shifted = points.selectExpr("*", "double(stint_lap - first_x) AS u", "u * u AS v")
    moments = shifted.groupBy(*RUN_KEY).agg(
        count("y").alias("fitted_laps"),
        (F.max("y") > F.min("y")).alias("varies"),
        F.max("first_x").alias("origin"),
        F.max(col("last_x") - col("first_x")).alias("span"),
        *(expr(f"regr_avgx(y, {name}) AS mean_{name}") for name in "uvy"),
        *(
            expr(f"covar_pop({p}, {q}) FILTER (WHERE y IS NOT NULL) AS {p}{q}")
            for p, q in ("uu", "uv", "vv", "uy", "vy", "yy")
        ),
    )
    uu, uv, vv, uy, vy, yy, origin = map(
        col, ("uu", "uv", "vv", "uy", "vy", "yy", "origin")
    )
    mean_u, mean_v, mean_y = map(col, ("mean_u", "mean_v", "mean_y"))

    def build_curve(slope: Column, quad_coef: Column) -> Column:
        intercept = mean_y - slope * mean_u - quad_coef * mean_v
        return struct(
            ms_to_seconds(quad_coef).alias("c"),
            ms_to_seconds(slope - 2 * quad_coef * origin).alias("b"),
            ms_to_seconds(
                intercept - slope * origin + quad_coef * origin * origin
            ).alias("a"),
            try_divide(slope * uy + quad_coef * vy, yy).alias("r2"),
            ms_to_seconds(slope + quad_coef * col("span")).alias("wear_s"),
        )

    determinant = uu * vv - uv * uv
    slope, quad_coef = (
        try_divide(numerator, determinant)
        for numerator in (uy * vv - vy * uv, vy * uu - uy * uv)
    )
    return moments.select(
        *(*RUN_KEY, "fitted_laps", "varies"),
        build_curve(try_divide(uy, uu), lit(0.0)).alias("linear"),
        build_curve(slope, quad_coef).alias("quadratic"),
    )


def _fit_exponentials(points: DataFrame) -> DataFrame:
    """Fit the `exponential` curve by linear regression on exp(rate * x), using the best rate."""
    rate = col("rate")
    first_x = col("first_x")
    last_x = col("last_x")

    def scaled_exp(x: Column) -> Column:
        """Return exp(rate * x), scaled to a maximum of 1 over the fitted range to avoid overflow."""
        return exp(rate * (x - when(rate > 0, last_x).otherwise(first_x)))

    laps = collect_list(struct("stint_lap", "y")).alias("laps")
    points_by_run = (
        points.where("y IS NOT NULL").groupBy(*RUN_KEY, first_x, last_x).agg(laps)
    )
    best_rate = _best_growth_rate(
        *(col(f"laps.{name}").cast("array<double>") for name in ("stint_lap", "y"))
    )
    with_rate = points_by_run.withColumn("rate", best_rate).select(
        *RUN_KEY, first_x, last_x, rate, inline("laps")
    )
    slope = regr_slope("y", "growth")
    curve = struct(
        rate.alias("c"),
        ms_to_seconds(slope * scaled_exp(lit(0))).alias("b"),
        ms_to_seconds(regr_intercept("y", "growth")).alias("a"),
        regr_r2("y", "growth").alias("r2"),
        ms_to_seconds(
            try_divide(
                slope * (scaled_exp(last_x) - scaled_exp(first_x)), last_x - first_x
            )
        ).alias("wear_s"),
    )
    with_growth = with_rate.withColumn("growth", scaled_exp(col("stint_lap")))
    fits = with_growth.groupBy(*RUN_KEY, first_x, last_x, rate).agg(
        curve.alias("exponential")
    )
    return fits.select(*RUN_KEY, "exponential")


def _best_growth_rate(xs: Column, ys: Column) -> Column:
    """Return the rate in `GROWTH_RATES` that maximizes a run's R^2. Ties go to the lowest rate."""

    @pandas_udf("double")
    def grid_search(xs: pd.Series, ys: pd.Series) -> pd.Series:
        sizes = xs.map(len).to_numpy()
        offsets = sizes.cumsum() - sizes
        x = np.concatenate(list(xs))
        y = np.concatenate(list(ys))

        def sum_by_run(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, offsets)

        def center_by_run(values: np.ndarray) -> np.ndarray:
            return values - (sum_by_run(values) / sizes).repeat(sizes)

        first_x, last_x = (
            ufunc.reduceat(x, offsets).repeat(sizes)
            for ufunc in (np.minimum, np.maximum)
        )
        y = center_by_run(y)
        r2 = np.zeros((len(GROWTH_RATES), len(sizes)))
        yy = sum_by_run(y * y)
        for rate, rate_r2 in zip(GROWTH_RATES, r2):
            growth = center_by_run(
                np.exp(rate * (x - (last_x if rate > 0 else first_x)))
            )
            denominator = sum_by_run(growth * growth) * yy
            np.divide(
                sum_by_run(growth * y) ** 2,
                denominator,
                out=rate_r2,
                where=denominator > 0,
            )
        return pd.Series(np.take(GROWTH_RATES, (r2 >= r2.max(0) - TOLERANCE).argmax(0)))

    return grid_search(xs, ys)


def _share(r2: Column) -> Column:
    """Clamp R^2 to [0, 1], since rounding errors can push it out of range."""
    return when(r2 > 1, 1.0).when(r2 < 0, 0.0).otherwise(r2)
