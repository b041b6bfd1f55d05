"""Jobs that measure fuel-corrected tire wear on long runs."""

from pyspark.sql import DataFrame, SparkSession

from stintlab.keys import DRIVER_KEYS, LAP_KEYS, STINT_KEYS
from stintlab.operators import backtests, runs, traffic, wear_curves
from stintlab.operators.stints import summarize_stint_endings
from stintlab.plans import inputs
from stintlab.sources.tables import Tables, deduplicate_laps
from stintlab.sources.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)

_RUN_COLUMNS = ("stint", "compound", "is_accurate")


def consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs usable for analysis: consecutive accurate laps on the same tire set."""
    return runs.find_runs(Tables(spark, data_dir).laps(*_RUN_COLUMNS))


def longest_run_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps of each driver's longest run, with raw and fuel-corrected times."""
    laps = _read_accurate_laps(spark, data_dir)
    run_laps = runs.get_run_laps(laps, runs.get_longest_runs(runs.find_runs(laps)))
    return runs.with_fuel_correction(run_laps).select(
        *LAP_KEYS,
        "stint",
        "compound",
        "stint_lap",
        "fuel_used_kg",
        "lap_time_s",
        "corrected_s",
    )


def degradation_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear wear fit and R-squared of each run with at least three timed laps."""
    fits = runs.fit_runs(_read_accurate_laps(spark, data_dir))
    return fits.filter("slope IS NOT NULL").drop("laps")


def fit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lap's residual from its run's linear fit to show traffic and non-linear wear."""
    return runs.compute_residuals(_read_accurate_laps(spark, data_dir))


def fuel_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's wear rate and break-even lap under different fuel burn assumptions."""
    variants = runs.expand_fuel_burn_variants(
        runs.fit_runs(_read_accurate_laps(spark, data_dir))
    )
    return runs.with_breakeven(variants).drop("breakeven_loss_s")


def practice_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wear fit and pit stop break-even lap for each driver's longest practice run."""
    tables = Tables(spark, data_dir)
    laps = inputs.read_session_laps(tables, inputs.read_practice_sessions(tables))
    fits = runs.fit_runs(deduplicate_laps(laps, "lap_time_ms", *_RUN_COLUMNS))
    return runs.with_breakeven(runs.get_longest_runs(fits)).select(
        *STINT_KEYS,
        *("compound", "start_lap", "end_lap", "laps"),
        *("intercept", "slope", "r2", "breakeven_lap", "breakeven_loss_s"),
    )


def pit_breakeven_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each practice run's wear over 40 laps, for plotting against the pit stop loss."""
    curves = runs.project_breakeven_curves(practice_run_report(spark, data_dir))
    return curves.select(
        *DRIVER_KEYS,
        "stint_lap",
        "compound",
        "lap_loss_s",
        "cumulative_loss_s",
        "is_breakeven",
    )


def practice_race_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the practice break-even lap against each pit stop in the same event's race."""
    tables = Tables(spark, data_dir)
    laps = inputs.read_session_laps(tables, inputs.races(tables))
    return backtests.compare_practice_to_race(
        practice_run_report(spark, data_dir),
        summarize_stint_endings(
            deduplicate_laps(laps, "stint", "compound", "pit_in_ms")
        ),
        tables.read("race_sessions"),
    )


def clean_air_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each long run's wear excluding laps in traffic and report whether the fit improves."""
    fits = wear_curves.refit_in_clean_air(
        _long_run_laps_with_gaps(Tables(spark, data_dir).read("laps"))
    )
    return fits.drop("stint", "compound")


def select_wear_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a linear or non-linear wear model for each long run in Practice 2 and Practice 3.

    Writes the same rows, plus the selected models' coefficients, to `output_dir/curves`.
    """
    tables = Tables(spark, data_dir)
    laps = inputs.read_session_laps(
        tables, inputs.read_sessions_by_name(tables, "Practice 2", "Practice 3")
    )
    curves = wear_curves.choose_curves(
        materialize(_long_run_laps_with_gaps(laps))
    ).drop("stint")
    folder = resolve_output_folder(spark, output_dir, "select_wear_curves")
    return overwrite_table(curves, f"{folder}/curves").drop("a", "b", "c")


def _long_run_laps_with_gaps(laps: DataFrame) -> DataFrame:
    """Return laps eligible for a long run, with gaps computed against all laps, accurate or not."""
    eligible_laps = laps.filter(
        laps.is_accurate & laps.compound.isin(*wear_curves.DURABLE_COMPOUNDS)
    )
    eligible_laps = deduplicate_laps(
        eligible_laps, "lap_time_ms", "clock_ms", *_RUN_COLUMNS
    )
    return traffic.with_gap_ahead(eligible_laps, laps)


def _read_accurate_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Tables(spark, data_dir).laps("lap_time_ms", *_RUN_COLUMNS).filter("is_accurate")
    )
