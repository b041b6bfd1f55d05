"""Race strategy estimates from practice degradation curves, and measured pit stop losses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    regr_syy,
    reverse,
    sequence,
    size,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
)

from stintlab.functions.laps import PIT_LOSS_S
from stintlab.functions.numbers import TOLERANCE, ms_to_seconds
from stintlab.keys import DRIVER_KEYS, LAP_KEYS, STINT_KEYS, lap_ordered_window
from stintlab.operators import runs
from stintlab.operators.distributions import exact_quantiles
from stintlab.operators.skew import join_sessions, salted_join

RACE_COMPOUNDS = ("MEDIUM", "HARD")
# Minimum lap count and R-squared for a practice fit to be considered reliable.
TRUSTED_LAPS, TRUSTED_R2 = 8, 0.6
DEFAULT_WEAR_S = 0.08
# Uncertainty in a fitted slope caused by the assumed fuel burn rate.
FUEL_UNCERTAINTY_S = 0.01
ROBUST_BELOW_S, FAILED_ABOVE_S = 0.3, 0.5
PIT_LOSS_TOLERANCE_MS = 3000


def filter_reliable_curves(practice_fits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the reliable fits on race compounds, with their event ID and session name."""
    is_reliable = (col("laps") >= TRUSTED_LAPS) & (col("r2") >= TRUSTED_R2)
    fits = practice_fits.filter(col("compound").isin(*RACE_COMPOUNDS) & is_reliable)
    session_lookup = sessions.select("session_id", "event_id", "session_name")
    return join_sessions(fits.select(*DRIVER_KEYS, "compound", "slope"), session_lookup)


def plan_single_stops(
    stints: DataFrame, curves: DataFrame, races: DataFrame
) -> DataFrame:
    """Find the optimal lap for each car starting on a race compound to switch to the other one.

    Takes the output of `summarize_stint_endings` and `filter_reliable_curves`. Each compound's
    wear rate comes from the driver's latest practice on it, falling back to `DEFAULT_WEAR_S`.
    The pit window spans the optimal laps across the fuel uncertainty range. `actual_lap` is set
    only for cars that made exactly one stop.
    """
    cars = stints.groupBy(*DRIVER_KEYS).agg(
        min_by("compound", "stint").alias("first_compound"),
        when(count("*") == 2, min_by("pit_lap", "stint")).alias("actual_lap"),
    )
    session_order = struct("session_name", "session_id")
    slopes = curves.groupBy("event_id", "driver").agg(
        *(
            max_by("slope", when(col("compound") == compound, session_order)).alias(
                compound
            )
            for compound in RACE_COMPOUNDS
        )
    )
    race_lengths = races.select("session_id", "event_id", "scheduled_laps").filter(
        "scheduled_laps > 1"
    )
    starters = join_sessions(
        cars.filter(col("first_compound").isin(*RACE_COMPOUNDS)), race_lengths
    )
    slope_pair = array(*RACE_COMPOUNDS)
    starts_on_first = col("first_compound") == RACE_COMPOUNDS[0]

    def wear_rate(stint_index: int, shift: float) -> Column:
        return coalesce(col("slopes")[stint_index] + shift, lit(DEFAULT_WEAR_S))

    plans = [
        _best_stop(wear_rate(0, s), wear_rate(1, s))
        for s in (0.0, -FUEL_UNCERTAINTY_S, FUEL_UNCERTAINTY_S)
    ]
    base_plan = col("plans")[0]
    return (
        starters.join(slopes, ["event_id", "driver"], "left")
        .withColumn(
            "slopes", when(starts_on_first, slope_pair).otherwise(reverse(slope_pair))
        )
        .withColumn("plans", array(*plans))
        .select(
            *DRIVER_KEYS,
            "first_compound",
            wear_rate(0, 0.0).alias("first_wear"),
            wear_rate(1, 0.0).alias("second_wear"),
            size(array_compact("slopes")).alias("fitted"),
            base_plan["lap"].alias("best_lap"),
            base_plan["loss"].alias("loss_s"),
            array_min("plans.lap").alias("window_start"),
            array_max("plans.lap").alias("window_end"),
            "actual_lap",
            (base_plan["lap"] - col("actual_lap")).alias("error_laps"),
        )
    )


def compute_transfer_errors(
    curves: DataFrame, race_laps: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute each practice curve's RMSE against each driver's race runs at the same event.

    `curves` is the output of `filter_reliable_curves`. The squared error of any slope can be
    derived from three sums per driver and compound, so curves join to one pre-aggregated row per
    driver instead of to individual laps. Each run is centered on its own mean pace.
    """
    y, x = "corrected_ms", "stint_lap"
    per_run = (
        runs.with_fuel_correction(runs.run_laps(race_laps))
        .groupBy(*runs.RUN_KEY)
        .agg(
            count(y).alias("laps"),
            regr_sxx(y, x).alias("xx"),
            regr_sxy(y, x).alias("xy"),
            regr_syy(y, x).alias("yy"),
        )
    )
    per_driver = (
        per_run.filter(col("laps") >= runs.MIN_FIT_LAPS)
        .filter(col("compound").isin(*RACE_COMPOUNDS))
        .groupBy(*DRIVER_KEYS, "compound")
        .agg(
            count("*").alias("runs"),
            *(F.sum(n).alias(n) for n in ("laps", "xx", "xy", "yy")),
        )
    )
    race_stats = join_sessions(per_driver, races.select("session_id", "event_id"))
    practice_curves = curves.withColumnsRenamed(
        {"session_id": "practice_session_id", "driver": "practice_driver"}
    )
    sse = expr("greatest(yy - 2e3 * slope * xy + 1e6 * slope * slope * xx, 0)")
    rmse = ms_to_seconds(sqrt(sse / col("laps")))
    verdict = (
        when(rmse < ROBUST_BELOW_S - TOLERANCE, "robust")
        .when(rmse > FAILED_ABOVE_S + TOLERANCE, "failed")
        .otherwise("acceptable")
    )
    return salted_join(
        race_stats, practice_curves, ["event_id", "compound"], spread_by=DRIVER_KEYS
    ).select(
        *(
            "practice_session_id",
            "practice_driver",
            *DRIVER_KEYS,
            "compound",
            "slope",
            "runs",
            "laps",
        ),
        rmse.alias("rmse_s"),
        verdict.alias("verdict"),
    )


def compute_pit_losses(laps: DataFrame) -> DataFrame:
    """Return each lap that ends a stint in the pits, with the stop's `loss_ms` where measurable.

    The loss is the in-lap plus out-lap time, minus the times of the two surrounding laps. All
    four laps must be timed on a clear track, and the outer two must be accurate.
    """
    driver_window = lap_ordered_window(DRIVER_KEYS)
    lap_number = col("lap_number")
    clear_time = expr("if(lap_time_ms > 0 AND track_status = '1', lap_time_ms, NULL)")
    accurate_time = when(col("is_accurate"), clear_time)

    def time_at(offset: int, lap_time: Column) -> Column:
        is_contiguous = (
            lead(lap_number, offset).over(driver_window) - lap_number == offset
        )
        return when(is_contiguous, lead(lap_time, offset).over(driver_window))

    loss = (
        clear_time
        + time_at(1, clear_time)
        - time_at(-1, accurate_time)
        - time_at(2, accurate_time)
    )
    return (
        laps.withColumn("loss_ms", loss)
        .withColumn(
            "ends_stint", lead(lap_number).over(lap_ordered_window(STINT_KEYS)).isNull()
        )
        .filter("ends_stint AND stint IS NOT NULL AND pit_in_ms IS NOT NULL")
        .select(*LAP_KEYS, "stint", "loss_ms", ms_to_seconds("loss_ms").alias("loss_s"))
    )


def aggregate_losses_by_circuit(stops: DataFrame) -> DataFrame:
    """Summarize `compute_pit_losses` rows per `circuit`, counting those near the assumed loss."""
    is_within_tolerance = (
        F.abs(col("loss_ms") - round(PIT_LOSS_S * 1000)) <= PIT_LOSS_TOLERANCE_MS
    )
    circuit_stats = stops.groupBy("circuit").agg(
        count_distinct("session_id").alias("races"),
        count("*").alias("stops"),
        count("loss_ms").alias("measured"),
        ms_to_seconds(avg("loss_ms")).alias("mean_loss_s"),
        ms_to_seconds(stddev_samp("loss_ms")).alias("std_loss_s"),
        count_if(is_within_tolerance).alias("within_three"),
    )
    measured_stops = stops.filter("loss_ms IS NOT NULL")
    medians = exact_quantiles(
        measured_stops, ["circuit"], "loss_s", {"median_loss_s": 0.5}
    )
    return circuit_stats.join(medians, "circuit", "left").select(
        *("circuit", "races", "stops", "measured"),
        *("mean_loss_s", "median_loss_s", "std_loss_s", "within_three"),
    )


def _best_stop(first_wear: Column, second_wear: Column) -> Column:
    """Return the earliest pit `lap` that minimizes loss over `scheduled_laps`, and that `loss`."""
    total_laps = col("scheduled_laps")

    def loss_with_stop_after(lap: Column) -> Column:
        remaining = total_laps - lap
        return (
            first_wear * lap * (lap - 1) / 2
            + second_wear * remaining * (remaining - 1) / 2
            + PIT_LOSS_S
        )

    losses = transform(sequence(lit(1), total_laps - 1), loss_with_stop_after)

    def find_earliest_stop(min_loss: Column) -> Column:
        is_best = transform(losses, lambda loss: loss <= min_loss + TOLERANCE)
        lap = array_position(is_best, True).cast("int")
        return struct(lap.alias("lap"), min_loss.alias("loss"))

    return aggregate(
        losses, lit(float("inf")), lambda acc, x: least(acc, x), find_earliest_stop
    )
