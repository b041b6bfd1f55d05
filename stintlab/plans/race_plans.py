"""Jobs that build race strategies from practice data and validate their assumptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stintlab.operators import race_plans
from stintlab.operators.skew import join_sessions
from stintlab.operators.stints import summarize_stint_endings
from stintlab.plans import inputs, runs
from stintlab.sources.tables import Tables, deduplicate_laps
from stintlab.sources.workspace import resolve_output_folder, overwrite_table


def plan_one_stop_races(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each driver's optimal one-stop lap from practice wear and compare it to the actual stop.

    Writes the plans to `output_dir/plans` and driver counts by lap error to `output_dir/report`.
    """
    tables = Tables(spark, data_dir)
    races = inputs.races(tables)
    laps = deduplicate_laps(
        inputs.read_session_laps(tables, races), "stint", "compound", "pit_in_ms"
    )
    plans = race_plans.plan_single_stops(
        summarize_stint_endings(laps), _load_reliable_curves(tables), races
    )
    folder = resolve_output_folder(spark, output_dir, "plan_one_stop_races")
    saved_plans = overwrite_table(plans, f"{folder}/plans")
    plans_by_error = saved_plans.filter("error_laps IS NOT NULL").groupBy("error_laps")
    plans_by_error.agg(count("*").alias("drivers")).write.json(
        f"{folder}/report", "overwrite"
    )
    return saved_plans


def validate_wear_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each practice wear curve on the race laps of its own driver and other drivers."""
    tables = Tables(spark, data_dir)
    races = inputs.races(tables)
    laps = inputs.read_session_laps(tables, races).filter("is_accurate")
    laps = deduplicate_laps(laps, "lap_time_ms", "stint", "compound", "is_accurate")
    return race_plans.compute_transfer_errors(
        _load_reliable_curves(tables), laps, races
    )


def measure_pit_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure race pit stop time loss per circuit against the 22 seconds the plans assume.

    Writes every stop to `output_dir/stops`, including its time loss where measurable.
    """
    tables = Tables(spark, data_dir)
    races = (
        inputs.races(tables)
        .filter("circuit IS NOT NULL")
        .select("session_id", "circuit")
    )
    timing_columns = (
        "lap_time_ms",
        "stint",
        "track_status",
        "is_accurate",
        "pit_in_ms",
    )
    stops = race_plans.compute_pit_losses(
        deduplicate_laps(inputs.read_session_laps(tables, races), *timing_columns)
    )
    folder = resolve_output_folder(spark, output_dir, "measure_pit_loss")
    return race_plans.aggregate_losses_by_circuit(
        overwrite_table(join_sessions(stops, races), f"{folder}/stops")
    )


def _load_reliable_curves(tables: Tables) -> DataFrame:
    fits = runs.practice_run_report(tables.spark, tables.folder)
    return race_plans.filter_reliable_curves(fits, tables.read("race_sessions"))
