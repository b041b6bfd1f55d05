"""Jobs that rank and compare the cars within a session."""

from pyspark.sql import DataFrame, SparkSession

from stintlab.functions.numbers import ms_to_seconds
from stintlab.keys import LAP_KEYS
from stintlab.operators import rivals, standings
from stintlab.plans import inputs
from stintlab.sources.tables import Tables, deduplicate_laps


def session_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the drivers with racing laps in each session, for a UI selector."""
    return standings.build_entry_lists(Tables(spark, data_dir).racing_laps())


def lap_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers on each lap by lap time (not race order) and compute the gaps between them."""
    return standings.with_positions(Tables(spark, data_dir).racing_laps()).select(
        *LAP_KEYS,
        ms_to_seconds("lap_time_ms").alias("lap_time_s"),
        "position",
        "gap_ahead_s",
        "gap_behind_s"
    )


def race_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lap chart for every race and sprint: running order, gaps and places gained."""
    tables = Tables(spark, data_dir)
    laps = inputs.read_session_laps(
        tables, inputs.read_sessions_by_name(tables, "Race", "Sprint")
    )
    return standings.compute_running_order(deduplicate_laps(laps, "clock_ms")).drop(
        "clock_ms"
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard snapshot of each driver's car as of their latest racing lap."""
    tables = Tables(spark, data_dir)
    laps = tables.racing_laps("clock_ms", "compound", "tire_age")
    return standings.build_car_snapshots(laps, tables.read("weather"))


def lap_rival_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each race lap, count the rivals within 20 s and identify undercut targets and threats."""
    tables = Tables(spark, data_dir)
    laps = inputs.read_session_laps(tables, inputs.races(tables))
    return rivals.compute_lap_threats(deduplicate_laps(laps, "clock_ms", "tire_age"))
