"""Stint analysis jobs: tire strategies, degradation and pit windows."""

from pyspark.sql import DataFrame, SparkSession

from stintlab.operators import backtests, stints
from stintlab.operators.skew import join_sessions
from stintlab.plans import inputs
from stintlab.sources.tables import Tables, deduplicate_laps, racing_laps
from stintlab.sources.workspace import materialize


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lap time degradation and average temperatures of each stint."""
    tables = Tables(spark, data_dir)
    wear = inputs.stint_wear_with_temperatures(
        tables.read("laps"), tables.read("weather")
    )
    return wear.drop("opening_s")


def pit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pit window for each session and compound with high degradation."""
    laps = Tables(spark, data_dir).racing_laps(*inputs.TIRE_COLUMNS)
    return stints.find_pit_windows(stints.compute_stint_wear(laps))


def tire_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every stint that each driver ran, including slow and untimed laps."""
    return stints.summarize_stints(
        Tables(spark, data_dir).laps("lap_time_ms", "stint", "compound")
    )


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stint ended in a pit stop, and after how many laps."""
    return stints.summarize_stint_endings(
        Tables(spark, data_dir).laps("stint", "compound", "pit_in_ms")
    )


def pit_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each race's pit windows against the actual pit stops."""
    tables = Tables(spark, data_dir)
    laps = inputs.read_session_laps(tables, inputs.races(tables))
    windows = stints.find_pit_windows(
        stints.compute_stint_wear(racing_laps(laps, *inputs.TIRE_COLUMNS))
    )
    stint_endings = stints.summarize_stint_endings(
        deduplicate_laps(laps, "stint", "compound", "pit_in_ms")
    )
    return backtests.compare_stops_to_windows(windows, stint_endings)


def circuit_compound_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tire degradation in races by circuit, season and dry compound."""
    tables = Tables(spark, data_dir)
    races = inputs.races(tables).select("session_id", "circuit", "season")
    wear = inputs.stint_wear_with_temperatures(
        inputs.read_session_laps(tables, races), tables.read("weather")
    )
    return stints.aggregate_wear_by_circuit(materialize(join_sessions(wear, races)))
