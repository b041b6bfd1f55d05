"""Per-driver pace jobs. All use racing laps, i.e. lap times strictly between 70 and 120 s."""

from pyspark.sql import DataFrame, SparkSession

from stintlab.keys import LAP_KEYS
from stintlab.operators import pace
from stintlab.operators.weather import with_nearest_weather
from stintlab.sources.tables import Tables


def lap_pace_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each racing lap's rolling pace and time loss relative to the stint baseline."""
    laps = Tables(spark, data_dir).racing_laps("stint")
    return pace.with_pace_features(laps).drop("lap_time_ms")


def nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each racing lap to the weather sample nearest its end time, for pace analysis."""
    tables = Tables(spark, data_dir)
    laps = with_nearest_weather(tables.racing_laps("clock_ms"), tables.read("weather"))
    return laps.drop("lap_time_ms", "clock_ms")


def recent_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the snapshot, training, request and live variants of each lap's recent pace trend."""
    return (
        Tables(spark, data_dir)
        .racing_laps()
        .select(
            *LAP_KEYS,
            pace.snapshot_trend().alias("snapshot_trend"),
            pace.training_trend().alias("training_trend"),
            pace.request_trend().alias("request_trend"),
            pace.live_trend().alias("live_trend"),
        )
    )


def cliff_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stint's tire cliff: the first lap more than 0.5 s slower than the previous lap."""
    return pace.find_first_cliffs(
        Tables(spark, data_dir).racing_laps("stint", "tire_age")
    )


def tire_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tire cliff lap and pit lap at each racing lap using heuristics."""
    laps = Tables(spark, data_dir).racing_laps("compound", "tire_age")
    return pace.with_tire_outlook(laps).drop("lap_time_ms", "compound", "tire_age")


def driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stint's mean lap time, along with the driver's session mean and best lap."""
    return pace.aggregate_stint_pace(
        Tables(spark, data_dir).racing_laps("stint", "compound")
    )
