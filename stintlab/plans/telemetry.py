"""Jobs that process car telemetry."""

from pyspark.sql import DataFrame, SparkSession

from stintlab.operators import telemetry
from stintlab.sources.tables import Tables


def lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign car samples to laps, with time and distance from the lap start for overlaying laps."""
    tables = Tables(spark, data_dir)
    laps = tables.laps("clock_ms", "lap_time_ms")
    return telemetry.assign_samples_to_laps(tables.read("car_samples"), laps)


def lap_telemetry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize speed, throttle, braking and gear changes per recorded lap, with its tire data."""
    tables = Tables(spark, data_dir)
    laps = tables.laps("clock_ms", "lap_time_ms", "compound", "tire_age")
    samples = telemetry.assign_samples_to_laps(tables.read("car_samples"), laps)
    return telemetry.summarize_laps(samples, laps)
