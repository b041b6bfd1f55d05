"""Jobs that profile the raw timing data before downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stintlab.functions.tires import is_dry
from stintlab.operators import quality
from stintlab.operators.distributions import approx_quantiles
from stintlab.operators.skew import join_sessions
from stintlab.operators.training import iqr_bounds, filter_valid_laps
from stintlab.plans import inputs
from stintlab.sources.tables import Tables

_QUARTILES = {"q1_s": 0.25, "median_s": 0.5, "q3_s": 0.75}


def lap_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing, late and invalid laps per session."""
    tables = Tables(spark, data_dir)
    return quality.compute_session_quality(
        *map(tables.read, ("laps", "race_sessions", "weather"))
    )


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dataset counts per season and overall, without deduplicating the data."""
    tables = Tables(spark, data_dir)
    seasons = tables.read("race_sessions").select("session_id", "season")
    return quality.estimate_counts(
        join_sessions(tables.read("laps"), seasons), by="season"
    )


def lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate race lap time quartiles and IQR bounds per circuit and dry compound."""
    tables = Tables(spark, data_dir)
    circuits = (
        inputs.races(tables)
        .filter("circuit IS NOT NULL")
        .select("session_id", "circuit")
    )
    laps = join_sessions(
        filter_valid_laps(tables.read("laps")).filter(is_dry()), circuits
    )
    lower_bound, upper_bound = iqr_bounds(col("q1_s"), col("q3_s"))
    return (
        laps.withColumn("lap_time_s", col("lap_time_ms") / 1000)
        .groupBy("circuit", "compound")
        .agg(
            count("*").alias("laps"),
            F.min("lap_time_s").alias("min_s"),
            F.max("lap_time_s").alias("max_s"),
            *approx_quantiles("lap_time_s", _QUARTILES),
        )
        .withColumns({"low_fence_s": lower_bound, "high_fence_s": upper_bound})
    )
