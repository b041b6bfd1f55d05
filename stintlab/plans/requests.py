"""Jobs that validate and answer batches of requests using only recorded laps."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from stintlab.functions.numbers import ms_to_seconds
from stintlab.keys import DRIVER_KEYS, SESSION_KEYS
from stintlab.operators import lookups, requests
from stintlab.operators.skew import semi_join_on_keys
from stintlab.operators.stints import find_pit_windows, compute_stint_wear
from stintlab.operators.weather import TEMPERATURE_COLUMNS, with_nearest_weather
from stintlab.plans import inputs
from stintlab.sources.tables import Tables, racing_laps
from stintlab.sources.workspace import resolve_output_folder


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each pit, undercut and stint request and list its invalid columns.

    Writes the full request rows to `output_dir/requests`, partitioned by `outcome`
    (`accepted` or `quarantined`) and then by `source`.
    """
    tables = Tables(spark, data_dir)
    stint_requests = inputs.read_view_requests(tables, "stint").select(
        "request_id", *requests.STINT_RULES, "requested_at"
    )
    sources = {
        "pit": (tables.read("pit_requests"), requests.PIT_RULES),
        "undercut": (tables.read("undercut_requests"), requests.UNDERCUT_RULES),
        "stint": (stint_requests, requests.STINT_RULES),
    }
    validated_dfs = [
        requests.with_violations(df, rules).withColumn("source", lit(source))
        for source, (df, rules) in sources.items()
    ]
    validated_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), validated_dfs
    )
    output_df = validated_df.selectExpr(
        "*", "if(valid, 'accepted', 'quarantined') AS outcome"
    )
    folder = resolve_output_folder(spark, output_dir, "validate_requests")
    output_df.write.parquet(
        f"{folder}/requests", "overwrite", partitionBy=["outcome", "source"]
    )
    return validated_df.select("source", "request_id", "valid", "violations")


def lap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the racing laps for each history request, with tire and temperature data."""
    tables = Tables(spark, data_dir)
    history_requests = inputs.read_view_requests(tables, "history")
    laps = racing_laps(
        semi_join_on_keys(tables.read("laps"), history_requests, DRIVER_KEYS),
        "clock_ms",
        *inputs.TIRE_COLUMNS,
    )
    laps = with_nearest_weather(laps, tables.read("weather"), TEMPERATURE_COLUMNS)
    return lookups.get_requested_laps(history_requests, laps).select(
        "request_id",
        "lap_number",
        ms_to_seconds("lap_time_ms").alias("lap_time_s"),
        *("compound", "tire_age", "stint"),
        *TEMPERATURE_COLUMNS,
    )


def stint_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wear metrics for the stints matching each stint request."""
    return requested_stint_wear(Tables(spark, data_dir)).select(
        *("request_id", "stint", "compound", "total_laps", "start_lap", "end_lap"),
        *(
            "total_degradation_s",
            "degradation_per_lap_s",
            "linear_rate",
            "avg_track_temp",
        ),
    )


def compare_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and best lap times of the two drivers in each comparison request."""
    tables = Tables(spark, data_dir)
    return lookups.compare_driver_pace(
        inputs.read_view_requests(tables, "compare"), tables.racing_laps()
    )


def lap_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-lap time deltas between the two drivers in each comparison request."""
    tables = Tables(spark, data_dir)
    return lookups.align_driver_laps(
        inputs.read_view_requests(tables, "compare"), tables.racing_laps()
    )


def undercut_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the gap, tire ages and both drivers' wear for each valid undercut request.

    Writes invalid requests and their violations to `output_dir/quarantine`.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "undercut_evidence")
    quarantine(tables.read("undercut_requests"), requests.UNDERCUT_RULES, folder)
    return build_undercut_evidence(tables).drop(
        "session_id", "driver", "driver_ahead", "requested_at"
    )


def pit_request_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous lap times, pace trend and pit window for each valid pit request."""
    return build_pit_evidence(Tables(spark, data_dir)).select(
        *("request_id", "status", "stints", "earlier_laps_ms", "last_lap_s", "trend"),
        *("position", "horizon", "window_start", "window_end"),
    )


def quarantine(requests_df: DataFrame, rules: Mapping[str, str], folder: str) -> None:
    """Write requests that fail validation to `folder/quarantine`, with their violations."""
    invalid_requests = requests.with_violations(requests_df, rules).filter("NOT valid")
    invalid_requests.write.parquet(f"{folder}/quarantine", "overwrite")


def requested_stint_wear(tables: Tables) -> DataFrame:
    """Join stint requests to all wear metrics of the matching stints."""
    stint_requests = inputs.read_view_requests(tables, "stint")
    laps = semi_join_on_keys(tables.read("laps"), stint_requests, DRIVER_KEYS)
    stint_wear = inputs.stint_wear_with_temperatures(laps, tables.read("weather"))
    return lookups.get_requested_stints(stint_requests, stint_wear)


def build_undercut_evidence(tables: Tables) -> DataFrame:
    """Enrich valid undercut requests with both drivers' latest stint wear and the pit loss."""
    valid_requests = requests.filter_valid_requests(
        tables.read("undercut_requests"), requests.UNDERCUT_RULES
    )
    laps = read_driver_pair_laps(tables, valid_requests, "driver_ahead")
    return requests.with_undercut_evidence(valid_requests, compute_stint_wear(laps))


def read_driver_pair_laps(
    tables: Tables, requests_df: DataFrame, other_driver_col: str
) -> DataFrame:
    """Read racing laps with tire data for each request's `driver` and `other_driver_col`."""
    drivers = requests_df.select(
        *SESSION_KEYS, explode(array("driver", other_driver_col)).alias("driver")
    )
    return racing_laps(
        tables.by_car(semi_join_on_keys(tables.read("laps"), drivers, DRIVER_KEYS)),
        *inputs.TIRE_COLUMNS,
    )


def build_pit_evidence(tables: Tables) -> DataFrame:
    """Enrich valid pit requests with lap history, pace trend and pit window."""
    valid_requests = requests.filter_valid_requests(
        tables.read("pit_requests"), requests.PIT_RULES
    )
    raw_laps = tables.by_car(
        semi_join_on_keys(tables.read("laps"), valid_requests, SESSION_KEYS)
    )
    laps = racing_laps(raw_laps, *inputs.TIRE_COLUMNS)
    return requests.with_pit_evidence(
        valid_requests, laps, find_pit_windows(compute_stint_wear(laps))
    )
