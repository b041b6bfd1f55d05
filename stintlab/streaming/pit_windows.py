"""Pit windows, updated incrementally as laps arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, inline, struct

from stintlab.functions.laps import is_racing_lap
from stintlab.keys import STINT_KEYS
from stintlab.operators.stints import find_pit_windows, compute_stint_wear
from stintlab.sources.session_store import PART_SCHEMAS
from stintlab.sources.versioned import KeyedTable
from stintlab.streaming.view import LiveView, BatchScope

_STINTS_SCHEMA = """
    session_id bigint, driver string, stint int, compound string, total_laps bigint,
    clean_laps bigint, total_degradation_s double, start_lap int"""


class PitWindows(LiveView):
    """Maintains pit windows from a lap stream.

    The state store holds each stint's laps as a set, which deduplicates them, and each batch emits
    only the updated stints. Windows are then derived from stints, without rescanning all laps.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._stints = KeyedTable(spark, f"{folder}/stints", _STINTS_SCHEMA, STINT_KEYS)
        self._windows = KeyedTable(
            spark,
            f"{folder}/windows",
            PART_SCHEMAS["windows"],
            ["session_id", "compound"],
        )

    def prepare(self, laps: DataFrame) -> DataFrame:
        lap = struct("lap_number", "lap_time_ms", "compound", "tire_age")
        stint_laps = laps.filter(is_racing_lap() & col("stint").isNotNull())
        return stint_laps.groupBy(*STINT_KEYS).agg(collect_set(lap).alias("laps"))

    def update(self, batch: DataFrame, version: int) -> None:
        stint_wear = compute_stint_wear(batch.select(*STINT_KEYS, inline("laps")))
        scope = BatchScope(
            self._stints.upsert(version, stint_wear), is_first=not version
        )
        existing = scope.read(self._windows, version, spread_by="compound")
        windows = find_pit_windows(scope.read(self._stints, version + 1))
        self._windows.replace(version, existing, windows)

    def read(self) -> DataFrame:
        return self._windows.read()
