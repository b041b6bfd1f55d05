"""Storage for processed sessions: laps with weather, stint wear, pit windows and a catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, current_timestamp, lit

from stintlab.functions.laps import is_racing_lap, session_key
from stintlab.keys import LAP_KEYS, SESSION_KEYS
from stintlab.operators.pace import with_pace_features
from stintlab.operators.skew import join_sessions
from stintlab.operators.stints import find_pit_windows, compute_stint_wear
from stintlab.operators.weather import TEMPERATURE_COLUMNS, with_nearest_weather
from stintlab.sources.tables import deduplicate_laps
from stintlab.sources.versioned import (
    SHARD_COLUMNS,
    CatalogedStore,
    repartition_by_shard,
)

CATALOG_SCHEMA = """
    session_id bigint, session_key string, season int, event_name string, session_name string,
    total_laps bigint, drivers bigint, stints bigint, windows bigint, location string,
    processed_at timestamp"""

PART_SCHEMAS = {
    "laps": """
        session_id bigint, driver string, lap_number int, clock_ms bigint, lap_time_ms bigint,
        stint int, compound string, tire_age int, lap_time_s double, rolling_avg_s double,
        baseline_s double, delta_s double, degradation_s double, sample_clock_ms bigint,
        air_temp double, track_temp double, humidity double, wind_speed double""",
    "stints": """
        session_id bigint, driver string, stint int, compound string, total_laps bigint,
        clean_laps bigint, first_clean_s double, last_clean_s double, total_degradation_s double,
        degradation_per_lap_s double, linear_rate double, avg_track_temp double,
        avg_air_temp double, start_lap int, end_lap int""",
    "windows": """
        session_id bigint, compound string, stints bigint, window_start int, window_end int""",
}


class SessionStore(CatalogedStore):
    """Versioned store of processed sessions.

    Read its tables with `read('laps')`, `read('stints')`, `read('windows')` and `catalog.read()`.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "session_id", CATALOG_SCHEMA, PART_SCHEMAS)

    def unprocessed(self, sessions: DataFrame) -> DataFrame:
        """Return the sessions that are not in the catalog."""
        return sessions.join(self.catalog.read(), SESSION_KEYS, "anti")

    def process(
        self,
        sessions: DataFrame,
        laps: DataFrame,
        weather: DataFrame,
        delete: DataFrame | None = None,
    ) -> None:
        """Overwrite the data for `sessions` and remove the sessions in `delete`, in one commit.

        Expects raw laps. Each table is derived from the one just written, so the raw laps are only
        counted and then read once. Nothing is written if there are no sessions to update or delete.
        """
        session_count = sessions.count()
        if not session_count and (delete is None or delete.isEmpty()):
            return
        version = self.catalog.next_version()
        session_ids = sessions.select(*SESSION_KEYS)
        raw_laps = join_sessions(laps, session_ids, "semi", session_count)
        racing_laps = raw_laps.filter(is_racing_lap()).select(
            *LAP_KEYS, "lap_time_ms", "clock_ms", "stint", "compound", "tire_age"
        )
        session_weather = weather.join(session_ids, SESSION_KEYS, "semi")
        laps_with_weather = with_nearest_weather(
            racing_laps, session_weather, sessions=session_count
        )
        # Deduplication, per-car pace features and the write all reuse this one shuffle.
        sharded_laps = repartition_by_shard(laps_with_weather, counted=raw_laps)
        unique_laps = deduplicate_laps(
            sharded_laps, *sharded_laps.drop(*LAP_KEYS).columns
        )
        processed_laps = self.parts["laps"].write(
            with_pace_features(unique_laps, SHARD_COLUMNS), version
        )
        stints = self.parts["stints"].write(
            compute_stint_wear(processed_laps, TEMPERATURE_COLUMNS), version
        )
        windows = self.parts["windows"].write(find_pit_windows(stints), version)

        lap_counts = processed_laps.groupBy(*SESSION_KEYS).agg(
            count("*").alias("total_laps"), count_distinct("driver").alias("drivers")
        )
        entries = (
            sessions.join(lap_counts, SESSION_KEYS, "left")
            .join(
                stints.groupBy(*SESSION_KEYS).agg(count("*").alias("stints")),
                SESSION_KEYS,
                "left",
            )
            .join(
                windows.groupBy(*SESSION_KEYS).agg(count("*").alias("windows")),
                SESSION_KEYS,
                "left",
            )
            .fillna(0, ["total_laps", "drivers", "stints", "windows"])
            .withColumns(
                {
                    "session_key": session_key(),
                    "location": lit(self.path),
                    "processed_at": current_timestamp(),
                }
            )
        )
        self.commit(version, entries, delete)
