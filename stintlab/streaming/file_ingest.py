"""Incremental ingestion of exported files into a lap table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from stintlab.functions.laps import is_racing_lap
from stintlab.sources import archive
from stintlab.sources.versioned import CatalogedStore
from stintlab.streaming.view import LiveView

_COUNT_COLUMNS = ["lap_rows", "drivers", "kept_laps", "bad_lines"]
_CATALOG_SCHEMA = """
    folder string, file_id bigint, versions bigint, lap_rows bigint, drivers bigint,
    kept_laps bigint, bad_lines bigint, written_at timestamp_ntz"""
_PART_SCHEMAS = {
    "laps": """
        folder string, line_no int, clock_s double, driver string, lap_time_s double,
        lap_number int, stint int, compound string, tire_age int, track_status string,
        is_personal_best boolean""",
    "quarantine": "folder string, line_no int, line string",
}


class FileIngest(LiveView):
    """Ingests a stream of file versions; `store.read('laps')` returns each folder's latest laps.

    A file is parsed only if it is newer than the stored version. Stale versions are only counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = CatalogedStore(
            spark, folder, "folder", _CATALOG_SCHEMA, _PART_SCHEMAS
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.filter(col("file_name") == archive.LAP_FILE)

    def update(self, batch: DataFrame, version: int) -> None:
        existing_entries = self.store.catalog.read(before=version)
        latest_file = F.max(struct("written_at", "file_id"))
        incoming = (
            batch.groupBy("folder")
            .agg(count("*").alias("arrived"), latest_file.alias("new"))
            .join(existing_entries, "folder", "left")
            .withColumn("versions", expr("coalesce(versions, 0) + arrived"))
            .withColumn(
                "is_newer", expr("file_id IS NULL OR new > struct(written_at, file_id)")
            )
        )
        newer_files = incoming.filter("is_newer").select("folder", "versions", "new.*")

        load_counts = self._load(batch.join(newer_files, "file_id", "semi"), version)
        loaded_files = newer_files.join(load_counts, "folder", "left").fillna(
            0, _COUNT_COLUMNS
        )
        new_entries = loaded_files.withColumn(
            "data_version", lit(version).cast("bigint")
        )
        count_only_updates = incoming.filter("NOT is_newer").select(
            *new_entries.columns
        )
        self.store.catalog.upsert(version, new_entries.unionByName(count_only_updates))

    def read(self) -> DataFrame:
        return self.store.catalog.read().select(
            "folder", "file_id", "versions", *_COUNT_COLUMNS
        )

    def _load(self, files: DataFrame, version: int) -> DataFrame:
        """Write the parsed laps, quarantine malformed lines, and return counts per folder."""
        whole_files = files.withColumn("lines_before", lit(0))
        parsed, rejected = archive.parse_csv(whole_files, archive.LAP_LAYOUT)
        laps = self.store.parts["laps"].write(
            archive.with_plain_seconds(parsed), version
        )
        quarantined = self.store.parts["quarantine"].write(rejected, version)
        lap_counts = (
            laps.withColumn("lap_time_ms", col("lap_time_s") * 1000)
            .groupBy("folder")
            .agg(
                count("*").alias("lap_rows"),
                count_distinct("driver").alias("drivers"),
                count_if(is_racing_lap()).alias("kept_laps"),
            )
        )
        bad_line_counts = quarantined.groupBy("folder").agg(
            count("*").alias("bad_lines")
        )
        return lap_counts.join(bad_line_counts, "folder", "full")
