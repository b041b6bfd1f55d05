"""Batch and streaming readers for the input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stintlab.functions.laps import is_racing_lap
from stintlab.keys import DRIVER_KEYS, LAP_KEYS
from stintlab.sources.schemas import SCHEMAS
from stintlab.sources.workspace import get_size_bytes

# Target file bytes per task. Hashing and sorting this much input uses well under 200 MB of memory.
TASK_FILE_BYTES = 4 * 2**20


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], context: str
) -> None:
    """Raise a ValueError listing any required columns missing from `rows`."""
    missing = [name for name in required_columns if name not in rows.columns]
    if missing:
        raise ValueError(f"{context} needs the missing columns: {', '.join(missing)}")


def deduplicate_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Return one row per lap with the lap key and `columns`.

    Rows with the same key are exact duplicates. Projecting before `distinct` keeps it a hash
    aggregate that removes duplicates before the shuffle and allows predicate pushdown.
    """
    return laps.select(*LAP_KEYS, *columns).distinct()


def racing_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated laps at racing speed, with the lap key, `lap_time_ms` and `columns`."""
    return deduplicate_laps(laps.filter(is_racing_lap()), "lap_time_ms", *columns)


@dataclass(frozen=True)
class Tables:
    """Reader for input tables stored in a folder, each as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table, including duplicate rows."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def require(self, name: str, columns: Iterable[str]) -> None:
        """Raise a ValueError if a table's files lack columns that `read` would fill with nulls."""
        stored_df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        require_columns(stored_df, columns, f"the table {name}")

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # The file source requires a directory or a glob; a glob also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def by_car(self, laps: DataFrame) -> DataFrame:
        """Repartition laps by car, scaling the partition count with the size of the laps table.

        Subsequent deduplication and per-car grouping need no further shuffle.
        """
        num_partitions = (
            get_size_bytes(self.spark, f"{self.folder}/laps.parquet") // TASK_FILE_BYTES
        )
        return laps.repartition(
            max(num_partitions, self.spark.sparkContext.defaultParallelism),
            *DRIVER_KEYS,
        )

    def laps(self, *columns: str) -> DataFrame:
        """Read deduplicated laps; see `deduplicate_laps`."""
        return deduplicate_laps(self.read("laps"), *columns)

    def racing_laps(self, *columns: str) -> DataFrame:
        """Read deduplicated racing laps; see the module-level `racing_laps`."""
        return racing_laps(self.read("laps"), *columns)
