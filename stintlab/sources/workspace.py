"""Output folders and intermediate tables on the cluster's shared storage."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Opening a small text file takes about as long as parsing this many bytes.
FILE_OPEN_COST_BYTES = 64 * 1024

log = logging.getLogger(__name__)

# Maps each DataFrame returned by `materialize` to its backing folder.
_intermediates: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="stintlab-")
    if not current_folder:
        # MLlib truncates lineage between iterations only if the context has a checkpoint folder.
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Return `output_folder` if given, otherwise a unique path under the checkpoint folder."""
    if output_folder:
        return str(output_folder).rstrip("/")
    folder = f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", purpose, folder)
    return folder


def overwrite_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back."""
    rows.write.save(path, file_format, "overwrite", partition_by)
    return rows.sparkSession.read.schema(rows.schema).format(file_format).load(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table that lasts until it is released or the application ends.

    Unlike a cache, the table survives executor loss, and its actual size is known when Spark
    decides whether to broadcast it.
    """
    spark = rows.sparkSession
    folder = f"{get_checkpoint_folder(spark)}/intermediate-{uuid.uuid4().hex}"
    materialized_df = overwrite_table(rows, folder)
    file_system, path = _hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    _intermediates[materialized_df] = folder
    return materialized_df


def materialize_small_files(
    spark: SparkSession, read: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `read`, with settings tuned for a tree of many small files.

    By default Spark lists each folder in a separate task and assumes a 4 MB open cost per file
    when packing input partitions. Task scheduling overhead then far exceeds the actual work.
    """
    open_cost_settings = {"spark.sql.files.openCostInBytes": str(FILE_OPEN_COST_BYTES)}
    with limit_listing_parallelism(spark), configured(spark, open_cost_settings):
        return materialize(read())


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to two tasks per core."""
    num_tasks = str(2 * spark.sparkContext.defaultParallelism)
    return configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def release(*tables: DataFrame) -> None:
    """Delete `materialize` results that are no longer needed. Raise KeyError for other tables."""
    for table in tables:
        file_system, path = _hadoop_path(table.sparkSession, _intermediates.pop(table))
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


class ManagedFolders:
    """Creates and tracks folders, and only renames or deletes those that it created."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def create(self, folder: str) -> bool:
        """Create a folder if it does not exist, and return whether it was created."""
        file_system, path = _hadoop_path(self._spark, folder)
        is_new = not file_system.exists(path) and file_system.mkdirs(path)
        if is_new:
            self._made.add(folder)
        return is_new

    def hand_over(self, folder: str, target: str) -> None:
        """Rename a tracked folder to `target`, which must not exist, and stop tracking it."""
        file_system, path = _hadoop_path(self._spark, folder)
        target_path = _hadoop_path(self._spark, target)[1]
        if folder not in self._made:
            raise KeyError(folder)
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"could not create {target}")
        self._made.remove(folder)

    def remove(self, folder: str) -> None:
        """Delete a folder created by `create`. Raise KeyError for any other folder."""
        self._made.remove(folder)
        file_system, path = _hadoop_path(self._spark, folder)
        file_system.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply Spark settings within a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    file_system, path = _hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def to_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the OS path of a location, or None if it is not on the local file system."""
    file_system, path = _hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match a glob pattern."""
    file_system, path = _hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
