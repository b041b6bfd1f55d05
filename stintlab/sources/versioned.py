"""Crash-safe, versioned Parquet tables.

Rows are partitioned into `bucket=B` folders by session ID range. A commit rewrites the affected
buckets under `version=N` (copy-on-write), then writes a manifest of each bucket's current folder.
Overwriting buckets in place would lose their only copy if the job failed mid-write. A commit reads
one manifest and the affected buckets, so its cost does not grow with the table's history. Each
table supports a single writer.
"""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, struct
from pyspark.sql.types import StructType

from stintlab.keys import DRIVER_KEYS
from stintlab.operators.skew import salted_join
from stintlab.sources.workspace import (
    ManagedFolders,
    limit_listing_parallelism,
    matching_paths,
    create_small_df,
)

SESSIONS_PER_BUCKET = 128
# DataFrames with this column are already partitioned for writing; see `repartition_by_shard`.
SHARD_COLUMNS = ["shard"]
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 50_000, 300_000

_MANIFEST_SCHEMA = "bucket bigint, folder string"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def bucket_column(rows: DataFrame) -> Column:
    """Return the `bucket` expression, which is 0 if `rows` has no `session_id` column."""
    bucket_expr = (
        f"session_id div {SESSIONS_PER_BUCKET}"
        if "session_id" in rows.columns
        else "0L"
    )
    return expr(bucket_expr).alias("bucket")


def collect_bucket_ids(rows: DataFrame) -> set[int]:
    """Collect the distinct non-null bucket IDs of `rows`."""
    return set(
        rows.select(bucket_column(rows))
        .dropna()
        .distinct()
        .toArrow()["bucket"]
        .to_pylist()
    )


def repartition_by_shard(laps: DataFrame, counted: DataFrame) -> DataFrame:
    """Add a `shard` column and repartition laps into similarly sized shards, in bucket order.

    Each car's laps stay in one shard, so grouping by shard and car and writing the result need no
    further shuffle. `counted` is used to estimate bucket sizes: it should have about as many rows
    per bucket as `laps` but be cheaper to count.
    """
    bucket_sizes = dict(
        sorted(counted.groupBy(bucket_column(counted)).count().dropna().collect())
    )
    spark = laps.sparkSession
    total_rows = max(sum(bucket_sizes.values()), 1)
    min_shards = min(
        spark.sparkContext.defaultParallelism, total_rows // MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(total_rows / MAX_SHARD_ROWS), min_shards)
    records = (
        {"_bucket": bucket, "_rows": row_count, "_before": running_total - row_count}
        for (bucket, row_count), running_total in zip(
            bucket_sizes.items(), accumulate(bucket_sizes.values())
        )
    )
    offsets = create_small_df(
        spark, records, "_bucket bigint, _rows bigint, _before bigint"
    )
    position_expr = (
        f"coalesce(_before + pmod(xxhash64({', '.join(DRIVER_KEYS)}), _rows), 0)"
    )
    joined = laps.join(
        broadcast(offsets), bucket_column(laps) == col("_bucket"), "left"
    )
    sharded = joined.selectExpr(
        *laps.columns, f"int({position_expr} * {num_shards} div {total_rows}) AS shard"
    )
    return sharded.repartitionById(num_shards, *SHARD_COLUMNS)


class VersionedFolder:
    """A Parquet dataset with a fixed schema, partitioned by version and bucket."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(_list_committed_versions(self.spark, self.path), default=-1) + 1

    def write(self, rows: DataFrame, version: int) -> DataFrame:
        """Write a version, overwriting any earlier attempt, and return the stored rows."""
        folder = f"{self.path}/version={version}"
        _write_buckets(_select_storage_columns(rows, *self.columns), folder)
        return _read_parquet_folders(self.spark, [folder], self.schema).select(
            *self.columns
        )

    def read(self, partitions: Iterable[tuple[int, int]] | None = None) -> DataFrame:
        """Read the given (version, bucket) partitions, or all committed ones, with `version`."""
        if partitions is None:
            partitions = [
                (version, "*")
                for version in _list_committed_versions(self.spark, self.path)
            ]
        buckets_by_folder = defaultdict(list)
        for version, bucket in partitions:
            buckets_by_folder[f"{self.path}/version={version}"].append(str(bucket))
        patterns = (
            f"{folder}/bucket={_glob_alternation(buckets)}"
            for folder, buckets in buckets_by_folder.items()
        )
        folders = [
            path for pattern in patterns for path in matching_paths(self.spark, pattern)
        ]
        schema = f"{self.schema}, version bigint, bucket bigint"
        return _read_parquet_folders(
            self.spark, folders, schema, basePath=self.path
        ).drop("bucket")


class KeyedTable:
    """A table with one row per non-null key. Versions are numbered consecutively from 0.

    A writer deletes the versions it created `grace` commits after their last bucket was superseded.
    This keeps old versions from accumulating under a running stream and gives readers that long
    to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        grace: int = 30,
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, is_deleted boolean"
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._folders_before = lru_cache(2)(self._read_list)
        self._grace = grace
        self._own = ManagedFolders(spark)
        self._last_needed = {}

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return (
            max(
                _list_committed_versions(self._spark, self._path, "/current"),
                default=-1,
            )
            + 1
        )

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one preceding `before`, optionally only for `buckets`."""
        manifest = self._folders_before(
            self.next_version() if before is None else before
        )
        selected_buckets = manifest if buckets is None else manifest.keys() & buckets
        return self._standing(
            self._rows(manifest[bucket] for bucket in selected_buckets)
        )

    def upsert(
        self, version: int, rows: DataFrame, delete: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows`, remove any other keys listed in `delete`, and return the upserted rows."""
        changes = _select_storage_columns(
            rows, *self.columns, lit(False).alias("is_deleted")
        )
        if delete is not None:
            tombstones = delete.select(*self.key, lit(True).alias("is_deleted"))
            changes = changes.drop(*SHARD_COLUMNS).unionByName(
                tombstones, allowMissingColumns=True
            )
        return self._commit(version, changes)

    def replace(
        self, version: int, current: DataFrame, desired: DataFrame
    ) -> DataFrame:
        """Replace the `current` subset of rows with `desired`; return inserted and updated rows."""
        if not version:
            return self.upsert(version, desired)
        values = struct(*(name for name in self.columns if name not in self.key))
        joined = desired.select(*self.key, values.alias("new")).join(
            current.select(*self.key, values.alias("old")), self.key, "full"
        )
        changed = joined.filter("new IS DISTINCT FROM old")
        return self._commit(
            version, changed.selectExpr(*self.key, "new.*", "new IS NULL AS is_deleted")
        )

    def _commit(self, version: int, changes: DataFrame) -> DataFrame:
        version_dir = f"version={version}"
        if matching_paths(self._spark, f"{self._path}/{version_dir}/current/_SUCCESS"):
            # A restarted stream replays its last batch, which must still run to update its state.
            changes.write.format("noop").mode("append").save()
            return self._standing(
                self._rows(self._buckets_under(f"{version_dir}/changes").values())
            )

        if self._own.create(f"{self._path}/{version_dir}"):
            self._last_needed[version_dir] = version
        old_manifest = self._folders_before(version)
        change_folders = self._write(changes, f"{version_dir}/changes")
        manifest = old_manifest | change_folders
        if buckets_to_merge := old_manifest.keys() & change_folders.keys():
            updates = self._rows(change_folders[bucket] for bucket in buckets_to_merge)
            unchanged = self._rows(
                old_manifest[bucket] for bucket in buckets_to_merge
            ).join(updates, self.key, "anti")
            merged = unchanged.unionByName(updates).filter("NOT is_deleted")
            manifest |= self._write(merged, f"{version_dir}/merged")
        records = (
            {"bucket": bucket, "folder": folder} for bucket, folder in manifest.items()
        )
        writer = create_small_df(self._spark, records, _MANIFEST_SCHEMA).write.options(
            **_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self._path}/{version_dir}/current", "overwrite")

        self._retire(
            version,
            {version_dir, *(folder.partition("/")[0] for folder in manifest.values())},
        )
        return self._standing(self._rows(change_folders.values()))

    def _retire(self, version: int, referenced_dirs: set[str]) -> None:
        for version_dir, last_referenced in list(self._last_needed.items()):
            if version_dir in referenced_dirs:
                self._last_needed[version_dir] = version
            elif version - last_referenced > self._grace:
                self._own.remove(f"{self._path}/{version_dir}")
                del self._last_needed[version_dir]

    def _read_list(self, before: int) -> dict[int, str]:
        manifest_paths = [f"{self._path}/version={before - 1}/current"]
        return (
            dict(
                _read_parquet_folders(
                    self._spark, manifest_paths, _MANIFEST_SCHEMA
                ).collect()
            )
            if before
            else {}
        )

    def _write(self, rows: DataFrame, name: str) -> dict[int, str]:
        _write_buckets(
            _select_storage_columns(rows, *self.columns, "is_deleted"),
            f"{self._path}/{name}",
        )
        return self._buckets_under(name)

    def _buckets_under(self, name: str) -> dict[int, str]:
        bucket_paths = matching_paths(self._spark, f"{self._path}/{name}/bucket=*")
        buckets = (int(folder.rpartition("=")[2]) for folder in bucket_paths)
        return {bucket: f"{name}/bucket={bucket}" for bucket in buckets}

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        return _read_parquet_folders(
            self._spark, paths, self._schema, recursiveFileLookup="true"
        )

    def _standing(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT is_deleted").select(*self.columns)


class CatalogedStore:
    """A set of tables whose rows are replaced atomically per unit, such as a session or a folder.

    An update writes the units' new rows to all `parts` under one version, then sets `data_version`
    in their `catalog` entries. The catalog write is the commit point: before it, readers see all of
    a unit's old rows; after it, only the new rows, even if there are none. Other units are not
    rewritten. Each part's first column is the unit key, and its second column should distinguish
    rows within a unit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        unit: str,
        catalog: str,
        parts: Mapping[str, str],
    ):
        self.path, self.unit = path, unit
        self.catalog = KeyedTable(
            spark, f"{path}/catalog", f"{catalog}, data_version bigint", [unit]
        )
        self.parts = {
            name: VersionedFolder(spark, f"{path}/{name}", schema)
            for name, schema in parts.items()
        }

    def read(self, part: str, units: DataFrame | None = None) -> DataFrame:
        """Read a part's current rows for `units` (default: all), scanning only their partitions."""
        folder = self.parts[part]
        entries = self.catalog.read()
        if units is not None:
            entries = entries.join(
                units.select(self.unit).distinct(), self.unit, "semi"
            )
        partitions = (
            entries.groupBy("data_version", bucket_column(entries)).count().collect()
        )
        stored_rows = folder.read(partition[:2] for partition in partitions)
        current_versions = entries.selectExpr(self.unit, "data_version AS version")
        join_keys = [self.unit, "version"]
        unit_count = sum(partition["count"] for partition in partitions)
        salt_columns = folder.columns[:2]
        rows = salted_join(
            stored_rows,
            current_versions,
            join_keys,
            "semi",
            spread_by=salt_columns,
            lookup_rows=unit_count,
        )
        return rows.select(*folder.columns)

    def commit(
        self, version: int, entries: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Publish the parts written as `version` for the units in `entries`."""
        versioned_entries = entries.withColumn(
            "data_version", lit(version).cast("bigint")
        )
        self.catalog.upsert(version, versioned_entries, delete)


def _list_committed_versions(
    spark: SparkSession, path: str, last_written: str = ""
) -> list[int]:
    markers = matching_paths(spark, f"{path}/version=*{last_written}/_SUCCESS")
    return [int(re.findall(r"version=(\d+)", marker)[-1]) for marker in markers]


def _glob_alternation(names: Sequence[str]) -> str:
    """Build a glob matching any of `names`. A single name stays literal to avoid a folder listing."""
    return names[0] if len(names) == 1 else f"{{{','.join(names)}}}"


def _select_storage_columns(rows: DataFrame, *columns: Column | str) -> DataFrame:
    return rows.select(
        *columns, *(name for name in SHARD_COLUMNS if name in rows.columns)
    )


def _write_buckets(rows: DataFrame, folder: str) -> None:
    bucketed = rows.drop(*SHARD_COLUMNS).select("*", bucket_column(rows))
    if set(SHARD_COLUMNS).isdisjoint(rows.columns):
        # Rebalancing keeps a small bucket in one file and splits a large one.
        bucketed = bucketed.hint("rebalance", "bucket")
    writer = bucketed.sortWithinPartitions("bucket", *rows.columns[:2]).write
    writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(
        folder, "overwrite", partitionBy="bucket"
    )


def _read_parquet_folders(
    spark: SparkSession, folders: list[str], schema: str, **options: str
) -> DataFrame:
    if not folders:
        return create_small_df(spark, [], schema)
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).options(**options).parquet(*sorted(folders))
