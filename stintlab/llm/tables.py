"""Materialization of intermediate tables, and skew-resistant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, pmod, xxhash64

from stintlab.llm.expressions import unique_column_name
from stintlab.sources.workspace import configured, materialize

# Spark config key for the maximum row count of a broadcast lookup table.
BROADCAST_ROWS_SETTING = "spark.stintlab.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000
NUM_SALTS = 4096

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# By default, Parquet buffers 100 rows before checking their size, and Arrow buffers 64 MB.
LARGE_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write `df` to the shared checkpoint directory and clean up its upstream shuffle files.

    Set `large_rows` when individual rows are several megabytes.
    """
    with configured(
        df.sparkSession, SHUFFLE_CLEANUP_CONF | (LARGE_ROW_CONF if large_rows else {})
    ):
        return materialize(df)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: Column
) -> DataFrame:
    """Left-join a materialized `lookup_df`, with one fixed-width row per key, onto `df`.

    Uses a broadcast join if its row count is within the limit, and `salted_lookup_join` otherwise.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup_df.count() <= limit:
        return df.join(broadcast(lookup_df), list(on), "left")
    return salted_lookup_join(df, lookup_df, on, salt_by)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: Column
) -> DataFrame:
    """Left-join a `lookup_df` of any size, with one row per key, onto `df`.

    `df` is salted with a hash of `salt_by`, and each lookup row is replicated only for the salts
    that occur with its key. A hot key is spread over thousands of tasks, while a rare key is not
    replicated at all.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    replicated_df = salted_df.select(*on, salt_col).distinct().join(lookup_df, list(on))
    return salted_df.join(replicated_df, [*on, salt_col], "left").drop(salt_col)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
