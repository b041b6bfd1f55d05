"""Window functions that scale to groups of any size.

A standard window sorts a whole group in one task. `with_ordered_scan` range-partitions each large
group into slices, evaluates the window within every slice in parallel, and then adjusts the
results using one summary row per slice. Results are exact: sampling only determines the slice
boundaries. Small groups are never split.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from stintlab.functions.numbers import as_column
from stintlab.keys import with_full_frame

# Spark config key for the mean number of rows per slice.
SLICE_ROWS_SETTING = "spark.stintlab.sliceRows"
DEFAULT_SLICE_ROWS = 32_768
# Maximum number of boundaries per table; beyond that, slices grow instead. This limits the size
# of everything the module collects or broadcasts.
MAX_SLICE_BOUNDARIES = 65_536
# Groups with fewer boundaries are too small to need splitting.
MIN_SLICE_BOUNDARIES = 4
# Branching factor of the search tree that assigns rows to slices.
FAN_OUT = 64


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated slice by slice.

    `over` is applied to the value column within each slice, then across the per-slice aggregates
    that `summarize` computes from the values and sort keys. `combine` merges the two results.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def exclusive_cumsum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the group's preceding rows, or 0 for the first row."""

    def over(values: str, window: WindowSpec) -> Column:
        return F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(inside: Column, carried: Column) -> Column:
        return coalesce(inside, lit(0)) + coalesce(carried, lit(0))

    return SlicedWindowFunction(as_column(value), over, _sum, combine)


def place() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    preceding_count = exclusive_cumsum(lit(1))
    return SlicedWindowFunction(
        preceding_count.value,
        preceding_count.over,
        _sum,
        lambda *partials: preceding_count.combine(*partials) + 1,
    )


def total(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the whole group."""
    return SlicedWindowFunction(
        as_column(value),
        lambda v, w: F.sum(v).over(with_full_frame(w)),
        _sum,
        _prefer_carried,
    )


def size() -> SlicedWindowFunction:
    """Return the number of rows in the group."""
    return total(lit(1))


def first(value: Column | str) -> SlicedWindowFunction:
    """Return the value on the group's first row, which must be non-null."""
    return SlicedWindowFunction(
        as_column(value), lambda v, w: F.first(v).over(w), min_by, _prefer_carried
    )


def lag_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the previous non-null value in the group."""
    return SlicedWindowFunction(
        as_column(value),
        partial(_offset_ignore_nulls, "lag"),
        _ignore_nulls(max_by),
        coalesce,
    )


def lead_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the next non-null value in the group."""
    return SlicedWindowFunction(
        as_column(value),
        partial(_offset_ignore_nulls, "lead"),
        _ignore_nulls(min_by),
        coalesce,
    )


def with_ordered_scan(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add a column for each of `window_funcs`, evaluated per group in ascending `order`.

    `order` must be unique within a group; empty `group_cols` treats the table as one group. Like
    range partitioning, this eagerly runs a sampling job over `rows`, so pass a DataFrame that is
    cheap to recompute.
    """
    sort_key = struct(
        *(as_column(column).alias(f"k{i}") for i, column in enumerate(order))
    )
    keyed = rows.withColumns(
        {"_key": sort_key} | {name: func.value for name, func in window_funcs.items()}
    )
    if not group_cols:
        # Always 0. A literal would be constant-folded, leaving the joins below without a join key.
        keyed = keyed.withColumn("_table", expr("pmod(hash(_key), 1)"))
        group_cols = ["_table"]

    boundary_tree = _build_boundary_tree(keyed, group_cols)
    partition_cols = list(group_cols)
    if boundary_tree:
        keyed = _with_slice_id(keyed, boundary_tree, group_cols)
        partition_cols = [*group_cols, "_slice"]

    slice_window = Window.partitionBy(*partition_cols).orderBy(*order)
    scanned = keyed.drop("_key").withColumns(
        {name: func.over(name, slice_window) for name, func in window_funcs.items()}
    )
    carried = dict.fromkeys(window_funcs, lit(None))
    if boundary_tree:
        sliced = keyed.join(
            broadcast(boundary_tree[-1].select(*group_cols).distinct()),
            list(group_cols),
            "semi",
        )
        scanned = scanned.join(
            broadcast(_compute_slice_carry(sliced, group_cols, window_funcs)),
            partition_cols,
            "left",
        )
        carried = {name: col("_carried")[name] for name in window_funcs}
    results = [
        func.combine(col(name), carried[name]).alias(name)
        for name, func in window_funcs.items()
    ]
    return scanned.select(*rows.columns, *results)


def _build_boundary_tree(
    keyed: DataFrame, group_cols: Sequence[str]
) -> list[DataFrame]:
    """Return the slice boundaries of large groups by tree level; empty if all groups are small."""
    spark = keyed.sparkSession
    slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    row_hash = xxhash64(*group_cols, "_key")
    sample = (
        keyed.filter(row_hash % slice_rows == 0)
        .groupBy(pmod(F.hash(row_hash), lit(MAX_SLICE_BOUNDARIES)))
        .agg(min_by(struct(*group_cols, "_key"), row_hash).alias("row"))
        .select("row.*")
    )
    arrow_sample = sample.toArrow()
    group_counts = arrow_sample.group_by(list(group_cols)).aggregate(
        [([], "count_all")]
    )
    max_boundary_count = pc.max(group_counts["count_all"]).as_py() or 0
    if max_boundary_count < MIN_SLICE_BOUNDARIES:
        return []

    group_window = Window.partitionBy(*group_cols).orderBy("_key")
    boundaries = (
        spark.createDataFrame(arrow_sample, sample.schema)
        .coalesce(1)
        .withColumn("_n", row_number().over(group_window))
        .withColumn("_of", count("*").over(with_full_frame(group_window)))
        .filter(col("_of") >= MIN_SLICE_BOUNDARIES)
    )
    # Leaves hold all but every 64th boundary; the next level holds those, except every 4096th.
    levels, stride = [], 1
    while stride <= max_boundary_count:
        span = stride * FAN_OUT
        level_boundaries = boundaries.filter(f"_n % {stride} = 0 AND _n % {span} != 0")
        nodes = level_boundaries.groupBy(*group_cols, expr(f"_n div {span} AS _slice"))
        levels.insert(0, nodes.agg(collect_list("_key").alias("_cuts")))
        stride = span
    return levels


def _with_slice_id(
    keyed: DataFrame, boundary_tree: list[DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    """Add `_slice`, the number of boundaries in the group at or below the row's sort key."""
    child_index = "coalesce(array_size(filter(_cuts, cut -> cut <= _key)), 0)"
    sliced = keyed.withColumn("_slice", lit(0).cast("bigint"))
    for level in boundary_tree:
        sliced = sliced.join(broadcast(level), [*group_cols, "_slice"], "left")
        sliced = sliced.withColumn(
            "_slice", expr(f"_slice * {FAN_OUT} + {child_index}")
        ).drop("_cuts")
    return sliced


def _compute_slice_carry(
    sliced: DataFrame,
    group_cols: Sequence[str],
    window_funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Compute each slice's carry values by applying the window across its group's summaries."""
    summaries = [
        func.summarize(name, col("_key")).alias(name)
        for name, func in window_funcs.items()
    ]
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    carried = [
        func.over(name, group_window).alias(name) for name, func in window_funcs.items()
    ]
    return (
        sliced.groupBy(*group_cols, "_slice")
        .agg(*summaries)
        .select(*group_cols, "_slice", struct(*carried).alias("_carried"))
    )


def _offset_ignore_nulls(direction: str, values: str, window: WindowSpec) -> Column:
    """Apply `lag` or `lead`, ignoring nulls. Uses SQL because the Python API lacks that option."""
    return expr(f"{direction}({values}) IGNORE NULLS").over(window)


def _ignore_nulls(
    agg_func: Callable[[str, Column], Column],
) -> Callable[[str, Column], Column]:
    return lambda values, key: agg_func(values, when(col(values).isNotNull(), key))


def _sum(values: str, _key: Column) -> Column:
    return F.sum(values)


def _prefer_carried(inside: Column, carried: Column) -> Column:
    return coalesce(carried, inside)
