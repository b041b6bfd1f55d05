"""Per-group quantiles and histograms that scale to groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from stintlab.functions.numbers import TOLERANCE
from stintlab.operators import ordering
from stintlab.operators.skew import salted_join
from stintlab.sources.workspace import materialize

OVERALL_LABEL = "ALL"

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def add_overall_group(rows: DataFrame, column: str) -> DataFrame:
    """Emit each row twice: once with `column` cast to string and once with it set to 'ALL'."""
    return rows.withColumn(
        column, explode(array(col(column).cast("string"), lit(OVERALL_LABEL)))
    )


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the named quantiles of `column`, using linear interpolation.

    Spark's `percentile` holds a group's distinct values in one task's memory. To avoid that, this
    counts each value, computes cumulative counts, and selects the values at the target ranks.
    """
    counts = rows.filter(col(column).isNotNull()).groupBy(*group_cols, column).count()
    ranked = ordering.with_ordered_scan(
        counts,
        group_cols,
        [column],
        before=ordering.exclusive_cumsum("count"),
        n=ordering.total("count"),
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("before") <= rank, col(column)))

    def quantile(probability: float) -> Column:
        rank = probability * (col("n") - 1)
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + F.max(rank - floor(rank)) * (upper - lower)

    return ranked.groupBy(*group_cols).agg(
        *(quantile(p).alias(name) for name, p in quantiles.items())
    )


def approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return aggregate expressions for the named quantiles, sharing one mergeable sketch."""
    sketch = percentile_approx(column, list(quantiles.values()), SKETCH_ACCURACY)
    return [sketch[i].alias(name) for i, name in enumerate(quantiles)]


def compute_histograms(
    rows: DataFrame, group_cols: Sequence[str], bins: Mapping[str, int]
) -> DataFrame:
    """Compute equal-width histograms between each group's min and max for the columns in `bins`.

    Returns `group_cols`, `feature`, `bin`, `bin_start`, `bin_end` and `count`, with empty bins
    included. A constant column gets a single bin.
    """
    keys = [*group_cols, "feature"]
    features = [col(name).cast("double") for name in bins]
    values = rows.unpivot(list(group_cols), features, "feature", "value").dropna(
        subset="value"
    )
    requested_bins = map_from_arrays(lit(list(bins)), lit(list(bins.values())))[
        col("feature")
    ]
    min_value = col("lowest")
    span = col("highest") - col("lowest")
    num_bins = col("bins")
    ranges = materialize(
        values.groupBy(*keys)
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .withColumn("bins", when(span > TOLERANCE, requested_bins).otherwise(1))
    )

    bin_idx = floor(try_divide(num_bins * (col("value") - min_value), span) + TOLERANCE)
    bin_counts = (
        salted_join(values, ranges, keys, spread_by=["value"])
        .groupBy(*keys, least(bin_idx, num_bins - 1).cast("int").alias("bin"))
        .count()
    )

    def bin_edge(idx: Column) -> Column:
        return when(idx == num_bins, col("highest")).otherwise(
            min_value + span * idx / num_bins
        )

    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
    return all_bins.join(bin_counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        bin_edge(col("bin")).alias("bin_start"),
        bin_edge(col("bin") + 1).alias("bin_end"),
        coalesce("count", lit(0)).alias("count"),
    )
