"""Split examples into training, validation and test sets with exact sizes."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from stintlab.keys import DRIVER_KEYS, LAP_KEYS, lap_ordered_window
from stintlab.operators import ordering
from stintlab.operators.sequences import SEQUENCE_LAPS

SEED = 42
DEFAULT_SPLIT_FRACTIONS = {"train": 0.7, "validation": 0.15, "test": 0.15}
NUM_HASH_BUCKETS = 65_536


def with_random_split(
    laps: DataFrame,
    strata: Sequence[str],
    fractions: Mapping[str, float],
    seed: int = SEED,
) -> DataFrame:
    """Add `stratum_rows` and a stratified random `split` that matches `fractions` to within a row.

    Rows are ordered by a seeded hash of the lap key, so the assignment is deterministic regardless
    of input partitioning or task retries.
    """
    _validate_fractions(fractions)
    ranked = ordering.with_ordered_scan(
        laps,
        strata,
        [xxhash64(lit(seed), *LAP_KEYS), *LAP_KEYS],
        drawn_as=ordering.place(),
        stratum_rows=ordering.size(),
    )
    split_cases = [
        when(col("drawn_as") <= F.round(col("stratum_rows") * cum_fraction), name)
        for name, cum_fraction in zip(fractions, accumulate(fractions.values()))
    ]
    return ranked.withColumn("split", coalesce(*split_cases)).drop("drawn_as")


def with_label_split(
    examples: DataFrame, fractions: Mapping, seed: int = SEED
) -> DataFrame:
    """Add a `split` in the given `fractions`, stratified by `should_pit`, without ranking rows.

    A seeded hash of the lap key assigns each row to one of `NUM_HASH_BUCKETS` buckets. Row counts
    per label and bucket give the split boundaries to within half a bucket, so the split itself
    is a plain column expression.
    """
    _validate_fractions(fractions)
    bucket = pmod(xxhash64(lit(seed), *LAP_KEYS), lit(NUM_HASH_BUCKETS))
    histogram = examples.groupBy("should_pit", bucket.alias("lot")).count().toArrow()
    counts = np.zeros((2, NUM_HASH_BUCKETS + 1), np.int64)
    counts[histogram["should_pit"].to_numpy(), histogram["lot"].to_numpy() + 1] = (
        histogram["count"]
    )
    cum_counts = counts.cumsum(axis=1)
    split_cases = []
    for name, cum_fraction in zip(fractions, accumulate(fractions.values())):
        boundaries = np.abs(cum_counts - cum_fraction * cum_counts[:, -1:]).argmin(
            axis=1
        )
        split_cases.append(
            when(bucket < lit(boundaries.tolist())[col("should_pit")], name)
        )
    return examples.withColumn("split", coalesce(*split_cases))


def with_ordered_split(
    laps: DataFrame,
    fractions: Mapping[str, float] = DEFAULT_SPLIT_FRACTIONS,
    warm_up: int = SEQUENCE_LAPS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add `sequence_no` and `split` in driver, race and lap order, which holds out whole drivers.

    Each car's first `warm_up` laps are not sequence targets and get nulls. Only the per-car lap
    counts are sorted globally; laps are then numbered within each car. `counted` can supply the
    same laps in a form that is cheaper to count.
    """
    target_counts = (
        (counted or laps)
        .groupBy(*DRIVER_KEYS, "race")
        .agg(greatest(count("*") - warm_up, lit(0)).alias("targets"))
    )
    offsets = ordering.with_ordered_scan(
        target_counts,
        [],
        ["driver", "race", "session_id"],
        targets_before=ordering.exclusive_cumsum("targets"),
        all_targets=ordering.total("targets"),
    )
    rank_in_car = row_number().over(lap_ordered_window(DRIVER_KEYS)) - warm_up
    sequence_no = col("sequence_no")
    *leading_splits, last_split = fractions
    boundaries = accumulate(
        floor(col("all_targets") * fractions[name]) for name in leading_splits
    )
    split_cases = [
        when(sequence_no <= end, name) for name, end in zip(leading_splits, boundaries)
    ]
    return (
        laps.join(offsets.drop("race"), DRIVER_KEYS)
        .withColumn(
            "sequence_no", when(rank_in_car > 0, col("targets_before") + rank_in_car)
        )
        .select(
            *laps.columns,
            sequence_no,
            coalesce(*split_cases, when(sequence_no > 0, last_split)).alias("split"),
        )
    )


def assign_contiguous_fold(num_rows: int, num_folds: int) -> Column:
    """Return the zero-based fold of each `sequence_no` up to `num_rows`.

    Any remainder is distributed across the first folds, one row each.
    """
    boundaries = accumulate(
        num_rows // num_folds + (fold < num_rows % num_folds)
        for fold in range(num_folds)
    )
    return sum((col("sequence_no") > end).cast("int") for end in boundaries)


def _validate_fractions(fractions: Mapping) -> None:
    if min(fractions.values()) < 0 or abs(sum(fractions.values()) - 1) > 1e-9:
        raise ValueError(
            f"shares must be at least 0 and add up to 1, not {dict(fractions)}"
        )
