"""Traffic detection based on each lap's gap to the car ahead at the finish line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from stintlab.keys import with_running_frame
from stintlab.operators.skew import salted_join

# Within CLEAN_GAP_MS a car loses grip in another car's wake; WIDE_GAP_MS adds a safety margin.
CLEAN_GAP_MS, WIDE_GAP_MS = 1000, 1500
# Time buckets are 2 ** BUCKET_BITS ms wide, about one minute.
BUCKET_BITS = 16


def with_gap_ahead(
    laps: DataFrame, field_laps: DataFrame, reach_ms: int = WIDE_GAP_MS
) -> DataFrame:
    """Add `gap_ahead_ms`, the time at lap end since another driver in `field_laps` finished a lap.

    The gap is null if it exceeds `reach_ms` or the lap has no `clock_ms`. To avoid a pairwise join,
    `field_laps` is aggregated to one row per millisecond and partitioned by time bucket, so a window
    partition holds at most about 67,000 rows regardless of session size.
    """
    bucket_ms = 2**BUCKET_BITS
    clock_ms = col("clock_ms")
    if not 0 <= reach_ms <= bucket_ms:
        raise ValueError(f"the reach must lie between 0 and {bucket_ms} ms")
    sole_driver = when(F.min("driver") == F.max("driver"), F.min("driver")).alias(
        "sole"
    )
    crossings = (
        field_laps.filter(clock_ms.isNotNull())
        .groupBy("session_id", "clock_ms")
        .agg(sole_driver)
    )

    bucket = shiftright(clock_ms, BUCKET_BITS)
    overlaps_next = (pmod(clock_ms, lit(bucket_ms)) >= bucket_ms - reach_ms).cast("int")
    bucketed = crossings.withColumn(
        "stretch", explode(sequence(bucket, bucket + overlaps_next))
    )

    # Consecutive crossings by one driver are all measured from the crossing before the first of them.
    bucket_window = Window.partitionBy("session_id", "stretch").orderBy(clock_ms)
    driver_changed = ~col("sole").eqNullSafe(lag("sole").over(bucket_window))
    with_other_ms = bucketed.withColumn(
        "other_ms", when(driver_changed, lag(clock_ms).over(bucket_window))
    )
    last_other_ms = F.max("other_ms").over(with_running_frame(bucket_window))
    gap = when(col("sole").isNull(), 0).otherwise(clock_ms - last_other_ms)
    gaps = with_other_ms.withColumn("gap_ahead_ms", gap)
    close_gaps = gaps.filter(
        (col("stretch") == bucket) & (col("gap_ahead_ms") <= reach_ms)
    )

    join_keys = ["session_id", "clock_ms"]
    close_gaps = close_gaps.select(*join_keys, "gap_ahead_ms")
    salt_columns = ["driver", "lap_number"]
    return salted_join(
        laps, close_gaps, join_keys, "left", spread_by=salt_columns, salts=2
    )


def is_in_clean_air(gap_ms: int = CLEAN_GAP_MS) -> Column:
    """Return whether a `with_gap_ahead` lap is known to have had no car within `gap_ms` ahead."""
    gap = col("gap_ahead_ms")
    return col("clock_ms").isNotNull() & (gap.isNull() | (gap > gap_ms))
