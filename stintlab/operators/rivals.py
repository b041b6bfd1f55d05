"""Find the nearby rivals of every car on every lap without a pairwise self-join.

A range join would emit every pair of cars within twenty seconds, which is quadratic in the
field size. Instead:

1. Cars that cross the line at the same millisecond with the same tire age have the same rivals,
   so they are aggregated into one *car group*.
2. The clock is divided into time buckets (the `stretch` column). Each bucket holds its own groups
   plus those within range of its boundaries, so its size is bounded by its span in milliseconds
   times the number of distinct tire ages, regardless of field size.
3. Spark sorts the buckets, and `rival_search` finds each group's rivals by binary search.
4. The results are joined back to the cars.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence, struct

from stintlab.functions import pit_wall
from stintlab.keys import SESSION_LAP_KEYS, LAP_KEYS
from stintlab.operators import rival_search

RIVAL_RANGE_MS = pit_wall.RIVAL_RANGE_S * 1000
BUCKET_MS = 6 * RIVAL_RANGE_MS

# Pickle the search module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(rival_search)


def compute_lap_threats(laps: DataFrame) -> DataFrame:
    """Compute each lap's nearby rival count, main threat, and undercut opportunity and risk.

    Laps with a null `clock_ms` are dropped. A car with an earlier clock is ahead, and cars with
    identical clocks are not rivals. Ties between equally near rivals go to the lowest `driver`.
    """
    cars = laps.filter("clock_ms IS NOT NULL").select(*LAP_KEYS, "clock_ms", "tire_age")
    group_keys = [*SESSION_LAP_KEYS, "clock_ms", "tire_age"]
    clock = col("clock_ms")
    bucketed_groups = (
        cars.groupBy(*group_keys)
        .agg(count("*").alias("cars"), F.min("driver").alias("driver"))
        .withColumn(
            "stretch",
            explode(
                sequence(
                    _time_bucket(clock - RIVAL_RANGE_MS),
                    _time_bucket(clock + RIVAL_RANGE_MS),
                )
            ),
        )
        .withColumn("offset_ms", clock - col("stretch") * BUCKET_MS)
        .repartition(*SESSION_LAP_KEYS, "stretch")
        .sortWithinPartitions(*SESSION_LAP_KEYS, "stretch", "offset_ms", "driver")
    )
    search_fn = partial(
        rival_search.search_partition,
        stretch_ms=BUCKET_MS,
        reach_ms=RIVAL_RANGE_MS,
        age_edge=pit_wall.TIRE_AGE_ADVANTAGE_LAPS,
    )
    schema = f"{cars.select(*group_keys).schema.toDDL()}, {rival_search.ANSWER_COLUMNS}"
    threats = bucketed_groups.mapInArrow(search_fn, schema)

    # Wrap the tire age in a struct to make the join null-safe on that key.
    null_safe_age = {"tire_age": struct("tire_age")}
    return (
        cars.withColumns(null_safe_age)
        .join(threats.withColumns(null_safe_age), group_keys)
        .select(
            *LAP_KEYS,
            "rivals_near",
            "main_threat",
            "undercut_target",
            _urgency("target_gap_ms", pit_wall.EASY_UNDERCUT_GAP_S).alias(
                "feasibility"
            ),
            "risk_driver",
            _urgency("risk_gap_ms", pit_wall.HIGH_RISK_GAP_S).alias("risk_level"),
        )
    )


def _time_bucket(clock: Column) -> Column:
    return floor(clock / BUCKET_MS)


def _urgency(gap_ms_col: str, high_threshold_s: int) -> Column:
    return pit_wall.classify_urgency(col(gap_ms_col), high_threshold_s * 1000)
