"""Training data profiling, to detect imbalance and drift between splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    stddev_samp,
)

from stintlab.functions.numbers import ms_to_seconds
from stintlab.functions.tires import DRY_COMPOUNDS
from stintlab.operators import ordering
from stintlab.operators.distributions import OVERALL_LABEL
from stintlab.sources.workspace import materialize

HISTOGRAM_BINS = {"lap_time_s": 50, "track_temp": 30, "tire_age": 40, "lap_number": 58}


def summarize_dataset(laps: DataFrame) -> DataFrame:
    """Count laps and distinct drivers, races and compounds: overall, per compound and per race."""
    # Pre-aggregate, because multiple distinct counts expand their input rows.
    lap_counts = laps.groupBy("race", "compound", "driver").count()
    agg_exprs = [
        coalesce(F.sum("count"), lit(0)).alias("laps"),
        *(
            count_distinct(name).alias(f"{name}s")
            for name in ("driver", "race", "compound")
        ),
    ]
    unpivoted = lap_counts.selectExpr(
        "*", "stack(2, 'compound', compound, 'race', race) AS (level, value)"
    )
    overall = lap_counts.agg(
        lit("all").alias("level"), lit(OVERALL_LABEL).alias("value"), *agg_exprs
    )
    return overall.unionByName(unpivoted.groupBy("level", "value").agg(*agg_exprs))


def profile_splits(laps: DataFrame) -> DataFrame:
    """Summarize each split's size, lap times, temperatures, compound shares and tire ages."""
    return laps.groupBy("split").agg(
        count("*").alias("laps"),
        count_distinct("session_id").alias("races"),
        count_distinct("driver").alias("drivers"),
        ms_to_seconds(avg("lap_time_ms")).alias("mean_s"),
        ms_to_seconds(stddev_samp("lap_time_ms")).alias("std_s"),
        ms_to_seconds(F.min("lap_time_ms")).alias("min_s"),
        ms_to_seconds(F.max("lap_time_ms")).alias("max_s"),
        avg("track_temp").alias("track_mean"),
        stddev_samp("track_temp").alias("track_std"),
        avg("air_temp").alias("air_mean"),
        stddev_samp("air_temp").alias("air_std"),
        *(
            expr(f"avg(int(compound = '{c}')) AS {c.lower()}_share")
            for c in DRY_COMPOUNDS
        ),
        avg("tire_age").alias("age_mean"),
        F.max("tire_age").alias("age_max"),
    )


def rank_races(laps: DataFrame) -> DataFrame:
    """Rank each split's races by mean lap time as `pace_rank`; the lowest session ID wins ties."""
    races = laps.groupBy("split", "session_id", "race").agg(
        count("*").alias("laps"), avg("lap_time_ms").alias("mean_ms")
    )
    ranked = ordering.with_ordered_scan(
        materialize(races), ["split"], ["mean_ms", "session_id"], place=ordering.place()
    )
    return ranked.select(
        "split",
        "session_id",
        "race",
        "laps",
        ms_to_seconds("mean_ms").alias("mean_s"),
        col("place").cast("int").alias("pace_rank"),
    )


def compute_class_balance(examples: DataFrame) -> DataFrame:
    """Compute the pit stop rate and the balancing positive class weight for dry-tire examples."""
    scope_filters = {name: f"compound = '{name}'" for name in DRY_COMPOUNDS} | {
        OVERALL_LABEL: "true"
    }
    count_structs = [
        expr(f"""struct('{name}' AS compound, count_if({condition}) AS samples,
                       count_if({condition} AND should_pit = 1) AS pit_samples,
                       count_if({condition} AND should_pit = 0) AS stay_samples)""")
        for name, condition in scope_filters.items()
    ]
    return (
        examples.agg(
            array(*count_structs).alias("scopes"), count("*").alias("all_samples")
        )
        .select(inline("scopes"), "all_samples")
        .filter((col("samples") > 0) | (col("compound") == OVERALL_LABEL))
        .selectExpr(
            "* EXCEPT (all_samples)",
            "try_divide(pit_samples, samples) AS pit_share",
            "try_divide(samples, all_samples) AS compound_share",
            "try_divide(stay_samples, pit_samples) AS positive_weight",
        )
    )
