"""Build the lap sequences used to train the next-lap time forecaster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from stintlab.keys import DRIVER_KEYS, lap_ordered_window

SEQUENCE_LAPS = 10
# Features that are constant across all steps of a request.
CONDITION_FEATURES = (
    "track_temp",
    "air_temp",
    "compound_code",
    "driver_code",
    "race_code",
)
STEP_FEATURES = ("lap_number", "tire_age", *CONDITION_FEATURES, "prev_lap_s")


def with_previous_lap(
    laps: DataFrame, series_keys: Sequence[str] = DRIVER_KEYS
) -> DataFrame:
    """Add `prev_lap_s`, the previous row's lap time in the series. The first row uses its own."""
    prev_lap_time = lag("lap_time_s").over(lap_ordered_window(series_keys))
    return laps.withColumn("prev_lap_s", coalesce(prev_lap_time, "lap_time_s"))


def filter_target_laps(
    laps: DataFrame,
    series_keys: Sequence[str] = DRIVER_KEYS,
    length: int = SEQUENCE_LAPS,
) -> DataFrame:
    """Return the laps with at least `length` preceding rows in their series."""
    numbered = laps.withColumn(
        "row", row_number().over(lap_ordered_window(series_keys))
    )
    return numbered.filter(col("row") > length).drop("row")


def to_sequences(
    laps: DataFrame,
    series_keys: Sequence[str] = DRIVER_KEYS,
    length: int = SEQUENCE_LAPS,
    min_length: int | None = None,
) -> DataFrame:
    """Add `steps` and the lap time as `target_s` to the encoded laps kept by `filter_target_laps`.

    `steps` holds the `STEP_FEATURES` of the preceding rows, oldest first. If `min_length` is set,
    laps with at least that many preceding rows are also targets, with shorter sequences. The
    arrays are built after the shuffle, so only narrow rows are shuffled.
    """
    series_window = lap_ordered_window(series_keys)
    step = _current_step_features()
    steps = array(
        *(lag("step", offset).over(series_window) for offset in range(length, 0, -1))
    )
    laps_with_steps = (
        with_previous_lap(laps, series_keys)
        .withColumn("step", step)
        .withColumn("steps", steps)
    )
    non_null_steps = array_compact("steps") if min_length else col("steps")
    return filter_target_laps(
        laps_with_steps, series_keys, min_length or length
    ).select(
        *laps.columns,
        non_null_steps.alias("steps"),
        col("lap_time_s").alias("target_s"),
    )


def pack_sequences(laps: DataFrame, group_col: str) -> DataFrame:
    """Pack encoded laps into one row per car and non-null `group_col`, each with all the car's steps.

    Expanded sequences duplicate a lap once per step. Packed rows avoid this, so they can be cached
    and filtered on `group_col`, then expanded into sequences with `build_unpack_sql`.
    """
    numbered = with_previous_lap(laps).withColumn(
        "row", row_number().over(lap_ordered_window(DRIVER_KEYS))
    )
    lap_struct = struct(
        "row", _current_step_features().alias("step"), "lap_time_s", group_col
    )
    laps_by_car = numbered.groupBy(*DRIVER_KEYS).agg(
        sort_array(collect_list(lap_struct)).alias("laps")
    )
    return laps_by_car.selectExpr(
        "laps.step AS history",
        "laps.lap_time_s AS times",
        f"laps.{group_col} AS parts",
        f"explode(array_distinct(laps.{group_col})) AS {group_col}",
    ).dropna(subset=group_col)


def build_unpack_sql(group_col: str, length: int, min_length: int) -> str:
    """Build the `SQLTransformer` statement that expands `pack_sequences` rows into sequences.

    The output columns are `group_col`, `target_s` and `steps`.
    """
    return f"""
        SELECT {group_col}, times[earlier] AS target_s,
               slice(history, greatest(earlier - {length}, 0) + 1, least(earlier, {length})) steps
        FROM __THIS__ LATERAL VIEW posexplode(parts) laps AS earlier, part
        WHERE part = {group_col} AND earlier >= {min_length}"""


def last_step_lap_time() -> Column:
    """Return the most recent lap time in a sequence's `steps`, the naive baseline forecast."""
    return element_at(element_at("steps", -1), -1)


def build_history_steps(
    history: Column, lap: Column, tire_age: Column, length: int = SEQUENCE_LAPS
) -> Column:
    """Build the `steps` preceding a lap from the last `length` lap times in `history`.

    Lap numbers and tire ages count back from `lap` and `tire_age`; temperatures and codes are
    copied from the row to every step. Each step holds the previous lap's time, except the first,
    which holds its own.
    """

    def build_step(offset: Column) -> Column:
        prev_lap_time = element_at(history, greatest(offset - 1, lit(-length)))
        time_varying = {
            "lap_number": lap + offset,
            "tire_age": tire_age + offset,
            "prev_lap_s": prev_lap_time,
        }
        return array(
            *(
                time_varying.get(name, col(name)).cast("double")
                for name in STEP_FEATURES
            )
        )

    return transform(sequence(lit(-length), lit(-1)), build_step)


def _current_step_features() -> Column:
    return array(*(col(name).cast("double") for name in STEP_FEATURES))
