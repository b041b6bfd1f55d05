"""Training datasets, labels and scoring features for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    percentile,
    row_number,
    try_divide,
)

from stintlab.functions.laps import DEFAULT_TEMPERATURES, is_racing_lap, race_name
from stintlab.functions.numbers import holds, ms_to_seconds
from stintlab.functions.tires import is_dry
from stintlab.keys import (
    DRIVER_KEYS,
    SESSION_LAP_KEYS,
    LAP_KEYS,
    SESSION_KEYS,
    STINT_KEYS,
    lap_ordered_window,
    with_running_frame,
    with_full_frame,
)
from stintlab.operators import pace
from stintlab.operators.skew import (
    deduplicate_by_session,
    join_sessions,
    semi_join_on_keys,
)
from stintlab.operators.standings import with_positions, with_session_length
from stintlab.operators.weather import (
    TEMPERATURE_COLUMNS,
    compute_median_temperatures,
    with_nearest_weather,
)

IQR_MULTIPLIER = 1.5
# Maximum lap time included when evaluating lap-time predictions.
SLOWEST_SCORED_LAP_MS = 110_000

LABEL_HORIZON_LAPS = 5
# A car needs at least MIN_CAR_LAPS laps to yield training examples; its final laps are excluded.
MIN_CAR_LAPS = 10
UNLABELLED_LAST_LAPS = 3


def filter_valid_laps(laps: DataFrame, accurate_only: bool = False) -> DataFrame:
    """Return deduplicated laps with non-null lap time, tire data and accuracy flag.

    Inaccurate laps are kept unless `accurate_only` is set.
    """
    valid_laps = laps.filter(
        "lap_time_ms IS NOT NULL AND compound IS NOT NULL AND tire_age IS NOT NULL"
    ).filter("is_accurate" if accurate_only else "is_accurate IS NOT NULL")
    return deduplicate_by_session(
        valid_laps.select(*LAP_KEYS, "lap_time_ms", "compound", "tire_age", "stint")
    )


def training_laps(
    laps: DataFrame, races: DataFrame, weather: DataFrame | None = None
) -> DataFrame:
    """Return the valid laps of `races`, with the `race` name and `lap_time_s`.

    If `weather` is given, also add the session's median temperatures, filling nulls with defaults.
    """
    race_attributes = races.select("session_id", race_name().alias("race"))
    if weather is not None:
        medians = compute_median_temperatures(weather)
        race_attributes = race_attributes.join(medians, SESSION_KEYS, "left").fillna(
            DEFAULT_TEMPERATURES
        )
    # Filter out other sessions before the deduplication shuffle.
    race_laps = join_sessions(laps, races.select(*SESSION_KEYS), "semi")
    enriched = join_sessions(filter_valid_laps(race_laps), race_attributes)
    return enriched.withColumn("lap_time_s", ms_to_seconds("lap_time_ms"))


def iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper outlier bounds for the given quartiles."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def drop_outliers(laps: DataFrame) -> DataFrame:
    """Keep dry laps within their session's IQR bounds, adding the quartiles `q1_s` and `q3_s`.

    `percentile` merges per-task counts of each distinct value. Lap times are whole milliseconds, so
    its state is bounded by the range of lap times rather than the row count. The bounds are
    multiples of 1/8 ms, which doubles represent exactly.
    """
    dry_laps = laps.filter(is_dry())
    quartiles = dry_laps.groupBy(*SESSION_KEYS).agg(
        percentile("lap_time_ms", [0.25, 0.75]).alias("quartiles")
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    return (
        join_sessions(dry_laps, quartiles)
        .filter(col("lap_time_ms").between(*iqr_bounds(q1, q3)))
        .select(
            *laps.columns,
            ms_to_seconds(q1).alias("q1_s"),
            ms_to_seconds(q3).alias("q3_s"),
        )
    )


def pit_label(
    horizon: int = LABEL_HORIZON_LAPS, use_pit_entries: bool = False
) -> Column:
    """Return 1 if a new stint starts within the car's next `horizon` rows, else 0.

    With `use_pit_entries`, a non-null `pit_in_ms` in those rows also counts as a pit stop.
    """
    driver_window = lap_ordered_window(DRIVER_KEYS)
    lookahead_window = driver_window.rowsBetween(1, horizon)
    will_pit = F.max("stint").over(lookahead_window) > F.max("stint").over(
        with_running_frame(driver_window)
    )
    if use_pit_entries:
        will_pit = will_pit | (count("pit_in_ms").over(lookahead_window) > 0)
    return holds(will_pit).cast("int")


def build_pit_labels(laps: DataFrame) -> DataFrame:
    """Return the eligible dry training laps with `degradation_rate` and the `should_pit` label.

    A lap is eligible if the car has a full trend window before it and enough laps after it.
    """
    driver_window = lap_ordered_window(DRIVER_KEYS)
    car_laps = col("car_laps")
    labelled = laps.filter(is_dry()).withColumns(
        {
            "degradation_rate": pace.training_trend(),
            "should_pit": pit_label(),
            "row": row_number().over(driver_window),
            "car_laps": count("*").over(with_full_frame(driver_window)),
        }
    )
    return labelled.filter(
        (car_laps >= MIN_CAR_LAPS)
        & col("row").between(pace.TREND_LAPS + 1, car_laps - UNLABELLED_LAST_LAPS)
        & (col("lap_time_ms") > 0)
    ).drop("row", "car_laps")


def build_pit_examples(laps: DataFrame) -> DataFrame:
    """Extend `build_pit_labels` with `position` and `race_progress`, computed over all dry laps."""
    dry_laps = laps.filter(is_dry())
    ranked = with_positions(dry_laps).select(*laps.columns, "position")
    examples = with_session_length(build_pit_labels(ranked), dry_laps)
    return examples.withColumn("race_progress", try_divide("lap_number", "total_laps"))


def build_scoring_features(
    requested_laps: DataFrame, laps: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build the classifier's features for the requested racing laps, as known during a session.

    The trend ends at the requested lap to prevent leakage from later laps. Trends are computed only
    for the requested cars, and positions only for the requested session laps.
    """
    positions = with_positions(
        semi_join_on_keys(
            laps.select(*LAP_KEYS, "lap_time_ms"), requested_laps, SESSION_LAP_KEYS
        )
    )
    trends = semi_join_on_keys(laps, requested_laps, DRIVER_KEYS).withColumn(
        "degradation_rate", pace.snapshot_trend()
    )
    features = semi_join_on_keys(trends, requested_laps, LAP_KEYS).join(
        positions.select(*LAP_KEYS, "position"), LAP_KEYS
    )
    enriched = with_session_length(
        with_nearest_weather(features, weather, TEMPERATURE_COLUMNS), laps
    )
    return with_scoring_inputs(enriched)


def with_scoring_inputs(laps: DataFrame) -> DataFrame:
    """Add `lap_time_s` and `race_progress`, and fill null temperatures. Requires `total_laps`."""
    progress = coalesce(try_divide("lap_number", "total_laps"), lit(0.0))
    return laps.fillna(DEFAULT_TEMPERATURES).withColumns(
        {"lap_time_s": ms_to_seconds("lap_time_ms"), "race_progress": progress}
    )


def filter_scorable_laps(laps: DataFrame) -> DataFrame:
    """Keep the laps used to evaluate lap-time predictions: dry, in a stint and at racing speed."""
    is_racing_speed = is_racing_lap(slowest_ms=SLOWEST_SCORED_LAP_MS, inclusive=True)
    return laps.filter(is_dry() & col("stint").isNotNull() & is_racing_speed)


def predict_from_previous_lap(laps: DataFrame) -> DataFrame:
    """Predict each dry lap's time as the previous lap time in its stint, as a naive baseline."""
    previous_lap_time = lag("lap_time_s").over(lap_ordered_window(STINT_KEYS))
    return (
        filter_scorable_laps(laps)
        .select(
            *LAP_KEYS, "compound", "lap_time_s", previous_lap_time.alias("predicted_s")
        )
        .withColumnRenamed("lap_time_s", "actual_s")
        .filter("predicted_s IS NOT NULL")
    )
