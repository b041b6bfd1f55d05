"""Join weather samples to laps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    expr,
    lag,
    lead,
    median,
    shiftright,
)

from stintlab.functions.numbers import nan_to_null
from stintlab.keys import SESSION_KEYS
from stintlab.operators.skew import join_sessions

TEMPERATURE_COLUMNS = ("track_temp", "air_temp")
LAP_WEATHER_COLUMNS = ("air_temp", "track_temp", "humidity", "wind_speed")
# Samples are sorted within 17-minute time buckets, each holding at most about a million rows.
BUCKET_BITS = 20
# Time cell sizes are powers of 16.
SIZE_STEP_BITS = 4

_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def with_nearest_weather(
    laps: DataFrame,
    weather: DataFrame,
    weather_columns: Sequence[str] = LAP_WEATHER_COLUMNS,
    sessions: int | None = None,
) -> DataFrame:
    """Add `sample_clock_ms` and `weather_columns` from the session's sample nearest to `clock_ms`.

    This is a bidirectional as-of join with no distance limit. Ties go to the earlier sample.
    Laps with no `clock_ms` or no weather data are kept, with nulls.

    Each sample is valid up to the midpoints with its neighbours, and `explode_time_cells` indexes
    it by the few cells that this span overlaps. A lap probes one cell per cell size in its session
    (usually one or two) and matches at most six candidates per cell, regardless of sample density.
    Laps are read once and never sorted, and joining on cells also mitigates session skew. If
    `weather` is known to cover few sessions, pass the count as `sessions` to avoid shuffling laps.
    """
    # File sources have decimal `clock_ms` values. Join on their unscaled integer values.
    clock_type = weather.schema["clock_ms"].dataType
    ticks_per_ms = 10 ** getattr(clock_type, "scale", 0)
    to_ticks_sql = f"bigint(clock_ms * {ticks_per_ms})"
    to_ms_sql = f"CAST(CAST(clock_ms AS DECIMAL(19)) / {ticks_per_ms} AS {clock_type.simpleString()})"
    cells = explode_time_cells(
        deduplicate_samples(weather, weather_columns).withColumn(
            "clock_ms", expr(to_ticks_sql)
        )
    )
    session_bounds = cells.groupBy(*SESSION_KEYS).agg(
        F.min("clock_ms").alias("_first"),
        F.max("clock_ms").alias("_last"),
        collect_set("size_bits").alias("_sizes"),
    )
    candidates = cells.selectExpr(
        *(
            f"{name} AS _{name}"
            for name in (*SESSION_KEYS, "size_bits", "cell", "from_ms", "until_ms")
        ),
        f"{to_ms_sql} AS sample_clock_ms",
        *weather_columns,
    )
    probes = join_sessions(laps, session_bounds, "left", sessions).selectExpr(
        "*",
        f"least(greatest({to_ticks_sql}, _first), _last) AS _at",
        "explode_outer(if(clock_ms IS NULL, NULL, _sizes)) AS _size",
    )
    # Laps that cannot match get a sentinel size (-1) and a hashed cell to avoid null-key skew.
    join_condition = """
        session_id = _session_id AND coalesce(_size, -1) = _size_bits
        AND coalesce(shiftright(_at, _size), hash(driver)) = _cell
        AND _at BETWEEN _from_ms AND _until_ms"""
    joined = probes.join(candidates, expr(join_condition), "left")
    deduplicated = joined.filter("_size IS NULL OR sample_clock_ms IS NOT NULL")
    return deduplicated.select(*laps.columns, "sample_clock_ms", *weather_columns)


def explode_time_cells(samples: DataFrame) -> DataFrame:
    """Explode each span from `compute_sample_spans` into one row per `cell` that it overlaps.

    Cells are 2 ** `size_bits` milliseconds wide, sized per span at between a quarter of and four
    times its length. Spans do not overlap, so a cell has at most six spans and a span at most five
    cells. The unbounded ends of a session's first and last spans are clipped to their sample time.
    """
    start = "if(earlier_ms IS NULL, clock_ms, from_ms)"
    end = "if(later_ms IS NULL, clock_ms, until_ms)"
    length = f"coalesce(try_subtract({end}, {start}), {_LATEST}) + 1D"
    size_steps = f"int(log2({length}) / {SIZE_STEP_BITS} + 0.5)"
    size_bits = f"least({SIZE_STEP_BITS} * {size_steps}, 62) AS size_bits"
    spans = compute_sample_spans(samples).selectExpr("*", size_bits)
    cells = f"sequence(shiftright({start}, size_bits), shiftright({end}, size_bits))"
    return spans.selectExpr("*", f"explode({cells}) AS cell")


def compute_sample_spans(samples: DataFrame) -> DataFrame:
    """Add the span in which each distinct sample is the nearest (`from_ms` to `until_ms`) and its
    neighbours' times (`earlier_ms`, `later_ms`). A session's first and last spans are open-ended.

    Only the minimum and maximum time of each bucket are sorted across the whole session.
    """
    bucket_keys = [*SESSION_KEYS, "stretch"]
    bucketed = samples.withColumn("stretch", shiftright("clock_ms", BUCKET_BITS))
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("clock_ms")
    session_window = Window.partitionBy(*SESSION_KEYS).orderBy("stretch")
    boundaries = bucketed.groupBy(*bucket_keys).agg(
        lag(F.max("clock_ms")).over(session_window).alias("before"),
        lead(F.min("clock_ms")).over(session_window).alias("after"),
    )
    with_neighbours = (
        bucketed.repartition(*bucket_keys)
        .join(boundaries, bucket_keys)
        .select(
            *samples.columns,
            coalesce(lag("clock_ms").over(bucket_window), "before").alias("earlier_ms"),
            coalesce(lead("clock_ms").over(bucket_window), "after").alias("later_ms"),
        )
    )

    def midpoint_sql(column: str) -> str:
        """Return overflow-safe SQL for the midpoint of `clock_ms` and `column`, rounded down."""
        return f"(clock_ms & {column}) + shiftright(clock_ms ^ {column}, 1)"

    return with_neighbours.selectExpr(
        "*",
        f"coalesce({midpoint_sql('earlier_ms')} + 1, {_EARLIEST}L) AS from_ms",
        f"coalesce({midpoint_sql('later_ms')}, {_LATEST}L) AS until_ms",
    )


def compute_median_temperatures(weather: DataFrame) -> DataFrame:
    """Return each session's exact median `track_temp` and `air_temp`, or null if it has no readings.

    `median` merges per-task counts of each distinct value, which is cheap for low-cardinality
    temperature data.
    """
    samples = deduplicate_samples(weather, TEMPERATURE_COLUMNS)
    return samples.groupBy(*SESSION_KEYS).agg(
        *(median(name).alias(name) for name in TEMPERATURE_COLUMNS)
    )


def deduplicate_samples(
    weather: DataFrame, weather_columns: Sequence[str]
) -> DataFrame:
    """Return distinct weather samples, with NaN replaced by null."""
    dtypes = dict(weather.dtypes)
    columns = [
        nan_to_null(c).alias(c) if dtypes[c] == "double" else c for c in weather_columns
    ]
    return weather.select("session_id", "clock_ms", *columns).distinct()
