"""Racing lap criteria and session naming."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, translate

# Lap times outside these bounds come from pit stops, neutralised laps or timing faults.
MIN_LAP_TIME_MS = 70_000
MAX_LAP_TIME_MS = 120_000

# Defaults for missing model inputs.
DEFAULT_LAP_TIME_S = 90.0
DEFAULT_POSITION = 10
DEFAULT_TEMPERATURES = {"track_temp": 30.0, "air_temp": 25.0}

# Time lost per pit stop.
PIT_LOSS_S = 22.0


def is_racing_lap(
    fastest_ms: int = MIN_LAP_TIME_MS,
    slowest_ms: int = MAX_LAP_TIME_MS,
    inclusive: bool = False,
) -> Column:
    """Return whether `lap_time_ms` is within the bounds, or null for an untimed lap."""
    lap_time = col("lap_time_ms")
    if inclusive:
        return lap_time.between(fastest_ms, slowest_ms)
    return (lap_time > fastest_ms) & (lap_time < slowest_ms)


def session_key() -> Column:
    """Build the session key, e.g. `2024_Harbour_Trophy_Practice_1`."""
    return _join_with_underscores("season", "event_name", "session_name")


def race_name() -> Column:
    """Build the race name, e.g. `2024_Harbour_Trophy`."""
    return _join_with_underscores("season", "event_name")


def _join_with_underscores(*columns: str) -> Column:
    return translate(concat_ws("_", *columns), " ", "_")
