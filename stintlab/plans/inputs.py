"""Input table readers and filters shared by multiple jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stintlab.keys import SESSION_KEYS
from stintlab.operators import training
from stintlab.operators.skew import join_sessions
from stintlab.operators.stints import compute_stint_wear
from stintlab.operators.weather import TEMPERATURE_COLUMNS, with_nearest_weather
from stintlab.sources.tables import Tables, racing_laps

TIRE_COLUMNS = ("stint", "compound", "tire_age")


def read_sessions_by_name(tables: Tables, *names: str) -> DataFrame:
    """Read the sessions whose name exactly matches one of `names`."""
    return tables.read("race_sessions").filter(col("session_name").isin(*names))


def races(tables: Tables) -> DataFrame:
    """Read the main race session of each event."""
    return read_sessions_by_name(tables, "Race")


def read_practice_sessions(tables: Tables) -> DataFrame:
    """Read all practice sessions."""
    return tables.read("race_sessions").filter(
        col("session_name").startswith("Practice")
    )


def read_session_laps(tables: Tables, sessions: DataFrame) -> DataFrame:
    """Read the raw laps for the given sessions."""
    return join_sessions(tables.read("laps"), sessions.select(*SESSION_KEYS), "semi")


def read_view_requests(tables: Tables, kind: str) -> DataFrame:
    """Read the dashboard requests of the given kind."""
    return tables.read("view_requests").filter(col("kind") == kind)


def stint_wear_with_temperatures(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute tire wear and mean temperatures per stint from raw laps. See `compute_stint_wear`."""
    valid_laps = racing_laps(laps, "clock_ms", *TIRE_COLUMNS)
    return compute_stint_wear(
        with_nearest_weather(valid_laps, weather, TEMPERATURE_COLUMNS),
        TEMPERATURE_COLUMNS,
    )


def read_race_laps(tables: Tables, temperatures: bool = False) -> DataFrame:
    """Read the training laps for all races. Weather is only read if `temperatures` is True."""
    weather = tables.read("weather") if temperatures else None
    return training.training_laps(tables.read("laps"), races(tables), weather)
