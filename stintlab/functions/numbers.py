"""Unit conversion, null handling and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, nanvl, when

# Floating-point results within this distance of a threshold are treated as equal to it.
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def ms_to_seconds(milliseconds: Column | str) -> Column:
    """Convert milliseconds to seconds. Add and subtract first so that only this step is inexact."""
    return as_column(milliseconds) / 1000.0


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def holds(condition: Column) -> Column:
    """Return whether the condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round to the nearest exact decimal. Values within `TOLERANCE` of halfway round up."""
    scale = 10**decimals
    unscaled = floor((as_column(value) + TOLERANCE) * scale + 0.5)
    return (unscaled.cast("decimal(18,0)") / scale).cast(f"decimal(18,{decimals})")
