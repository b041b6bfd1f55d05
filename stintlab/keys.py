"""Keys of the data model hierarchy: session, driver, stint, lap.

The keys differ in maximum group size, and the operators rely on that. A `DRIVER_KEYS` group (one
driver in one session) is bounded by the session's lap count, so per-driver windows and arrays are
safe. A `SESSION_KEYS` or `SESSION_LAP_KEYS` group (all drivers on one lap) grows with the number
of entrants and can be skewed, holding up to a third of all rows, so these groups are only ever
aggregated, salted or sliced.
"""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec

SESSION_KEYS = ["session_id"]
DRIVER_KEYS = ["session_id", "driver"]
STINT_KEYS = ["session_id", "driver", "stint"]
LAP_KEYS = ["session_id", "driver", "lap_number"]
SESSION_LAP_KEYS = ["session_id", "lap_number"]


def lap_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by lap number."""
    return Window.partitionBy(*keys).orderBy("lap_number")


def with_full_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
