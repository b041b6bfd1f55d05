"""Compute the outcomes of a log of load and delete commands without executing it sequentially.

A session is always stored after a load and absent after a delete, regardless of earlier commands.
Each command's outcome therefore depends only on the session's previous accepted command.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when

from stintlab.functions.numbers import holds
from stintlab.keys import SESSION_KEYS
from stintlab.operators import ordering
from stintlab.operators.skew import salted_join

_ORDER_COLUMNS = ["issued_at", "command_id"]


def with_outcomes(
    commands: DataFrame, sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Add each command's `outcome`, given the known `sessions` and initial `stored_sessions`."""
    initial_state = sessions.selectExpr("session_id", "true AS known").join(
        stored_sessions.selectExpr("session_id", "true AS stored"), SESSION_KEYS, "left"
    )
    joined = salted_join(
        commands, initial_state, SESSION_KEYS, "left", spread_by=["command_id"]
    )
    is_accepted = holds(col("known") & col("action").isin("load", "delete"))

    accepted = ordering.with_ordered_scan(
        joined.filter(is_accepted),
        SESSION_KEYS,
        _ORDER_COLUMNS,
        last_action=ordering.lag_non_null("action"),
    )
    was_stored = coalesce(col("last_action") == "load", "stored", lit(False))
    outcome = (
        when((col("action") == "delete") & was_stored, "deleted")
        .when(col("action") == "delete", "not_found")
        .when(~was_stored, "processed")
        .when(col("force_reload"), "reloaded")
        .otherwise("cached")
    )
    rejected = joined.filter(~is_accepted).select(*commands.columns, lit("rejected"))
    return accepted.select(*commands.columns, outcome.alias("outcome")).union(rejected)


def compute_net_effects(outcomes: DataFrame) -> DataFrame:
    """Compute the `ends_stored` and `needs_processing` flags per session with accepted commands."""
    ends_stored = max_by(col("action") == "load", struct(*_ORDER_COLUMNS))
    was_processed = bool_or(col("outcome").isin("processed", "reloaded"))
    return (
        outcomes.filter("outcome != 'rejected'")
        .groupBy(*SESSION_KEYS)
        .agg(
            ends_stored.alias("ends_stored"),
            (ends_stored & was_processed).alias("needs_processing"),
        )
    )
