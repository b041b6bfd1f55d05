"""Pit decision rules for a single race state: track status, rival threats and weighted voting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    get,
    greatest,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
    try_add,
    when,
)

from stintlab.functions.numbers import holds

# Gap thresholds in seconds: rival in range, easy undercut, high risk of being undercut.
RIVAL_RANGE_S = 20
EASY_UNDERCUT_GAP_S = 15
HIGH_RISK_GAP_S = 10
# An undercut requires a tire age difference of more than this many laps.
TIRE_AGE_ADVANTAGE_LAPS = 5
UNDERCUT_WITHIN_LAPS = 3
RIVAL_STOPS_IN_LAPS = 2
LAPS_TO_WAIT = 5

# Track statuses in descending order of severity. Each maps to:
# severity, whether a low-cost pit window is open, advice, opportunity, hazard.
TRACK_STATUS_ADVICE = {
    "red_flag": ("Critical", True, "Pit now", "Tires can be changed at no cost", None),
    "safety_car": (
        "Significant",
        True,
        "Pit now",
        "A stop costs little",
        "a busy pit lane",
    ),
    "virtual_safety_car": (
        "Significant",
        True,
        "Pit now",
        "A stop costs less",
        "an early restart",
    ),
    "yellow": ("Minor", False, "Wait for SC", None, "a safety car"),
    "clear": ("Normal", False, "Pit on schedule", None, None),
}
TRACK_STATUS_FIELDS = (
    "severity",
    "pit_window_open",
    "control_advice",
    "opportunity",
    "hazard",
)


def race_control(flags: Column) -> dict[str, Column]:
    """Return the most severe active track status as `situation`, with its `TRACK_STATUS_FIELDS`."""
    track_status = (
        when(flags["red_flag"], "red_flag")
        .when(flags["safety_car"], "safety_car")
        .when(flags["virtual_safety_car"], "virtual_safety_car")
        .when(size(flags["yellow_flags"]) > 0, "yellow")
        .otherwise("clear")
    )
    status_names = lit(list(TRACK_STATUS_ADVICE))
    columns = {"situation": track_status}
    for field, values in zip(TRACK_STATUS_FIELDS, zip(*TRACK_STATUS_ADVICE.values())):
        columns[field] = map_from_arrays(status_names, lit(list(values)))[track_status]
    return columns


def classify_urgency(gap: Column, threshold: float) -> Column:
    """Return 'High' for a gap below `threshold`, 'Low' for null (no rival), else 'Medium'."""
    return (
        when(gap < threshold, "High").when(gap.isNotNull(), "Medium").otherwise("Low")
    )


def assess_threats(
    rivals: Column, position: Column, tire_age: Column, lap: Column
) -> dict[str, Column]:
    """Identify the main threat, undercut opportunity and undercut risk in an array of rivals."""

    def is_in_range(rival: Column) -> Column:
        return (F.abs(rival.gap_to_us) < RIVAL_RANGE_S) & ~holds(
            rival.position == position
        )

    nearby = F.filter(rivals, is_in_range)
    ahead = F.filter(nearby, lambda rival: rival.gap_to_us > 0)
    behind = F.filter(nearby, lambda rival: rival.gap_to_us < 0)
    age = tire_age.cast("bigint")
    target = get(
        F.filter(ahead, lambda rival: rival.tire_age > age + TIRE_AGE_ADVANTAGE_LAPS), 0
    )
    chaser = get(
        F.filter(behind, lambda rival: rival.tire_age < age - TIRE_AGE_ADVANTAGE_LAPS),
        0,
    )
    return {
        "main_threat": coalesce(_nearest_rival(ahead), _nearest_rival(behind))[
            "driver"
        ],
        "undercut_target": target["driver"],
        "feasibility": classify_urgency(target["gap_to_us"], EASY_UNDERCUT_GAP_S),
        "rival_advice": when(target.isNotNull(), "Pit early").otherwise(
            "Pit on schedule"
        ),
        "undercut_by_lap": when(
            target.isNotNull(), try_add(lap, lit(UNDERCUT_WITHIN_LAPS))
        ),
        "risk_driver": chaser["driver"],
        "risk_level": classify_urgency(-chaser["gap_to_us"], HIGH_RISK_GAP_S),
        "expected_pit_lap": when(
            chaser.isNotNull(), try_add(lap, lit(RIVAL_STOPS_IN_LAPS))
        ),
    }


def build_vote_rules() -> dict[str, list[tuple[str, int, Column]]]:
    """Return the (name, weight, condition) rules for `pit_votes` and `stay_votes`."""
    should_pit = holds(col("should_pit"))
    tire_advice = col("tire_advice")
    return {
        "pit_votes": [
            ("the pit score", 2, should_pit),
            ("the tires", 1, tire_advice == "Pit now"),
            ("an undercut chance", 1, col("rival_advice") == "Pit early"),
            ("a small gap to its target", 1, col("feasibility") == "High"),
            ("race control", 3, col("pit_window_open")),
        ],
        "stay_votes": [
            ("the pit score", 2, ~should_pit),
            ("the tires", 1, tire_advice == "Can extend"),
        ],
    }


def tally_votes() -> dict[str, Column]:
    """Compute `pit_votes` and `stay_votes` from `should_pit` and tire, rival and flag advice."""
    return {
        column_name: sum(
            when(condition, weight).otherwise(0) for _, weight, condition in rules
        )
        for column_name, rules in build_vote_rules().items()
    }


def verdict(
    pit_votes: Column, stay_votes: Column, compound: Column
) -> dict[str, Column]:
    """`decision`, `target_tire`, `laps_to_wait` and `confidence`. A tie keeps the car out."""
    should_pit = pit_votes > stay_votes
    next_compound = when(compound == "MEDIUM", "HARD").otherwise("MEDIUM")
    return {
        "decision": when(should_pit, "PIT_NOW").otherwise("STAY_OUT"),
        "target_tire": when(should_pit, next_compound).otherwise(compound),
        "laps_to_wait": when(~should_pit, LAPS_TO_WAIT),
        "confidence": greatest(pit_votes, stay_votes) / (pit_votes + stay_votes),
    }


def _nearest_rival(rivals: Column) -> Column:
    """Return the rival with the smallest absolute gap, breaking ties by array order."""

    def to_sort_key(rival: Column, index: Column) -> Column:
        abs_gap = F.abs(rival.gap_to_us)
        return struct(
            abs_gap.alias("gap"), index.alias("place"), rival.driver.alias("driver")
        )

    return array_min(transform(rivals, to_sort_key))
