"""Driving style classification from pace and tire wear deltas (seconds per lap).

A negative `pace_delta` is faster, and a positive `wear_delta` means more tire wear.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

from stintlab.functions.laps import PIT_LOSS_S
from stintlab.functions.numbers import TOLERANCE

# Style comparisons assume this race length, and that extra wear costs half a pit stop.
RACE_LAPS = 50
WEAR_COST_S = round(PIT_LOSS_S / 2)


def classify_style_vs_field(pace_delta: Column, wear_delta: Column) -> Column:
    """Classify a driver's style from their deltas to the session means."""
    pace_threshold = 0.5 + TOLERANCE
    wear_threshold = 0.01 + TOLERANCE
    return (
        when(
            (pace_delta < -pace_threshold) & (wear_delta > wear_threshold), "Aggressive"
        )
        .when(
            (pace_delta > pace_threshold) & (wear_delta < -wear_threshold),
            "Conservative",
        )
        .otherwise("Balanced")
    )


def classify_style_vs_driver(pace_delta: Column, wear_delta: Column) -> Column:
    """Classify a driver's style from their deltas to another driver."""
    is_faster = pace_delta < -0.5
    is_slower = pace_delta > 0.5
    return (
        when(is_faster & (wear_delta > 0.02), "Aggressive (Fast but hard on tires)")
        .when(is_faster, "Aggressive (Fast and tire-friendly)")
        .when(is_slower & (wear_delta < -0.02), "Conservative (Slow but tire-saving)")
        .when(is_slower, "Conservative (Slow pace)")
        .otherwise("Balanced")
    )


def reading(pace_delta: Column, wear_delta: Column) -> Column:
    """Return the one-word dashboard label for a driver pair, using tighter thresholds."""
    return (
        when((pace_delta < -0.3) & (wear_delta > 0.015), "Aggressive")
        .when(pace_delta < -0.3, "Optimal")
        .when((pace_delta > 0.3) & (wear_delta < -0.015), "Conservative")
        .when((pace_delta > 0) & (wear_delta > 0), "Struggling")
        .otherwise("Balanced")
    )


def badges(pace_delta: Column, wear_delta: Column) -> Column:
    """Return the dashboard badges for both drivers in a pair, formatted as 'first/second'."""
    return (
        when((pace_delta < -0.3) & (wear_delta > 0.015), "Aggressive/Conservative")
        .when(pace_delta < -0.3, "Optimal/Sub-optimal")
        .when((pace_delta > 0.3) & (wear_delta > 0), "Struggling/Optimal")
        .otherwise("Conservative/Balanced")
    )


def estimate_strategy_impact(
    pace_delta: Column, wear_delta: Column
) -> dict[str, Column]:
    """Estimate the impact of a style difference over a full race. Inputs must be exact decimals.

    `net_advantage_s` subtracts the cost of extra wear, which biases it toward the driver with
    more wear; it is the established metric and determines `verdict`. `race_time_delta_s` adds
    the cost and is the actual time gained or lost.
    """
    has_more_wear = wear_delta > 0
    wear_cost = when(has_more_wear, WEAR_COST_S).otherwise(0)
    net = RACE_LAPS * pace_delta - wear_cost
    return {
        "pit_shift_laps": floor(F.abs(wear_delta) * 100).cast("int"),
        "pit_direction": when(has_more_wear, "earlier").otherwise("later"),
        "pit_cost_s": wear_cost.cast("double"),
        "net_advantage_s": net.cast("double"),
        "verdict": when(net < 0, "Aggressive style wins").otherwise(
            "Conservative style wins"
        ),
        "race_time_delta_s": (RACE_LAPS * pace_delta + wear_cost).cast("double"),
    }
