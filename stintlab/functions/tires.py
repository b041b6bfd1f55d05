"""Tire heuristics based on compound and age."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    exists,
    greatest,
    least,
    lit,
    try_element_at,
    when,
)

from stintlab.functions.numbers import as_column, holds, nan_to_null

DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
WET_COMPOUNDS = ("INTERMEDIATE", "WET")

# Per compound: tire life in laps, the age at which pit probability starts to rise, and the
# number of laps over which it ramps up.
TIRE_LIFE_LAPS = {"SOFT": 18, "MEDIUM": 25, "HARD": 35}
PIT_RAMP_START_AGE = {"SOFT": 15, "MEDIUM": 20, "HARD": 30}
PIT_RAMP_LAPS = {"SOFT": 10, "MEDIUM": 15, "HARD": 20}
MAX_HEURISTIC_PROBABILITY = 0.9
LAPS_BEFORE_CLIFF = 2
HEALTH_LOST_PER_LAP = 4.0

OVERHEATING_C = 110
CRITICAL_FUEL_LAPS = 5


def is_dry(compound: Column | str = "compound") -> Column:
    """Return whether the compound exactly matches one of `DRY_COMPOUNDS`."""
    return as_column(compound).isin(*DRY_COMPOUNDS)


def is_wet(compound: Column | str = "compound") -> Column:
    """Return whether the compound exactly matches one of `WET_COMPOUNDS`."""
    return as_column(compound).isin(*WET_COMPOUNDS)


def forecast_tire_life(compound: Column, age: Column, lap: Column) -> dict[str, Column]:
    """Estimate `cliff_lap`, `pit_lap`, `pit_probability` and `tire_health`; null if `age` is null."""
    laps_left = greatest(_lookup_by_compound(compound, TIRE_LIFE_LAPS) - age, lit(0))
    laps_into_ramp = age - _lookup_by_compound(compound, PIT_RAMP_START_AGE)
    ramp = greatest(
        laps_into_ramp / _lookup_by_compound(compound, PIT_RAMP_LAPS), lit(0.0)
    )
    estimates = {
        "cliff_lap": lap + laps_left,
        "pit_lap": lap + laps_left - LAPS_BEFORE_CLIFF,
        "pit_probability": least(ramp, lit(MAX_HEURISTIC_PROBABILITY)),
        "tire_health": greatest(100 - HEALTH_LOST_PER_LAP * age, lit(0.0)),
    }
    has_age = age.isNotNull()
    return {name: when(has_age, estimate) for name, estimate in estimates.items()}


def assess_tire_condition(tire: Column, fuel: Column) -> dict[str, Column]:
    """Return `condition_score` (1 to 10), `cliff_risk`, `tire_advice`, and fuel and heat flags."""
    compound, age = tire["compound"], tire["age"]
    score = greatest(10 - age / 3, lit(1.0))
    high_risk = age > _lookup_by_compound(compound, {"SOFT": 15, "MEDIUM": 20})
    medium_risk = age > _lookup_by_compound(compound, {"HARD": 30})
    risk = when(high_risk, "High").when(medium_risk, "Medium").otherwise("Low")
    advice = (
        when(high_risk | (score < 4), "Pit now")
        .when(medium_risk | (score < 6), "Monitor closely")
        .otherwise("Can extend")
    )
    is_overheating = exists(
        tire["temperatures"], lambda temp: nan_to_null(temp) > OVERHEATING_C
    )
    has_age = age.isNotNull()
    return {
        "condition_score": when(has_age, F.round(score, 1)),
        "cliff_risk": when(has_age, risk),
        "tire_advice": when(has_age, advice),
        "fuel_critical": fuel["laps_remaining_on_fuel"] < CRITICAL_FUEL_LAPS,
        "overheating": holds(is_overheating),
    }


def recommend_pit_stop(
    probability: Column,
    compound: Column,
    age: Column,
    degradation: Column,
    default: float = 0.35,
) -> dict[str, Column]:
    """Return `threshold`, `should_pit` and `confidence`. Worn tires use a lower threshold."""
    is_worn = age > _lookup_by_compound(
        compound, {"SOFT": 15, "MEDIUM": 17, "HARD": 25}
    )
    is_degrading = (compound == "MEDIUM") & (nan_to_null(degradation) > 0.07)
    worn_threshold = _lookup_by_compound(
        compound, {"SOFT": 0.25, "MEDIUM": 0.30, "HARD": 0.35}
    )
    fresh_threshold = _lookup_by_compound(
        compound, {"SOFT": 0.35, "MEDIUM": 0.40, "HARD": 0.40}
    )
    threshold = coalesce(
        when(is_worn & is_degrading, 0.25).when(is_worn, worn_threshold),
        fresh_threshold,
        lit(default),
    )
    clean_probability = nan_to_null(probability)
    return {
        "threshold": threshold,
        "should_pit": clean_probability >= threshold,
        "confidence": greatest(clean_probability, 1 - clean_probability),
    }


def _lookup_by_compound(compound: Column, values: Mapping[str, float]) -> Column:
    """Look up the compound in `values`, returning null if it is missing."""
    entries = [lit(item) for entry in values.items() for item in entry]
    return try_element_at(create_map(*entries), compound)
