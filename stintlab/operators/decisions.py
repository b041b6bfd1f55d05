"""Pit decisions for race states. No step shuffles, so all of them also work on streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stintlab.functions import pit_wall, tires

VERDICT_COLUMNS = ["decision", "target_tire", "laps_to_wait", "confidence"]


def with_tire_condition(states: DataFrame) -> DataFrame:
    """Add the columns of `tires.assess_tire_condition`."""
    return states.withColumns(tires.assess_tire_condition(states.tire, states.fuel))


def with_race_control(states: DataFrame) -> DataFrame:
    """Add the columns of `pit_wall.race_control`."""
    return states.withColumns(pit_wall.race_control(states.race_control))


def with_threats(states: DataFrame) -> DataFrame:
    """Add the columns of `pit_wall.assess_threats` for each state's rivals."""
    return states.withColumns(
        pit_wall.assess_threats(
            states.rivals, states.position, states.tire.age, states.current_lap
        )
    )


def with_pit_call(states: DataFrame, probability_col: str = "pit_score") -> DataFrame:
    """Add the columns of `tires.recommend_pit_stop`, using `probability_col` as pit probability."""
    tire = states.tire
    return states.withColumns(
        tires.recommend_pit_stop(
            states[probability_col], tire.compound, tire.age, tire.degradation_rate
        )
    )


def with_advice(states: DataFrame) -> DataFrame:
    """Add the tire condition, rival threat and race control columns."""
    return with_race_control(with_threats(with_tire_condition(states)))


def with_vote(states_with_advice: DataFrame, probability_col: str) -> DataFrame:
    """Add the pit recommendation, vote tallies and `VERDICT_COLUMNS` to `with_advice` rows."""
    with_tallies = with_pit_call(states_with_advice, probability_col).withColumns(
        pit_wall.tally_votes()
    )
    return with_tallies.withColumns(
        pit_wall.verdict(col("pit_votes"), col("stay_votes"), col("tire.compound"))
    )


def with_decision(states: DataFrame) -> DataFrame:
    """Run the full decision pipeline using each state's logged `pit_score`."""
    return with_vote(with_advice(states), "pit_score")
