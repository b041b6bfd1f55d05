"""Strategy recommendations that combine the trained models with the pit wall rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from stintlab.functions import tires
from stintlab.functions.laps import DEFAULT_LAP_TIME_S, DEFAULT_TEMPERATURES, race_name
from stintlab.keys import LAP_KEYS, SESSION_KEYS
from stintlab.models.forecasters import Forecaster
from stintlab.models.pit_classifier import PitClassifier
from stintlab.operators import decisions, encoding, forecasts
from stintlab.operators.skew import join_requests

RECOMMENDATION_COLUMNS = [
    "forecast_laps",
    "forecast_degradation",
    "total_loss_s",
    "degradation_rate",
    "pit_probability",
    "threshold",
    "should_pit",
]


def with_pit_call(features: DataFrame, classifier: PitClassifier) -> DataFrame:
    """Add the classifier's `pit_probability` and the columns of `tires.recommend_pit_stop`."""
    input_cols = ("pit_probability", "compound", "tire_age", "degradation_rate")
    return classifier.score(features).withColumns(
        tires.recommend_pit_stop(*map(col, input_cols))
    )


def with_forecast_inputs(
    requests: DataFrame, sessions: DataFrame, codes: DataFrame
) -> DataFrame:
    """Encode each pit request's compound, driver and race using a forecaster's `codes`."""
    races = sessions.select("session_id", race_name().alias("race"))
    with_race = join_requests(requests, races, SESSION_KEYS, "left")
    with_compound = with_race.withColumn("compound", col("current_compound"))
    return encoding.with_codes(with_compound, codes, spread_by=["request_id"])


def recommend(
    requests: DataFrame, forecaster: Forecaster, classifier: PitClassifier
) -> DataFrame:
    """Add `RECOMMENDATION_COLUMNS` to `with_forecast_inputs` rows; null for drivers without data.

    The classifier uses the forecast degradation, or the recent trend if that is null or zero.
    """
    baseline = col("last_lap_s")
    horizon = when(forecasts.is_forecastable(), col("horizon")).otherwise(0)
    forecast = (
        forecaster.with_stint(
            requests.withColumns({"baseline_s": baseline, "horizon": horizon})
        )
        .withColumn("forecast_ms", forecasts.to_milliseconds(col("times")))
        .withColumns(forecasts.forecast_summary(col("forecast_ms"), baseline))
    )
    features = forecast.withColumns(
        {
            "lap_number": col("current_lap"),
            "race_progress": col("current_lap") / col("total_laps"),
            "degradation_rate": expr(
                "coalesce(nullif(forecast_degradation, 0), trend)"
            ),
            "lap_time_s": baseline,
        }
    )
    has_data = col("status") == "ok"
    return with_pit_call(features, classifier).withColumns(
        {name: when(has_data, col(name)) for name in RECOMMENDATION_COLUMNS}
    )


def decide_states(
    states: DataFrame, laps: DataFrame, classifier: PitClassifier
) -> DataFrame:
    """Add a decision per race state, using the classifier's probability, not the logged score.

    Lap time and temperatures come from the matching training lap, falling back to the defaults.
    A state that cannot be scored gets a null probability and is decided by the remaining votes.
    """
    defaults = {"lap_time_s": DEFAULT_LAP_TIME_S} | DEFAULT_TEMPERATURES
    # Compute the advice first so that the rivals arrays need not pass through the join.
    features = (
        decisions.with_advice(states)
        .selectExpr(
            "*",
            "current_lap AS lap_number",
            "tire.age AS tire_age",
            "tire.compound AS compound",
            "tire.degradation_rate AS degradation_rate",
            "if(total_laps > 0, try_divide(current_lap, total_laps), NULL) AS race_progress",
        )
        .join(laps.select(*LAP_KEYS, *defaults), LAP_KEYS, "left")
    )
    return decisions.with_vote(
        classifier.score(features.fillna(defaults)), "pit_probability"
    )
