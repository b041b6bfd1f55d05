"""Model serving jobs that score requests and race states.

Jobs take the directories of saved models. If a directory is not provided, the model is first
trained on the same tables, which takes far longer than inference. `forecaster_dir` may contain a
forecaster of any model family and sequence length, from any training, selection or tuning job.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, row_number, size, transform

from stintlab.functions.numbers import ms_to_seconds
from stintlab.keys import LAP_KEYS, SESSION_KEYS, lap_ordered_window
from stintlab.models import strategy
from stintlab.models.forecasters import Forecaster
from stintlab.operators import forecasts, lookups, narration, requests, styles, training
from stintlab.operators.decisions import VERDICT_COLUMNS
from stintlab.operators.skew import join_requests, semi_join_on_keys
from stintlab.plans import inputs
from stintlab.plans.experiments import saved_tree_forecaster
from stintlab.plans.requests import (
    build_pit_evidence,
    build_undercut_evidence,
    read_driver_pair_laps,
    quarantine,
    requested_stint_wear,
)
from stintlab.plans.training import (
    load_training_laps,
    load_or_train_classifier,
    load_or_train_forecaster,
)
from stintlab.sources.tables import Tables, racing_laps
from stintlab.sources.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)


def score_pit_probability(
    spark: SparkSession, data_dir: str, classifier_dir: str | None = None
) -> DataFrame:
    """Return the classifier's prediction and features for the lap in each probability request."""
    tables = Tables(spark, data_dir)
    requests_df = inputs.read_view_requests(tables, "probability")
    laps = semi_join_on_keys(tables.read("laps"), requests_df, SESSION_KEYS)
    laps = materialize(racing_laps(laps, "clock_ms", "compound", "tire_age"))
    resolved_requests = materialize(lookups.resolve_lap_number(requests_df, laps))
    lap_features = training.build_scoring_features(
        resolved_requests, laps, tables.read("weather")
    )
    features = join_requests(resolved_requests, lap_features, LAP_KEYS)
    return strategy.with_pit_call(
        features, load_or_train_classifier(tables, classifier_dir)
    ).select(
        *(
            "request_id",
            "lap_number",
            "compound",
            "tire_age",
            "lap_time_s",
            "race_progress",
        ),
        *("position", "track_temp", "air_temp", "degradation_rate"),
        _scored_flag(),
        *("pit_probability", "threshold", "should_pit", "confidence"),
    )


def predict_next_lap(
    spark: SparkSession, data_dir: str, forecaster_dir: str | None = None
) -> DataFrame:
    """Predict the current lap's time for each valid pit request from the preceding laps.

    The prediction is null if there are fewer laps than the forecaster requires (ten by default).
    """
    forecaster, requests_df = _load_forecaster_and_requests(
        Tables(spark, data_dir), forecaster_dir
    )
    requests_df = requests_df.withColumn(
        "history", transform("earlier_laps_ms", lambda ms: ms_to_seconds(ms))
    )
    return forecaster.with_next_lap(requests_df).select(
        "request_id", size("history").alias("earlier_laps"), "last_lap_s", "predicted_s"
    )


def forecast_stints(
    spark: SparkSession, data_dir: str, forecaster_dir: str | None = None
) -> DataFrame:
    """Forecast lap times on a new set of tires, up to twenty laps ahead of each pit request."""
    forecaster, requests_df = _load_forecaster_and_requests(
        Tables(spark, data_dir), forecaster_dir
    )
    forecastable = requests_df.filter(forecasts.is_forecastable()).withColumnRenamed(
        "last_lap_s", "baseline_s"
    )
    times_ms = forecasts.to_milliseconds(col("times"))
    return forecasts.by_step(forecaster.with_stint(forecastable), times_ms).select(
        *("request_id", "step", "lap_number"),
        col("step").alias("tire_age"),
        "baseline_s",
        ms_to_seconds("predicted").alias("predicted_s"),
    )


def recursive_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast stints with a hand-checkable model: three coefficients per race and compound."""
    tables = Tables(spark, data_dir)
    coefficients = forecasts.fit_lap_to_lap(
        training.drop_outliers(inputs.read_race_laps(tables))
    )
    requests_df = join_requests(
        build_pit_evidence(tables).filter(forecasts.is_forecastable()),
        coefficients.withColumnRenamed("compound", "current_compound"),
        ["session_id", "current_compound"],
        "left",
    )
    predicted_times = forecasts.forecast(forecasts.lap_to_lap, col("last_lap_s"))
    return forecasts.by_step(requests_df, predicted_times).selectExpr(
        *("request_id", "step", "lap_number"),
        "if(a IS NULL, 'fallback', 'fitted') AS method",
        "predicted AS predicted_s",
    )


def compare_forecasts(
    spark: SparkSession,
    data_dir: str,
    forecaster_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend pushing or saving the tires after each pit request by forecasting both scenarios.

    Both predicted times and their difference for every lap are written to `output_dir/laps`.
    """
    forecaster, requests_df = _load_forecaster_and_requests(
        Tables(spark, data_dir), forecaster_dir
    )
    laps = forecaster.base_and_push_laps(
        requests_df.filter(forecasts.is_forecastable())
    )
    output_path = resolve_output_folder(spark, output_dir, "compare_forecasts")
    return forecasts.weigh_push(overwrite_table(laps, f"{output_path}/laps"))


def tree_stint_scenarios(
    spark: SparkSession, data_dir: str, forecaster_dir: str | None = None
) -> DataFrame:
    """Forecast each requested stint lap by lap, at base and push pace, using boosted trees.

    The model is nonlinear, so unlike with a linear forecast the recommendation varies between
    requests. Each request's recommendation is repeated on all of its laps.
    """
    tables = Tables(spark, data_dir)
    model = saved_tree_forecaster(tables, forecaster_dir)
    forecastable = build_pit_evidence(tables).filter(forecasts.is_forecastable())
    requests_df = strategy.with_forecast_inputs(
        forecastable, tables.read("race_sessions"), model.codes
    )
    laps = materialize(model.base_and_push_laps(requests_df))
    step = row_number().over(lap_ordered_window(["request_id"]))
    return laps.join(
        forecasts.weigh_push(laps).drop("baseline_s"), "request_id"
    ).select(
        *("request_id", step.alias("step"), "lap_number", step.alias("tire_age")),
        *("baseline_s", "base_s", "push_s", "delta_s"),
        *("loss_delta_s", "base_cliff_lap", "push_cliff_lap", "recommendation"),
    )


def recommend_pit_strategy(
    spark: SparkSession,
    data_dir: str,
    classifier_dir: str | None = None,
    forecaster_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the pit window, stint forecast and pit decision for each valid pit request.

    Invalid requests are written to `output_dir/quarantine` with their rule violations.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "recommend_pit_strategy")
    quarantine(tables.read("pit_requests"), requests.PIT_RULES, output_path)
    return _build_recommendations(tables, classifier_dir, forecaster_dir).select(
        "request_id",
        "status",
        "window_start",
        "window_end",
        *strategy.RECOMMENDATION_COLUMNS,
    )


def decide_race_strategy(
    spark: SparkSession, data_dir: str, classifier_dir: str | None = None
) -> DataFrame:
    """Return the strategy decision for each race state, using the classifier as one of the votes."""
    tables = Tables(spark, data_dir)
    decisions = strategy.decide_states(
        tables.read("race_states"),
        inputs.read_race_laps(tables, temperatures=True),
        load_or_train_classifier(tables, classifier_dir),
    )
    advice_columns = [
        "tire_advice",
        "rival_advice",
        "pit_window_open",
        "pit_probability",
    ]
    return decisions.select(
        "state_id", _scored_flag(), *advice_columns, *VERDICT_COLUMNS
    ).distinct()


def narrate_strategy_advice(
    spark: SparkSession,
    data_dir: str,
    classifier_dir: str | None = None,
    forecaster_dir: str | None = None,
) -> DataFrame:
    """Render advice text for each pit, stint, undercut and head-to-head request that has evidence.

    Returns one row per `topic` and `request_id`, with a `headline` and the supporting `advice`.
    """
    tables = Tables(spark, data_dir)
    compare_requests = inputs.read_view_requests(tables, "compare")
    metrics = styles.compute_style_metrics(
        read_driver_pair_laps(tables, compare_requests, "other_driver")
    )
    pairs = styles.label_pairs(compare_requests, metrics)
    advice_by_topic = {
        "pit": narration.render_pit_advice(
            _build_recommendations(tables, classifier_dir, forecaster_dir)
        ),
        "stint": narration.render_stint_advice(requested_stint_wear(tables)),
        "undercut": narration.render_undercut_advice(build_undercut_evidence(tables)),
        "style": narration.render_style_advice(pairs),
    }
    advice_dfs = [
        df.select(lit(topic).alias("topic"), "request_id", "headline", "advice")
        for topic, df in advice_by_topic.items()
    ]
    return reduce(lambda acc, df: acc.union(df), advice_dfs)


def _load_forecaster_and_requests(
    tables: Tables, forecaster_dir: str | None, laps: DataFrame | None = None
) -> tuple[Forecaster, DataFrame]:
    forecaster = load_or_train_forecaster(tables, forecaster_dir, laps)
    evidence = build_pit_evidence(tables)
    sessions = tables.read("race_sessions")
    return forecaster, strategy.with_forecast_inputs(
        evidence, sessions, forecaster.codes
    )


def _build_recommendations(
    tables: Tables, classifier_dir: str | None, forecaster_dir: str | None
) -> DataFrame:
    # If both models need training, materialize the race laps once and share them.
    laps = (
        None
        if classifier_dir or forecaster_dir
        else materialize(load_training_laps(tables))
    )
    forecaster, requests_df = _load_forecaster_and_requests(
        tables, forecaster_dir, laps
    )
    return strategy.recommend(
        requests_df, forecaster, load_or_train_classifier(tables, classifier_dir, laps)
    )


def _scored_flag() -> Column:
    return col("pit_probability").isNotNull().alias("scored")
