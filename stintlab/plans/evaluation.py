"""Jobs that evaluate the model baselines: the previous-lap forecast and logged pit scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stintlab.keys import DRIVER_KEYS, LAP_KEYS
from stintlab.operators import metrics, training
from stintlab.operators.distributions import (
    OVERALL_LABEL,
    add_overall_group,
    approx_quantiles,
    compute_histograms,
)
from stintlab.operators.skew import join_sessions
from stintlab.plans import inputs
from stintlab.sources.tables import Tables
from stintlab.sources.workspace import materialize, create_small_df

ERROR_BINS = 50


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the previous-lap baseline forecast for each dry race lap."""
    laps = inputs.read_race_laps(Tables(spark, data_dir))
    return metrics.with_errors(training.predict_from_previous_lap(laps))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the previous-lap baseline, per compound and for 'ALL'."""
    errors = add_overall_group(
        materialize(prediction_errors(spark, data_dir).drop(*LAP_KEYS)), "compound"
    )
    # A row of nulls affects no metric, but keeps the 'ALL' group in the result for empty input.
    placeholder = create_small_df(
        spark, [{"compound": OVERALL_LABEL}], "compound string"
    )
    return metrics.compute_regression_metrics(
        errors.unionByName(placeholder, True), ["compound"]
    )


def prediction_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of signed prediction errors to reveal bias and long tails."""
    errors = materialize(prediction_errors(spark, data_dir).select("error_s"))
    histogram = compute_histograms(errors, [], {"error_s": ERROR_BINS})
    return histogram.drop("feature").withColumnRenamed("count", "predictions")


def prediction_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate absolute error quantiles per season and overall in a single pass."""
    sessions = Tables(spark, data_dir).read("race_sessions")
    seasons = sessions.selectExpr("session_id", "season AS scope")
    errors = add_overall_group(
        join_sessions(prediction_errors(spark, data_dir), seasons), "scope"
    )
    return errors.groupBy("scope").agg(
        count("*").alias("predictions"),
        F.max("abs_error_s").alias("max_ae"),
        *approx_quantiles("abs_error_s", metrics.ERROR_QUANTILES | {"p99_ae": 0.99}),
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the logged pit scores against actual pit stops."""
    return metrics.compute_classification_metrics(
        _load_labeled_scores(spark, data_dir), "pit_score"
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves, with their AUCs, for the logged pit scores."""
    label_counts = metrics.count_labels_by_score(
        _load_labeled_scores(spark, data_dir), "pit_score"
    )
    points = metrics.compute_curve_points(materialize(label_counts))
    aucs = metrics.compute_auc(points).first().asDict()
    return points.drop("roc_strip", "pr_strip").withColumns(
        {name: lit(auc).cast("double") for name, auc in aucs.items()}
    )


def _load_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    scores = (
        tables.read("race_states")
        .filter("pit_score IS NOT NULL AND NOT isnan(pit_score)")
        .selectExpr("state_id", *DRIVER_KEYS, "current_lap AS lap_number", "pit_score")
        .distinct()
    )
    return scores.join(
        training.build_pit_labels(inputs.read_race_laps(tables)), LAP_KEYS
    )
