"""Tests for model training, persistence and serving. The tests share one training run."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stintlab.keys import LAP_KEYS
from stintlab.models.boosted_trees import find_best_round, spread
from stintlab.models.registry import ModelRegistry
from stintlab.plans import serving, training
from stintlab.plans.datasets_sql import PIT_FEATURES_SQL
from stintlab.plans.decisions_sql import STRATEGY_VOTES_SQL, TIRE_CONDITION_SQL
from tests.support import REQUESTS_SQL, append_input_file, roc_auc, run_sql


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    """Train and register the models, returning the metrics by name and the registry."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    rows = training.train_and_register_models(
        spark, str(data_root / "sf0.01"), model_dir
    ).collect()
    return {row.metric: row.value for row in rows}, ModelRegistry(
        spark, f"{model_dir}/registry"
    )


@pytest.fixture(scope="module")
def classifier_dir(trained):
    return trained[1].latest_location("pit_classifier")


@pytest.fixture(scope="module")
def forecaster_dir(trained):
    return trained[1].latest_location("lap_forecaster")


@pytest.fixture(scope="module")
def requests(odd_data):
    return {
        row["request_id"]: row for row in run_sql(REQUESTS_SQL, odd_data).to_pylist()
    }


@pytest.fixture(scope="module")
def examples(spark, odd_data):
    features = spark.createDataFrame(run_sql(PIT_FEATURES_SQL, odd_data))
    return features.selectExpr(
        "*", "if(lap_number % 5 = 0, 'validation', 'train') AS split"
    )


def log_loss(scored) -> float:
    likelihood = np.where(
        scored.should_pit, scored.pit_probability, 1 - scored.pit_probability
    )
    return -np.log(likelihood).mean()


def rmse(pdf, column: str) -> float:
    return float(np.sqrt(((pdf[column] - pdf.target_s) ** 2).mean()))


def test_classifier_beats_tire_age_baseline_on_held_out_laps(
    spark, data_root, trained, classifier_dir
):
    features = run_sql(PIT_FEATURES_SQL, data_root / "sf0.01").to_pandas()
    scored = spark.read.parquet(f"{classifier_dir}/predictions").toArrow().to_pandas()
    assert len(scored) == len(features) and scored.pit_probability.between(0, 1).all()
    for _, group in scored.groupby("should_pit"):
        assert abs((group.split == "train").sum() - 0.7 * len(group)) <= 1
    test = scored[scored.split == "test"].merge(
        features[[*LAP_KEYS, "tire_age"]], on=LAP_KEYS
    )
    auc = roc_auc(test.should_pit, test.pit_probability)
    assert auc == pytest.approx(trained[0]["roc_auc"])
    assert auc > max(0.9, roc_auc(test.should_pit, test.tire_age))


def test_forecaster_beats_naive_baseline_on_held_out_drivers(
    spark, trained, forecaster_dir
):
    test = (
        spark.read.parquet(f"{forecaster_dir}/predictions")
        .where("split = 'test'")
        .toPandas()
    )
    assert rmse(test, "predicted_s") == pytest.approx(trained[0]["rmse"])
    assert rmse(test, "predicted_s") < rmse(test, "naive_s")


def test_stint_forecaster_beats_naive_baseline(spark, data_root):
    scored = (
        training.train_stint_forecaster(spark, str(data_root / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    for _, race in scored.groupby("session_id"):
        assert abs((race.split == "validation").sum() - 0.16 * len(race)) <= 1
    test = scored[scored.split == "test"]
    assert rmse(test, "predicted_s") < rmse(test, "naive_s")


@pytest.mark.parametrize(
    "table, column",
    [("laps", "stint"), ("laps", "tire_age"), ("weather", "track_temp")],
)
def test_missing_column_error_names_table_and_column(
    spark, odd_data, tmp_path, table, column
):
    for name in training.REQUIRED_COLUMNS:
        source = pq.read_table(f"{odd_data}/{name}.parquet")
        append_input_file(
            tmp_path, name, source.drop_columns([column] if name == table else [])
        )
    for job in (training.train_pit_classifier, training.train_lap_forecaster):
        with pytest.raises(ValueError, match=f"{table}.*{column}"):
            job(spark, str(tmp_path))


def test_early_stopping_patience_is_ten_rounds():
    assert find_best_round([5.0, *[5.0] * 9, 5 - 1e-15, 6.0]) == 11
    assert find_best_round([5.0, *[5.0] * 10, 1.0, 0.5]) == 1


def test_examples_are_distributed_across_partitions(examples):
    sizes = (
        spread(examples)
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
        .value_counts()
    )
    assert sizes.max() < 0.7 * sizes.sum()


def test_training_stops_early_and_keeps_best_round(spark, odd_data, tmp_path):
    curve = training.pit_learning_curve(spark, odd_data, str(tmp_path)).collect()
    best = min(curve, key=lambda row: row.validation_loss)
    assert [row for row in curve if row.is_best] == [best]
    assert [row.trees for row in curve] == list(range(1, min(200, best.trees + 10) + 1))
    scored = spark.read.parquet(str(tmp_path / "predictions")).toPandas()
    assert log_loss(scored) == pytest.approx(best.validation_loss)
    report = dict(spark.read.json(str(tmp_path / "report")).collect())
    assert report["roc_auc"] == pytest.approx(
        roc_auc(scored.should_pit, scored.pit_probability)
    )


def test_forecaster_trained_on_saved_dataset_beats_naive_baseline(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    output_dir = str(tmp_path)
    scored = training.evaluate_saved_forecaster(
        spark, data_dir, output_dir=output_dir
    ).toPandas()
    test = scored[scored.split == "test"].rename(columns={"actual_s": "target_s"})
    assert scored.predicted_s.notna().all() and rmse(test, "predicted_s") < rmse(
        test, "naive_s"
    )
    [report] = spark.read.json(f"{output_dir}/report").where("split = 'test'").collect()
    assert report.predictions == len(test)
    assert report.rmse == pytest.approx(rmse(test, "predicted_s"))


def test_registry_keeps_earlier_versions(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    for run in ("first", "second"):
        registry.register("model", str(tmp_path / run), {"mae": None}, 1)
    assert sorted(row.model_version for row in registry.entries().collect()) == [1, 2]
    assert registry.latest_location("model") == str(tmp_path / "second")


def test_feature_importances_sum_to_one(spark, odd_data, classifier_dir):
    rows = training.pit_feature_importance(spark, odd_data, classifier_dir).collect()
    importances = [
        row.importance for row in sorted(rows, key=lambda row: row.importance_rank)
    ]
    assert len(importances) == 9 and importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)


def test_strategy_decisions_use_predicted_pit_probability(
    spark, odd_data, classifier_dir
):
    rows = serving.decide_race_strategy(spark, odd_data, classifier_dir).collect()
    tires = run_sql(TIRE_CONDITION_SQL, odd_data).to_pylist()
    advice = sorted((row.state_id, row.tire_advice) for row in rows)
    assert advice == sorted((row["state_id"], row["tire_advice"]) for row in tires)
    assert {row.decision for row in rows} == {"PIT_NOW", "STAY_OUT"}
    assert {row.scored for row in rows if row.state_id <= 3} == {False}
    assert sum(row.scored for row in rows) > len(rows) / 2

    scores = ", ".join(
        f"({row.state_id}, {row.pit_probability:e})" for row in rows if row.scored
    )
    votes_sql = f"""
        WITH race_states AS (
            SELECT * REPLACE (fitted AS pit_score)
            FROM main.race_states LEFT JOIN (VALUES {scores}) s(state_id, fitted) USING (state_id))
        SELECT * FROM ({STRATEGY_VOTES_SQL})"""
    votes = {
        vote["state_id"]: vote["decision"]
        for vote in run_sql(votes_sql, odd_data).to_pylist()
    }
    assert {row.state_id: row.decision for row in rows} == votes


def assert_alerts_equal_answers(
    spark, alerts_df, data_dir: str, classifier_dir: str
) -> None:
    alerts = alerts_df.toPandas()
    assert (alerts.alert == (alerts.pit_probability > 0.5)).all()
    batch_scores = serving.score_pit_probability(
        spark, data_dir, classifier_dir
    ).toPandas()
    cars = run_sql(
        "SELECT request_id, session_id, driver FROM view_requests", data_dir
    ).to_pandas()
    joined = batch_scores.merge(cars).merge(alerts, on=LAP_KEYS, suffixes=("", "_live"))
    uses_model = joined.scored & (joined.lap_number % 3 == 0)
    assert len(joined) == len(batch_scores) and len(
        joined.drop_duplicates(LAP_KEYS)
    ) == len(alerts)
    assert uses_model.any() and (uses_model == (joined.source == "model")).all()
    assert (joined.pit_probability == joined.pit_probability_live)[uses_model].all()
