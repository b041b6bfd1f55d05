"""Jobs that train, evaluate, tune and register the models.

Each training job writes a model folder that the serving jobs can load. The folder also contains
`predictions` for all examples, generated by the reloaded model, and a metrics `report`.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from stintlab.keys import LAP_KEYS, SESSION_KEYS, STINT_KEYS
from stintlab.models import pit_classifier, tuning
from stintlab.models.boosted_trees import TreeSettings, find_best_round
from stintlab.models.forecasters import Forecaster, load_forecaster
from stintlab.models.lap_forecaster import LapForecaster
from stintlab.models.pit_classifier import PitClassifier
from stintlab.models.registry import ModelRegistry, new_run_dir
from stintlab.operators import encoding, metrics, sequences, splits, training
from stintlab.plans import datasets, inputs
from stintlab.sources.tables import Tables
from stintlab.sources.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
    create_small_df,
)

REQUIRED_COLUMNS = {
    "race_sessions": ("session_id", "season", "event_name", "session_name"),
    "laps": (*LAP_KEYS, "lap_time_ms", "stint", "compound", "tire_age", "is_accurate"),
    "weather": ("session_id", "clock_ms", "track_temp", "air_temp"),
}
STINT_SPLIT_FRACTIONS = {"test": 0.2, "validation": 0.16, "train": 0.64}
REGISTERED_METRICS = {
    "lap_forecaster": ("mae", "mse", "rmse", "r2", "mape", "median_ae"),
    "pit_classifier": ("accuracy", "f1", "roc_auc", "pr_auc"),
}
_CANDIDATE_SCHEMA = """
    candidate int, feature_rows bigint, max_trees int, max_depth int, learning_rate double,
    row_share double, feature_share double, min_leaf_weight int, min_gain double,
    mean_score double, is_best boolean, fold_scores array<double>"""
_CURVE_SCHEMA = (
    "trees int, feature_rows bigint, validation_loss double, is_best boolean"
)
_IMPORTANCE_SCHEMA = """
    feature string, feature_rows bigint, importance double, importance_rank int,
    is_top_three boolean"""

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A saved model's predictions for all examples and its metrics on the test split."""

    predictions: DataFrame
    test_metrics: Mapping[str, float | None]


def train_pit_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    max_trees: int = TreeSettings.max_trees,
) -> DataFrame:
    """Train and save the pit classifier, and return the pit probability for every example."""
    examples = split_examples(pit_examples(Tables(spark, data_dir)))
    folder = resolve_output_folder(spark, model_dir, "pit_classifier")
    classifier = _train_and_save_classifier(
        examples, folder, TreeSettings(max_trees=max_trees)
    )
    return _evaluate_classifier(classifier, examples, folder).predictions


def pit_learning_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the pit classifier's validation loss after each boosting round.

    Training stops early after ten rounds without improvement. The best round's model is saved with
    a report on the validation split. The result is empty if there are no validation rows or the
    training split does not contain both classes.
    """
    examples = split_examples(pit_examples(Tables(spark, data_dir)))
    row_count, validation_count, class_count = examples.selectExpr(
        "count(*)",
        "count_if(split = 'validation')",
        "size(collect_set(should_pit) FILTER (WHERE split = 'train'))",
    ).first()
    if not validation_count or class_count < 2:
        return create_small_df(spark, [], _CURVE_SCHEMA)
    folder = resolve_output_folder(spark, model_dir, "pit_learning_curve")
    model = _train_and_save_classifier(examples, folder)
    _evaluate_classifier(
        model, examples.filter("split = 'validation'"), folder, "validation"
    )
    best_round = find_best_round(model.validation_losses)
    records = [
        {
            "trees": n,
            "feature_rows": row_count,
            "validation_loss": loss,
            "is_best": n == best_round,
        }
        for n, loss in enumerate(model.validation_losses, start=1)
    ]
    return create_small_df(spark, records, _CURVE_SCHEMA)


def train_lap_forecaster(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = sequences.SEQUENCE_LAPS,
) -> DataFrame:
    """Train and save a forecaster on sequences of `length` laps, and return its predictions."""
    if length < 1:
        raise ValueError("a forecaster reads at least one earlier lap")
    examples, codes = _build_race_sequences(
        load_training_laps(Tables(spark, data_dir)), length
    )
    folder = resolve_output_folder(spark, model_dir, "lap_forecaster")
    evaluation = _evaluate_forecaster(
        _train_and_save_forecaster(examples, codes, folder), examples, folder
    )
    return evaluation.predictions.select(
        *LAP_KEYS, "split", "target_s", "naive_s", "predicted_s"
    )


def train_stint_forecaster(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save a tire wear forecaster on sequences that never span a pit stop."""
    examples, codes = _build_stint_sequences(
        load_training_laps(Tables(spark, data_dir))
    )
    folder = resolve_output_folder(spark, model_dir, "stint_forecaster")
    evaluation = _evaluate_forecaster(
        _train_and_save_forecaster(examples, codes, folder), examples, folder
    )
    return evaluation.predictions


def evaluate_saved_forecaster(
    spark: SparkSession,
    data_dir: str,
    forecaster_dir: str | None = None,
    laps_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate a saved forecaster, without refitting, on laps with a full sequence in their stint.

    `laps_dir` is any table of training laps with a `split` column; by default `split_training_laps`
    writes one. If `forecaster_dir` is omitted, a stint forecaster is first trained on the 'train'
    split only. The predictions and a `report` with one row per split are written to `output_dir`.
    """
    folder = resolve_output_folder(spark, output_dir, "evaluate_saved_forecaster")
    if not laps_dir:
        _validate_inputs(Tables(spark, data_dir))
        datasets.split_training_laps(spark, data_dir, folder)
    laps = datasets.read_split_laps(spark, laps_dir or f"{folder}/laps")
    if not forecaster_dir:
        forecaster_dir = f"{folder}/forecaster"
        filtered_laps = datasets.materialize_filtered_laps(
            laps.filter("split = 'train'")
        )
        codes = datasets.materialize_category_codes(filtered_laps)
        encoded_laps = encoding.with_lap_codes(
            filtered_laps.filter("stint IS NOT NULL"), codes
        )
        LapForecaster.fit(sequences.to_sequences(encoded_laps, STINT_KEYS), codes).save(
            spark, forecaster_dir
        )

    model = load_forecaster(spark, forecaster_dir)
    encoded_laps = encoding.with_lap_codes(
        training.filter_scorable_laps(laps), model.codes
    )
    examples = sequences.to_sequences(encoded_laps, STINT_KEYS, model.length)
    return _evaluate_forecaster(model, examples, folder).predictions.selectExpr(
        *LAP_KEYS, "stint", "split", "target_s AS actual_s", "naive_s", "predicted_s"
    )


def train_and_register_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Train both models from the raw tables, register them and return their test metrics.

    Data and models are written to a new folder under `models_dir/runs`. A model is added to
    `models_dir/registry` only after it has been saved, reloaded and evaluated.
    """
    base_dir = resolve_output_folder(spark, models_dir, "models")
    run_dir = new_run_dir(base_dir)
    registry = ModelRegistry(spark, f"{base_dir}/registry")

    def register_model(name: str, evaluation: Evaluation) -> DataFrame:
        scores = {
            key: evaluation.test_metrics.get(key) for key in REGISTERED_METRICS[name]
        }
        return registry.register(
            name, f"{run_dir}/{name}", scores, evaluation.predictions.count()
        )

    laps = overwrite_table(
        load_training_laps(Tables(spark, data_dir)), f"{run_dir}/training_laps"
    )

    folder = f"{run_dir}/lap_forecaster"
    examples, codes = _build_race_sequences(laps)
    forecaster = _train_and_save_forecaster(examples, codes, folder)
    forecaster_entry = register_model(
        "lap_forecaster", _evaluate_forecaster(forecaster, examples, folder)
    )

    folder = f"{run_dir}/pit_classifier"
    features = training.build_pit_examples(laps).select(*datasets.PIT_EXAMPLE_COLUMNS)
    examples = split_examples(overwrite_table(features, f"{run_dir}/pit_features"))
    classifier = _train_and_save_classifier(examples, folder)
    classifier_entry = register_model(
        "pit_classifier", _evaluate_classifier(classifier, examples, folder)
    )

    entries = forecaster_entry.union(classifier_entry).select(
        "*", explode("metrics").alias("metric", "value")
    )
    return entries.select("model", "metric", "input_rows", "value")


def pit_feature_importance(
    spark: SparkSession, data_dir: str, classifier_dir: str | None = None
) -> DataFrame:
    """Rank the pit classifier's features by importance, training it first if no folder is given."""
    examples = pit_examples(Tables(spark, data_dir))
    if classifier_dir:
        classifier = PitClassifier.load(spark, classifier_dir)
    else:
        classifier = PitClassifier.fit(split_examples(examples))
    ranked = sorted(
        classifier.importances().items(), key=lambda item: (-item[1], item[0])
    )
    row_count = examples.count()
    records = [
        {
            "feature": feature,
            "feature_rows": row_count,
            "importance": importance,
            "importance_rank": rank,
            "is_top_three": rank <= 3,
        }
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_small_df(spark, records, _IMPORTANCE_SCHEMA)


def tune_pit_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: int = 20,
    folds: int = 3,
    seed: int = splits.SEED,
    all_trees: bool = False,
) -> DataFrame:
    """Tune the pit classifier's hyperparameters by random search with cross-validation.

    Writes `candidates`, with per-fold scores, and `best` to `output_dir`. The best candidate is
    also refitted on all rows and saved there as `classifier`. Each fit stops early at the first
    tree that gives no improvement on held-out rows, unless `all_trees` is set (much slower).
    """
    examples = pit_examples(Tables(spark, data_dir))
    sampled_settings = tuning.draw_candidates(candidates, seed)
    row_count = examples.count()
    search = tuning.search_pit_classifier(
        examples, sampled_settings, folds, seed, all_trees
    )
    records = [
        asdict(settings)
        | {
            "candidate": index + 1,
            "feature_rows": row_count,
            "mean_score": search.mean_scores[index],
            "is_best": index == search.best,
            "fold_scores": search.fold_scores[index],
        }
        for index, settings in enumerate(sampled_settings)
    ]
    results = create_small_df(spark, records, _CANDIDATE_SCHEMA)
    folder = resolve_output_folder(spark, output_dir, "tune_pit_classifier")
    results.write.json(f"{folder}/candidates", "overwrite")
    results.filter("is_best").write.json(f"{folder}/best", "overwrite")
    PitClassifier(search.model).save(spark, f"{folder}/classifier")
    return results.drop("fold_scores")


def load_or_train_classifier(
    tables: Tables, folder: str | None, laps: DataFrame | None = None
) -> PitClassifier:
    """Load the classifier from `folder`, or train and save one if no folder is given.

    Pass `laps` to reuse an already materialized result of `load_training_laps`.
    """
    if folder:
        return PitClassifier.load(tables.spark, folder)
    examples = split_examples(pit_examples(tables, laps))
    return _train_and_save_classifier(
        examples, resolve_output_folder(tables.spark, None, "pit_classifier")
    )


def load_or_train_forecaster(
    tables: Tables, folder: str | None, laps: DataFrame | None = None
) -> Forecaster:
    """Load or train the forecaster; see `load_or_train_classifier` for the arguments."""
    if folder:
        return load_forecaster(tables.spark, folder)
    examples, codes = _build_race_sequences(laps or load_training_laps(tables))
    return _train_and_save_forecaster(
        examples, codes, resolve_output_folder(tables.spark, None, "lap_forecaster")
    )


def load_training_laps(tables: Tables) -> DataFrame:
    """Check the input tables for required columns and return training laps with temperatures."""
    _validate_inputs(tables)
    return inputs.read_race_laps(tables, temperatures=True)


def pit_examples(tables: Tables, laps: DataFrame | None = None) -> DataFrame:
    """Build the pit classifier's examples and materialize them for reuse in later passes."""
    examples = training.build_pit_examples(
        laps or materialize(load_training_laps(tables))
    )
    return materialize(examples.select(*datasets.PIT_EXAMPLE_COLUMNS))


def split_examples(examples: DataFrame) -> DataFrame:
    """Add the `split` column shared by all classifiers to the pit examples."""
    return splits.with_label_split(examples, splits.DEFAULT_SPLIT_FRACTIONS)


def encode_and_split_laps(
    laps: DataFrame, length: int = sequences.SEQUENCE_LAPS
) -> tuple[DataFrame, DataFrame]:
    """Filter, encode and split laps in driver order for sequences of `length` laps.

    Returns the laps and their category codes.
    """
    filtered_laps = datasets.materialize_filtered_laps(laps)
    codes = datasets.materialize_category_codes(filtered_laps)
    encoded_laps = encoding.with_lap_codes(filtered_laps, codes)
    split_laps = splits.with_ordered_split(
        encoded_laps, warm_up=length, counted=filtered_laps
    )
    return materialize(split_laps.drop("race", "compound")), codes


def _validate_inputs(tables: Tables) -> None:
    for name, columns in REQUIRED_COLUMNS.items():
        tables.require(name, columns)


def _build_race_sequences(
    laps: DataFrame, length: int = sequences.SEQUENCE_LAPS
) -> tuple[DataFrame, DataFrame]:
    """Return per-car sequences, split in driver order, and their category codes."""
    encoded_laps, codes = encode_and_split_laps(laps, length)
    return sequences.to_sequences(encoded_laps, length=length), codes


def _build_stint_sequences(laps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-stint sequences, split randomly within each race, and their category codes."""
    filtered_laps = datasets.materialize_filtered_laps(laps)
    codes = datasets.materialize_category_codes(filtered_laps)
    filtered_laps = filtered_laps.filter("stint IS NOT NULL")
    targets = materialize(
        sequences.filter_target_laps(filtered_laps, STINT_KEYS).select(*LAP_KEYS)
    )
    split_targets = splits.with_random_split(
        targets, SESSION_KEYS, STINT_SPLIT_FRACTIONS
    )
    encoded_laps = encoding.with_lap_codes(filtered_laps, codes).join(
        split_targets, LAP_KEYS, "left"
    )
    return sequences.to_sequences(materialize(encoded_laps), STINT_KEYS), codes


def _train_and_save_classifier(
    examples: DataFrame, folder: str, settings: TreeSettings = TreeSettings()
) -> PitClassifier:
    estimator = pit_classifier.boosted_classifier(settings)
    PitClassifier.fit(examples, estimator).save(examples.sparkSession, folder)
    return PitClassifier.load(examples.sparkSession, folder)


def _train_and_save_forecaster(
    examples: DataFrame, codes: DataFrame, folder: str
) -> LapForecaster:
    LapForecaster.fit(examples, codes).save(examples.sparkSession, folder)
    return LapForecaster.load(examples.sparkSession, folder)


def _evaluate_classifier(
    model: PitClassifier, examples: DataFrame, folder: str, split: str = "test"
) -> Evaluation:
    scored = model.score(examples).select(
        *LAP_KEYS, "should_pit", "split", "pit_probability"
    )
    predictions = overwrite_table(scored, f"{folder}/predictions")
    split_metrics = pit_classifier.evaluate(predictions.filter(col("split") == split))
    log.info("pit classifier on %s rows: %s", split, split_metrics)
    records = [
        {"metric": name, "value": value} for name, value in split_metrics.items()
    ]
    report = create_small_df(
        examples.sparkSession, records, "metric string, value double"
    )
    report.write.json(f"{folder}/report", "overwrite")
    return Evaluation(predictions, split_metrics)


def _evaluate_forecaster(
    model: Forecaster, examples: DataFrame, folder: str
) -> Evaluation:
    """Score the examples, then write the predictions and a metrics report.

    The report has one row per split, so its `mse` also gives the training and validation loss.
    """
    scored = model.transform(examples).select(
        *LAP_KEYS,
        "stint",
        "target_s",
        sequences.last_step_lap_time().alias("naive_s"),
        "split",
        "predicted_s",
    )
    predictions = overwrite_table(scored, f"{folder}/predictions")
    errors = metrics.with_errors(predictions.withColumnRenamed("target_s", "actual_s"))
    report = overwrite_table(
        metrics.compute_regression_metrics(errors, ["split"]),
        f"{folder}/report",
        "json",
    )
    test_metrics = report.filter("split = 'test'").drop("split").first()
    log.info("forecaster on test rows: %s", test_metrics)
    return Evaluation(predictions, test_metrics.asDict() if test_metrics else {})
