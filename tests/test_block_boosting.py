"""Tests for column-block boosting, which matches MLlib and trains the forecaster on large data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor

from stintlab.models import block_boosting, tree_blocks
from stintlab.models.block_boosting import BlockBoosting
from stintlab.models.boosted_trees import TreeSettings

NUM_ROWS = 900
NO_SUBSAMPLING_SETTINGS = TreeSettings(
    3, 3, 0.3, 1.0, 1.0, min_leaf_weight=30, min_gain=0.01
)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(1)
    age, heat, kind = (
        rng.integers(0, cardinality, NUM_ROWS) for cardinality in (30, 12, 3)
    )
    time = age / 15 + 2.0 * (kind == 1) - np.sin(heat) + rng.normal(0, 1, NUM_ROWS)
    columns = {"age": age, "heat": heat, "kind": kind.astype(str), "time": time}
    df = spark.createDataFrame(
        pd.DataFrame(columns | {"weight": rng.uniform(1, 5, NUM_ROWS)})
    )
    indexed_df = StringIndexerModel.from_labels(
        ["0", "1", "2"], "kind", "code"
    ).transform(df)
    assembler = VectorAssembler(inputCols=["age", "code", "heat"], outputCol="features")
    return assembler.transform(indexed_df.coalesce(3)).localCheckpoint()


@pytest.mark.parametrize(
    "kind, label", [(GBTClassifier, "int(time > 2)"), (GBTRegressor, "time")]
)
def test_trees_match_mllib_without_subsampling(examples, monkeypatch, kind, label):
    monkeypatch.setattr(block_boosting, "TREES_PER_TABLE", 2)
    df = examples.selectExpr("*", f"{label} AS label")
    estimator = kind(weightCol="weight", **NO_SUBSAMPLING_SETTINGS.params())
    mllib_model = estimator.fit(df)
    model = BlockBoosting(estimator, NUM_ROWS).fit(df)
    assert (
        type(model) is type(mllib_model)
        and model.treeWeights == mllib_model.treeWeights
    )
    assert model.totalNumNodes == mllib_model.totalNumNodes
    assert list(model.featureImportances) == pytest.approx(
        list(mllib_model.featureImportances)
    )
    output_col = "probability" if kind is GBTClassifier else "prediction"
    actual, expected = (
        m.transform(df).select(output_col).collect() for m in (model, mllib_model)
    )
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_class_weighted_histograms_use_two_bincounts_per_feature(monkeypatch):
    calls, bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(args) or bincount(*args)
    )
    bins = np.array([[0, 0, 1, 1, 1], [0, 1, 0, 1, 1]], np.uint8)
    classes = np.array([0, 1, 0, 1, 0], np.uint8)
    block = {
        "bins": bins,
        "label": 2.0 * classes - 1,
        "kind": classes,
        "weights": np.array([1.0, 5.0]),
    }
    state = {
        "margin": np.zeros(5),
        "sampled": np.array([True, True, False, True, True]),
    }
    [right_hist] = tree_blocks.compute_histograms(
        block, state, {0: (0, 1, 0)}, [2], 2, np.subtract
    )
    assert right_hist.tolist() == [[[0, 2], [0, 6], [0, 4]]] * 2
    assert len(calls) == 2 * len(bins)
