"""Tests for joint multi-feature histograms and for shuffling training laps only once."""

import pickle

import numpy as np
import pytest

from stintlab.models import tree_blocks
from stintlab.operators import training
from stintlab.plans import inputs
from stintlab.sources.tables import Tables
from tests.support import (
    append_input_file,
    lap,
    session,
    settings,
    count_shuffles_with_column,
)

SPANS = [64, 3, 64, 1, 20, 64, 2]
NUM_ROWS = 3000


def make_block(
    seed: int, weights: list[float], rows: int = NUM_ROWS, twins: bool = False
) -> dict:
    rng = np.random.default_rng(seed)
    bins = np.array([rng.integers(0, num_bins, rows) for num_bins in SPANS], np.uint8)
    if twins:
        bins[5] = bins[0]
    state = {"margin": rng.normal(size=rows), "sampled": rng.random(rows) < 0.8}
    block = {
        "bins": bins,
        "spans": SPANS,
        "label": rng.normal(size=rows),
        "kind": rng.integers(0, len(weights), rows, np.uint8),
        "weights": np.array(weights),
        "fits": {0: state | {"review": np.ones(3)}},
    }
    return tree_blocks.deserialize_block(pickle.dumps(block))


def level(depth: int) -> dict:
    splits = {
        node: (node % 2 * 2, 2 * node + 1, 20 + node % 24)
        for node in range(2**depth - 1)
    }
    nodes = list(range(len(splits), 2 * len(splits) + 1, 2))
    return {"routes": splits, "nodes": nodes, "width": 64, "residual": np.subtract}


@pytest.mark.parametrize("depth", [0, 2, 5, 10])
def test_joint_histograms_match_per_feature_histograms(depth):
    blocks = [
        make_block(0, [1.0, 4.5]),
        make_block(1, [1.0, 4.5]),
        make_block(2, [1.0, 4.5], twins=True),
        make_block(3, [4.5], twins=True),
        make_block(4, [1.0, 2.0, 3.0]),
        make_block(5, [1.0, 4.5], rows=7),
    ]
    expected = sum(
        tree_blocks.compute_histograms(b, b["fits"][0], **level(depth)) for b in blocks
    )
    [totals] = tree_blocks.measure(blocks, {0: level(depth)})
    eval_stats, histograms = totals[0]
    assert eval_stats.tolist() == [6, 6, 6]
    np.testing.assert_allclose(histograms, expected, rtol=0, atol=1e-9)
    assert not list(tree_blocks.measure([], {0: level(depth)}))


def test_seven_features_are_packed_into_two_joint_histograms():
    block = pickle.loads(pickle.dumps(make_block(0, [1.0, 4.5], twins=True)))
    assert block["bins"][5] is block["bins"][0]
    accumulator = tree_blocks.JointHistogramAccumulator(**level(0))
    accumulator.add(block, block["fits"][0])
    assert [features for features, _ in accumulator._tables] == [[3, 6, 1, 4], [0, 2]]


def test_race_laps_are_shuffled_once_with_auto_broadcast_disabled(spark, tmp_path):
    laps = [
        lap(session_id, driver, 1, 90_000) for session_id in (1, 2) for driver in "AAB"
    ]
    append_input_file(tmp_path, "laps", laps)
    append_input_file(tmp_path, "race_sessions", [session(1), session(2, "Sprint")])
    append_input_file(
        tmp_path, "weather", [{"session_id": 1, "clock_ms": 0, "track_temp": 41.0}]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        race_laps = inputs.read_race_laps(
            Tables(spark, str(tmp_path)), temperatures=True
        )
        assert count_shuffles_with_column(race_laps, "lap_number") == 1
        filtered_df = training.drop_outliers(race_laps).select(
            "session_id", "driver", "track_temp"
        )
        assert sorted(filtered_df.collect()) == [(1, "A", 41.0), (1, "B", 41.0)]
