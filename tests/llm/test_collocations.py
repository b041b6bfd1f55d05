"""Tests for collocation extraction, checked against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stintlab.llm import collocations
from stintlab.llm.pair_tiles import MAX_ID, count_pairs
from stintlab.sources.workspace import create_small_df


def stretches(words) -> list[tuple]:
    return [
        tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1)
    ]


def collect_sorted(df) -> list[tuple]:
    columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("spread", [1, 50, 2**24])
def test_count_pairs_handles_dense_and_sparse_tiles(spread):
    left, right = (
        np.minimum(np.random.default_rng(1).zipf(1.2, (2, 50_000)), 9999) * spread
    )
    pairs = count_pairs(left, right)
    assert len(pairs.counts) == len(set(zip(left, right)))
    assert dict(zip(zip(pairs.left, pairs.right), pairs.counts)) == Counter(
        zip(left, right)
    )
    assert (pairs.left[pairs.codes] == left).all() and (
        pairs.right[pairs.codes] == right
    ).all()


def test_count_pairs_rejects_ids_above_max_id():
    assert count_pairs(np.array([MAX_ID]), np.array([MAX_ID])).left == MAX_ID
    with pytest.raises(OverflowError):
        count_pairs(np.array([1]), np.array([MAX_ID + 1]))


def test_scores_stay_exact_beyond_64_bits(spark):
    a = 10**12 + 1
    n = 10**15 + 3
    left = 3 * 10**12 + 7
    right = 7 * 10**12 + 9
    record = {"words": 2, "a": a, "n": n, "heads": [left, a], "tails": [a, right]}
    schema = "words int, a bigint, n bigint, heads array<bigint>, tails array<bigint>"
    [(split,)] = (
        create_small_df(spark, [record], schema)
        .selectExpr(collocations._WEAKEST_SPLIT_SQL)
        .collect()
    )
    assert split.score == 1000 * a * n // (left * right)
