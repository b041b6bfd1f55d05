"""Tests for assigning a block's rows to leaves without building per-leaf row lists."""

import numpy as np
import pytest

from stintlab.models import tree_blocks


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_leaf_codes_match_recursive_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, 8, (4, 500), np.uint8)
    splits = {
        node: (node % 4, 2 * node + 1, int(rng.integers(7)) if node % 3 else [1, 4, 6])
        for node in range(2**depth - 1)
    }

    def find_leaf(row, node=0):
        if node not in splits:
            return node
        feature, left, split = splits[node]
        goes_left = (
            row[feature] in split if isinstance(split, list) else row[feature] <= split
        )
        return find_leaf(row, left if goes_left else left + 1)

    codes = np.arange(2 * len(splits) + 1, dtype=np.min_scalar_type(2 * len(splits)))
    assert tree_blocks._assign_leaf_codes(bins, splits, codes).tolist() == list(
        map(find_leaf, bins.T)
    )
