"""Tests for data mixing, checked against an iterative reference budget allocation."""

import pytest
import xxhash
from stintlab.llm.mixing import MixConfig


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, uncapped = {}, set(sizes)
    while uncapped:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {
            s
            for s in uncapped
            if budget_per_weight * weights[s] > max_epochs * sizes[s]
        }
        if not capped:
            return targets | {s: budget_per_weight * weights[s] for s in uncapped}
        targets |= {s: max_epochs * sizes[s] for s in capped}
        uncapped -= capped
    return targets


def hash_key(seed: int, row: dict) -> int:
    """Reproduce Spark's xxhash64, where the hash of each non-null value seeds the next."""
    key = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    if row["doc_id"] is not None:
        key = xxhash.xxh64_intdigest(
            row["doc_id"].to_bytes(8, "little", signed=True), key
        )
    if row["text"] is not None:
        key = xxhash.xxh64_intdigest(row["text"].encode(), key)
    return int.from_bytes(key.to_bytes(8), signed=True)


def test_mix_config_rejects_empty_or_negative_weights():
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            MixConfig(weights)
