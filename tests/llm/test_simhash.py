"""Tests for SimHash near-duplicate grouping, checked against brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from stintlab.llm.components import connected_components
from stintlab.llm.pigeonring import RingConfig, find_near_duplicate_edges
from tests.support import create_df


def groups_of(nodes, edges) -> dict:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def near_duplicate_groups(fingerprints, max_distance: int = 4) -> dict:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return groups_of(fingerprints, edges)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 63), max_size=5), st.integers(1, 11))
def test_near_duplicates_share_a_blocking_key_of_every_length(bits, length):
    ring = RingConfig(len(bits))
    diff_mask = sum(1 << bit for bit in set(bits))

    def is_within_budget(start: int) -> bool:
        return all(
            (diff_mask & ring.mask(start, range(n))).bit_count() <= ring.budget(n)
            for n in range(1, ring.segments + 1)
        )

    key_masks = ring.heads(min(length, ring.segments))
    assert any(
        not diff_mask & mask and is_within_budget(start) for start, mask in key_masks
    )


@pytest.mark.parametrize(
    "distance, bucket_rows, tile_rows", [(4, 64, 2048), (3, 1e-4, 8)]
)
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_rows, tile_rows
):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    fingerprints = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = create_df(spark, "fingerprint bigint", *zip(fingerprints))
    edges = find_near_duplicate_edges(
        fingerprints_df, distance, bucket_rows, tile_rows
    ).collect()
    assert groups_of(fingerprints, edges) == near_duplicate_groups(
        fingerprints, distance
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 60))]
    edges_df = create_df(
        spark, "node bigint, parent bigint", *((max(e), min(e)) for e in edges)
    )
    expected_roots = {node: 0 for node in range(1, 24)} | {
        node: 50 for node in [*range(51, 60), 99]
    }
    assert sorted(connected_components(edges_df).collect()) == sorted(
        expected_roots.items()
    )
