"""Find edges between 64-bit fingerprints within a Hamming distance, using the pigeonring principle.

Split the bits into a ring of `m` segments. If two fingerprints differ in at most `d` bits, there is
a start segment from which every chain of `l` consecutive segments differs in at most `l * d / m` bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).

The head (prefix) of such a chain is the blocking key that Spark groups fingerprints by. Within a
bucket, a candidate pair is pruned as soon as its chain exceeds the bit budget, and the full Hamming
distance is computed only for pairs that pass every check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from stintlab.llm.components import union_components
from stintlab.llm.expressions import index_range
from stintlab.llm.tables import lookup_join, store

FINGERPRINT_BITS = 64
# A task merges its buffered pairs into connected components once it has found this many.
MAX_PAIRS_IN_MEMORY = 1_000_000


@dataclass(frozen=True)
class RingConfig:
    """Segment layout and bit budgets for a maximum Hamming distance."""

    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"the distance must lie between 0 and {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def segments(self) -> int:
        """Number of segments, chosen so that a chain's first two segments must match exactly."""
        return 2 * self.distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.distance // self.segments

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return the bitmask covering the segments at the given `offsets` from `start`."""
        boundaries = [
            1 << (segment * FINGERPRINT_BITS // self.segments)
            for segment in range(self.segments + 1)
        ]
        segments = ((start + offset) % self.segments for offset in offsets)
        return sum(
            boundaries[segment + 1] - boundaries[segment] for segment in segments
        )

    def heads(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that any chain within budget matches a mask for its start.

        There is one mask for each pattern of mismatches that the budgets allow in the chain's
        first `length` segments. The mask covers the remaining segments of that prefix.
        """
        mismatch_patterns = [
            set(mismatches)
            for mismatches in combinations(range(length), self.budget(length))
            if all(
                count < self.budget(offset + 1)
                for count, offset in enumerate(mismatches)
            )
        ]
        return [
            (start, self.mask(start, set(range(length)) - mismatches))
            for start in range(self.segments)
            for mismatches in mismatch_patterns
        ]

    def head_length(self, num_fingerprints: int, bucket_rows: float) -> int:
        """Return the shortest head length with at most `bucket_rows` random fingerprints per key."""
        for length in range(min(2, self.segments), self.segments):
            key_bits = (length - self.budget(length)) * (
                FINGERPRINT_BITS // self.segments
            )
            if num_fingerprints <= bucket_rows * 2**key_bits:
                return length
        return max(self.segments - 1, 1)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int,
    bucket_rows: float = 64,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges from a `node` to a smaller `parent` that connect fingerprints within `distance`.

    `fingerprints` must be a materialized DataFrame with distinct values in a `fingerprint` column.
    The edges form the same connected components as the full set of near-duplicate pairs, but each
    task emits at most one edge per fingerprint.

    Blocking keys get longer as the input grows, so random collisions put at most about `bucket_rows`
    rows in a bucket. Skewed buckets, where similar texts exceed `tile_rows` rows, are split into
    tiles, and each pair of tiles is compared in its own task. Neither setting changes the components.
    """
    ring = RingConfig(distance)
    heads = ring.heads(ring.head_length(fingerprints.count(), bucket_rows))
    masks = np.array([mask for _, mask in heads], np.uint64).view(np.int64).tolist()
    starts = np.array([start for start, _ in heads])

    fingerprint = col("fingerprint")
    entries = fingerprints.select(
        fingerprint, posexplode(lit(masks)).alias("head", "mask")
    )
    entries = entries.select(fingerprint, "head", expr("fingerprint & mask AS key"))
    tile_counts = entries.groupBy("head", "key").agg(
        ceil(F.count("*") / tile_rows).alias("tiles")
    )
    tiled = lookup_join(
        entries, store(tile_counts.filter("tiles > 1")), ["head", "key"], fingerprint
    )

    # Replicate each fingerprint to the cells that pair its tile with every other tile in the bucket.
    # These cells also cover the pairs within its own tile.
    num_tiles = coalesce("tiles", lit(1)).cast("int")
    own_tile = pmod(xxhash64(fingerprint), num_tiles)
    other_tile = pmod(own_tile + col("step") + 1, num_tiles)
    cells = (
        tiled.withColumn("step", explode(index_range(greatest(num_tiles - 1, lit(1)))))
        .groupBy(
            "head", "key", least(own_tile, other_tile), greatest(own_tile, other_tile)
        )
        .agg(collect_list(fingerprint).alias("members"))
        .filter(size("members") > 1)
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_cell_edges(
                ring, starts[batch["head"].to_numpy()], batch["members"]
            )

    return cells.select("head", "members").mapInArrow(
        build_edges, "node bigint, parent bigint"
    )


def _build_cell_edges(
    ring: RingConfig, starts: np.ndarray, cells: pa.ListArray
) -> pa.RecordBatch:
    """Build an edge from each non-root fingerprint to the smallest in its component in these cells."""
    members = cells.flatten().to_numpy()
    distinct, node_idx = np.unique(members, return_inverse=True)
    root = np.arange(len(distinct))
    for pairs in _find_near_pairs(
        ring, starts, cells.value_lengths().to_numpy(), members
    ):
        union_components(root, *node_idx[pairs])
    has_parent = root != np.arange(len(distinct))
    return pa.record_batch(
        {"node": distinct[has_parent], "parent": distinct[root[has_parent]]}
    )


def _find_near_pairs(
    ring: RingConfig, starts: np.ndarray, cell_sizes: np.ndarray, members: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index pairs into `members` that share a cell and pass its chain and distance checks."""
    # Among chains with the same budget, the longest is the most selective.
    length_by_budget = {
        ring.budget(length): length for length in range(1, ring.segments)
    }
    masks_by_budget = {
        budget: np.array(
            [ring.mask(s, range(length)) for s in range(ring.segments)], np.uint64
        )
        for budget, length in length_by_budget.items()
        if budget
    }
    bits = members.view(np.uint64)
    chain_start = np.repeat(starts, cell_sizes)
    cell_end = np.repeat(np.cumsum(cell_sizes), cell_sizes)
    indices = np.arange(len(bits))
    pair_buffer = []
    num_pairs = 0
    for step in range(1, int(cell_sizes.max(initial=0))):
        indices = indices[indices + step < cell_end[indices]]
        left = indices
        diff_bits = bits[indices] ^ bits[indices + step]
        for budget, masks in masks_by_budget.items():
            within_budget = (
                np.bitwise_count(diff_bits & masks[chain_start[left]]) <= budget
            )
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.distance]
        pair_buffer.append(np.stack([left, left + step]))
        num_pairs += len(left)
        if num_pairs >= MAX_PAIRS_IN_MEMORY:
            yield np.hstack(pair_buffer)
            pair_buffer, num_pairs = [], 0
    if num_pairs:
        yield np.hstack(pair_buffer)
