"""Count pairs of frequency-ranked ids without a hash table of pairs.

The pair matrix is partitioned into square tiles. Low ids are the most frequent, so most pairs fall
into a few dense tiles near the origin, which use one counter per cell. Pairs in the remaining
sparse tiles are counted by sorting.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SIDE_BITS = 7
CELLS_PER_TILE = 4**SIDE_BITS
# A tile is dense if it has at least one pair per this many cells. This bounds the number of
# counters relative to the number of pairs.
CELLS_PER_PAIR = 8
# Both tile coordinates must fit in a single 64-bit integer.
MAX_ID = 2 ** (31 + SIDE_BITS) - 1


class PairCounts(NamedTuple):
    """Distinct pairs and their `counts`. `codes` maps each input pair to its distinct pair's index."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    codes: np.ndarray


def count_pairs(left: np.ndarray, right: np.ndarray) -> PairCounts:
    """Count pairs of 64-bit ids from 0 to `MAX_ID`."""
    if max(left.max(initial=0), right.max(initial=0)) > MAX_ID:
        raise OverflowError(f"pairs can be counted only for ids up to {MAX_ID}")
    cell_mask = 2**SIDE_BITS - 1
    encoded_tiles = pa.array(
        left >> SIDE_BITS << 32 | right >> SIDE_BITS
    ).dictionary_encode()
    tiles = encoded_tiles.dictionary.to_numpy()
    tile_idx = encoded_tiles.indices.to_numpy()
    is_dense = np.bincount(tile_idx) * CELLS_PER_PAIR >= CELLS_PER_TILE

    # Lay out the non-empty tiles contiguously, dense tiles first, to give each cell a flat address.
    order = np.lexsort((tiles, ~is_dense))
    addresses = np.argsort(order)[tile_idx] * CELLS_PER_TILE + (
        (left & cell_mask) << SIDE_BITS | right & cell_mask
    )
    in_dense_tile = is_dense[tile_idx]
    dense = _unique_by_bincount(addresses[in_dense_tile])
    sparse = np.unique(
        addresses[~in_dense_tile], return_inverse=True, return_counts=True
    )

    codes = np.empty(len(addresses), np.int64)
    codes[in_dense_tile], codes[~in_dense_tile] = dense[1], sparse[1] + len(dense[0])
    tile_slots, cells = np.divmod(np.concatenate([dense[0], sparse[0]]), CELLS_PER_TILE)
    tile_rows, tile_cols = np.divmod(tiles[order[tile_slots]], 2**32)
    return PairCounts(
        tile_rows << SIDE_BITS | cells >> SIDE_BITS,
        tile_cols << SIDE_BITS | cells & cell_mask,
        np.concatenate([dense[2], sparse[2]]),
        codes,
    )


def _unique_by_bincount(
    addresses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unique values, inverse indices and counts like `np.unique`, using `np.bincount`."""
    counters = np.bincount(addresses)
    unique_addresses = np.flatnonzero(counters)
    counts = counters[unique_addresses]
    counters[unique_addresses] = np.arange(len(unique_addresses))
    return unique_addresses, counters[addresses], counts
