"""Vectorized byte-pair encoding (BPE) merges over a flat array of all symbols in a batch of words.

The result matches merging one pair at a time, lowest rank first, with ties broken leftmost first.
"""

import numpy as np

from stintlab.llm.batches import runs
from stintlab.llm.piece_model import APART, LATER, PieceModel

# Marks the position of a symbol that has been merged into a preceding one.
TOMBSTONE = -1


def apply_bpe_merges(
    symbols: np.ndarray, word_ends: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Return each final piece id at the position of its first symbol, and `TOMBSTONE` elsewhere.

    `word_ends` holds the index of each word's last symbol. Each iteration merges the lowest-ranked
    pairs in every word and drops words with no mergeable pairs from the working arrays. Words are
    also split between adjacent symbols that never occur together in a piece, so long words quickly
    break into many short ones.
    """
    pieces, symbols, positions = symbols.copy(), symbols.copy(), np.arange(len(symbols))
    ranks, merged = model.merges(symbols, np.roll(symbols, -1))
    ranks[word_ends] = APART
    while len(symbols):
        ends = np.flatnonzero(ranks == APART) + 1
        lengths = np.diff(ends, prepend=0)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
        is_active = min_ranks < LATER
        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        merge_idx = _truncate_preempted_merges(
            merge_idx,
            np.searchsorted(ends, merge_idx, "right"),
            symbols,
            ranks,
            merged,
            model,
        )

        pieces[positions[merge_idx]], pieces[positions[merge_idx + 1]] = (
            merged[merge_idx],
            TOMBSTONE,
        )
        symbols[merge_idx], ranks[merge_idx], is_active[merge_idx + 1] = (
            merged[merge_idx],
            ranks[merge_idx + 1],
            False,
        )
        is_new = np.zeros(len(symbols), bool)
        is_new[merge_idx] = True
        arrays = symbols, positions, ranks, merged, is_new
        symbols, positions, ranks, merged, is_new = (
            array[is_active] for array in arrays
        )

        stale = np.flatnonzero((is_new | np.roll(is_new, -1)) & (ranks != APART))
        ranks[stale], merged[stale] = model.merges(symbols[stale], symbols[stale + 1])
    return pieces


def _drop_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as 'aaaa'."""
    starts, lengths = runs(pair_idx - np.arange(len(pair_idx)))
    return pair_idx[(pair_idx - np.repeat(pair_idx[starts], lengths)) % 2 == 0]


def _truncate_preempted_merges(
    merge_idx: np.ndarray,
    word_idx: np.ndarray,
    symbols: np.ndarray,
    ranks: np.ndarray,
    merged: np.ndarray,
    model: PieceModel,
) -> np.ndarray:
    """Keep each word's merges up to and including the first that creates a pair of equal or lower rank.

    The new pair takes priority over the merges to its right, so those are deferred to a later
    iteration.
    """
    non_last = np.flatnonzero(word_idx[:-1] == word_idx[1:])
    current = merge_idx[non_last]
    previous = merge_idx[non_last - 1]
    left_symbols = np.where(
        previous == current - 2, merged[previous], symbols[current - 1]
    )
    left_ranks, _ = model.merges(left_symbols, merged[current])
    right_ranks, _ = model.merges(merged[current], symbols[current + 2])

    preempts = np.zeros(len(merge_idx), np.int64)
    preempts[non_last] = np.minimum(left_ranks, right_ranks) <= ranks[current]
    prior_preemptions = np.cumsum(preempts) - preempts
    starts, lengths = runs(word_idx)
    return merge_idx[prior_preemptions == np.repeat(prior_preemptions[starts], lengths)]
