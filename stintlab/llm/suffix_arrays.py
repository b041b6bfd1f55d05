"""Suffix arrays, longest-previous-factor (LPF) arrays, and the anchors used to partition them."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Positions hashed per batch, small enough for the arrays to stay in the CPU cache.
POSITIONS_PER_BATCH = 32_768
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def anchored_runs(
    data: np.ndarray, text_offsets: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split the suffixes of at least `depth` bytes into runs; yield anchors, starts and counts.

    `text_offsets` are the offsets of the texts in `data`. A suffix's anchor is its minimizer: the
    lowest hash of any substring of `depth // 4` bytes in its first `depth` bytes. Suffixes with the
    same `depth`-byte prefix therefore share an anchor, as do most adjacent suffixes. Within a run,
    the anchor first occurs at the same position in `data`, so no two suffixes share that prefix.
    """
    ngram_size = max(depth // 4, 1)
    for low in range(0, len(data) - depth + 1, POSITIONS_PER_BATCH):
        hashes = data[low : low + POSITIONS_PER_BATCH + depth - 1].astype(np.uint64)
        hashes = _sliding_window_reduce(
            hashes + 1, ngram_size, _combine_hashes
        ) * np.uint64(HASH_MULTIPLIER)
        anchors = _sliding_window_reduce(hashes, depth - ngram_size + 1, np.minimum)
        high = low + len(anchors)

        anchor_expires = hashes[: len(anchors) - 1] == anchors[:-1]
        anchor_changes = (
            low + 1 + np.flatnonzero((anchors[1:] != anchors[:-1]) | anchor_expires)
        )
        batch_offsets = text_offsets[
            np.searchsorted(text_offsets, low) : np.searchsorted(
                text_offsets, high + depth
            )
        ]
        boundaries = np.concatenate(
            [[low, high], anchor_changes, batch_offsets, batch_offsets - depth + 1]
        )
        boundaries = np.sort(np.clip(boundaries, low, high))
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        within_text = (
            starts + depth
            <= text_offsets[np.searchsorted(text_offsets, starts, "right")]
        )
        yield anchors[starts[within_text] - low].view(np.int64), starts[
            within_text
        ], counts[within_text]


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes; none may be shorter than that.

    Returns the sort order as indices into `starts`, and the length of each suffix's longest common
    prefix (LCP) with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)
    order = np.argsort(prefixes[starts].view(f"S{depth}").ravel())
    lcp = np.zeros(len(order), np.int64)
    for low in range(1, len(order), 4096):
        batch = prefixes[starts[order[low - 1 : low + 4096]]]
        differs = batch[1:] != batch[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[low : low + 4096] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and start of the longest earlier match for each suffix in sorted order.

    `lcp` is each suffix's common prefix length with its predecessor, 0 for the first. The best
    earlier match is the nearest suffix with a smaller position, on either side in sort order
    (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008). The start is
    undefined where the length is 0.
    """
    prev_lcp, prev_start = _previous_smaller(positions, lcp)
    next_lcp, next_start = _previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    use_prev = prev_lcp >= next_lcp[::-1]
    return np.maximum(prev_lcp, next_lcp[::-1]), np.where(
        use_prev, prev_start, next_start[::-1]
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's nearest smaller position to the left; return their LCP and that position.

    Uses vectorized binary lifting over a sparse table. Level `j` holds the minimum position and
    LCP over the `2**j` entries that end at each index.
    """
    levels = [(positions, lcp)]
    while levels[-1][1].any():
        jump = 1 << (len(levels) - 1)
        levels.append(
            tuple(np.minimum(minima, np.roll(minima, jump)) for minima in levels[-1])
        )
    # Wrapping is safe: a search that passes the left end has crossed the first LCP, which is 0.
    indices = np.arange(len(positions)) - 1
    match_length = lcp
    for level, (min_position, min_lcp) in reversed(list(enumerate(levels))):
        can_skip = (match_length > 0) & (
            min_position.take(indices, mode="wrap") > positions
        )
        match_length = np.where(
            can_skip,
            np.minimum(match_length, min_lcp.take(indices, mode="wrap")),
            match_length,
        )
        indices = indices - (can_skip << level)
    return match_length, positions.take(indices, mode="wrap")


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _sliding_window_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
