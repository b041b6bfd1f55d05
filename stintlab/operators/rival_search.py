"""Per-partition rival search over sorted Arrow batches, used by `rivals.compute_lap_threats`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ANSWER_COLUMNS = """
    rivals_near bigint, main_threat string, undercut_target string, target_gap_ms bigint,
    risk_driver string, risk_gap_ms bigint"""

NO_MATCH = -1


def search_partition(
    batches: Iterator[pa.RecordBatch], stretch_ms: int, reach_ms: int, age_edge: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rivals of each car group inside its time bucket.

    Rows replicated from neighboring buckets are only used as rival candidates.
    """
    for groups in _align_batches_to_buckets(batches):
        offset = groups["offset_ms"].to_numpy()
        # Put all buckets on one time axis, padded so they cannot match each other, to search
        # them in a single vectorized pass.
        clock = (
            np.cumsum(_is_bucket_start(groups)) * (stretch_ms + 4 * reach_ms) + offset
        )
        age = groups["tire_age"].cast(pa.float64()).to_numpy()

        behind_idx, risk_idx, cars_behind = _find_rivals_behind(
            clock, age, groups, reach_ms, age_edge
        )
        ahead_idx, target_idx, cars_ahead = _find_rivals_behind(
            -clock, -age, groups, reach_ms, age_edge
        )

        results = {
            name: groups[name] for name in ("session_id", "lap_number", "clock_ms")
        }
        results |= {
            "tire_age": groups["tire_age"],
            "rivals_near": cars_ahead + cars_behind,
            "main_threat": _take_drivers(
                groups, np.where(ahead_idx == NO_MATCH, behind_idx, ahead_idx)
            ),
            "undercut_target": _take_drivers(groups, target_idx),
            "target_gap_ms": pa.array(
                clock - clock[target_idx], mask=target_idx == NO_MATCH
            ),
            "risk_driver": _take_drivers(groups, risk_idx),
            "risk_gap_ms": pa.array(clock[risk_idx] - clock, mask=risk_idx == NO_MATCH),
        }
        yield from pa.table(results).filter(
            (offset >= 0) & (offset < stretch_ms)
        ).to_batches()


def _find_rivals_behind(
    clock: np.ndarray, age: np.ndarray, groups: pa.Table, reach_ms: int, age_edge: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the rivals within `reach_ms` behind each car group.

    Returns the row index of the nearest rival, the row index of the nearest on fresher tires,
    and the number of cars in range. Negate `clock` and `age` to search ahead for older tires.
    """
    order = np.argsort(clock, kind="stable")
    start = np.searchsorted(clock[order], clock, side="right")
    end = np.searchsorted(clock[order], clock + reach_ms, side="left")
    fresher_pos = _find_first_below(age[order], age - age_edge, start, end)
    cumulative_cars = np.append(0, np.cumsum(groups["cars"].to_numpy()[order]))

    def to_row_index(sorted_pos: np.ndarray) -> np.ndarray:
        return np.where(sorted_pos < end, order.take(sorted_pos, mode="clip"), NO_MATCH)

    return (
        to_row_index(start),
        to_row_index(fresher_pos),
        cumulative_cars[end] - cumulative_cars[start],
    )


def _find_first_below(
    values: np.ndarray, threshold: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the first index from each `start` with a value below `threshold`, or >= `end` if none.

    Uses a sparse table: `block_mins[k]` holds the minimum of the 2**k values starting at each
    index, so the search skips progressively smaller blocks that cannot contain a match. A NaN
    value or threshold never matches.
    """
    block_mins = [values]
    for level in range(int((end - start).max()).bit_length() - 1):
        shifted = block_mins[-1].take(np.arange(len(values)) + 2**level, mode="clip")
        block_mins.append(np.fmin(block_mins[-1], shifted))
    index = start
    for level in reversed(range(len(block_mins))):
        index = np.where(
            block_mins[level].take(index, mode="clip") < threshold,
            index,
            index + 2**level,
        )
    return index


def _take_drivers(groups: pa.Table, indices: np.ndarray) -> pa.ChunkedArray:
    return groups["driver"].take(pa.array(indices, mask=indices == NO_MATCH))


def _is_bucket_start(groups: pa.Table | pa.RecordBatch) -> np.ndarray:
    keys = [groups[name].to_numpy() for name in ("session_id", "lap_number", "stretch")]
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))


def _align_batches_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no time bucket is split across two of them."""
    pending = []
    for batch in filter(len, batches):
        last_start = np.flatnonzero(_is_bucket_start(batch))[-1]
        if last_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.Table.from_batches(pending)
