"""The state function of `ordered_laps`, which tracks each car's pending and last six emitted laps.

The overhead of a Python call far exceeds the cost of processing one car, so cars are hashed into
shards. Each shard's state is one table of laps, in which emitted laps have a positive `sequence_no`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

from stintlab.keys import DRIVER_KEYS

EMITTED = "emitted"
TOO_LATE = "too_late"
NO_TIME = "no_time"
MISSED = "missed"
TREND_LAPS = 6
# Sentinel values for `sequence_no`. A rejected lap stays in state while duplicates can still arrive.
WAITING, SET_ASIDE = 0, -1

STATE_SCHEMA = "laps binary"
ARRIVAL_COLUMNS = {
    "session_id": "bigint",
    "driver": "string",
    "lap_number": "int",
    "lap_time_ms": "bigint",
    "event_us": "bigint",
    "delay_us": "bigint",
    "published_us": "bigint",
    "status": "string",
}
STORED_COLUMNS = ARRIVAL_COLUMNS | {"sequence_no": "int"}
FEED_COLUMNS = {
    "session_id": "bigint",
    "driver": "string",
    "lap_number": "int",
    "delay_s": "double",
    "status": "string",
    "sequence_no": "int",
    "degradation_rate": "double",
}
LAP_SORT_COLUMNS = ("event_us", "lap_number", "lap_time_ms", "delay_us")


def advance(
    batches: Iterable[pd.DataFrame],
    state: GroupState,
    allowed_delay_us: int,
    idle_us: int,
) -> Iterator[pd.DataFrame]:
    """Deduplicate a shard's new laps into its state and emit those no future lap can precede."""
    columns = list(ARRIVAL_COLUMNS)
    frames = [_deserialize_laps(*state.get)] if state.exists else []
    frames += [
        frame[columns].assign(sequence_no=WAITING) for frame in batches if len(frame)
    ]
    laps = pd.concat(frames, ignore_index=True).drop_duplicates(columns)
    is_accepted = laps.status.to_numpy() == EMITTED
    rejected = laps[~is_accepted]
    watermark_us = state.getCurrentWatermarkMs() * 1000

    emitted, retained, next_due_us = emit_ready_laps(
        laps[is_accepted], watermark_us - allowed_delay_us, idle_us
    )
    retained_rejects = rejected[rejected.published_us > watermark_us].assign(
        sequence_no=SET_ASIDE
    )
    if len(retained) or len(retained_rejects):
        state.update((_serialize_laps(pd.concat([retained, retained_rejects])),))
        timeout_us = min(
            [next_due_us + allowed_delay_us, *retained_rejects.published_us.tolist()]
        )
        state.setTimeoutTimestamp(max(timeout_us // 1000, 1))
    else:
        state.remove()
    new_rejects = rejected[rejected.sequence_no == WAITING].drop(columns="sequence_no")
    yield from (_to_feed_rows(frame) for frame in (new_rejects, emitted) if len(frame))


def emit_ready_laps(
    laps: pd.DataFrame, cutoff_us: float, idle_us: int
) -> tuple[pd.DataFrame, pd.DataFrame, float]:
    """Assign sequence numbers and degradation rates to pending laps up to an event-time cutoff.

    Returns the emitted laps, the laps to retain in state, and the next event time at which a
    pending lap becomes ready or a car's state expires.
    """
    car_ids = laps.groupby(DRIVER_KEYS, dropna=False, sort=False).ngroup().to_numpy()
    is_pending = laps.sequence_no.to_numpy() == WAITING
    order = np.lexsort(
        [
            *(laps[name].to_numpy() for name in reversed(LAP_SORT_COLUMNS)),
            is_pending,
            car_ids,
        ]
    )
    is_deferred = is_pending & (laps.event_us.to_numpy() > cutoff_us)
    order = order[~is_deferred[order]]
    ready, car_ids, row_idx = laps.take(order), car_ids[order], np.arange(len(order))
    event_us, lap_number, lap_time_ms = (
        ready[name].to_numpy() for name in LAP_SORT_COLUMNS[:3]
    )

    is_sequence_start = np.ones(len(row_idx), bool)
    is_sequence_start[1:] = (car_ids[1:] != car_ids[:-1]) | (
        event_us[1:] - idle_us > event_us[:-1]
    )
    start_idx = np.maximum.accumulate(row_idx * is_sequence_start)
    ready = ready.assign(
        sequence_no=row_idx
        - start_idx
        + np.maximum(ready.sequence_no.to_numpy()[start_idx], 1)
    )
    first_time_ms, window_size = lap_time_ms, 1
    for lag in range(1, TREND_LAPS):
        lag_idx = np.maximum(row_idx - lag, 0)
        lap_diff = lap_number.astype(float) - lap_number[lag_idx]
        is_in_window = (
            (row_idx - lag >= start_idx) & (lap_diff >= 0) & (lap_diff < TREND_LAPS)
        )
        first_time_ms = np.where(is_in_window, lap_time_ms[lag_idx], first_time_ms)
        window_size = window_size + is_in_window
    emitted = ready.assign(
        degradation_rate=(lap_time_ms - first_time_ms) / 1000 / window_size
    )[is_pending[order]]

    last_idx = np.searchsorted(car_ids, car_ids, "right") - 1
    is_active = event_us[last_idx] > cutoff_us - idle_us
    is_recent = (
        is_active
        & (last_idx - row_idx < TREND_LAPS)
        & (start_idx == start_idx[last_idx])
    )
    timers = [
        (laps.event_us.to_numpy()[is_deferred], 0),
        (event_us[last_idx[is_active]], idle_us),
    ]
    next_due_us = min(
        (int(times.min()) + offset_us for times, offset_us in timers if len(times)),
        default=np.inf,
    )
    return emitted, pd.concat([ready[is_recent], laps[is_deferred]]), next_due_us


def stored_laps(states: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deserialize state store rows, yielding one DataFrame of laps per shard."""
    for frame in states:
        yield from map(_deserialize_laps, frame.laps)


def drain(states: Iterable[pd.DataFrame], idle_us: int) -> Iterator[pd.DataFrame]:
    """Emit all pending laps from state store rows."""
    for laps in stored_laps(states):
        yield _to_feed_rows(
            emit_ready_laps(laps[laps.sequence_no != SET_ASIDE], np.inf, idle_us)[0]
        )


def _serialize_laps(laps: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(laps, None, False, nthreads=1)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_laps(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_pandas(use_threads=False)


def _to_feed_rows(laps: pd.DataFrame) -> pd.DataFrame:
    delay_s = np.where(
        laps.status.to_numpy() == NO_TIME, np.nan, laps.delay_us.to_numpy() / 1e6
    )
    # Spark may pad the frame with nulls, so use a nullable dtype to keep ids from becoming floats.
    feed = laps.assign(delay_s=delay_s, session_id=laps.session_id.astype("Int64"))
    return feed.reindex(columns=list(FEED_COLUMNS))
