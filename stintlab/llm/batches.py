"""Helpers for processing Arrow batches and NumPy arrays inside Spark tasks."""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64
# Header of each packed array: dtype code and length.
_HEADER_FORMAT = "<cI"


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that each batch has about `target_bytes` of `text` and at least one row."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            cum_bytes = np.cumsum(sizes + ROW_BYTES)
            num_rows = min(
                int(np.searchsorted(cum_bytes, remaining_bytes)) + 1, batch.num_rows
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - int(cum_bytes[num_rows - 1])
            if remaining_bytes <= 0:
                yield _flush_batches(pending)
                remaining_bytes = target_bytes
    if pending:
        yield _flush_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` to about `target_rows` rows, never splitting a key group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while pending.num_rows > target_rows:
            keys = pending[key].to_numpy()
            split_index = int(np.searchsorted(keys, keys[target_rows - 1], "right"))
            if split_index == pending.num_rows:
                break
            yield pending.slice(0, split_index)
            pending = pending.slice(split_index)
    if pending is not None and pending.num_rows:
        yield pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths (zero-copy)."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of the texts, which must be non-null."""
    large_texts = texts.cast(pa.large_string())
    _, offsets, data = large_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_texts) + 1, 8 * large_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 bytes and offsets (zero-copy)."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays into one binary value, so Spark moves one row instead of millions.

    Bytes are grouped by significance (byte stream split), which Spark's codecs compress much better.
    """
    parts = []
    for array in map(np.ascontiguousarray, arrays):
        parts.append(struct.pack(_HEADER_FORMAT, array.dtype.char.encode(), len(array)))
        parts.append(array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes())
    return b"".join(parts)


def unpack(value: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by `pack_arrays`."""
    data, offset, arrays = value.as_buffer(), 0, []
    while offset < data.size:
        type_code, length = struct.unpack_from(_HEADER_FORMAT, data, offset)
        dtype = np.dtype(type_code.decode())
        offset = offset + struct.calcsize(_HEADER_FORMAT)
        planes = np.frombuffer(data, np.uint8, length * dtype.itemsize, offset)
        arrays.append(
            np.stack(planes.reshape(dtype.itemsize, length), 1).reshape(-1).view(dtype)
        )
        offset += planes.size
    return arrays


def _flush_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pending[0] if len(pending) == 1 else pa.concat_batches(pending)
    pending.clear()
    return combined
