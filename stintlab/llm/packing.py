"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows plus one remainder.
Remainders are placed longest first, each into the open window with the tightest fit. Each task
packs its own partition in pools of thousands of documents, which adds very little padding compared
with a global packing and avoids shuffling tokens.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    rpad,
    when,
)
from tokenizers import Tokenizer

from stintlab.llm.batches import (
    lengths_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
    runs,
)
from stintlab.llm.expressions import document_id, text_or_empty
from stintlab.llm.tokenizing import TextEncoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
ID_BYTES = 4
SEQUENCES_PER_BATCH = 256


class CapacitySegmentTree:
    """Segment tree that indexes open windows by remaining capacity for best-fit lookups.

    Leaf `c` represents the windows with `c` free tokens. Each node stores the maximum remaining
    capacity in its subtree, or 0 if the subtree has no open windows.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        """Insert a window with `remaining` free tokens. Full windows are ignored."""
        if remaining:
            self._windows[remaining].append(window)
            self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` and return it with its remaining capacity, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        self._refresh(remaining)
        return window, remaining

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        tree[node] = remaining if self._windows[remaining] else 0
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item a 0-based window index and an offset within that window.

    Lengths must be between 1 and `capacity`. Items of equal length are placed in input order.
    """
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = CapacitySegmentTree(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        windows[item], offsets[item] = window, capacity - remaining
        open_windows.add(window, remaining - length)
    return windows, offsets


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    window: int = 4096,
    pool_bytes: int = 24 * 2**20,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most `window` tokens.

    Returns one row per sequence with `sequence_id`, `ids` and `pieces`. Each document is encoded as
    its token ids followed by `end_id`. `ids` stores them unpadded as little-endian uint32 values.
    Each piece maps `length` tokens, from `start` in a document of `doc_tokens` tokens, to `offset`
    in the sequence. Sequence ids are unique but not consecutive. A task buffers `pool_bytes` of
    text at a time, or a single text if it is larger.

    Null or empty text encodes to just the end id. Every row is packed, including duplicates and
    rows with a null id. Ties are broken by lowest id so that task retries are deterministic. Other
    columns are ignored, and empty input returns no sequences.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    # The broadcast size is independent of the corpus size, and each worker loads the tokenizer once.
    # Rebuilding it in every task would allocate memory that is never fully released.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(str(tokenizer_file))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_bc.value)
        next_id = TaskContext.get().partitionId() << 32
        for pool in rebatch_by_bytes(batches, pool_bytes):
            ids, doc_tokens = _append_end_ids(encoder.encode(pool["text"]), end_id)
            for batch in _pack_pool(pool["doc_id"], ids, doc_tokens, window, next_id):
                next_id += batch.num_rows
                yield batch

    texts = docs.select(document_id(), make_valid_utf8(text_or_empty()).alias("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and slice of `ids`."""
    piece_ids = expr(
        f"substring(ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def pad_sequences(sequences: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Right-pad `ids` to `window` tokens with `pad_id`, and add the unpadded length as `n_tokens`.

    Sequences whose length is a power of two form their own batch shape and are left unpadded.
    """
    n_tokens = col("n_tokens")
    padded = rpad("ids", window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    ids = when(bit_count(n_tokens) == 1, col("ids")).otherwise(padded)
    with_counts = sequences.withColumn(
        "n_tokens", expr(f"octet_length(ids) div {ID_BYTES}")
    )
    return with_counts.withColumn("ids", ids)


def _append_end_ids(
    encoded: pa.LargeListArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each document and return the flattened ids and new document lengths."""
    lengths = encoded.value_lengths().to_numpy()
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
    return ids.astype("<u4", copy=False), lengths + 1


def _pack_pool(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_tokens: np.ndarray,
    window: int,
    first_id: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one pool of documents and yield batches of sequences numbered from `first_id`."""
    piece_counts = -(-doc_tokens // window)
    doc_idx = np.repeat(np.arange(len(doc_tokens)), piece_counts)
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
    length = np.minimum(doc_tokens[doc_idx] - start, window)
    sequence_idx, offset = best_fit_decreasing(length, window)

    order = np.lexsort((offset, sequence_idx))
    doc_idx, start, length, offset = (
        doc_idx[order],
        start[order],
        length[order],
        offset[order],
    )
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(doc_idx), start, length, doc_tokens[doc_idx], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    flat_start = lengths_to_offsets(doc_tokens)[doc_idx] + start
    piece_ids = [
        ids[pos : pos + count]
        for pos, count in zip(flat_start.tolist(), length.tolist())
    ]

    sequence_bounds = lengths_to_offsets(runs(sequence_idx[order])[1])
    for batch_start in range(0, len(sequence_bounds) - 1, SEQUENCES_PER_BATCH):
        bounds = sequence_bounds[batch_start : batch_start + SEQUENCES_PER_BATCH + 1]
        batch_pieces = pieces.slice(bounds[0], bounds[-1] - bounds[0])
        yield pa.record_batch(
            {
                "sequence_id": first_id + batch_start + np.arange(len(bounds) - 1),
                "ids": [
                    b"".join(piece_ids[low:high])
                    for low, high in zip(bounds, bounds[1:])
                ],
                "pieces": pa.ListArray.from_arrays(
                    (bounds - bounds[0]).astype(np.int32), batch_pieces
                ),
            }
        )
