"""Encode text to SentencePiece ids and decode ids to text, without a shuffle in either direction.

Pieces never cross word boundaries, where a word is a run of spaces plus the non-space characters
after it. Each task therefore encodes the distinct words in a pool of texts once and reuses their
ids for every occurrence.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit, make_valid_utf8

from stintlab.llm.batches import (
    as_lists,
    from_utf8_buffers,
    to_utf8_buffers,
    decode_code_points,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from stintlab.llm.expressions import document_id, text_or_empty
from stintlab.llm.piece_merges import TOMBSTONE, apply_bpe_merges
from stintlab.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    read_model,
)

POOL_BYTES = 2 * 2**20
DECODE_BATCH_ROWS = 256
SPACE_BYTE = ord(" ")
# Text after a run of spaces can only affect the pieces within this many spaces of the run's end.
SPACE_MARGIN = 128
# Python's surrogateescape handler decodes each invalid byte to one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_texts(
    docs: DataFrame,
    model_file: str | Path,
    round_trip: bool = False,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id` and `ids`, without BOS or EOS ids.

    The ids match the SentencePiece library's output. The model file is read on the driver; see
    `read_model` for supported models. With `round_trip`, the output of `decode_ids` is added as
    `text` without needing a second Python worker per task.

    Null or empty text yields no ids. Texts larger than `pool_bytes` are encoded in full. Merges with
    equal scores are applied left to right. Duplicate rows and rows with null ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_bc.value
        space_block_size = _space_block_size(model)
        decode_table = _build_decode_table(model)
        for pool in rebatch_by_bytes(batches, pool_bytes):
            ids = _encode(pool["text"], model, space_block_size)
            decoded = {"text": _decode(ids, model, decode_table)} if round_trip else {}
            yield pa.record_batch({"doc_id": pool["doc_id"], "ids": ids} | decoded)
        pa.default_memory_pool().release_unused()

    texts = docs.select(document_id(), make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>" + ", text string" * round_trip
    )


def decode_ids(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Replace the `ids` column with the decoded `text`. Other columns pass through unchanged.

    A null or empty list decodes to an empty string. BOS and EOS ids are dropped, null or
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    Rows are decoded independently, regardless of length. An existing `text` column is overwritten.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(read_model(model_file))

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_table = _build_decode_table(model_bc.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODE_BATCH_ROWS):
                chunk = batch.slice(start, DECODE_BATCH_ROWS)
                texts = _decode(chunk["ids"], model_bc.value, decode_table)
                yield chunk.append_column("text", texts).drop_columns("ids")

    df = df.drop("text").withColumn("ids", coalesce("ids", array()))
    return df.mapInArrow(
        decode_partition, df.withColumn("text", lit("")).drop("ids").schema
    )


def _encode(
    texts: pa.StringArray, model: PieceModel, space_block_size: int
) -> pa.ListArray:
    normalized = pc.replace_substring(texts, SPACE_MARK, " ")
    prefixed = pc.binary_replace_slice(normalized, 0, 0, model.prefix)
    data, text_offsets = to_utf8_buffers(
        pc.if_else(pc.equal(texts, ""), texts, prefixed)
    )

    is_space = data == SPACE_BYTE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = from_utf8_buffers(data, word_offsets).dictionary_encode()

    ids = _encode_words(words.dictionary, model, space_block_size).take(words.indices)
    id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
    return pa.ListArray.from_arrays(id_offsets, ids.values)


def _encode_words(
    words: pa.LargeStringArray, model: PieceModel, space_block_size: int
) -> pa.ListArray:
    data, offsets = to_utf8_buffers(words)
    symbols, byte_positions = _to_symbol_ids(data, model)
    word_bounds = np.searchsorted(byte_positions, offsets)
    word_ends = np.concatenate(
        [
            word_bounds[1:] - 1,
            _find_space_block_ends(data, offsets, word_bounds, space_block_size),
        ]
    )
    pieces = apply_bpe_merges(symbols, word_ends, model)
    piece_idx = np.flatnonzero(pieces != TOMBSTONE)
    return as_lists(pieces[piece_idx], np.diff(np.searchsorted(piece_idx, word_bounds)))


def _to_symbol_ids(
    data: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol ids and their byte offsets, using byte fallback for unknown characters."""
    code_points = decode_code_points(data)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    idx = np.minimum(
        np.searchsorted(model.characters, code_points), len(model.characters) - 1
    )
    in_vocab = model.characters[idx] == code_points
    in_vocab_by_byte = np.repeat(in_vocab, np.diff(starts, append=len(data)))
    symbols = np.where(in_vocab_by_byte, TOMBSTONE, model.byte_ids[data])
    symbols[starts[in_vocab]] = model.character_ids[idx[in_vocab]]
    byte_positions = np.flatnonzero(symbols != TOMBSTONE)
    return symbols[byte_positions], byte_positions


def _space_block_size(model: PieceModel) -> int:
    """Return the length of the piece that repeats at the start of a long run of spaces."""
    symbols, byte_positions = _to_symbol_ids(
        np.full(SPACE_MARGIN, SPACE_BYTE, np.uint8), model
    )
    return len(model.surfaces[apply_bpe_merges(symbols, byte_positions[-1:], model)[0]])


def _find_space_block_ends(
    data: np.ndarray, offsets: np.ndarray, word_bounds: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the index of the last symbol of each fixed-size block in long runs of spaces.

    Space-only pieces may all have the same score, in which case a run advances by only one merge
    per iteration. Splitting it into blocks means a long run takes no more iterations than a short one.
    """
    ends = [np.zeros(0, np.int64)]
    for word_idx in np.flatnonzero(np.diff(offsets) > SPACE_MARGIN):
        num_spaces = np.count_nonzero(
            data[offsets[word_idx] : offsets[word_idx + 1]] == SPACE_BYTE
        )
        ends.append(
            word_bounds[word_idx]
            + np.arange(block_size - 1, num_spaces - SPACE_MARGIN, block_size)
        )
    return np.concatenate(ends)


def _build_decode_table(model: PieceModel) -> pa.BinaryArray:
    """Build a table of all mid-text surface forms, followed by all start-of-text surface forms."""
    initial_surfaces = (
        surface.removeprefix(model.prefix.encode()) if kind == NORMAL else surface
        for surface, kind in zip(model.surfaces, model.kinds.tolist())
    )
    return pa.array([*model.surfaces, *initial_surfaces], pa.binary())


def _decode(
    id_lists: pa.ListArray, model: PieceModel, decode_table: pa.BinaryArray
) -> pa.StringArray:
    vocab_size = len(model.kinds)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < vocab_size), ids, np.argmax(model.kinds == UNKNOWN)
    )
    non_control_idx = np.flatnonzero(model.kinds[ids] != CONTROL)
    ids = ids[non_control_idx]
    offsets = np.searchsorted(
        non_control_idx, lengths_to_offsets(id_lists.value_lengths().to_numpy())
    )
    lengths = np.diff(offsets)
    ids[offsets[:-1][lengths > 0]] += vocab_size
    texts = pc.binary_join(as_lists(decode_table.take(ids), lengths), b"")
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped_texts = (
            text.decode(errors="surrogateescape") for text in texts.to_pylist()
        )
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped_texts]
        )
