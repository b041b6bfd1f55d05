"""Encode texts as streams of ranks: first of frequent words, then of frequent pairs of those.

A task processes one `EncodedBlock` at a time. To map its entries to ranks, the top of the ranking
is broadcast, up to a fixed size. This covers the hot keys, which every block looks up. If the
ranking is longer, the block's remaining entries are resolved with a join.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct
from pyspark.sql.types import StructType

from stintlab.llm.batches import (
    as_lists,
    from_utf8_buffers,
    to_utf8_buffers,
    lengths_to_offsets,
    pack_arrays,
    rebatch_by_bytes,
    unpack,
)
from stintlab.llm.pair_tiles import count_pairs
from stintlab.llm.tables import store
from stintlab.sources.workspace import release

# `BLANKS` delimit words, and `BREAKS` delimit phrases.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
# Sentinel entry that holds a language's total word count.
ANY_WORD = ""
WORD_KEY = "lang string, word string"
PAIR_KEY = "head bigint, tail bigint"

# Codes and ranks are 1-based. In a stream, 0 marks a boundary that no phrase can span.
_GAP = 0


class EncodedBlock(NamedTuple):
    """Dictionary-encoded texts: a `tally` of distinct entries and counts, and `codes` indexing it."""

    tally: pa.RecordBatch
    codes: np.ndarray


class Level(NamedTuple):
    """A source DataFrame, a function that `reads` its batches as blocks, and the entry key schema."""

    source: DataFrame
    reads: Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBlock]]
    key_schema: str

    @property
    def keys(self) -> list[str]:
        """The column names in `key_schema`."""
        return StructType.fromDDL(self.key_schema).names

    def totals(self) -> DataFrame:
        """Return each entry with its count `a`. Blocks pre-aggregate, so even hot keys emit one row each."""
        read_blocks = self.reads
        partial_counts = self.source.mapInArrow(
            lambda batches: (block.tally for block in read_blocks(batches)),
            f"{self.key_schema}, times bigint",
        )
        return partial_counts.groupBy(*self.keys).agg(F.sum("times").alias("a"))

    def paired(self, top_ranks: DataFrame, remaining_ranks: DataFrame) -> "Level":
        """Build the next level from adjacent pairs of entries in `top_ranks` or `remaining_ranks`."""
        read_blocks = self.reads
        keys = self.keys
        has_remaining = not remaining_ranks.isEmpty()
        broadcast_ranks = top_ranks.sparkSession.sparkContext.broadcast(
            top_ranks.select(*keys, "rank").toArrow()
        )

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in enumerate(
                read_blocks(batches), TaskContext.get().partitionId() << 32
            ):
                encoded = _encode_as_ranks(block, broadcast_ranks.value, has_remaining)
                yield pa.record_batch({"block": [block_id]} | encoded)

        pending_schema = f"pending array<struct<{self.key_schema}, code bigint>>"
        streams = self.source.mapInArrow(
            encode_partition, f"block bigint, stream binary, {pending_schema}"
        )
        streams = store(streams, large_rows=True)
        broadcast_ranks.destroy()
        if has_remaining:
            matched_entries = streams.select("block", inline("pending")).join(
                remaining_ranks, keys
            )
            rank_list = collect_list(struct("code", "rank"))
            ranks_by_block = matched_entries.groupBy("block").agg(
                rank_list.alias("ranks")
            )
            streams_with_ranks = streams.select("block", "stream").join(
                ranks_by_block, "block", "left"
            )
            unresolved_streams = streams
            streams = store(
                streams_with_ranks.mapInArrow(_resolve_pending_ranks, "stream binary"),
                large_rows=True,
            )
            release(unresolved_streams)
        return Level(streams, pair_blocks, PAIR_KEY)


def word_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[EncodedBlock]:
    """Rebatch rows of `lang` and `text` by size, and yield one block of words per batch."""
    for batch in rebatch_by_bytes(batches, block_bytes):
        count_batches, streams, first_code = [], [], 1
        for language in batch["lang"].unique():
            texts = pc.ascii_lower(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            words, phrase_starts = _split_words(texts)
            codes = words.indices.to_numpy()
            word_counts = {
                "lang": pa.repeat(language, len(words.dictionary) + 1),
                "word": pa.concat_arrays(
                    [words.dictionary.cast("string"), pa.array([ANY_WORD])]
                ),
                "times": np.append(np.bincount(codes), len(codes)),
            }
            count_batches.append(pa.record_batch(word_counts))
            streams.append(np.insert(codes + first_code, phrase_starts, _GAP))
            first_code += count_batches[-1].num_rows
        yield EncodedBlock(pa.concat_batches(count_batches), np.concatenate(streams))


def pair_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBlock]:
    """Yield one block of adjacent rank pairs per stored `stream`."""
    for batch in batches:
        for [ranks] in map(unpack, batch["stream"]):
            pair_starts = np.flatnonzero((ranks[:-1] != _GAP) & (ranks[1:] != _GAP))
            pairs = count_pairs(
                ranks[pair_starts].astype(np.int64),
                ranks[pair_starts + 1].astype(np.int64),
            )
            pair_counts = {
                "head": pairs.left,
                "tail": pairs.right,
                "times": pairs.counts,
            }
            gap_positions = np.flatnonzero(np.diff(pair_starts) > 1) + 1
            yield EncodedBlock(
                pa.record_batch(pair_counts),
                np.insert(pairs.codes + 1, gap_positions, _GAP),
            )


def _split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, returning the words and the indices that follow a break or the end of a text."""
    data, _ = to_utf8_buffers(pc.binary_join_element_wise(texts, "", "\n"))
    is_break = np.isin(np.arange(256), list(BREAKS))[data]
    in_word = ~np.isin(np.arange(256), list(BLANKS + BREAKS))[data]
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    words = from_utf8_buffers(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return words, np.flatnonzero(
        np.bincount(np.searchsorted(starts, np.flatnonzero(is_break)))
    )


def _encode_as_ranks(
    block: EncodedBlock, top_ranks: pa.Table, has_remaining: bool
) -> dict:
    """Return a block's rank `stream` and its `pending` entries, which appear in it as negated codes."""
    codes = np.arange(block.tally.num_rows + 1)
    entries = block.tally.append_column("code", pa.array(codes[1:])).drop_columns(
        "times"
    )
    matched = pa.table(entries).join(
        top_ranks, top_ranks.column_names[:-1], join_type="inner", use_threads=False
    )
    rank_by_code = -codes if has_remaining else np.full_like(codes, _GAP)
    rank_by_code[matched["code"].to_numpy()] = matched["rank"].to_numpy()
    pending = entries.filter(rank_by_code[1:] < 0).to_struct_array()
    return {
        "stream": [_compact_stream(rank_by_code[block.codes])],
        "pending": as_lists(pending, [len(pending)]),
    }


def _resolve_pending_ranks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for [stream], matched in zip(map(unpack, batch["stream"]), batch["ranks"]):
            rank_by_code = np.full(1 - stream.min(initial=0), _GAP)
            if matched.is_valid:
                codes, ranks = (field.to_numpy() for field in matched.values.flatten())
                rank_by_code[codes[codes < len(rank_by_code)]] = ranks[
                    codes < len(rank_by_code)
                ]
            resolved = np.where(
                stream < 0, rank_by_code[np.maximum(-stream, 0)], stream
            )
            yield pa.record_batch({"stream": [_compact_stream(resolved)]})


def _compact_stream(stream: np.ndarray) -> bytes:
    """Serialize a stream after dropping isolated entries and collapsing consecutive gaps."""
    is_entry = stream != _GAP
    has_neighbor = is_entry & (np.roll(is_entry, 1) | np.roll(is_entry, -1))
    compacted = stream[has_neighbor | np.roll(has_neighbor, 1)]
    return pack_arrays(
        compacted.astype(np.int32) if compacted.max(initial=0) < 2**31 else compacted
    )
