"""A blocked Bloom filter of words, sharded by word length.

Each word sets a few bits in a single 64-bit block, so a probe costs one memory access. Shards are
stored contiguously, each sized for its word count. Any range of blocks can be built and broadcast
independently, which bounds the broadcast size regardless of the number of words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from stintlab.llm.batches import lengths_to_offsets

# These settings give a false positive rate of about 0.1%.
BITS_PER_WORD, BITS_SET = 24, 6


class BloomFilterPart(NamedTuple):
    """A range of `blocks` beginning at `start`, and the word `lengths` whose shards overlap it.

    The shard for `lengths[i]` spans `offsets[i]` to `offsets[i + 1]`.
    """

    lengths: np.ndarray
    offsets: np.ndarray
    start: int
    blocks: np.ndarray

    def places(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each word's block index relative to `start`, or -1 if this part lacks its shard."""
        shards = np.minimum(
            np.searchsorted(self.lengths, lengths), len(self.lengths) - 1
        )
        sizes = np.diff(self.offsets).astype(np.uint64)[shards]
        block_ids = (
            self.offsets[shards]
            + (splitmix64(keys) % sizes).astype(np.int64)
            - self.start
        )
        return np.where(self.lengths[shards] == lengths, block_ids, -1)

    def positives(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the indices of words this part might contain, with no false negatives."""
        block_ids = self.places(keys, lengths)
        in_range = np.flatnonzero((block_ids >= 0) & (block_ids < len(self.blocks)))
        masks = _bits(keys[in_range])
        return in_range[self.blocks[block_ids[in_range]] & masks == masks]


def build_filter_parts(
    words_df: DataFrame, part_bytes: int
) -> Iterator[BloomFilterPart]:
    """Build the filter in parts of `part_bytes` from a materialized `key` and `length` word table.

    The driver collects only one part at a time, plus a count per word length. The counts stay
    small: a million distinct lengths would require half a trillion characters of input.
    """
    length_counts = words_df.groupBy("length").count().toArrow().sort_by("length")
    lengths = length_counts["length"].to_numpy()
    offsets = lengths_to_offsets(
        -(-length_counts["count"].to_numpy() * BITS_PER_WORD // 64)
    )
    for start in range(0, offsets[-1], part_bytes // 8):
        end = min(start + part_bytes // 8, offsets[-1])
        first, last = np.searchsorted(offsets, [start, end - 1], "right") - 1
        layout = BloomFilterPart(
            lengths[first : last + 1], offsets[first : last + 2], start, None
        )
        yield layout._replace(
            blocks=_build_filter_blocks(words_df, layout, end - start)
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _bits(keys: np.ndarray) -> np.ndarray:
    hashes = splitmix64(~keys)
    masks = np.zeros_like(keys)
    for i in range(BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return masks


def _build_filter_blocks(
    words_df: DataFrame, layout: BloomFilterPart, num_blocks: int
) -> np.ndarray:
    def compute_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            block_ids = layout.places(keys, batch["length"].to_numpy())
            yield pa.record_batch(
                {"place": block_ids, "bits": _bits(keys).view(np.int64)}
            )

    part_words_df = words_df.filter(
        col("length").between(*layout.lengths[[0, -1]].tolist())
    )
    masks_df = part_words_df.select("key", "length").mapInArrow(
        compute_masks, "place bigint, bits bigint"
    )
    in_range_df = masks_df.filter(col("place").between(0, int(num_blocks) - 1))
    merged_masks = (
        in_range_df.groupBy("place").agg(bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[merged_masks["place"].to_numpy()] = merged_masks["bits"].to_numpy()
    return blocks.view(np.uint64)
