"""Substring deduplication using longest-previous-factor arrays over a partitioned suffix array.

Sorting every suffix of a corpus would shuffle it many times over. Only suffixes with the same
anchor can share a long prefix (`suffix_arrays.anchored_runs`), so the job runs in four steps:

1. Partition the texts into shards, once, and count the anchors in each shard.
2. For each anchor that occurs more than once, emit the text segments around it.
3. Build a suffix array over the segments of each batch of anchors. Its longest previous factors
   identify which suffixes have an earlier match, and where.
4. Shuffle these duplicate marks back to the shards and remove the marked spans from the texts.

A skewed anchor is salted into parts of bounded size. The first occurrences within each part are
then compared by a 128-bit hash to find the global first occurrence.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from stintlab.llm.batches import (
    ROW_BYTES,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from stintlab.llm.expressions import document_id, text_or_empty
from stintlab.llm.suffix_arrays import (
    anchored_runs,
    longest_previous_factors,
    merge_spans,
    suffix_array,
)

ANCHOR_SCHEMA = "shard int, anchor bigint, stretches int, recurs boolean"
# A distinct segment of a shard, with all its `starts` there and the first occurrence's `doc_id`.
SEGMENT_SCHEMA = "bucket bigint, crowded boolean, content binary, doc_id bigint, shard int, starts array<int>"
# Marks the suffixes from `start` to `end` in a shard as `later` duplicates or first occurrences.
# A mark with a hash in `name` is the first in its part, but may have duplicates in other parts.
MARK_SCHEMA = "shard int, start int, end int, later boolean, name binary, doc_id bigint"
RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_later_bytes bigint, "
    "removed array<struct<start: bigint, end: bigint>>, kept binary"
)
SEGMENTS_PER_SUFFIX_ARRAY = 256


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    shard_bytes: int = 4 * 2**20,
    segments_per_part: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs elsewhere.

    With `keep_first`, the first occurrence, ordered by id and offset, is not marked for removal.
    Matches never cross documents, may overlap, and are evaluated against the original input.
    Returns one row per input row with `doc_id`, `n_bytes`, `n_later_bytes` (bytes in later
    duplicates), the maximal `removed` spans, and the `kept` bytes. Texts are UTF-8, and a span
    boundary may split a multi-byte character.

    Null text is treated as empty. Duplicate rows match each other and each produce an output row.
    Null ids sort last, and rows with the same id are ordered deterministically. Other columns are
    ignored, and empty input returns no rows. A task holds a shard of about `shard_bytes`, a single
    longer text, or the suffixes of about `segments_per_part` segments; neither setting affects
    which substrings count as duplicates.
    """
    if min_bytes < 2:
        raise ValueError("a passage has at least two bytes")
    # All three passes over the texts reuse this shuffle.
    texts = assign_shards(docs, shard_bytes).repartition("shard")

    def cogroup_with_texts(other_df: DataFrame, func, schema: str) -> DataFrame:
        cogrouped = (
            texts.toDF(*texts.columns)
            .groupBy("shard")
            .cogroup(other_df.groupBy("shard"))
        )
        return cogrouped.applyInArrow(func, schema)

    anchors = texts.groupBy("shard").applyInArrow(
        lambda rows: _count_anchors(Shard(rows), min_bytes), ANCHOR_SCHEMA
    )
    total_segments = F.sum("stretches").over(Window.partitionBy("anchor"))
    repeated_anchors = (
        anchors.withColumn("stretches", total_segments)
        .filter("stretches > 1 OR recurs")
        .select(
            "shard", "anchor", ceil(col("stretches") / segments_per_part).alias("parts")
        )
    )
    segments = cogroup_with_texts(
        repeated_anchors,
        lambda rows, shard_anchors: _emit_segments(
            Shard(rows), shard_anchors, min_bytes
        ),
        SEGMENT_SCHEMA,
    )

    def mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", SEGMENTS_PER_SUFFIX_ARRAY):
            yield _mark_repeats(batch, min_bytes)

    by_bucket = segments.repartition("bucket").sortWithinPartitions("bucket")
    return cogroup_with_texts(
        _resolve_cross_part_repeats(by_bucket.mapInArrow(mark_partition, MARK_SCHEMA)),
        lambda rows, marks: _remove_marked_spans(
            Shard(rows), marks, min_bytes, keep_first
        ),
        RESULT_SCHEMA,
    )


def assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each row's `doc_id`, binary `text` and `shard`, with about `shard_bytes` per shard.

    Rows are hash-partitioned, so exact duplicates land in the same shard. If the duplicates of any
    row would overflow a shard, rows are assigned by position in their sorted partition instead.
    """
    texts = docs.select(document_id(), text_or_empty().cast("binary").alias("text"))
    shard_key = xxhash64("doc_id", "text")
    key_stats = texts.groupBy(shard_key).agg(
        F.sum(octet_length("text") + ROW_BYTES).alias("bytes"),
        F.count("*").alias("rows"),
    )
    total_bytes, max_duplicate_bytes = key_stats.selectExpr(
        "sum(bytes)", "max(bytes) FILTER (WHERE rows > 1)"
    ).first()
    if (max_duplicate_bytes or 0) > shard_bytes:
        # Sort so that a retried task assigns the same shards even if its input order changes.
        texts = texts.sortWithinPartitions("doc_id", "text")
        shard_key = xxhash64(monotonically_increasing_id())
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil((total_bytes or 0) / shard_bytes))
    return texts.withColumn("shard", pmod(shard_key, lit(num_shards)).cast("int"))


class Shard:
    """The texts of one shard, concatenated in a deterministic order so offsets match across passes."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.bounds = lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())
        self.data = b"".join(rows["text"].to_pylist())

    def rows_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def stretches(self, depth: int) -> Iterator[pa.RecordBatch]:
        """Yield the `anchor`, `content` and `starts` of the segments spanned by runs of suffixes.

        Identical segments are deduplicated per batch, since periodic text yields one per period.
        """
        text_bytes = np.frombuffer(self.data, np.uint8)
        for anchors, starts, counts in anchored_runs(text_bytes, self.bounds, depth):
            spans = map(slice, starts.tolist(), (starts + counts + depth - 1).tolist())
            encoded = pa.array(
                [self.data[span] for span in spans], pa.binary()
            ).dictionary_encode()
            order = np.argsort(encoded.indices, kind="stable")
            offsets = lengths_to_offsets(np.bincount(encoded.indices)).astype(np.int32)
            yield pa.record_batch(
                {
                    "anchor": anchors[order[offsets[:-1]]],
                    "content": encoded.dictionary,
                    "starts": pa.ListArray.from_arrays(
                        offsets, starts[order].astype(np.int32)
                    ),
                }
            )


def _count_anchors(shard: Shard, depth: int) -> pa.Table:
    """Count the segments per anchor in a shard and flag anchors that have a recurring segment."""
    anchor_chunks = [np.empty(0, np.int64)]
    recurring_chunks = [np.empty(0, np.int64)]
    for batch in shard.stretches(depth):
        anchor_chunks.append(batch["anchor"].to_numpy())
        recurring_chunks.append(
            anchor_chunks[-1][batch["starts"].value_lengths().to_numpy() > 1]
        )
    anchors, counts = np.unique(np.concatenate(anchor_chunks), return_counts=True)
    return pa.table(
        {
            "shard": np.full(len(anchors), shard.number, np.int32),
            "anchor": anchors,
            "stretches": counts.astype(np.int32),
            "recurs": np.isin(anchors, np.concatenate(recurring_chunks)),
        }
    )


def _emit_segments(shard: Shard, repeated_anchors: pa.Table, depth: int) -> pa.Table:
    """Return the segments of the repeated anchors, each assigned a salted bucket of its anchor."""
    columns = {
        "anchor": pa.int64(),
        "content": pa.binary(),
        "starts": pa.list_(pa.int32()),
    }
    segments = pa.Table.from_batches(shard.stretches(depth), pa.schema(columns))
    anchor_idx = pc.index_in(
        segments["anchor"], repeated_anchors["anchor"].combine_chunks()
    )
    segments = segments.filter(anchor_idx.is_valid())
    num_parts = repeated_anchors["parts"].take(anchor_idx.drop_null()).to_numpy()
    salt = np.random.default_rng(shard.number).integers(num_parts)
    first_starts = pc.list_element(segments["starts"], 0).to_numpy()
    return pa.table(
        {
            "bucket": segments["anchor"].to_numpy() + salt,
            "crowded": num_parts > 1,
            "content": segments["content"].combine_chunks(),
            "doc_id": shard.doc_ids.take(shard.rows_at(first_starts)),
            "shard": np.full(len(num_parts), shard.number, np.int32),
            "starts": segments["starts"].combine_chunks(),
        }
    )


def _mark_repeats(segments: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Compute the duplicate marks for the segments in a batch of complete buckets.

    A position packs a shard and an offset into one integer. Among identical segments, only the
    earliest enters the suffix array; the rest are marked as later duplicates in full.
    """
    segments = segments.append_column("start", pc.list_element(segments["starts"], 0))
    segments = segments.sort_by(
        [(name, "ascending") for name in ("doc_id", "shard", "start")]
    )
    encoded = segments["content"].dictionary_encode()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()
    suffix_counts = lengths - depth + 1

    row_idx = pc.list_parent_indices(segments["starts"]).to_numpy()
    shards = segments["shard"].to_numpy().astype(np.int64)
    positions = (shards[row_idx] << 32) + segments["starts"].flatten()
    codes = encoded.indices.to_numpy()[row_idx]
    _, first_idx, occurrence_counts = np.unique(
        codes, return_index=True, return_counts=True
    )
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[first_idx] = False

    # Dictionary codes follow corpus order, so the suffix indices do too.
    data = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.uint8)
    is_later, is_source = _find_duplicate_suffixes(
        data, concat_ranges(lengths_to_offsets(lengths)[:-1], suffix_counts), depth
    )
    is_first = (is_source | np.repeat(occurrence_counts > 1, suffix_counts)) & ~is_later
    suffix_positions = concat_ranges(positions[first_idx], suffix_counts)
    later_starts = np.concatenate([positions[is_duplicate], suffix_positions[is_later]])
    later_counts = np.concatenate(
        [suffix_counts[codes[is_duplicate]], np.ones(is_later.sum(), np.int64)]
    )

    segment_idx = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
    is_skewed = segments["crowded"].to_numpy(zero_copy_only=False)[row_idx[first_idx]]
    unresolved = np.flatnonzero(is_skewed[segment_idx] & ~is_later)
    offsets = (unresolved + segment_idx[unresolved] * (depth - 1)).tolist()
    hashes = [
        xxhash.xxh3_128_digest(data.data[offset : offset + depth]) for offset in offsets
    ]
    doc_ids = segments["doc_id"].take(row_idx[first_idx][segment_idx[unresolved]])
    return pa.concat_batches(
        [
            _build_marks_batch(
                *merge_spans(later_starts, later_starts + later_counts), later=True
            ),
            _build_marks_batch(
                *merge_spans(suffix_positions[is_first], suffix_positions[is_first] + 1)
            ),
            _build_marks_batch(
                suffix_positions[unresolved],
                suffix_positions[unresolved] + 1,
                names=hashes,
                doc_ids=doc_ids,
            ),
        ]
    )


def _find_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the suffixes that match an earlier one for `depth` bytes, and their sources."""
    is_later, is_source = np.zeros((2, len(starts)), bool)
    order, lcp = suffix_array(data, starts, depth)
    # Matches shorter than `depth` produce no marks, so skip suffixes without a longer match.
    lcp[lcp < depth] = 0
    has_match = (lcp > 0) | (np.roll(lcp, -1) > 0)
    if has_match.any():
        lpf, sources = longest_previous_factors(order[has_match], lcp[has_match])
        is_later[order[has_match][lpf >= depth]] = True
        is_source[sources[lpf >= depth]] = True
    return is_later, is_source


def _build_marks_batch(
    starts: np.ndarray,
    ends: np.ndarray,
    later: bool = False,
    names: list[bytes] | None = None,
    doc_ids: pa.Array | None = None,
) -> pa.RecordBatch:
    count = len(starts)
    return pa.record_batch(
        {
            "shard": (starts >> 32).astype(np.int32),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "later": np.full(count, later),
            "name": (
                pa.nulls(count, pa.binary())
                if names is None
                else pa.array(names, pa.binary())
            ),
            "doc_id": pa.nulls(count, pa.int64()) if doc_ids is None else doc_ids,
        }
    )


def _resolve_cross_part_repeats(marks: DataFrame) -> DataFrame:
    """Match first occurrences across parts by hash (`name`), which appears at most once per part."""
    is_resolved = col("name").isNull()
    hash_window = Window.partitionBy(
        "name", when(is_resolved, xxhash64("shard", "start"))
    )
    ordered_window = hash_window.orderBy(asc_nulls_last("doc_id"), "shard", "start")
    has_earlier = lag("name").over(ordered_window).isNotNull()
    has_later = lead("name").over(ordered_window).isNotNull()
    flagged = marks.withColumns(
        {
            "later": col("later") | has_earlier,
            "repeats": is_resolved | has_earlier | has_later,
        }
    )
    return flagged.filter("repeats").select("shard", "start", "end", "later")


def _remove_marked_spans(
    shard: Shard, marks: pa.Table, depth: int, keep_first: bool
) -> pa.Table:
    """Remove the marked spans from a shard's texts and return its result rows."""
    row_count = len(shard.doc_ids)

    def get_covered_spans(
        selected_marks: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends = (
            selected_marks[name].to_numpy().astype(np.int64)
            for name in ("start", "end")
        )
        # Put the row index in the high bits so that spans of adjacent texts are not merged.
        row_prefix = shard.rows_at(starts) << 32
        starts, ends = merge_spans(row_prefix + starts, row_prefix + ends + depth - 1)
        return starts >> 32, starts % 2**32, ends % 2**32

    rows, starts, ends = get_covered_spans(marks.filter(marks["later"]))
    later_bytes = np.bincount(rows, ends - starts, row_count).astype(np.int64)
    if not keep_first:
        rows, starts, ends = get_covered_spans(marks)

    retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), len(shard.data)])
    retained = b"".join(shard.data[low:high] for low, high in retained_spans)
    sizes = np.diff(shard.bounds)
    bounds = lengths_to_offsets(
        sizes - np.bincount(rows, ends - starts, row_count).astype(np.int64)
    )
    spans = pa.StructArray.from_arrays(
        [starts - shard.bounds[rows], ends - shard.bounds[rows]], ["start", "end"]
    )
    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=row_count)).astype(
        np.int32
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": sizes,
            "n_later_bytes": later_bytes,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pa.array(
                [retained[low:high] for low, high in zip(bounds, bounds[1:])]
            ),
        }
    )
