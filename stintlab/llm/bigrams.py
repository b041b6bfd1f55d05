"""Count bigrams per text shard and merge the counts in vocabulary buckets.

A word is identified by its XXH64 hash, which matches Spark's `xxhash64`, and its context is the
preceding word. A shard emits each distinct bigram once and keeps postings that record which of its
documents contain it. Bigrams are bucketed by word, except that common words are salted by context
to avoid skew. Each context's totals are aggregated in one context partition (`districts` in field
names), which receives at most one record for that context from each bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stintlab.llm.batches import lengths_to_offsets, concat_ranges, runs

HASH_SEED = 42
# Words are never empty, so the empty string marks the end of a text and is its first word's context.
END_TOKEN = b""


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return the signed 64-bit hash of each word."""
    hashes = map(xxhash.xxh64_intdigest, words, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


@dataclass(frozen=True)
class PartitionLayout:
    """The bigram partitioning scheme. `common_words` holds sorted hashes, including `END_TOKEN`'s."""

    buckets: int
    districts: int
    common_words: np.ndarray

    def common_places(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index in `common_words`, or -1 if absent."""
        indices = np.searchsorted(self.common_words, words) % len(self.common_words)
        return np.where(self.common_words[indices] == words, indices, -1)

    def district_addresses(self, contexts: np.ndarray) -> np.ndarray:
        """Range-partition contexts by hash, with partition IDs starting after the bucket IDs."""
        return self.buckets + (((contexts >> 32) + 2**31) * self.districts >> 32)


class Bigrams(NamedTuple):
    """Bigrams, run-length encoded by word. `words` and `lengths` have one entry per run;
    `contexts` and training set `counts` have one entry per bigram."""

    words: np.ndarray
    lengths: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray


class RoutingTable(NamedTuple):
    """The destination or source, run count and bigram count of each consecutive `Bigrams` slice."""

    addresses: np.ndarray
    run_counts: np.ndarray
    pair_counts: np.ndarray


class Postings(NamedTuple):
    """A shard's documents, each bigram's occurrence count (`uses`) and the `rows` it occurs in."""

    doc_ids: np.ndarray
    has_id: np.ndarray
    is_training: np.ndarray
    uses: np.ndarray
    rows: np.ndarray


class BucketStats(NamedTuple):
    """Training set statistics for one bucket.

    Per word: its count and its index among the common words, or -1. Per repeated bigram (the
    `dish_*` fields): its word, as an index into the per-word arrays, its context, as an index into
    `districts`, and its count. A bigram that occurs once always has exactly one table in the
    Chinese restaurant process (CRP), so it needs no entry.
    """

    word_counts: np.ndarray
    common_places: np.ndarray
    dish_words: np.ndarray
    dish_contexts: np.ndarray
    dish_counts: np.ndarray
    districts: np.ndarray


class Bucket(NamedTuple):
    """The concatenated bigrams that one bucket received from all shards, and their merged counts.

    `run_words` holds the word index of each run. `words`, `contexts` and `counts` describe the
    distinct bigrams, using indices into the bucket's `BucketStats` and `BucketContexts`. `merged`
    maps each received bigram to its distinct bigram.
    """

    run_words: np.ndarray
    lengths: np.ndarray
    merged: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray


class BucketContexts(NamedTuple):
    """A bucket's sorted context hashes, with each context's token count in the bucket
    (`customers`) and whether it has a repeated bigram (`has_dish`)."""

    hashes: np.ndarray
    customers: np.ndarray
    has_dish: np.ndarray


class ContextPartition(NamedTuple):
    """Token counts per context (`customers`), and which `buckets` reference which context
    indices (`places`)."""

    customers: np.ndarray
    buckets: np.ndarray
    places: np.ndarray

    def tables(self, shared_counts: np.ndarray) -> np.ndarray:
        """Return the CRP table count of each context.

        `shared_counts` gives, per bucket reference, the customers seated at an existing table.
        """
        shared_totals = np.bincount(self.places, shared_counts, len(self.customers))
        return self.customers - shared_totals.astype(np.int64)


def count_bigrams(
    shard: pa.RecordBatch, layout: PartitionLayout
) -> tuple[Postings, RoutingTable, Bigrams]:
    """Return a shard's postings, routing table and bigram counts, all in the same bucket order."""
    vocabulary, tokens, rows = _tokenize(shard["text"])
    # Release memory cached by Arrow's allocator, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    vocabulary, ranks = _factorize(vocabulary)
    tokens = ranks[tokens]
    # Encode each token's (word, context) pair as a single integer sort key.
    keys = tokens * np.int64(len(vocabulary))
    keys += np.roll(tokens, 1)
    rows = rows[np.argsort(keys)]
    keys.sort()
    starts, frequencies = (x.astype(np.int32) for x in runs(keys))
    words, contexts = (
        x.astype(np.int32) for x in divmod(keys[starts], len(vocabulary))
    )
    del keys, tokens

    is_common = layout.common_places(vocabulary) >= 0
    base_buckets = (vocabulary % layout.buckets).astype(np.int32)
    buckets = (
        base_buckets[words] + base_buckets[contexts] * is_common[words]
    ) % layout.buckets
    order = np.argsort(
        buckets.astype(np.min_scalar_type(layout.buckets)), kind="stable"
    )
    buckets, words, contexts, frequencies = (
        x[order] for x in (buckets, words, contexts, frequencies)
    )
    rows = rows[concat_ranges(starts[order], frequencies)]
    is_training = shard["is_training"].to_numpy(zero_copy_only=False)
    counts = np.add.reduceat(
        is_training[rows], lengths_to_offsets(frequencies)[:-1], dtype=np.int32
    )

    run_starts, lengths = runs(buckets * np.int64(len(vocabulary)) + words)
    bigrams = Bigrams(
        vocabulary[words[run_starts]],
        lengths.astype(np.int32),
        vocabulary[contexts],
        counts,
    )
    buckets = buckets[run_starts].astype(np.int64)
    run_starts, run_counts = runs(buckets)
    routes = RoutingTable(
        buckets[run_starts], run_counts, np.add.reduceat(lengths, run_starts)
    )

    id_column = shard["doc_id"]
    has_id = id_column.is_valid().to_numpy(zero_copy_only=False)
    doc_ids = id_column.fill_null(0).to_numpy()
    return Postings(doc_ids, has_id, is_training, frequencies, rows), routes, bigrams


def merge_bigrams(
    bigrams: Bigrams, layout: PartitionLayout
) -> tuple[Bucket, BucketStats, BucketContexts]:
    """Aggregate the bigram counts that one bucket received from all shards."""
    vocabulary, run_words = _factorize(bigrams.words)
    hashes, contexts = _factorize(bigrams.contexts)
    keys, inverse = _factorize(
        np.repeat(run_words * np.int64(len(hashes)), bigrams.lengths) + contexts
    )
    words, contexts = (x.astype(np.int32) for x in divmod(keys, len(hashes)))
    counts = np.bincount(inverse, bigrams.counts).astype(np.int64)
    is_repeated = counts > 1
    has_repeated = np.bincount(contexts, is_repeated) > 0
    stats = BucketStats(
        word_counts=np.bincount(words, counts).astype(np.int64),
        common_places=layout.common_places(vocabulary).astype(np.int32),
        dish_words=words[is_repeated],
        dish_contexts=_factorize(contexts[is_repeated])[1],
        dish_counts=counts[is_repeated],
        districts=layout.district_addresses(hashes[has_repeated]),
    )
    bucket = Bucket(run_words, bigrams.lengths, inverse, words, contexts, counts)
    return (
        bucket,
        stats,
        BucketContexts(
            hashes, np.bincount(contexts, counts).astype(np.int64), has_repeated
        ),
    )


def merge_contexts(
    buckets: np.ndarray, contexts: BucketContexts
) -> tuple[ContextPartition, ContextPartition]:
    """Aggregate the contexts that one context partition received from `buckets`.

    Return the partition with all bucket references, and with only those that have a repeated bigram.
    """
    _, indices = _factorize(contexts.hashes)
    token_counts = np.bincount(indices, contexts.customers).astype(np.int64)
    repeated_only = ContextPartition(
        token_counts, buckets[contexts.has_dish], indices[contexts.has_dish]
    )
    return ContextPartition(token_counts, buckets, indices), repeated_only


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index among them."""
    distinct, indices = np.unique(values, return_inverse=True)
    return distinct, indices.astype(np.int32)


def _tokenize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words, and each token's word index and row index."""
    encoded = pa.chunked_array(_split_with_end_tokens(texts)).dictionary_encode()
    distinct = encoded.chunks[-1].dictionary.cast(pa.binary())
    tokens = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    word_batches = (
        distinct.slice(i, 65_536).to_pylist() for i in range(0, len(distinct), 65_536)
    )
    end_positions = np.flatnonzero(tokens == distinct.index(END_TOKEN).as_py())
    row_indices = np.arange(len(texts), dtype=np.min_scalar_type(len(texts)))
    rows = np.repeat(row_indices, np.diff(end_positions, prepend=-1))
    return np.concatenate([hash_words(words) for words in word_batches]), tokens, rows


def _split_with_end_tokens(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    for start in range(0, len(texts), 512):
        # Splitting yields one empty token (`END_TOKEN`) for the trailing space or a blank text.
        lowered = pc.ascii_lower(texts.slice(start, 512)).cast(pa.string())
        padded = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(lowered, "", " ")
        )
        yield pc.ascii_split_whitespace(padded).flatten()
