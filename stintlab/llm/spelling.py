"""Groups of spellings: each word with the much more frequent word that is one edit away.

A word has hundreds of possible edits, and few of them are words. Tasks generate the edits only as
hashes and probe a broadcast Bloom filter of the vocabulary. Just the positives are shuffled, to a
join with the vocabulary that compares the spellings themselves.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    struct,
    when,
)

from stintlab.llm.batches import (
    to_utf8_buffers,
    decode_code_points,
    lengths_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
)
from stintlab.llm.bloom import BloomFilterPart, build_filter_parts, splitmix64
from stintlab.llm.expressions import ascii_lower, document_id, find_matches
from stintlab.llm.tables import store
from stintlab.sources.workspace import release, create_small_df

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
# Maximum size of one broadcast Bloom filter part; enough for eleven million words.
PART_BYTES = 32 * 2**20
POOL_BYTES = 2**20

# `key` is the hash of word `word_id` with `letter` at index `place`. Deletions have an empty letter.
_EDIT_SCHEMA = "word_id bigint, place bigint, letter string, key bigint"


def extract_words(docs: DataFrame, letter_pattern: str = LETTER_PATTERN) -> DataFrame:
    """Return a `doc_id` and `word` for each maximal run of `letter_pattern` in `text`.

    A-Z is lower-cased and texts are never truncated. Null or empty texts yield no words, duplicate
    rows are not deduplicated, and other columns are ignored.
    """
    matches = find_matches(ascii_lower(col("text")), f"{letter_pattern}+")
    return docs.select(document_id(), explode(matches).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Aggregate `word` occurrences into one row per word that meets `min_length` and `min_count`.

    `n` counts a word's occurrences, and `n_near` the words that differ from it by one inserted,
    deleted or substituted code point. The most frequent neighbour (ties go to the first in sort
    order) is its `form` if that neighbour's count `form_n` is at least `ratio` times `n`; otherwise
    both are null. Following `form` transitively leads to the `root`, which identifies the group.

    Null and empty words and other columns are ignored, and empty input gives empty output. The cost
    per word is linear in its length.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "a form must be more frequent than its variant, and a word needs a letter"
        )
    eligible_words = occurrences.select("word").filter(length("word") >= min_length)
    counts = eligible_words.groupBy("word").agg(count("*").alias("n"))
    vocabulary = store(
        counts.filter(col("n") >= min_count).withColumns(
            {
                "word_id": monotonically_increasing_id(),
                "length": length("word"),
                "key": arrow_udf(_hash_words, "bigint")("word"),
            }
        )
    )
    best = F.min(struct((-col("other_n")).alias("minus_n"), "other")).alias("best")
    neighbours = _find_edit_neighbours(vocabulary, part_bytes).groupBy("word_id")
    is_form = -col("best.minus_n") >= col("n") * ratio
    forms = vocabulary.join(
        neighbours.agg(count("*").alias("n_near"), best), "word_id", "left"
    ).select(
        "word",
        when(is_form, col("best.other")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_form, -col("best.minus_n")).alias("form_n"),
    )
    return _propagate_roots(forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _find_edit_neighbours(vocabulary: DataFrame, part_bytes: int) -> DataFrame:
    """Pair each `word_id` with every `other` word at edit distance 1 and its count `other_n`.

    These joins have no hot keys, because a word has no more neighbours than possible edits.
    """
    others = vocabulary.selectExpr(
        "key", "word_id AS other_id", "word AS other", "n AS other_n"
    )
    edited_word = overlay("word", "letter", col("place").cast("int") + 1, 1)
    pairs = (
        _generate_candidate_edits(vocabulary, part_bytes)
        .join(others, "key")
        .join(vocabulary.select("word_id", "word", "n"), "word_id")
        .filter(edited_word == col("other"))
    )
    symmetric_expr = "stack(2, word_id, other, other_n, other_id, word, n) AS (word_id, other, other_n)"
    return pairs.selectExpr(symmetric_expr)


def _generate_candidate_edits(vocabulary: DataFrame, part_bytes: int) -> DataFrame:
    """Return the edits that pass the Bloom filter.

    Each filter part is probed only with words whose edits can fall in its length range.
    """
    spark = vocabulary.sparkSession
    # Safe to collect: the alphabet size is bounded by Unicode.
    letters = vocabulary.select(
        explode(array_distinct(find_matches(col("word"), "(?s).")))
    )
    alphabet = sorted(letter for (letter,) in letters.distinct().collect())

    def find_candidates(filter_part: BloomFilterPart) -> DataFrame:
        broadcast_filter = spark.sparkContext.broadcast(filter_part)

        def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words in rebatch_by_bytes(batches, POOL_BYTES):
                yield from _probe_bloom_filter(words, alphabet, broadcast_filter.value)

        min_length, max_length = filter_part.lengths[[0, -1]].tolist()
        words = vocabulary.filter(col("length").between(min_length, max_length + 1))
        edits = store(
            words.selectExpr("word_id", "word AS text").mapInArrow(probe, _EDIT_SCHEMA)
        )
        broadcast_filter.destroy()
        return edits

    candidate_dfs = map(find_candidates, build_filter_parts(vocabulary, part_bytes))
    return reduce(
        DataFrame.union, candidate_dfs, create_small_df(spark, [], _EDIT_SCHEMA)
    )


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate `root` from each form to its variants, one tree level at a time.

    Counts shrink by at least a fixed ratio per level, so there are few levels. The join key is a
    word's direct form rather than its root, which most words may share and would cause skew.
    """
    forms = store(forms)
    levels = [store(forms.filter("form IS NULL").withColumn("root", col("word")))]
    while not levels[-1].isEmpty():
        parents = levels[-1].selectExpr("word AS form", "root")
        levels.append(store(forms.join(parents, "form")))
    release(forms)
    return reduce(DataFrame.unionByName, levels)


class _LetterBuffer:
    """The code points of a batch of words in one contiguous array.

    A word's hash key is the position-weighted sum of its code points, so the key of any edit can be
    derived from it in constant time.
    """

    def __init__(self, words: pa.StringArray) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        self.codes = decode_code_points(to_utf8_buffers(words)[0]).astype(np.uint64) + 1
        self.places = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self.weights = self._weights(self.places)
        self.sums = self._sums(self.weights)
        self.keys = np.diff(self.sums[self.offsets])

    def keys_without(self, indices: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the keys of `words` with the letters at `indices` deleted and the rest shifted left."""
        shifted_sums = self._sums(self._weights(self.places - 1))
        prefix_keys = self.sums[indices] - self.sums[self.offsets[words]]
        return (
            prefix_keys
            + shifted_sums[self.offsets[words + 1]]
            - shifted_sums[indices + 1]
        )

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        return np.insert(np.cumsum(self.codes * weights), 0, 0)

    @staticmethod
    def _weights(positions: np.ndarray) -> np.ndarray:
        return splitmix64((positions + 2).astype(np.uint64))


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(_LetterBuffer(words).keys.view(np.int64))


def _probe_bloom_filter(
    words: pa.RecordBatch, alphabet: list[str], filter_part: BloomFilterPart
) -> Iterator[pa.RecordBatch]:
    """Yield the edits of `words` that pass one part of the Bloom filter.

    Each word pair is generated once. An insertion is found as a deletion from the longer word (only
    the first letter of a repeated run), and a substitution from the word with the lower code point.
    """
    letters = _LetterBuffer(words["text"])
    word_indices = np.repeat(np.arange(words.num_rows), letters.lengths)

    def filter_edits(
        indices: np.ndarray, letter: str, keys: np.ndarray
    ) -> pa.RecordBatch:
        hits = filter_part.positives(
            keys, letters.lengths[word_indices[indices]] - 1 + len(letter)
        )
        columns = {
            "word_id": words["word_id"].take(word_indices[indices[hits]]),
            "place": letters.places[indices[hits]],
            "letter": pa.repeat(letter, len(hits)),
            "key": keys[hits].view(np.int64),
        }
        return pa.record_batch(columns)

    indices = np.flatnonzero(
        (letters.places == 0) | (letters.codes != np.roll(letters.codes, 1))
    )
    yield filter_edits(
        indices, "", letters.keys_without(indices, word_indices[indices])
    )
    for letter in alphabet:
        code = ord(letter) + 1
        indices = np.flatnonzero(letters.codes < code)
        key_delta = (code - letters.codes[indices]) * letters.weights[indices]
        yield filter_edits(
            indices, letter, letters.keys[word_indices[indices]] + key_delta
        )
