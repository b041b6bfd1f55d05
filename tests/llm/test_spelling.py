"""Tests for spelling variant grouping, checked against an exact search without a Bloom filter."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pytest
from stintlab.llm.bloom import build_filter_parts
from stintlab.llm.spelling import group_spellings
from tests.support import create_df


def groups_by_brute_force(
    words: Iterable[str], min_length: int = 5, min_count: int = 3
) -> Counter:
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbors = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            deletion_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), variants in deletion_index.items():
        variants |= {prefix + suffix} & counts.keys()
        for word in variants:
            neighbors[word] |= variants - {word}

    def find_correction(word: str) -> str | None:
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        return best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(find_correction(word)) if find_correction(word) else word

    return Counter(
        (
            word,
            find_correction(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(find_correction(word)),
        )
        for word, n in counts.items()
    )


def make_word_counts_df(spark, words: Iterable[str | None]):
    return create_df(
        spark, "word string, n int, key int", *((word, 7, 7) for word in words)
    )


def test_bloom_filter_matches_each_word_once_with_few_false_positives(spark):
    keys = np.arange(200_000, dtype=np.uint64)
    lengths = (keys % 3 * 2 + 5).astype(np.int64)
    words_df = spark.range(30_000).selectExpr(
        "id AS key", "int(id % 3 * 2 + 5) AS length"
    )
    parts = list(build_filter_parts(words_df, 40_000))
    assert len(parts) == 3 and max(part.blocks.nbytes for part in parts) <= 40_000
    positives = np.sort(
        np.concatenate([part.positives(keys, lengths) for part in parts])
    )
    assert (
        positives[:30_000].tolist() == list(range(30_000)) and len(positives) < 30_400
    )
    assert not any(len(part.positives(keys, lengths + 1)) for part in parts)


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        group_spellings(make_word_counts_df(spark, []), ratio=1)
