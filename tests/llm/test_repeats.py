"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from stintlab.llm.suffix_arrays import longest_previous_factors, suffix_array


def reference_remove_repeats(
    texts: list[bytes], width: int, keep_first: bool
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    hashes_by_text = [
        [hash(t[i : i + width]) for i in range(len(t) - width + 1)] for t in texts
    ]
    counts = Counter(h for hashes in hashes_by_text for h in hashes)
    seen = set()
    results = []
    for text, hashes in zip(texts, hashes_by_text):
        removal_mask = bytearray(len(text))
        for i, window_hash in enumerate(hashes):
            if window_hash in seen or (counts[window_hash] > 1 and not keep_first):
                removal_mask[i : i + width] = b"\1" * width
            seen.add(window_hash)
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(b"a\0\xff"), min_size=6, max_size=80).map(bytes))
def test_longest_previous_factors_match_brute_force(text):
    prefixes = [text[pos : pos + 6] for pos in range(len(text) - 5)]
    order, lcp = suffix_array(
        np.frombuffer(text, np.uint8), np.arange(len(prefixes)), 6
    )
    assert [prefixes[pos] for pos in order] == sorted(prefixes)
    for pos, length, source in zip(order, *longest_previous_factors(order, lcp)):
        assert length == max(
            (len(commonprefix([prefixes[pos], p])) for p in prefixes[:pos]), default=0
        )
        assert not length or (
            source < pos and prefixes[source][:length] == prefixes[pos][:length]
        )
