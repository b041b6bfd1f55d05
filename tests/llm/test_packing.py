"""Tests for sequence packing, checked against a naive best-fit loop and the reference tokenizer."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stintlab.llm import jobs
from stintlab.llm.packing import best_fit_decreasing, pad_sequences
from stintlab.llm.tokenizing import TextEncoder
from tests.support import create_df

TOKENIZER = Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Tokenizer.from_file(str(TOKENIZER)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 17, 31]))
def test_best_fit_decreasing_picks_fullest_window_that_fits(lengths, capacity):
    windows, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    used = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fill = max(
            (fill for fill in used if fill + lengths[item] <= capacity), default=0
        )
        used += [0] * (not best_fill)
        assert offsets[item] == used[windows[item]] == best_fill
        used[windows[item]] += lengths[item]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZéÞß×µİΣ'st.,!?1<|́ \x1c\x85 \t\n") | st.text(), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encoder.by_word
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(np.arange(length, dtype="<u4").tobytes(),) for length in range(1, 7)]
    padded_df = pad_sequences(
        create_df(spark, "ids binary", *rows), window=6, pad_id=70_000
    )
    assert {
        row.n_tokens: np.frombuffer(row.ids, "<u4").tolist()
        for row in padded_df.collect()
    } == {
        1: [0],
        2: [0, 1],
        3: [0, 1, 2, 70_000, 70_000, 70_000],
        4: [0, 1, 2, 3],
        5: [0, 1, 2, 3, 4, 70_000],
        6: [0, 1, 2, 3, 4, 5],
    }
