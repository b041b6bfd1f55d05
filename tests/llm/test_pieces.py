"""Tests that token IDs and decoded text match the SentencePiece library."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from stintlab.llm import jobs
from stintlab.llm.piece_model import read_model
from stintlab.llm.pieces import decode_ids
from stintlab.sources.workspace import create_small_df

# Protobuf fragments that override a normalizer or trainer field when appended to a model file.
NO_DUMMY_PREFIX = b"\x1a\2\x18\0"
SQUEEZED_SPACES = b"\x1a\2\x20\1"
UNIGRAM = b"\x12\2\x18\1"


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / jobs.PIECE_MODEL_FILE


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def make_edge_case_texts(processor) -> list[str]:
    """Build texts from concatenated pieces, repeated pieces and space runs whose BPE merges all tie."""
    rng = random.Random(1)
    pieces = [
        processor.id_to_piece(n).replace("▁", " ") for n in range(259, len(processor))
    ]
    pools = [pieces[:60], pieces[:900], pieces]
    concatenated = ["".join(rng.choices(rng.choice(pools), k=12)) for _ in range(4000)]
    repeated = [rng.choice(pieces).strip() * rng.randint(2, 40) for _ in range(3000)]
    two_symbol_texts = [
        "".join(rng.choices(rng.sample("-=*/.#_ a\r", 2), k=90)) for _ in range(2000)
    ]
    space_runs = [f"x{' ' * n}{end}" for n in range(330) for end in ("", "the", "▁漢")]
    long_texts = [
        " " * 300_000 + "a",
        "a" * 300_001,
        "-=" * 100_000,
        "".join(concatenated).replace(" ", ""),
    ]
    return [
        *concatenated,
        *repeated,
        *two_symbol_texts,
        *space_runs,
        *long_texts,
        "<s><0x41>\0\U000e0041�",
        "",
        "▁",
    ]


def test_decode_ids_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(2)
    ids = [0, *range(3, 300), library.piece_to_id("▁")]
    sequences = [
        [1] * (n % 2) + rng.choices(ids, k=n % 7) + [2] * (n % 3) for n in range(3000)
    ]
    records = [
        {"ids": seq, "text": "old", "start": 1}
        for seq in [*sequences, None, [None, 10**6]]
    ]
    df = create_small_df(spark, records, "ids array<int>, text string, start int")
    decoded = decode_ids(df, model_file).toArrow()
    assert decoded.column_names == ["start", "text"]
    assert decoded["text"].to_pylist() == [
        *map(library.decode, [*sequences, [], [0, 0]])
    ]


@pytest.mark.parametrize(
    "change, reason", [(SQUEEZED_SPACES, "drops spaces"), (UNIGRAM, "no BPE")]
)
def test_read_model_rejects_unsupported_models(model_file, tmp_path, change, reason):
    (tmp_path / "other.model").write_bytes(model_file.read_bytes() + change)
    with pytest.raises(ValueError, match=reason):
        read_model(tmp_path / "other.model")
