"""A SentencePiece BPE model, read from its file into the flat arrays that tasks work with."""

import struct
from collections.abc import Iterator
from itertools import combinations
from pathlib import Path
from typing import NamedTuple

import numpy as np

# How a model writes a space.
SPACE_MARK = "▁"
# The kinds of pieces, and the numbers of the fields that matter here, in the model's file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
PIECE, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, UNKNOWN_SURFACE = 3, 24, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZES_SPACES, ESCAPES_SPACES = 2, 3, 4, 5
BPE_MODEL_TYPE = 2

# The ranks of two neighbours that form no piece: a longer piece holds both, or none does.
LATER, APART = 2**31 - 2, 2**31 - 1


class PieceModel(NamedTuple):
    """What encoding and decoding need to know of a model.

    `pairs` lists, sorted, each two pieces that stand side by side within any piece. `ranks` orders
    their merges from the first to be made, and `merged` is the piece that they form.
    """

    characters: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    kinds: np.ndarray
    surfaces: list[bytes]
    prefix: str

    def merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For pairs of ids: the rank of each merge, and the id that it gives if there is one."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return (
            np.where(self.pairs[at] == wanted, self.ranks[at], APART),
            self.merged[at],
        )


def read_model(path: str | Path) -> PieceModel:
    """Read a `.model` file: BPE with byte fallback, which keeps all characters and spaces.

    Any other model raises a ValueError rather than being encoded differently from its own library.
    """
    sections = list(_fields(Path(path).read_bytes()))
    trainer, normalizer, denormalizer = (
        dict(_fields(b"".join(value for number, value in sections if number == wanted)))
        for wanted in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    entries = [dict(_fields(value)) for number, value in sections if number == PIECE]
    texts = [entry[TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
    kinds = np.array([entry.get(KIND, NORMAL) for entry in entries], np.int8)
    ids = {texts[at]: at for at in np.flatnonzero(kinds == NORMAL).tolist()}
    bytes_at = {
        int(texts[at][1:-1], 16): at for at in np.flatnonzero(kinds == BYTE).tolist()
    }

    obstacles = {
        "is no BPE model": trainer.get(MODEL_TYPE) != BPE_MODEL_TYPE,
        "has no byte fallback": len(bytes_at) != 256,
        "maps characters": normalizer.get(CHARACTER_MAP)
        or denormalizer.get(CHARACTER_MAP),
        "drops spaces": normalizer.get(SQUEEZES_SPACES, 1)
        or not normalizer.get(ESCAPES_SPACES, 1),
        "ends words with spaces": trainer.get(SPACE_AS_SUFFIX),
        "has pieces that span words": any(" " in text.lstrip(" ") for text in ids),
        "has user-defined or unused pieces": set(kinds.tolist())
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has pieces with unknown characters": set("".join(ids)) - ids.keys(),
    }
    if found := [what for what, holds in obstacles.items() if holds]:
        raise ValueError(f"cannot use {path}: it {', '.join(found)}")

    surfaces = [
        text.encode() if kind == NORMAL else b"" for text, kind in zip(texts, kinds)
    ]
    surfaces[np.argmax(kinds == UNKNOWN)] = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
    for byte, at in bytes_at.items():
        surfaces[at] = bytes([byte])
    scores = np.array(
        [struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries]
    )
    characters = sorted(text for text in ids if len(text) == 1)
    return PieceModel(
        np.array([ord(character) for character in characters], np.uint32),
        np.array([ids[character] for character in characters], np.int32),
        np.array([bytes_at[byte] for byte in range(256)], np.int32),
        *_build_merge_table(ids, scores),
        kinds,
        surfaces,
        " " if normalizer.get(DUMMY_PREFIX, 1) else "",
    )


def _build_merge_table(
    ids: dict[str, int], scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """A model's `pairs`, `ranks` and `merged`. Pieces of equal score get equal ranks."""
    stretches = {
        text[i:k] for text in ids for i, k in combinations(range(len(text) + 1), 2)
    }
    merged_by_pair = {
        ids[stretch[:cut]] << 32 | ids[stretch[cut:]]: ids.get(stretch, -1)
        for stretch in stretches
        for cut in range(1, len(stretch))
        if stretch[:cut] in ids and stretch[cut:] in ids
    }
    pairs, merged = np.array(sorted(merged_by_pair.items())).T
    ranks = np.where(
        merged < 0, LATER, np.unique(-scores, return_inverse=True)[1][merged]
    )
    return pairs.copy(), ranks.astype(np.int32), merged.astype(np.int32)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The number and the value of each field of a protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while at < len(message):
        field, wire_type = divmod(number(), 8)
        if wire_type == 0:
            yield field, number()
        else:
            size = number() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            at += size
            yield field, message[at - size : at]
