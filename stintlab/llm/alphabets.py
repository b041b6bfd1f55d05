"""A keyed, format-preserving permutation of words in any Unicode script, as a Spark expression."""

import string
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    decode,
    get,
    lit,
    lpad,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

from stintlab.llm.expressions import let, find_matches
from stintlab.llm.feistel import permute

# Common letters of these scripts get their own alphabets, so they never map to rare or archaic ones.
COMMON_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞŸẞ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
)
# Scripts with fewer characters than this in a Unicode category share one alphabet for it.
MIN_ALPHABET_SIZE = 8


@cache
def alphabets() -> list[str]:
    """Group all letters, marks and numerals in Python's Unicode database by script and category."""
    common = set("".join(COMMON_ALPHABETS))
    by_script = defaultdict(list)
    pooled = defaultdict(list)
    for character in map(chr, range(sys.maxunicode)):
        category = unicodedata.category(character)
        if category[0] in "LMN" and character not in common:
            by_script[
                unicodedata.name(character, "").partition(" ")[0], category
            ].append(character)
    for (script, category), characters in by_script.items():
        pooled[
            script if len(characters) >= MIN_ALPHABET_SIZE else None, category
        ] += characters
    return [*COMMON_ALPHABETS, *map("".join, pooled.values())]


def permute_letters(word: Column, key: Column) -> Column:
    """Substitute each character within its alphabet. Characters in no alphabet are unchanged."""
    code_shifts, index_shifts = _runs()
    offsets = _long_array_literal(list(accumulate(map(len, alphabets()), initial=0)))

    def encode_char(character: Column) -> Column:
        def encode_index(index: Column) -> Column:
            def build_entry(alphabet_id: Column) -> Column:
                start = offsets[alphabet_id]
                radix = offsets[alphabet_id + 1] - offsets[alphabet_id]
                return array(start, index - start, radix)

            entry = let(_floor_index(offsets, index), build_entry)
            return when(index >= 0, entry).otherwise(lit([None, 0, 1]))

        return let(_apply_range_shift(F.ascii(character), code_shifts), encode_index)

    def decode_char(entry: Column, rank: Column) -> Column:
        code_point = _apply_range_shift(entry[0] + rank, index_shifts)
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    def permute_and_decode(entries: Column) -> Column:
        ranks = transform(entries, lambda x: x[1])
        radices = transform(entries, lambda x: x[2])
        return zip_with(entries, permute(ranks, radices, key), decode_char)

    characters = find_matches(word, "(?s).")
    permuted = let(transform(characters, encode_char), permute_and_decode)
    return array_join(
        zip_with(permuted, characters, lambda new, old: coalesce(new, old)), ""
    )


@cache
def _runs() -> tuple[dict[int, int], dict[int, int]]:
    """Build shift tables from code point to index in the concatenated alphabets, and back.

    Each entry gives the amount to add, and applies from its key up to the next key. Characters
    in no alphabet map to a negative index.
    """
    code_points = list(map(ord, "".join(alphabets())))
    unmapped = dict.fromkeys(
        [0, *(code + 1 for code in code_points)], -sys.maxunicode - 1
    )
    forward = unmapped | {code: index - code for index, code in enumerate(code_points)}
    inverse = {index: code - index for index, code in enumerate(code_points)}
    return tuple(
        {
            start: shift
            for start, shift in sorted(shifts.items())
            if shifts.get(start - 1) != shift
        }
        for shifts in (forward, inverse)
    )


def _apply_range_shift(value: Column, shifts: dict[int, int]) -> Column:
    return (
        value
        + _long_array_literal(list(shifts.values()))[
            _floor_index(_long_array_literal(list(shifts)), value)
        ]
    )


def _floor_index(sorted_values: Column, value: Column) -> Column:
    """Binary search up to a few thousand sorted values for the index of the last one <= `value`."""

    def search_step(index: Column, step: Column) -> Column:
        return when(get(sorted_values, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(
        _long_array_literal([2**power for power in range(13, -1, -1)]),
        lit(0),
        search_step,
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a large int array from a single literal; `F.lit` would make one call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")
