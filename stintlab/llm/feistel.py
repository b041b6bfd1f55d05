"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

from stintlab.llm.expressions import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of digits, each less than its radix.

    Uses a Feistel network whose halves are the digits at even and odd indices. Each round adds an
    offset to every digit of one half, modulo its radix. Offsets are derived from the SHA-256 of the
    key, the round number, the radices and the other half. Set `inverse` to undo the permutation.
    """

    def join_numbers(numbers: Column) -> Column:
        return array_join(numbers.cast("array<string>"), ",")

    def apply_round(state: Column, round_num: Column, bases: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2)
        message = concat_ws(
            ":",
            key,
            round_num.cast("string"),
            join_numbers(bases),
            join_numbers(fixed_half),
        )

        def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
            offset = pmod(xxhash64(seed, index), bases[index])
            shifted = pmod(digit - offset if inverse else digit + offset, bases[index])
            return when(index % 2 == round_num % 2, shifted).otherwise(digit)

        return let(
            sha2(message, 256),
            lambda seed: transform(
                state, lambda digit, index: shift_digit(digit, index, seed)
            ),
        )

    first_round, last_round = (ROUNDS, 1) if inverse else (1, ROUNDS)
    rounds = sequence(lit(first_round), lit(last_round))
    initial_state = digits.cast("array<bigint>")
    return let(
        radices.cast("array<bigint>"),
        lambda bases: aggregate(
            rounds,
            initial_state,
            lambda state, round_num: apply_round(state, round_num, bases),
        ),
    )
