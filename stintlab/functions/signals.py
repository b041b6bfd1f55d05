"""Extract numbers from free text. Each function returns the first match, or null if none."""

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_extract, when

# Patterns for a position, probability and lap in advice text. Digits and whitespace are ASCII only.
POSITION_PATTERN = r"P(\d+)"
PROBABILITY_PATTERN = r"(?i)probability[:\s]+(\d+\.?\d*)"
LAP_PATTERN = r"(?i)lap[:\s]+(\d+)"

MAX_DIGITS = 9


def extract_position(text: Column | str) -> Column:
    """Extract a race position, e.g. 4 from 'running P4'."""
    return _extract_int(text, POSITION_PATTERN)


def extract_probability(text: Column | str) -> Column:
    """Extract a probability, e.g. 0.32 from 'Probability: 32%'.

    The number is parsed as a percentage, with or without a percent sign.
    """
    return regexp_extract(text, PROBABILITY_PATTERN, 1).try_cast("double") / 100


def extract_lap(text: Column | str) -> Column:
    """Extract a lap number, e.g. 9 from 'box on lap 9'."""
    return _extract_int(text, LAP_PATTERN)


def _extract_int(text: Column | str, pattern: str) -> Column:
    digits = regexp_extract(text, pattern, 1)
    return when(length(digits).between(1, MAX_DIGITS), digits.try_cast("int"))
