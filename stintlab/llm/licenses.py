"""Finding license statements with ordered signature rules, with built-in functions only.

Most texts have none of the rules' keywords and cost one pass. In the others, only the rules whose
keywords are present run, and their overlapping matches are settled by priority and containment.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stintlab.llm.expressions import (
    ascii_lower,
    let,
    find_matches,
    text_or_empty,
    with_struct_fields,
)
from stintlab.llm.license_rules import SIGNATURES, Signature

# In lower-cased text: ASCII letters and digits, and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULES_TYPE = (
    "array<struct<rule: int, label: string, keywords: array<string>, pattern: string, "
    "priority: int, confidence: double>>"
)
# A match looks for rivals among this many matches on each side, if no others can reach it.
MAX_NEIGHBOURS = 32


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add `n_words`, all `detections`, the `licenses` that stand, and their best `confidence`.

    A detection has its `first_word` and `last_word`, from 0, the number of its `rule` in
    `signatures`, that rule's `label`, `priority` and `confidence`, and whether it is `suppressed`.
    It is suppressed by an overlapping detection of higher priority, and by one of the same
    priority that contains it; of two on the same words, the earlier rule stands. `licenses` are
    distinct and sorted, and the confidence is 0 without any.

    Rows are scanned one by one and whole: repeated rows agree, and an empty table stays empty.
    A null text is an empty one. Columns that have the name of an added one are replaced.
    """
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )
    table = [
        signature._asdict()
        | {"rule": number, "pattern": _to_indexed_pattern(signature.pattern)}
        for number, signature in enumerate(signatures)
    ]
    rules = from_json(lit(json.dumps(table)), RULES_TYPE)

    def detect(tokens: Column, present: Column) -> Column:
        gated = F.filter(rules, lambda rule: arrays_overlap(rule["keywords"], present))
        numbered = transform(
            tokens, lambda word, at: concat(word, lit("@"), at, lit(" "))
        )
        found = let(
            array_join(numbered, ""),
            lambda text: flatten(
                transform(gated, lambda rule: _find_detections(text, rule))
            ),
        )
        settled = let(sort_array(found), _with_suppression)
        return when(size(present) > 0, settled).otherwise(array())

    def report(tokens: Column, detections: Column) -> Column:
        standing = F.filter(detections, lambda detection: ~detection["suppressed"])
        return struct(
            size(tokens).cast("bigint").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(standing["label"])).alias("licenses"),
            coalesce(array_max(standing["confidence"]), lit(0.0)).alias("confidence"),
        )

    def scan(tokens: Column) -> Column:
        present = array_distinct(F.filter(tokens, lambda word: word.isin(keywords)))
        detections = let(present, lambda some: detect(tokens, some))
        return let(detections, lambda found: report(tokens, found))

    return with_struct_fields(
        docs, let(find_matches(ascii_lower(text_or_empty()), WORD_PATTERN), scan)
    )


def _to_indexed_pattern(pattern: str) -> str:
    """A signature's pattern for text like "cc@7 by@8 ", in which a match tells its own place."""
    return "(?<![^ ])" + f"(?:{pattern}) ".replace(" ", r"(?:@\d+ )").replace(
        "_", "[^ @]+"
    )


def _find_detections(numbered_text: Column, rule: Column) -> Column:
    def detection(match: Column) -> Column:
        return struct(
            regexp_extract(match, r"@(\d+)", 1).cast("bigint").alias("first_word"),
            regexp_extract(match, r"@(\d+) $", 1).cast("bigint").alias("last_word"),
            *(
                rule[field].alias(field)
                for field in ("rule", "label", "priority", "confidence")
            ),
        )

    return transform(find_matches(numbered_text, rule["pattern"]), detection)


def _suppresses(rival: Column, own: Column) -> Column:
    lead = own["first_word"] - rival["first_word"]
    tail = rival["last_word"] - own["last_word"]
    contains = (
        (lead >= 0) & (tail >= 0) & ((lead + tail > 0) | (rival["rule"] < own["rule"]))
    )
    overlaps = (rival["first_word"] <= own["last_word"]) & (
        own["first_word"] <= rival["last_word"]
    )
    higher = rival["priority"] > own["priority"]
    equal = rival["priority"] == own["priority"]
    return overlaps & (higher | (equal & contains))


def _with_suppression(found: Column) -> Column:
    """Add `suppressed` to detections sorted by first word, in time linear in their number."""

    def judge(own: Column, at: Column, reach: Column) -> Column:
        def in_reach(step: int) -> Column:
            return (
                F.abs(get(found, at + step)["first_word"] - own["first_word"]) <= reach
            )

        nearby = F.slice(
            found, greatest(at - MAX_NEIGHBOURS, lit(0)) + 1, 2 * MAX_NEIGHBOURS
        )
        rivals = when(
            in_reach(-MAX_NEIGHBOURS) | in_reach(MAX_NEIGHBOURS), found
        ).otherwise(nearby)
        return own.withField(
            "suppressed", exists(rivals, lambda rival: _suppresses(rival, own))
        )

    longest = array_max(
        transform(found, lambda one: one["last_word"] - one["first_word"])
    )
    return let(
        longest, lambda reach: transform(found, lambda own, at: judge(own, at, reach))
    )
