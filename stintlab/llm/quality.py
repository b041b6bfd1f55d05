"""Threshold-based document quality rules, compiled into one projection of built-in functions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stintlab.llm.expressions import (
    NON_WHITESPACE,
    index_range,
    let,
    text_or_empty,
    with_struct_fields,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# The most common function words of each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine es für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au dans de des du en est et il la le les par pas pour que qui sur un une",
}


class QualityRule(NamedTuple):
    """A rule that fails a document if `count`, divided by `per` if set, is outside [`least`, `most`].

    `count` and `per` name fields of `compute_text_counts`. The rule is skipped if the ratio is
    undefined or the text has fewer than `from_words` words, since ratios are noisy in short texts.
    """

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


QUALITY_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("word_length", "word_chars", "n_words", least=2, most=14),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("few_letters", "n_letter_words", "n_words", least=0.6),
    QualityRule("shouting", "n_capitals", "word_chars", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.03, from_words=50),
    QualityRule("repeated_words", "n_repeat_words", "n_words", most=0.2),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the `compute_text_counts` fields, `failed_rules`, and `kept` (true if no rule failed).

    Rows are evaluated independently, without a shuffle. Duplicate rows give identical results, IDs
    are ignored, and empty input gives empty output. Null text is treated as empty. Runtime is
    O(n log n) in the text length. Existing columns with the same names are overwritten.
    """

    def apply_rules(counts: Column) -> Column:
        return struct(
            counts.alias("counts"), _failed_rule_names(counts, rules).alias("failed")
        )

    def flatten_result(result: Column) -> Column:
        flattened = result["counts"].withField("failed_rules", result["failed"])
        return flattened.withField("kept", size(result["failed"]) == 0)

    return with_struct_fields(
        docs,
        let(let(_compute_doc_counts(docs, stop_words), apply_rules), flatten_result),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with their columns unchanged."""
    failed_rules = let(
        _compute_doc_counts(docs, stop_words),
        lambda counts: _failed_rule_names(counts, rules),
    )
    return docs.filter(size(failed_rules) == 0)


def compute_text_counts(
    text: Column, lang: Column, stop_words: Mapping[str, str]
) -> Column:
    """Return a struct of the counts used by the quality rules.

    Blank lines are ignored. `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a repeated 5-gram. `n_stop_words` counts the stop words
    of all configured languages, because texts mix languages; it is null if `lang` is not configured.
    """
    all_stop_words = sorted(
        {word for word_list in stop_words.values() for word in word_list.split()}
    )
    stop_word_variants = [*all_stop_words, *map(str.capitalize, all_stop_words)]
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE)
    )

    def count_matching(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_counts(tokens: Column, lines: Column) -> Column:
        stop_word_count = size(
            F.filter(tokens, lambda token: token.isin(stop_word_variants))
        )
        fields = {
            "n_words": size(tokens),
            "word_chars": F.length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letter_words": count_matching(tokens, r"\p{L}"),
            "n_stop_words": when(lang.isin(list(stop_words)), stop_word_count),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching(lines, r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching(lines, r"(?:\.\.\.|…)\s*$"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _compute_doc_counts(docs: DataFrame, stop_words: Mapping[str, str]) -> Column:
    lang = col("lang") if "lang" in docs.columns else lit(None).cast("string")
    return compute_text_counts(text_or_empty(), lang, stop_words)


def _failed_rule_names(counts: Column, rules: Sequence[QualityRule]) -> Column:
    """Build a single expression that lists the names of the rules that `counts` violates."""

    def is_violated(rule: QualityRule) -> Column:
        value = try_divide(counts[rule.count], counts[rule.per] if rule.per else lit(1))
        return (counts["n_words"] >= rule.from_words) & ~value.between(
            rule.least, rule.most
        )

    names = array(*(when(is_violated(rule), rule.name) for rule in rules))
    return array_compact(names.cast("array<string>"))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once."""
    starts = index_range(size(tokens) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        # `F.least` ignores the null that follows the last n-gram.
        span_lengths = transform(
            repeated_starts,
            lambda start, i: F.least(
                get(repeated_starts, i + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    # Fast path: most texts have no repeated n-gram, so skip the sort if all hashes are distinct.
    ngram_hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    all_distinct = let(
        ngram_hashes, lambda hashes: size(array_distinct(hashes)) == size(hashes)
    )
    exact_count = let(
        let(sort_array(transform(starts, build_ngram_struct)), find_repeated_starts),
        count_covered_words,
    )
    return when(all_distinct, 0).otherwise(exact_count)
