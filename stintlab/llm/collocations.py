"""Collocation mining: frequent phrases whose parts co-occur far more often than by chance.

Each task counts the words in its texts, then Spark aggregates the counts and ranks the frequent
words. Texts are encoded as streams of those ranks (`rank_streams`), and adjacent pairs are counted
in tiles (`pair_tiles`), aggregated and ranked in turn. Repeating this step builds longer phrases,
since an n-gram is the pair of its (n-1)-word prefix and suffix. An n-gram is counted only if both
are frequent (Apriori pruning), which loses no frequent phrase and shrinks the streams at each step.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    octet_length,
    row_number,
    size,
)

from stintlab.llm.expressions import text_or_empty
from stintlab.llm.rank_streams import ANY_WORD, WORD_KEY, Level, word_blocks
from stintlab.llm.tables import lookup_join, salted_lookup_join, store
from stintlab.operators import ordering
from stintlab.sources.workspace import configured, release

UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 8 * 2**20
# Broadcast size limit for the top-ranked entries, and the overhead per entry excluding its text.
TOP_BYTES, ENTRY_BYTES = 32 * 2**20, 24

# Use decimals because the products can overflow 64 bits.
_WEAKEST_SPLIT_SQL = """array_min(transform(sequence(1, words - 1), k -> named_struct(
    'score', (1000 * CAST(a AS DECIMAL(19)) * n) div (CAST(heads[k - 1] AS DECIMAL(19)) * tails[k]),
    'cut', k, 'l', heads[k - 1], 'r', tails[k])))"""


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_percent: int = 100,
    block_bytes: int = BLOCK_BYTES,
    top_bytes: int = TOP_BYTES,
) -> DataFrame:
    """Return each `phrase` of 2 to `max_words` words occurring at least `min_count` times per `lang`.

    A-Z is lowercased, and phrases never span a line break or any of `.,;:!?`. `a` is the phrase
    count, including overlaps, and `n` is the language's total word count. Splitting the phrase after
    `cut` words gives parts with counts `l` and `r`. `score` is exactly 1000 * a * n // (l * r) at
    the lowest-scoring split, with ties going to the first. A phrase is dropped if it is contained
    in a longer frequent phrase that occurs at least `subsumption_percent` percent as often.

    Null text is treated as empty and a null language as 'und'. Texts longer than `block_bytes` are
    counted in full, and rows are not deduplicated. Only `text` and `lang` are read, in two scans.
    Empty input produces empty output.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    language = coalesce("lang", lit(UNKNOWN_LANGUAGE))
    texts = docs.select(language.alias("lang"), text_or_empty().alias("text"))
    word_level = Level(texts, partial(word_blocks, block_bytes=block_bytes), WORD_KEY)
    frequent_words, *frequent_ngrams = _rank_frequent_ngrams(
        word_level, min_count, max_words, top_bytes
    )
    word_totals = frequent_words.filter(col("word") == ANY_WORD).selectExpr(
        "lang", "a AS n"
    )

    levels = [_decode_words(frequent_words)]
    for ranked in frequent_ngrams:
        levels.append(_decode_phrases(ranked, levels[-1]))
    phrases = reduce(DataFrame.unionByName, levels[1:])
    retained = lookup_join(
        _drop_subsumed_phrases(phrases, subsumption_percent),
        word_totals,
        ["lang"],
        col("rank"),
    )
    return retained.withColumn("weakest", expr(_WEAKEST_SPLIT_SQL)).select(
        "lang",
        "phrase",
        "a",
        "weakest.l",
        "weakest.r",
        "n",
        "weakest.score",
        "weakest.cut",
    )


def top_n_per_language(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` rows per language, with a `rank` by `score` desc, `a` desc and `phrase`."""
    rank_window = Window.partitionBy("lang").orderBy(desc("score"), desc("a"), "phrase")
    ranked = collocations.withColumn("rank", row_number().over(rank_window))
    # Up to this threshold, Spark applies the top-N limit within each task before the shuffle.
    limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(top_n)}
    with configured(collocations.sparkSession, limit_conf):
        top_phrases = store(ranked.filter(col("rank") <= top_n))
    return top_phrases.withColumn("rank", col("rank").cast("bigint"))


def _rank_frequent_ngrams(
    level: Level, min_count: int, max_words: int, top_bytes: int
) -> Iterator[DataFrame]:
    """Yield the frequent n-grams of each length, words first, with their count `a` and `rank`.

    A phrase is identified by the ranks of its prefix (`head`) and suffix (`tail`) in the previous
    level.
    """
    for n in range(1, max_words + 1):
        frequent = store(level.totals().filter(col("a") >= min_count))
        entry_size = ENTRY_BYTES + (
            octet_length(concat(*level.keys)) if n == 1 else lit(0)
        )
        measures = {
            "rank": ordering.place(),
            "bytes_before": ordering.exclusive_cumsum(entry_size),
        }
        ranked = store(
            ordering.with_ordered_scan(
                frequent, [], [-col("a"), *level.keys], **measures
            )
        )
        yield ranked

        intermediates = [frequent, level.source] if n > 1 else [frequent]
        if has_next_level := n == 1 or (n < max_words and not ranked.isEmpty()):
            fits_broadcast = col("bytes_before") + entry_size <= top_bytes
            level = level.paired(
                ranked.filter(fits_broadcast), ranked.filter(~fits_broadcast)
            )
        release(*intermediates)
        if not has_next_level:
            return


def _decode_words(ranked: DataFrame) -> DataFrame:
    phrase_exprs = (
        "word AS phrase",
        "word AS last_word",
        "array(a) AS heads",
        "array(a) AS tails",
    )
    return ranked.selectExpr("rank", "lang", *phrase_exprs)


def _decode_phrases(ranked: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Add `lang`, `phrase`, `words` and the counts of every prefix and suffix of each phrase.

    `heads` starts with the count of the first word, and `tails` ends with the count of the last.
    """
    heads = previous_level.selectExpr("rank AS head", "lang", "phrase", "heads")
    tails = previous_level.selectExpr("rank AS tail", "last_word", "tails")
    with_heads = salted_lookup_join(ranked, heads, ["head"], col("tail"))
    with_tails = salted_lookup_join(
        ranked.select("rank", "tail"), tails, ["tail"], col("rank")
    )
    phrase_columns = {
        "phrase": concat_ws(" ", "phrase", "last_word"),
        "words": size("heads") + 1,
        "heads": concat("heads", array("a")),
        "tails": concat(array("a"), "tails"),
    }
    return store(
        with_heads.join(with_tails.drop("tail"), "rank").withColumns(phrase_columns)
    )


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Only phrases of one word more need be tried, as any still longer one is no more frequent."""
    subphrases = phrases.selectExpr(
        "words - 1 AS words", "explode(array(head, tail)) AS rank", "a"
    )
    extension_counts = subphrases.groupBy("words", "rank").agg(
        F.max("a").alias("longer")
    )
    joined = phrases.join(extension_counts, ["words", "rank"], "left")
    return joined.filter(
        col("longer").isNull() | (100 * col("longer") < percent * col("a"))
    )
