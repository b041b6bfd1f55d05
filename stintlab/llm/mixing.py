"""Mixing sources to target weights, with built-in functions only.

Each source gets a budget of words. It is repeated as often as it fits into that budget whole,
and one more epoch takes its documents in the order of a hash until the budget is met to the word.
The outcome is one cut per source, so that applying it shuffles no text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    md5,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stintlab.llm.expressions import (
    NON_WHITESPACE,
    WHITESPACE,
    index_range,
    unique_column_name,
    text_or_empty,
    words,
)
from stintlab.llm.tables import lookup_join, store
from stintlab.operators.ordering import (
    place,
    with_ordered_scan,
    exclusive_cumsum,
    total,
)

# The keys are cut into equal ranges: at least 2**MIN_RANGE_BITS, and so many that the largest
# source has no more than about RANGE_ROWS rows in each.
MIN_RANGE_BITS = 10
ROWS_PER_RANGE = 100_000


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    `weights` maps sources to weights, with 0 for the others; a sequence is dealt to the sources
    in turn, in code point order with null last. The sources share `share` times the words of the
    corpus. None gives more than `max_epochs` times its own words; what it cannot give is shared
    among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For every row: `doc_id`, `source`, `size`, `source_size`, `target` and the words `taken`.

    `taken` counts repeats, and adds up to each source's target, rounded down. A null text has no
    words, and a null source is a source of its own. Rows equal in id and text each count and get
    the same; if the cut falls on them, they share the last words equally, rounded down. Other
    columns are ignored, and an empty table gives no rows. A very long text is counted whole.
    """
    sized = _compute_doc_sizes(docs, recipe)
    rows = lookup_join(sized, _cuts(sized, recipe), ["source_id"], col("key"))
    cut, size = col("cut"), col("size")
    part = when(col("key") == cut["key"], least(cut["words"], size)).otherwise(0)
    taken = _count_full_copies(col("key"), cut) * size + part
    return rows.select(
        "doc_id",
        "source",
        "size",
        "cut.source_size",
        "cut.target",
        taken.alias("taken"),
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix that `plan_mix` describes: each row once per `epoch` that takes it, counted from 0.

    The document on which a source's cut falls ends after its last taken word. Rows without words
    give nothing and are left out. All other columns pass unchanged, except one named `epoch`.
    A very long text is taken whole like any other, unless the cut falls on it.
    """
    source_id = unique_column_name(docs, "source_id")
    name = unique_column_name(docs, "cut")
    cuts = _cuts(_compute_doc_sizes(docs, recipe), recipe).toDF(source_id, name)
    with_words = docs.filter(col("text").rlike(NON_WHITESPACE)).withColumn(
        source_id, _source_join_key()
    )
    key, cut = _sampling_key(recipe), col(name)
    is_cut = key.eqNullSafe(cut["key"]) & (cut["words"] > 0)
    copies = (_count_full_copies(key, cut) + is_cut.cast("int")).cast("int")
    shortened = _truncate_to_words(col("text"), cut["words"])
    text = when(is_cut & (col("epoch") == cut["epochs"]), shortened).otherwise(
        col("text")
    )
    return (
        lookup_join(with_words, cuts, [source_id], key)
        .withColumn("epoch", explode(index_range(copies)))
        .withColumn("text", text)
        .drop(source_id, name)
    )


def _source_join_key() -> Column:
    """A fixed-width, non-null stand-in for the source, to join on."""
    return coalesce(md5(col("source").cast("string")), lit(""))


def _sampling_key(recipe: MixConfig) -> Column:
    return xxhash64(lit(recipe.seed), "doc_id", "text")


def _count_full_copies(key: Column, cut: Column) -> Column:
    return cut["epochs"] + when(key < cut["key"], 1).otherwise(0)


def _truncate_to_words(text: Column, count: Column) -> Column:
    spaced_words = split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
    return array_join(F.slice(spaced_words, 1, count.cast("int")), "")


def _compute_doc_sizes(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The documents without their texts, stored so that words are counted once."""
    size = F.size(words(text_or_empty())).cast("bigint").alias("size")
    keys = _source_join_key().alias("source_id"), _sampling_key(recipe).alias("key")
    return store(docs.select("doc_id", "source", *keys, size))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        named = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*named, lit(0.0)))
    ranked = with_ordered_scan(sources, [], [isnull("source"), "source"], place=place())
    turn = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", lit([float(w) for w in weights])[turn]).drop(
        "place"
    )


def _with_targets(
    sources: DataFrame, recipe: MixConfig, corpus_words: int
) -> DataFrame:
    """Add `target`: a common level times the source's weight, or its cap if that is lower.

    Sources reach their caps in the order of cap per weight. Assuming that all before some source
    are full, and no others, gives a level that is never too high and once exact: the highest.
    """
    cap = col("source_size") * float(recipe.max_epochs)
    weight = col("weight")
    filling = with_ordered_scan(
        sources.filter(weight > 0),
        [],
        [try_divide(cap, weight), "source_id"],
        full_words=exclusive_cumsum(cap),
        full_weight=exclusive_cumsum(weight),
        all_weight=total(weight),
    )
    left = lit(corpus_words * float(recipe.share)) - col("full_words")
    levels = try_divide(left, col("all_weight") - col("full_weight"))
    level = filling.agg(F.max(levels)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, weight * level))


def _cuts(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per `source_id` its `cut`: whole `epochs`, and the `key` and `words` that end the next."""
    counted = sized.groupBy("source_id", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = store(_with_weights(store(counted), recipe.weights))
    corpus_words, most_rows = sources.agg(F.sum("source_size"), F.max("rows")).first()
    # The small addition keeps a whole-numbered target from losing a word to rounding.
    budget = "floor(target + 1e-6)"
    budgets = _with_targets(sources, recipe, corpus_words or 0).selectExpr(
        "source_id",
        "source_size",
        "target",
        f"{budget} div greatest(source_size, 1) AS epochs",
        f"{budget} % greatest(source_size, 1) AS rest",
    )

    range_bits = max(
        MIN_RANGE_BITS, math.ceil((most_rows or 0) / ROWS_PER_RANGE).bit_length()
    )
    last_keys = _compute_remaining_budget(sized, budgets, range_bits).filter(
        "0 <= left AND left < words"
    )
    ends = last_keys.selectExpr("source_id", "key", "left div copies AS words")
    cut = struct("source_size", "target", "epochs", "key", "words").alias("cut")
    return store(budgets.join(ends, "source_id", "left").select("source_id", cut))


def _compute_remaining_budget(
    sized: DataFrame, budgets: DataFrame, range_bits: int
) -> DataFrame:
    """For each key of a source, how much of the last epoch's budget is `left` when it is reached.

    This is a prefix sum in two levels. Keys are uniform, so their leading bits cut every source
    into ranges of equal size. Each range is sorted and summed alone, and starts from the sum of
    the totals of the ranges before it.
    """

    def words_before(*group: str, order: str) -> Column:
        running = Window.partitionBy(*group).orderBy(order)
        return F.sum("words").over(running) - col("words")

    ranged = sized.withColumn("range", shiftright("key", 64 - range_bits))
    at_range_start = (
        ranged.groupBy("source_id", "range")
        .agg(F.sum("size").alias("words"))
        .join(budgets, "source_id")
        .withColumn("left", col("rest") - words_before("source_id", order="range"))
        .select("source_id", "range", "left")
    )
    return (
        ranged.groupBy("source_id", "range", "key")
        .agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
        .join(at_range_start, ["source_id", "range"])
        .withColumn(
            "left", col("left") - words_before("source_id", "range", order="key")
        )
    )
