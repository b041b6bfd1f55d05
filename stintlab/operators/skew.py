"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stintlab.keys import SESSION_KEYS

_SALT_COLUMN = "_salt"
# Default to one salt per PARTITIONS_PER_SALT shuffle partitions, clamped to these bounds.
PARTITIONS_PER_SALT = 25
MIN_SALTS = 8
MAX_SALTS = 256
# A narrow lookup table of this size takes tens of megabytes, small enough to broadcast.
MAX_BROADCAST_ROWS = 500_000
# Bloom filter size in 64-bit words. Gives a 3% false positive rate for one million keys.
BLOOM_FILTER_WORDS = 2**19


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    salts: int | None = None,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Equi-join `facts` to a `lookup` with few rows per key, splitting each key into `salts` buckets.

    The salt is a hash of `spread_by`, so it is deterministic across task retries. It also gives
    the join its own partitioning, which has two effects. First, both sides feed the join directly
    from a shuffle, which adaptive query execution (AQE) requires to split a hot key further.
    Second, a downstream per-car window cannot reuse a partitioning by session, which would put a
    whole session in one task. Spark still broadcasts `lookup` if it is small enough, but measures
    it after replication, so a narrow lookup with few known `lookup_rows` is broadcast unsalted.

    By default the number of salts scales with the shuffle partitions, and so with cluster size.
    `how` must be 'inner', 'left', 'semi' or 'anti'.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched lookup rows"
        )
    if lookup_rows is not None and lookup_rows <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(lookup), list(on), how)
    salts = salts or _default_salts(facts)
    salt = _salt(spread_by, salts)
    replicated = lookup.withColumn(
        _SALT_COLUMN, expr(f"explode(sequence(0, {salts - 1}))")
    )
    if how == "semi":
        # Join on the salt expression so downstream steps can reuse the output partitioning.
        lookup_keys = replicated.select(
            _SALT_COLUMN, *(col(key).alias(f"_wanted_{key}") for key in on)
        )
        conditions = [
            *(col(key) == col(f"_wanted_{key}") for key in on),
            salt == col(_SALT_COLUMN),
        ]
        return facts.join(lookup_keys, conditions, how).select(
            *on, *facts.drop(*on).columns
        )
    return (
        facts.withColumn(_SALT_COLUMN, salt)
        .join(replicated, [*on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def join_sessions(
    rows: DataFrame,
    session_lookup: DataFrame,
    how: str = "inner",
    sessions: int | None = None,
) -> DataFrame:
    """Join car-level rows to a lookup table with one row per session, salting by driver.

    `sessions` is an upper bound on the lookup's row count, if known.
    """
    return salted_join(
        rows,
        session_lookup,
        SESSION_KEYS,
        how,
        spread_by=["driver"],
        lookup_rows=sessions,
    )


def deduplicate_by_session(rows: DataFrame) -> DataFrame:
    """Deduplicate car-level rows, partitioning them so `join_sessions` avoids another shuffle."""
    salt = _salt(["driver"], _default_salts(rows))
    return (
        rows.repartition(*SESSION_KEYS, salt)
        .withColumn(_SALT_COLUMN, salt)
        .distinct()
        .drop(_SALT_COLUMN)
    )


def semi_join_on_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the car-level rows whose `keys` appear in `lookup`, which may have duplicate keys."""
    distinct_keys = lookup.select(*keys).distinct()
    if "driver" in keys:
        return rows.join(distinct_keys, list(keys), "semi").select(*rows.columns)
    return salted_join(rows, distinct_keys, keys, "semi", spread_by=["driver"]).select(
        *rows.columns
    )


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose `keys` appear in `lookup`, plus false positives, without shuffling `rows`.

    Uses a fixed-size Bloom filter that sets one bit per key. Follow it with an exact join.
    """
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


def join_requests(
    requests: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join requests to `lookup`, salting by request ID because many may share a join key.

    The lookup is usually the larger side, so only two salts are used and any remaining skew is
    left to adaptive query execution.
    """
    return salted_join(requests, lookup, on, how, spread_by=["request_id"], salts=2)


def _default_salts(rows: DataFrame) -> int:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(shuffle_partitions // PARTITIONS_PER_SALT, MIN_SALTS), MAX_SALTS)


def _salt(spread_by: Sequence[str], salts: int) -> Column:
    return pmod(F.hash(*spread_by), lit(salts))
