"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Fingerprints are deduplicated first, so a group of exact duplicates costs one row regardless of its
size. `pigeonring` finds edges between the distinct fingerprints, which are then clustered into
connected components.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    struct,
    xxhash64,
)

from stintlab.llm.components import connected_components
from stintlab.llm.expressions import document_id, unique_column_name, text_or_empty
from stintlab.llm.pigeonring import FINGERPRINT_BITS, find_near_duplicate_edges
from stintlab.llm.tables import lookup_join, store

HASH_SEED = 42
# Small enough that the bit counts of one batch fit in a uint16.
SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    A-Z are lowercased, and words are split on ASCII whitespace. Repeated shingles count each time.
    A text with too few words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null text is
    treated as empty and matched like any other. Duplicate rows each produce an output row. Rows
    with a null id are matched too, but `component_id` is null only if the component has no other
    id. Other columns are ignored, and empty input returns no rows. Long texts are not truncated.
    """
    rows = _with_group_representative(docs, shingle_words, max_distance)
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    return rows.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with its columns unchanged.

    The row with the lowest id is kept, with nulls last. If several rows share that id, only one is
    kept. Null, empty and very long texts are handled as in `find_near_duplicates`.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "row_key")
    keep_col = unique_column_name(docs, "stays")
    duplicate_keys = store(
        grouped.filter(col("first").isNotNull())
        .groupBy(
            col("row_key").alias(key_col),
            expr("row_key = first.row_key").alias(keep_col),
        )
        .count()
        .filter(~col(keep_col) | (col("count") > 1))
        .drop("count")
    )
    flagged = lookup_join(
        docs.withColumn(key_col, _row_key()), duplicate_keys, [key_col], col(key_col)
    )
    deduped = flagged.filter(col(keep_col).isNull())
    if not duplicate_keys.filter(col(keep_col)).isEmpty():
        deduped = deduped.union(flagged.filter(col(keep_col)).dropDuplicates([key_col]))
    return deduped.drop(key_col, keep_col)


def _row_key() -> Column:
    """Return a short, non-null key shared only by rows with the same id and text."""
    return concat_ws(":", document_id(), xxhash64("text"))


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `fingerprint` and group representative (`first`).

    `first` is null for rows with no duplicates or near-duplicates.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = compute_fingerprints(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    rows = store(
        docs.select(document_id(), _row_key().alias("row_key"), fingerprint_col)
    )
    edges = find_near_duplicate_edges(
        store(rows.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")

    rows = lookup_join(rows, roots, ["fingerprint"], col("row_key"))
    rows = rows.withColumn("root", coalesce("root", "fingerprint"))
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    )
    groups = rows.groupBy("root").agg(
        representative.alias("first"), count("*").alias("rows")
    )
    return lookup_join(
        rows, store(groups.filter("rows > 1").drop("rows")), ["root"], col("row_key")
    )
