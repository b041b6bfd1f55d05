"""Score documents with a hierarchical Pitman-Yor language model trained on the corpus.

Bigram counts stay distributed across buckets, and per-context totals across context partitions
(`bigrams`). In each Gibbs sweep (`pitman_yor`), the two exchange one value per context of a
repeated bigram. Finally, every bucket sends each shard the probabilities of its bigrams, and the
shard aggregates them by document.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintlab.llm.batches import (
    as_lists,
    flat,
    lengths_to_offsets,
    pack_arrays,
    rebatch_by_bytes,
    runs,
    unpack,
)
from stintlab.llm.bigrams import (
    END_TOKEN,
    Bucket,
    BucketContexts,
    ContextPartition,
    PartitionLayout,
    BucketStats,
    Bigrams,
    Postings,
    RoutingTable,
    count_bigrams,
    merge_contexts,
    merge_bigrams,
    hash_words,
)
from stintlab.llm.expressions import ascii_lower, document_id, text_or_empty, words
from stintlab.llm.pitman_yor import (
    GibbsSampler,
    BucketSeating,
    SharedState,
    SeatingTotals,
)
from stintlab.llm.tables import SHUFFLE_CLEANUP_CONF, store, count_text_bytes
from stintlab.sources.workspace import configured

# Bounds the size of all broadcast data. Any word beyond this limit stays in a single bucket.
MAX_COMMON_WORDS = 2**20
# A word is common if it would fill this fraction of a bucket, assuming six bytes per word. A
# sample in which such a word occurs SIGHTINGS times is large enough to detect it.
COMMON_SHARE, SIGHTINGS = 1 / 32, 64
# The JVM copies each row several times, so rows are limited to a few megabytes: a task's bigrams
# are stored as several buckets, and a shard's postings in chunks.
BUCKETS_PER_TASK, PIECE_BYTES = 4, 2**19
# Seeds depend on the layout, so it must be independent of the cluster even for a small corpus.
MIN_TASKS = 8
# A sweep shuffles only the repeated bigrams, so its tasks can handle more buckets.
BUCKETS_PER_SWEEP_TASK = 16

# Bucket addresses start at 0, context partition addresses follow, and shard addresses are
# negative. A shard sends its postings as messages to its own address.
BIGRAMS_SCHEMA = (
    "address bigint, sender bigint, postings binary, "
    "words array<bigint>, lengths array<int>, contexts array<bigint>, counts array<int>"
)
CONTEXTS_SCHEMA = (
    "address bigint, sender bigint, "
    "hashes array<bigint>, customers array<bigint>, has_dish array<boolean>"
)
# The Chinese restaurant process seating of a bucket or context partition, and the partial `sums`
# that it contributes to the global totals under `keys`.
SEATING_SCHEMA = "address bigint, seats binary, keys array<bigint>, sums array<bigint>"
PREDICTION_SCHEMA = (
    "address bigint, sender bigint, "
    "word_counts array<bigint>, lengths array<int>, scores array<float>"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and Gibbs sampling settings.

    After `burn_in` sweeps, the predictions of `samples` further sweeps are averaged. The
    concentration is sampled too. Each task holds the bigrams of about `task_bytes` of text.
    """

    discount: float = 0.8
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    task_bytes: int = 12 * 2**20

    def __post_init__(self) -> None:
        if min(self.samples, self.task_bytes) < 1 or self.burn_in < 0:
            raise ValueError("samples and task_bytes must be positive")


def score_documents(
    docs: DataFrame, is_training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns
    `doc_id`, `is_training`, `n_tokens`, `n_known` (seen in training), `train_tokens`, the model's
    log10 probability `score`, its `perplexity`, and the baseline `base_score` of an add-one
    unigram model. Words are identified by a 64-bit hash. The same rows and settings give the same
    scores on any cluster; changing the seed or `task_bytes` draws other samples of the same model.

    A null text contains only the end token. Duplicate rows are each counted and returned, and IDs
    are only passed through. Without training rows, every token is the unknown word and scores 0.
    Other columns are ignored, and empty input returns no rows. Each text must fit in one task.
    """
    texts = docs.select(
        document_id(),
        text_or_empty().alias("text"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    layout = _plan_layout(texts, settings)
    sampler = GibbsSampler(layout, settings.discount, settings.seed)
    bigram_counts = store(
        _build_bigram_counts(texts, sampler, settings.task_bytes), large_rows=True
    )
    buckets = bigram_counts.where("address >= 0")
    context_partitions = store(
        _build_context_partitions(buckets, layout), large_rows=True
    )
    model = seating = buckets.select(context_partitions.columns).union(
        context_partitions
    )

    initial_totals = _aggregate_seating(seating, layout)
    state = sampler.advance(initial_totals, initial_totals, None)
    samples = []
    for _ in range(settings.burn_in + settings.samples):
        seating = _run_gibbs_sweep(model, seating, sampler, state)
        state = sampler.advance(
            initial_totals, _aggregate_seating(seating, layout), state
        )
        samples = [*samples, (seating, state)][-settings.samples :]

    train_tokens = int(np.dot(*initial_totals.tables))
    vocab_size = state.vocabulary
    scored = _reduce_by_address(
        [
            bigram_counts.where("address < 0").select("address", "sender", "content"),
            _predict_bigrams(model, sampler, initial_totals, samples),
        ],
        lambda _, messages: _score_shard(messages, train_tokens + vocab_size + 1),
        "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, "
        "base_score double, score double",
        layout.districts,
    )
    perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
    return scored.withColumns(
        {"train_tokens": lit(train_tokens).cast("bigint"), "perplexity": perplexity}
    )


def _plan_layout(texts: DataFrame, settings: ModelSettings) -> PartitionLayout:
    """Choose the number of buckets and find the common words to spread across them.

    The sample determines how bigrams are partitioned, and therefore whether a word's weight is
    carried between sweeps in its bucket's seating or in the shared state.
    """
    total_bytes = count_text_bytes(texts)
    num_buckets = max(
        MIN_TASKS, math.ceil(total_bytes / settings.task_bytes * BUCKETS_PER_TASK)
    )
    sample_modulus = max(
        1, int(total_bytes / num_buckets / 6 * COMMON_SHARE / SIGHTINGS)
    )
    sample = texts.where(xxhash64("doc_id", "text") % sample_modulus == 0)
    common_words = (
        sample.select(explode(words(ascii_lower(col("text")))).alias("word"))
        .groupBy(xxhash64("word").alias("word"))
        .count()
        .where(col("count") >= SIGHTINGS)
        .orderBy(desc("count"), "word")
        .limit(min(MAX_COMMON_WORDS, math.ceil(num_buckets / COMMON_SHARE)))
        .toArrow()
    )
    hashes = np.union1d(common_words["word"].to_numpy(), hash_words([END_TOKEN]))
    return PartitionLayout(
        num_buckets, max(MIN_TASKS, math.ceil(num_buckets / BUCKETS_PER_TASK)), hashes
    )


def _build_bigram_counts(
    texts: DataFrame, sampler: GibbsSampler, shard_bytes: int
) -> DataFrame:
    """Return each shard's chunked postings and each bucket's merged bigrams and initial seating."""
    layout = sampler.layout

    def build_shard_messages(shard: pa.RecordBatch, address: int) -> pa.Table:
        postings, routes, bigrams = count_bigrams(shard, layout)
        packed = _compress_arrays(*postings)
        chunks = [
            packed[offset : offset + PIECE_BYTES]
            for offset in range(0, len(packed), PIECE_BYTES)
        ]
        to_self = {
            "address": [address] * len(chunks),
            "sender": range(len(chunks)),
            "postings": chunks,
        }
        sizes = [routes.run_counts] * 2 + [routes.pair_counts] * 2
        to_buckets = _routing_columns(routes, address) | dict(
            zip(Bigrams._fields, map(as_lists, bigrams, sizes))
        )
        return pa.concat_tables(
            [pa.table(to_self), pa.table(to_buckets)], promote_options="default"
        )

    def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(
            rebatch_by_bytes(batches, shard_bytes), base_id + 1
        ):
            yield from build_shard_messages(shard, -shard_id).to_batches(
                max(layout.buckets // 8, 4)
            )

    def reduce_bigrams(address: int, messages: pa.Table) -> pa.Table:
        if address < 0:
            chunks = messages.select(["address", "sender", "postings"])
            return chunks.rename_columns({"postings": "content"})
        bigrams = Bigrams(*(flat(messages[name]) for name in Bigrams._fields))
        sizes = (
            pc.list_value_length(messages[name]).to_numpy()
            for name in ("words", "counts")
        )
        bucket, stats, contexts = merge_bigrams(bigrams, layout)
        content = _compress_arrays(
            *RoutingTable(messages["sender"].to_numpy(), *sizes), *bucket
        )
        seats = sampler.first_seats(stats)
        packed = {
            "menu": _compress_arrays(*stats),
            "content": content,
            "contexts": _compress_arrays(*contexts),
        }
        return _seating_row(
            address,
            _compress_arrays(*seats),
            *sampler.word_sums(stats, seats),
            **packed,
        )

    # A retried task must produce the same shards, even if its rows arrive in a different order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text", "is_training")
    schema = (
        f"{SEATING_SCHEMA}, sender bigint, menu binary, content binary, contexts binary"
    )
    return _reduce_by_address(
        [sorted_texts.mapInArrow(map_shards, BIGRAMS_SCHEMA)],
        reduce_bigrams,
        schema,
        layout.districts,
    )


def _build_context_partitions(buckets: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Return one row per context partition, with its initial seating.

    `menu` holds the context references of repeated bigrams, and `content` holds all references.
    """

    def map_contexts(address: int, row: dict) -> pa.Table:
        contexts = BucketContexts(*_decompress_arrays(row["contexts"]))
        return _build_messages(
            layout.district_addresses(contexts.hashes), address, **contexts._asdict()
        )

    def reduce_contexts(address: int, messages: pa.Table) -> pa.Table:
        contexts = BucketContexts(
            *(flat(messages[name]) for name in BucketContexts._fields)
        )
        sizes = pc.list_value_length(messages["hashes"]).to_numpy()
        all_refs, repeated_refs = merge_contexts(
            np.repeat(messages["sender"].to_numpy(), sizes), contexts
        )
        packed = {
            "menu": _compress_arrays(*repeated_refs),
            "content": _compress_arrays(*all_refs),
        }
        return _context_partition_row(address, all_refs.customers, **packed)

    messages = _map_to_messages(
        buckets.select("address", "contexts"), map_contexts, CONTEXTS_SCHEMA
    )
    schema = f"{SEATING_SCHEMA}, menu binary, content binary"
    return _reduce_by_address([messages], reduce_contexts, schema, layout.districts)


def _seating_row(
    address: int, seats: bytes, keys: np.ndarray, sums: np.ndarray, **packed: bytes
) -> pa.Table:
    row = {"address": address, "seats": seats, "keys": keys, "sums": sums} | packed
    return pa.table({name: [value] for name, value in row.items()})


def _context_partition_row(
    address: int, table_counts: np.ndarray, **packed: bytes
) -> pa.Table:
    return _seating_row(
        address,
        _compress_arrays(table_counts),
        *np.unique(table_counts, return_counts=True),
        **packed,
    )


def _routing_columns(routes: RoutingTable, sender: int) -> dict[str, np.ndarray]:
    return {
        "address": routes.addresses,
        "sender": np.full(len(routes.addresses), sender),
    }


def _build_messages(
    addresses: np.ndarray, sender: int, **columns: np.ndarray
) -> pa.Table:
    """Build one message per run of equal `addresses`, containing that run's values."""
    starts, lengths = runs(addresses)
    headers = {"address": addresses[starts], "sender": np.full(len(starts), sender)}
    return pa.table(
        headers | {name: as_lists(values, lengths) for name, values in columns.items()}
    )


def _compress_arrays(*arrays: np.ndarray) -> bytes:
    """Pack arrays and compress them with zstd, as Spark's shuffle codec does no entropy coding."""
    packed = pack_arrays(*arrays)
    return len(packed).to_bytes(8) + pa.compress(packed, "zstd", asbytes=True)


def _decompress_arrays(value: pa.BinaryScalar) -> list[np.ndarray]:
    """Restore the arrays serialized by `_compress_arrays`."""
    data = value.as_buffer()
    size = int.from_bytes(data[:8].to_pybytes())
    return unpack(pa.scalar(pa.decompress(data[8:], size, "zstd", asbytes=True)))


def _unpack_column(messages: pa.Table, name: str) -> list[np.ndarray]:
    """Decompress the arrays from the only message in which column `name` is not null."""
    return _decompress_arrays(messages[name].drop_null()[0])


def _map_to_messages(
    df: DataFrame, map_fn: Callable[[int, dict], pa.Table], schema: str
) -> DataFrame:
    """Apply `map_fn` to each row, passing its address and a dict of its values as Arrow scalars."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, address in enumerate(batch["address"].to_pylist()):
                row = {name: batch[name][i] for name in batch.column_names}
                yield from map_fn(address, row).to_batches()

    return df.mapInArrow(map_batches, schema)


def _reduce_by_address(
    message_dfs: list[DataFrame],
    read: Callable[[int, pa.Table], pa.Table],
    schema: str,
    num_tasks: int,
) -> DataFrame:
    """Apply `read` to each address and its messages, sorted by sender. Missing columns are null.

    Addresses are assigned to tasks round-robin. Hash partitioning would cause skew, giving some
    tasks several times their share.
    """
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def reduce_group(group: pa.Table) -> pa.Table:
        result = read(
            group["address"][0].as_py(), group.drop_columns("task").sort_by("sender")
        )
        return pa.concat_tables([empty_table, result], promote_options="default")

    messages = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), message_dfs
    )
    # The upper 32 bits of a shard's address encode its Spark partition ID.
    task_id = pmod(col("address") + shiftright("address", 32), lit(num_tasks)).cast(
        "int"
    )
    partitioned = messages.withColumn("task", task_id).repartitionById(
        num_tasks, "task"
    )
    return partitioned.groupBy("task", "address").applyInArrow(reduce_group, schema)


def _aggregate_seating(seating: DataFrame, layout: PartitionLayout) -> SeatingTotals:
    """Collect a seating's global totals. N tokens give at most sqrt(2 N) distinct table counts."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_sums = np.zeros(len(layout.common_words) + 1, np.int64)
        table_histogram = Counter()
        for batch in batches:
            for address, *list_scalars in zip(*batch.columns):
                keys, sums = (scalar.values.to_numpy() for scalar in list_scalars)
                if address.as_py() < layout.buckets:
                    word_sums[keys] += sums
                else:
                    table_histogram.update(dict(zip(keys.tolist(), sums.tolist())))
        word_indices = np.flatnonzero(word_sums)
        keys = np.append(word_indices, np.fromiter(table_histogram, np.int64))
        sums = np.append(
            word_sums[word_indices], np.fromiter(table_histogram.values(), np.int64)
        )
        is_word = np.arange(len(keys)) < len(word_indices)
        yield pa.record_batch({"of_words": is_word, "keys": keys, "sums": sums})

    schema = "of_words boolean, keys bigint, sums bigint"
    partial_sums = seating.select("address", "keys", "sums").mapInArrow(
        aggregate_partition, schema
    )
    with configured(seating.sparkSession, SHUFFLE_CLEANUP_CONF):
        totals = (
            partial_sums.groupBy("of_words", "keys")
            .sum("sums")
            .toArrow()
            .sort_by("keys")
        )
    is_word, keys, sums = (column.to_numpy() for column in totals.columns)
    word_sums = np.zeros(len(layout.common_words) + 1, np.int64)
    word_sums[keys[is_word]] = sums[is_word]
    return SeatingTotals(word_sums, (keys[~is_word], sums[~is_word]))


def _run_gibbs_sweep(
    model: DataFrame, seating: DataFrame, sampler: GibbsSampler, state: SharedState
) -> DataFrame:
    """Run one Gibbs sweep and materialize the new seating of all buckets and context partitions."""
    # Broadcast a plain tuple: unlike task closures, broadcast values cannot ship their class.
    broadcast_state = model.sparkSession.sparkContext.broadcast(tuple(state))

    def send_context_weights(address: int, row: dict) -> pa.Table:
        partition = ContextPartition(*_decompress_arrays(row["menu"]))
        weights = sampler.readiness(
            address,
            *_decompress_arrays(row["seats"]),
            SharedState(*broadcast_state.value),
        )
        return _build_messages(
            partition.buckets, address, readiness=weights[partition.places]
        )

    def resample_bucket(address: int, messages: pa.Table) -> pa.Table:
        stats = BucketStats(*_unpack_column(messages, "menu"))
        seats = BucketSeating(*_unpack_column(messages, "seats"))
        seats = sampler.reseat(
            address,
            stats,
            seats,
            flat(messages["readiness"]),
            SharedState(*broadcast_state.value),
        )
        bucket_row = _seating_row(
            address, _compress_arrays(*seats), *sampler.word_sums(stats, seats)
        )
        to_contexts = _build_messages(
            stats.districts, address, shared=sampler.shared(stats, seats)
        )
        return pa.concat_tables([bucket_row, to_contexts], promote_options="default")

    def update_table_counts(address: int, messages: pa.Table) -> pa.Table:
        if address < sampler.layout.buckets:
            return messages.drop_columns(["sender", "shared"])
        partition = ContextPartition(*_unpack_column(messages, "menu"))
        table_counts = partition.tables(flat(messages["shared"]))
        return _context_partition_row(
            address, table_counts, menu=messages["menu"].drop_null()[0].as_py()
        )

    is_bucket = col("address") < sampler.layout.buckets
    model_stats = model.select("address", "menu")
    context_weights = _map_to_messages(
        seating.where(~is_bucket).select("address", "menu", "seats"),
        send_context_weights,
        "address bigint, sender bigint, readiness array<float>",
    )
    num_tasks = max(
        MIN_TASKS, math.ceil(sampler.layout.buckets / BUCKETS_PER_SWEEP_TASK)
    )
    resampled = _reduce_by_address(
        [
            model_stats.where(is_bucket),
            seating.where(is_bucket).select("address", "seats"),
            context_weights,
        ],
        resample_bucket,
        f"{SEATING_SCHEMA}, sender bigint, shared array<bigint>",
        num_tasks,
    )
    update_inputs = [model_stats.where(~is_bucket), resampled]
    new_seating = _reduce_by_address(
        update_inputs, update_table_counts, f"{SEATING_SCHEMA}, menu binary", num_tasks
    )
    materialized = store(new_seating, large_rows=True)
    broadcast_state.destroy()
    return materialized


def _predict_bigrams(
    model: DataFrame,
    sampler: GibbsSampler,
    initial_totals: SeatingTotals,
    samples: list[tuple[DataFrame, SharedState]],
) -> DataFrame:
    """Return word counts, run lengths and log10 bigram probabilities per shard and bucket."""
    payload = tuple(initial_totals), *(tuple(state) for _, state in samples)
    broadcast_state = model.sparkSession.sparkContext.broadcast(payload)

    def send_context_totals(address: int, messages: pa.Table) -> pa.Table:
        partition = ContextPartition(*_unpack_column(messages, "content"))
        table_counts = [
            _decompress_arrays(seats)[0] for seats in messages["seats"].drop_null()
        ]
        totals = np.stack([partition.customers, *table_counts], axis=1)[
            partition.places
        ]
        return _build_messages(
            np.repeat(partition.buckets, totals.shape[1]),
            address,
            totals=totals.ravel(),
        )

    def predict_bucket(address: int, messages: pa.Table) -> pa.Table:
        arrays = _unpack_column(messages, "content")
        stats = BucketStats(*_unpack_column(messages, "menu"))
        routes = RoutingTable(*arrays[:3])
        bucket = Bucket(*arrays[3:])
        seating_totals, *states = broadcast_state.value
        packed_samples = zip(messages["seats"].drop_null(), states, strict=True)
        bucket_samples = [
            (BucketSeating(*_decompress_arrays(seats)), SharedState(*state))
            for seats, state in packed_samples
        ]
        totals = flat(messages["totals"]).reshape(-1, len(states) + 1)
        scores = np.log10(
            sampler.predict(bucket, stats, totals, bucket_samples)
        ).astype(np.float32)
        word_counts = sampler.word_counts(stats, SeatingTotals(*seating_totals))[
            bucket.run_words
        ]
        content = _compress_arrays(
            *routes, word_counts, bucket.lengths, scores, bucket.merged
        )
        return pa.table({"address": [address], "content": [content]})

    def send_predictions(address: int, row: dict) -> pa.Table:
        *routes, word_counts, lengths, scores, merged_indices = _decompress_arrays(
            row["content"]
        )
        routes = RoutingTable(*routes)
        columns = {
            "word_counts": as_lists(word_counts, routes.run_counts),
            "lengths": as_lists(lengths, routes.run_counts),
            "scores": as_lists(scores[merged_indices], routes.pair_counts),
        }
        return pa.table(_routing_columns(routes, address) | columns)

    is_bucket = col("address") < sampler.layout.buckets
    num_tasks = sampler.layout.districts
    input_dfs = [model.select("address", "menu", "content")] + [
        seating.select(
            "address", lit(state.sweep).cast("bigint").alias("sender"), "seats"
        )
        for seating, state in samples
    ]
    schema = "address bigint, sender bigint, totals array<bigint>"
    context_totals = _reduce_by_address(
        [df.where(~is_bucket) for df in input_dfs],
        send_context_totals,
        schema,
        num_tasks,
    )
    bucket_inputs = [*(df.where(is_bucket) for df in input_dfs), context_totals]
    # Materializing releases the bucket shuffle before the prediction shuffle starts.
    predictions = _reduce_by_address(
        bucket_inputs, predict_bucket, "address bigint, content binary", num_tasks
    )
    return _map_to_messages(
        store(predictions, large_rows=True), send_predictions, PREDICTION_SCHEMA
    )


def _score_shard(messages: pa.Table, base_denominator: int) -> pa.Table:
    """Aggregate the buckets' predictions by document."""
    postings = Postings(
        *_decompress_arrays(
            pa.scalar(b"".join(messages["content"].drop_null().to_pylist()))
        )
    )
    word_counts, lengths, scores = (
        flat(messages[name]) for name in ("word_counts", "lengths", "scores")
    )
    word_occurrences = np.add.reduceat(postings.uses, lengths_to_offsets(lengths)[:-1])

    def sum_by_document(values: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        return np.bincount(postings.rows, np.repeat(values, occurrences))

    return pa.table(
        {
            "doc_id": pa.array(postings.doc_ids, mask=~postings.has_id),
            "is_training": postings.is_training,
            "n_tokens": np.bincount(postings.rows),
            "n_known": sum_by_document(word_counts > 0, word_occurrences).astype(
                np.int64
            ),
            "base_score": sum_by_document(
                np.log10((word_counts + 1) / base_denominator), word_occurrences
            ),
            "score": sum_by_document(scores, postings.uses),
        }
    )
