"""Tests for the language model's counts, samplers and held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from stintlab.llm.bigrams import (
    END_TOKEN,
    BucketContexts,
    PartitionLayout,
    Bigrams,
    count_bigrams,
    merge_contexts,
    merge_bigrams,
    hash_words,
)
from stintlab.llm.language_model import ModelSettings
from stintlab.llm.pitman_yor import GibbsSampler, SeatingTotals
from stintlab.llm.seating import SeatingSampler
from stintlab.llm.stirling import log_stirling_numbers, log_stirling_tangents

FAST_SETTINGS = ModelSettings(burn_in=1, samples=2, task_bytes=4000)


def test_weighted_stirling_numbers_sum_to_rising_factorial():
    discount, concentration, customers = 0.6, 2.0, 9
    table_weights = np.cumprod([1, *(concentration + discount * np.arange(customers))])
    stirling_numbers = np.exp(log_stirling_numbers(discount, customers)[customers])
    assert stirling_numbers @ table_weights == pytest.approx(
        np.prod(concentration + np.arange(customers))
    )


@pytest.mark.parametrize("discount", [0.02, 0.5, 0.8, 0.95, 0.99])
def test_stirling_integral_matches_recurrence_and_is_concave_in_rejection_sampling_range(
    discount,
):
    log_stirling = log_stirling_numbers(discount, 1500)
    min_customers = SeatingSampler(discount).most_weighed + 1
    assert all(
        np.diff(log_stirling[c, 1 : c + 1], 2).max() < 0
        for c in range(min_customers, len(log_stirling))
    )
    for customers in (min_customers, 1500):
        tables = np.arange(1, customers + 1)
        log_values, slopes = log_stirling_tangents(
            discount, np.full(customers, customers), tables
        )
        assert log_values + math.lgamma(customers) == pytest.approx(
            log_stirling[customers, tables], abs=1e-7
        )
        assert slopes[:-1] == pytest.approx(
            np.diff(log_stirling[customers, tables]), abs=1e-7
        )


@pytest.mark.parametrize("customers", [10**5, 10**7, 10**9])
def test_stirling_integral_satisfies_recurrence_for_large_customer_counts(customers):
    tables = np.unique(np.geomspace(1, customers - 1, 60).astype(np.int64))
    customer_counts = np.full(len(tables), customers)
    log_values, slopes = log_stirling_tangents(0.8, customer_counts, tables)
    next_log_values, _ = log_stirling_tangents(0.8, customer_counts + 1, tables + 1)
    expected_step = np.logaddexp(
        0, slopes + np.log(customers - 0.8 * (tables + 1))
    ) - math.log(customers)
    assert next_log_values - log_values == pytest.approx(
        expected_step, abs=1e-13 * customers
    )
    assert (np.diff(slopes) < 0).all()


@pytest.mark.parametrize(
    "discount, customers",
    [(0.8, 2), (0.8, 40), (0.8, 129), (0.8, 1500), (0.2, 700), (0.99, 300)],
)
@pytest.mark.parametrize("appeal", [0.05, 3.0, 100.0, 1e6])
def test_sampled_table_counts_match_posterior(discount, customers, appeal):
    tables = np.arange(customers + 1)
    log_weights = log_stirling_numbers(discount, customers)[
        customers
    ] + tables * math.log(appeal)
    posterior = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = SeatingSampler(discount).tables(
        np.full(20_000, customers), appeal, np.random.default_rng(0)
    )
    frequencies = np.bincount(samples, minlength=len(tables)) / len(samples)
    # Kolmogorov-Smirnov bound: an exact sampler stays within it 99.9% of the time.
    assert np.abs(np.cumsum(frequencies - posterior)).max() < 1.95 / math.sqrt(
        len(samples)
    )


def test_recovers_concentration_from_simulated_restaurants():
    rng = np.random.default_rng(0)
    tables = np.ones(3000, np.int64)
    for customers in range(1, 60):
        tables += rng.random(3000) < (20 + 0.5 * tables) / (20 + customers)
    histograms = np.unique_counts(np.full(3000, 60)), np.unique_counts(tables)
    assert SeatingSampler(0.5).concentration(*histograms, rng) == pytest.approx(
        20, rel=0.2
    )


def test_next_word_probabilities_sum_to_one():
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    train_text = " ".join(vocabulary + rng.choices(vocabulary, weights, k=9000))
    eval_texts = [f"w0 {word}" for word in [*vocabulary, "unknown", ""]]
    texts = [train_text, *eval_texts]
    batch = pa.record_batch(
        {
            "doc_id": range(len(texts)),
            "text": texts,
            "is_training": [t is train_text for t in texts],
        }
    )
    layout = PartitionLayout(3, 1, np.sort(hash_words([END_TOKEN, b"w0", b"w5"])))
    sampler, (_, routes, bigrams) = GibbsSampler(layout, 0.7, seed=1), count_bigrams(
        batch, layout
    )
    sizes = [routes.run_counts] * 2 + [routes.pair_counts] * 2
    parts = (
        np.split(values, np.cumsum(counts)) for values, counts in zip(bigrams, sizes)
    )
    bigrams_by_address = dict(zip(routes.addresses, map(Bigrams, *parts)))
    buckets, bucket_counts, contexts = zip(
        *(merge_bigrams(part, layout) for part in bigrams_by_address.values())
    )
    source_buckets = np.repeat(
        range(len(bigrams_by_address)), [len(ctx.hashes) for ctx in contexts]
    )
    merged_contexts, dish_index = merge_contexts(
        source_buckets, BucketContexts(*map(np.concatenate, zip(*contexts)))
    )

    def aggregate_totals(bucket_seatings, table_counts) -> SeatingTotals:
        indices, sums = map(
            np.concatenate, zip(*map(sampler.word_sums, bucket_counts, bucket_seatings))
        )
        return SeatingTotals(
            np.bincount(indices, sums).astype(np.int64), np.unique_counts(table_counts)
        )

    seatings = [list(map(sampler.first_seats, bucket_counts))]
    tables = [merged_contexts.customers]
    initial_totals = aggregate_totals(seatings[0], tables[0])
    states = [sampler.advance(initial_totals, initial_totals, None)]
    for _ in range(4):
        new_table_weights = sampler.readiness(layout.buckets, tables[-1], states[-1])[
            dish_index.places
        ]
        resampled = [
            sampler.reseat(
                bucket_id,
                counts,
                seating,
                new_table_weights[dish_index.buckets == bucket_id],
                states[-1],
            )
            for bucket_id, (counts, seating) in enumerate(
                zip(bucket_counts, seatings[-1])
            )
        ]
        seatings.append(resampled)
        tables.append(
            dish_index.tables(
                np.concatenate(list(map(sampler.shared, bucket_counts, resampled)))
            )
        )
        states.append(
            sampler.advance(
                initial_totals, aggregate_totals(resampled, tables[-1]), states[-1]
            )
        )

    context_hash, probs = hash_words([b"w0"])[0], []
    for bucket_id, (bucket, counts, ctx) in enumerate(
        zip(buckets, bucket_counts, contexts)
    ):
        totals = np.stack(tables, axis=1)[
            merged_contexts.places[merged_contexts.buckets == bucket_id]
        ]
        samples = [
            (resampled[bucket_id], state)
            for resampled, state in zip(seatings[1:], states[1:])
        ]
        bigram_probs = sampler.predict(bucket, counts, totals, samples)
        probs.append(bigram_probs[ctx.hashes[bucket.contexts] == context_hash])
    assert np.concatenate(probs).sum() == pytest.approx(1)
    assert states[-1].parent_customers < states[0].parent_customers
