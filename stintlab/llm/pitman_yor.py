"""A hierarchical Pitman-Yor bigram model, Gibbs-sampled per bucket.

The model uses the Chinese restaurant process representation. Each token is a customer in the
restaurant of its context. Each table there is a customer in a parent restaurant shared by all
contexts, whose base distribution is uniform over the training vocabulary plus one unknown word
(Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", 2006).

A Gibbs sweep has two phases. Given the `SharedState` and each restaurant's new-table weight
(`readiness`), the buckets are independent, and each resamples the table counts of its bigrams
(dishes) and words. The next `SharedState` and new-table weights are then sampled from the
aggregated table counts. Each sweep resumes from the `BucketSeating` stored by the previous one, so
all words follow a single Markov chain. Sampling is seeded, so a retried task repeats the same draws.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stintlab.llm.bigrams import Bucket, PartitionLayout, BucketStats
from stintlab.llm.seating import Histogram, SeatingSampler

PARENT_CONCENTRATION = 1.0
# Number of times per sweep that a bucket alternates between resampling its dishes and its words.
INNER_STEPS = 2


class SharedState(NamedTuple):
    """Sampler state shared by all buckets. Its size depends only on the layout, not the corpus.

    `common_weight` holds each common word's weight in the parent restaurant: its customer count
    minus the discount times its table count.
    """

    sweep: int
    concentration: float
    common_weight: np.ndarray
    parent_customers: int
    parent_tables: int
    parent_readiness: float
    vocabulary: int


class BucketSeating(NamedTuple):
    """A bucket's table counts per dish, and its parent table counts per non-common word."""

    tables: np.ndarray
    word_tables: np.ndarray


class SeatingTotals(NamedTuple):
    """Seating counts aggregated over all buckets and context partitions.

    `words` holds the parent customer count of each common word, followed by the total parent table
    count of all other words. `tables` is a histogram of the number of tables per restaurant.
    """

    words: np.ndarray
    tables: Histogram


class GibbsSampler:
    """Implements both phases of a Gibbs sweep, and prediction from the resulting samples."""

    def __init__(self, layout: PartitionLayout, discount: float, seed: int) -> None:
        self.layout = layout
        self.seating = SeatingSampler(discount)
        self.seed = seed

    def first_seats(self, stats: BucketStats) -> BucketSeating:
        """Return the initial seating: one table per token, and one parent table per word."""
        return BucketSeating(
            stats.dish_counts, np.minimum(stats.word_counts, stats.common_places < 0)
        )

    def readiness(
        self, partition_id: int, tables: np.ndarray, state: SharedState
    ) -> np.ndarray:
        """Sample the new-table weight of each restaurant in a context partition."""
        rng = np.random.default_rng([self.seed, state.sweep, partition_id + 1])
        return self.seating.readiness(tables, state.concentration, rng).astype(
            np.float32
        )

    def reseat(
        self,
        bucket_id: int,
        stats: BucketStats,
        seating: BucketSeating,
        new_table_weights: np.ndarray,
        state: SharedState,
    ) -> BucketSeating:
        """Resample a bucket's seating, given the new-table weights of its contexts."""
        rng = np.random.default_rng([self.seed, state.sweep, bucket_id + 1])
        new_table_weights = new_table_weights[stats.dish_contexts].astype(float)
        new_table_weights /= PARENT_CONCENTRATION + state.parent_customers
        parent_new_table_weight = state.parent_readiness / (state.vocabulary + 1)
        for _ in range(INNER_STEPS):
            parent_weights = rng.standard_gamma(
                self._parent_weights(stats, seating, state)
            )
            tables = self.seating.tables(
                stats.dish_counts,
                new_table_weights * parent_weights[stats.dish_words],
                rng,
            )
            customers = self._parent_customers(stats, tables) * (
                stats.common_places < 0
            )
            seating = BucketSeating(
                tables, self.seating.tables(customers, parent_new_table_weight, rng)
            )
        return seating

    def shared(self, stats: BucketStats, seating: BucketSeating) -> np.ndarray:
        """Count the customers who joined an existing table, per context of a bucket's dishes."""
        return np.bincount(
            stats.dish_contexts, stats.dish_counts - seating.tables
        ).astype(np.int64)

    def word_sums(
        self, stats: BucketStats, seating: BucketSeating
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into `SeatingTotals.words` and the bucket's contribution to each."""
        is_common = stats.common_places >= 0
        customers = self._parent_customers(stats, seating.tables)[is_common]
        indices = np.append(
            stats.common_places[is_common], len(self.layout.common_words)
        )
        return indices.astype(np.int64), np.append(customers, seating.word_tables.sum())

    def advance(
        self,
        initial_totals: SeatingTotals,
        totals: SeatingTotals,
        previous_state: SharedState | None,
    ) -> SharedState:
        """Sample the next shared state, given the totals of the initial and latest seatings."""
        sweep = previous_state.sweep + 1 if previous_state else 0
        rng = np.random.default_rng([self.seed, sweep])
        common_customers = totals.words[:-1]
        vocab_size = int(initial_totals.words[-1] + np.count_nonzero(common_customers))
        concentration, parent_new_table_weight = 1.0, 0.0
        if previous_state:
            concentration = self.seating.concentration(
                initial_totals.tables, totals.tables, rng
            )
            parent_new_table_weight = previous_state.parent_readiness / (vocab_size + 1)
        common_tables = self.seating.tables(
            common_customers, parent_new_table_weight, rng
        )
        parent_tables = int(totals.words[-1] + common_tables.sum())
        return SharedState(
            sweep=sweep,
            concentration=concentration,
            common_weight=common_customers - self.seating.discount * common_tables,
            parent_customers=int(np.dot(*totals.tables)),
            parent_tables=parent_tables,
            parent_readiness=self.seating.readiness(
                parent_tables, PARENT_CONCENTRATION, rng
            ),
            vocabulary=vocab_size,
        )

    def word_counts(
        self, stats: BucketStats, initial_totals: SeatingTotals
    ) -> np.ndarray:
        """Return the count of each of a bucket's words across the whole training corpus."""
        return np.where(
            stats.common_places < 0,
            stats.word_counts,
            initial_totals.words[stats.common_places],
        )

    def predict(
        self,
        bucket: Bucket,
        stats: BucketStats,
        context_totals: np.ndarray,
        samples: Sequence[tuple[BucketSeating, SharedState]],
    ) -> np.ndarray:
        """Return P(word | context) for each distinct bigram, averaged over the samples.

        `context_totals` has one row per context in the bucket: its customer count, followed by its
        table count in each sample.
        """
        discount = self.seating.discount
        probability_sum = np.zeros(len(bucket.counts))
        tables = np.minimum(bucket.counts, 1)
        customers = context_totals[bucket.contexts, 0]
        for column, (seating, state) in enumerate(samples, 1):
            tables[bucket.counts > 1] = seating.tables
            parent_probs = self._parent_weights(stats, seating, state)
            parent_probs /= PARENT_CONCENTRATION + state.parent_customers
            numerator = (
                state.concentration + discount * context_totals[bucket.contexts, column]
            )
            numerator *= parent_probs[bucket.words]
            numerator += bucket.counts - discount * tables
            probability_sum += numerator / (state.concentration + customers)
        return probability_sum / len(samples)

    def _parent_customers(self, stats: BucketStats, tables: np.ndarray) -> np.ndarray:
        """Count a bucket's tables (parent customers) per word, given its table counts per dish."""
        joined_customers = np.bincount(
            stats.dish_words, stats.dish_counts - tables, len(stats.word_counts)
        )
        return stats.word_counts - joined_customers.astype(np.int64)

    def _parent_weights(
        self, stats: BucketStats, seating: BucketSeating, state: SharedState
    ) -> np.ndarray:
        """Return each word's weight in the parent, including its share of the new-table mass."""
        customers = self._parent_customers(stats, seating.tables)
        local_weights = customers - self.seating.discount * seating.word_tables
        existing_table_weights = np.where(
            stats.common_places < 0,
            local_weights,
            state.common_weight[stats.common_places],
        )
        new_table_mass = (
            PARENT_CONCENTRATION + self.seating.discount * state.parent_tables
        )
        return existing_table_weights + new_table_mass / (state.vocabulary + 1)
