"""Reference hierarchical Pitman-Yor model: a sequential Chinese restaurant process sampler."""

import math
import random
from collections import defaultdict

from stintlab.llm.pitman_yor import PARENT_CONCENTRATION
from stintlab.llm.seating import CONCENTRATION_GRID

BOUNDARY = None


class UniformBaseDistribution:
    """Uniform distribution at the root of the hierarchy. Holds no seating state."""

    def __init__(self, words: int) -> None:
        self.words = words

    def chance(self, word) -> float:
        return 1 / self.words

    def enter(self, word) -> None:
        pass

    leave = enter


class Restaurant:
    """Chinese restaurant process state that tracks the table sizes for each word."""

    def __init__(self, parent, discount: float, rng: random.Random) -> None:
        self.parent = parent
        self.discount = discount
        self.draw = rng
        self.concentration = PARENT_CONCENTRATION
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def weights(self, word) -> list[float]:
        """Return the sampling weights of the word's existing tables, then that of a new table."""
        new_table_weight = (
            self.concentration + self.discount * self.tables
        ) * self.parent.chance(word)
        return [*(size - self.discount for size in self.sizes[word]), new_table_weight]

    def chance(self, word) -> float:
        return sum(self.weights(word)) / (self.concentration + self.customers)

    def enter(self, word) -> None:
        sizes = self.sizes[word]
        [table] = self.draw.choices(range(len(sizes) + 1), self.weights(word))
        if table == len(sizes):
            sizes.append(0)
            self.tables += 1
            self.parent.enter(word)
        sizes[table] += 1
        self.customers += 1

    def leave(self, word) -> None:
        sizes = self.sizes[word]
        [table] = self.draw.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.tables -= 1
            self.parent.leave(word)

    def log_fit(self, concentration: float) -> float:
        """Return the terms of the seating log-likelihood that depend on the concentration."""
        table_term = sum(
            math.log(concentration + self.discount * n) for n in range(1, self.tables)
        )
        return (
            table_term
            - math.lgamma(concentration + self.customers)
            + math.lgamma(concentration + 1)
        )


def to_bigrams(words: list[str]) -> list[tuple]:
    return list(zip([BOUNDARY, *words], [*words, BOUNDARY]))


def reference_scores(
    train_texts: list[list[str]],
    eval_texts: list[list[str]],
    discount: float,
    num_sweeps: int = 40,
) -> list[float]:
    """Return each eval text's log10 probability, averaging over the last half of the Gibbs sweeps."""
    rng = random.Random(0)
    bigrams = [bigram for text in train_texts for bigram in to_bigrams(text)]
    parent = Restaurant(
        UniformBaseDistribution(len({word for _, word in bigrams}) + 1), discount, rng
    )
    restaurants = {context: Restaurant(parent, discount, rng) for context, _ in bigrams}
    for context, word in bigrams:
        restaurants[context].enter(word)

    prob_samples = {bigram: [] for text in eval_texts for bigram in to_bigrams(text)}
    for sweep in range(num_sweeps):
        for context, word in bigrams:
            restaurants[context].leave(word)
            restaurants[context].enter(word)
        log_liks = [
            sum(r.log_fit(value) for r in restaurants.values())
            for value in CONCENTRATION_GRID
        ]
        [concentration] = rng.choices(
            CONCENTRATION_GRID.tolist(),
            [math.exp(ll - max(log_liks)) for ll in log_liks],
        )
        for restaurant in restaurants.values():
            restaurant.concentration = concentration
        if sweep >= num_sweeps / 2:
            for (context, word), samples in prob_samples.items():
                samples.append(restaurants.get(context, parent).chance(word))
    log_probs = {
        bigram: math.log10(sum(samples) / len(samples))
        for bigram, samples in prob_samples.items()
    }
    return [
        sum(log_probs[bigram] for bigram in to_bigrams(text)) for text in eval_texts
    ]
