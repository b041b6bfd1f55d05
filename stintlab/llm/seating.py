"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process, vectorized over dishes.

Predictions depend on a seating arrangement only through the table count of each dish. Conditional
on the rest of the model, a dish with `c` customers has `t` tables with probability proportional to
`S(c, t) * table_weight**t`. `S` are the generalised Stirling numbers for the discount, and
`table_weight` is the restaurant's auxiliary variable times the parent's probability of the dish
(Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006).
"""

import math

import numpy as np

from stintlab.llm.batches import runs
from stintlab.llm.stirling import StirlingNumbers, log_gamma, solve_tilt_parameter

# Table counts are enumerated for up to this many customers divided by 1 - discount. Above that the
# weights are safely log-concave, and rejection sampling draws from the same distribution faster.
MAX_ENUMERATED_CUSTOMERS = 6
# Keeps the enumerated dishes within the Stirling number lookup table.
MAX_DISCOUNT = 0.99
# Candidate values of the concentration parameter, with a uniform prior over the grid.
CONCENTRATION_GRID = np.logspace(-1, 5, 61)

# A pair of arrays: the values, and the number of restaurants with each value.
Histogram = tuple[np.ndarray, np.ndarray]


class SeatingSampler:
    """Samples from the conditional distributions of restaurants that share a discount."""

    def __init__(self, discount: float) -> None:
        if not 0 < discount <= MAX_DISCOUNT:
            raise ValueError(
                f"the discount must be positive and at most {MAX_DISCOUNT}"
            )
        self.discount = discount
        self.most_weighed = round(MAX_ENUMERATED_CUSTOMERS / (1 - discount))
        self._stirling = StirlingNumbers(discount)

    def readiness(
        self, tables, concentration: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary variable that makes a restaurant's dishes conditionally independent."""
        return self.discount * rng.standard_gamma(
            concentration / self.discount + tables
        )

    def tables(
        self,
        customers: np.ndarray,
        table_weight: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count of each dish."""
        tables = np.minimum(customers, 1).astype(np.int64)
        table_weight = np.broadcast_to(
            np.maximum(table_weight, 1e-300), customers.shape
        )
        to_sample = np.flatnonzero(customers > 1)
        buckets = np.minimum(customers[to_sample], self.most_weighed + 1).astype(
            np.uint16
        )
        order = np.argsort(buckets, kind="stable")
        for start, count in zip(*runs(buckets[order])):
            dishes = to_sample[order[start : start + count]]
            if (num_customers := customers[dishes[0]]) <= self.most_weighed:
                tables[dishes] = self._weighed_tables(
                    num_customers, table_weight[dishes], rng
                )
            else:
                tables[dishes] = self._crowded_tables(
                    customers[dishes], table_weight[dishes], rng
                )
        return tables

    def concentration(
        self, customers: Histogram, tables: Histogram, rng: np.random.Generator
    ) -> float:
        """Sample the shared concentration given histograms of customer and table counts."""

        def sum_log_rising_factorials(
            bases: np.ndarray, values: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            steps = values[values > 1] - 1
            counts = counts[values > 1]
            return (
                log_gamma(bases[:, None] + steps) - log_gamma(bases)[:, None]
            ) @ counts

        log_likelihood = sum_log_rising_factorials(
            CONCENTRATION_GRID / self.discount + 1, *tables
        )
        log_likelihood -= sum_log_rising_factorials(CONCENTRATION_GRID + 1, *customers)
        return float(
            CONCENTRATION_GRID[
                np.argmax(log_likelihood + rng.gumbel(size=len(log_likelihood)))
            ]
        )

    def _weighed_tables(
        self, num_customers: int, table_weight: np.ndarray, rng: np.random.Generator
    ):
        tables = np.arange(1, num_customers + 1)[:, None]
        log_weights = self._stirling.table[num_customers, tables] + tables * np.log(
            table_weight
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        return 1 + (cum_weights < rng.random(len(table_weight)) * cum_weights[-1]).sum(
            axis=0
        )

    def _crowded_tables(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ):
        """Rejection-sample table counts using an envelope of two tangents, one on each side of the mode.

        The weights are log-concave in the table count, so every tangent is an upper bound. The
        choice of tangent points only affects the rejection rate, which is about one in four.
        """

        def get_log_weights_and_slopes(
            dishes: np.ndarray, tables: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            heights, slopes = self._stirling.tangents(customers[dishes], tables)
            return (
                heights + tables * log_table_weight[dishes],
                slopes + log_table_weight[dishes],
            )

        pending = np.arange(len(customers))
        log_table_weight = np.log(table_weight)
        mean, std = self._rough_tables(customers, table_weight)
        tangent_points = np.clip(
            [mean - std, mean + std + 0.5], 1, customers - 1
        ).astype(int)
        heights, slopes = np.reshape(
            get_log_weights_and_slopes(np.tile(pending, 2), tangent_points.ravel()),
            (2, 2, -1),
        )

        # Each tangent defines a truncated geometric distribution that decays from its peak.
        midpoint = (tangent_points.sum(axis=0) + 1) // 2
        lower = np.stack([np.ones_like(midpoint), midpoint + 1])
        upper = np.stack([midpoint, customers])
        peaks = np.where(slopes > 0, upper, lower)
        decay_rates = np.maximum(np.abs(slopes), 1e-100)
        range_probs = -np.expm1(-decay_rates * (upper - lower + 1))
        log_masses = (
            heights
            + slopes * (peaks - tangent_points)
            + np.log(range_probs / -np.expm1(-decay_rates))
        )

        tables = np.empty(len(customers), np.int64)
        while len(pending):
            piece_idx = (
                np.argmax(
                    log_masses[:, pending] + rng.gumbel(size=(2, len(pending))), 0
                ),
                pending,
            )
            steps = (
                -np.log1p(-rng.random(len(pending)) * range_probs[piece_idx])
                / decay_rates[piece_idx]
            ).astype(int)
            proposals = peaks[piece_idx] + np.where(
                slopes[piece_idx] > 0, -steps, steps
            )
            tables[pending] = proposals = np.clip(
                proposals, lower[piece_idx], upper[piece_idx]
            )
            log_envelope = heights[piece_idx] + slopes[piece_idx] * (
                proposals - tangent_points[piece_idx]
            )
            log_ratio = log_envelope - get_log_weights_and_slopes(pending, proposals)[0]
            pending = pending[rng.standard_exponential(len(pending)) < log_ratio]
        return tables

    def _rough_tables(self, customers: np.ndarray, table_weight: np.ndarray):
        """Return a saddle-point approximation of the table count's mean and standard deviation.

        Under exponential tilting by `z = 1 - exp(-y)` per customer, the first table and a Poisson
        number of extra tables have independent sizes. `z` is chosen so that the expected number of
        customers matches the observed count.
        """
        discount = self.discount
        y = solve_tilt_parameter(
            lambda y: np.expm1(y)
            * (table_weight * np.exp(-discount * y) + 1 - discount),
            customers - 1,
        )
        odds = np.expm1(y)
        extra_table_customers = table_weight * odds * np.exp(-discount * y)
        first_table_customers = (1 - discount) * odds
        extra_tables = -table_weight / discount * np.expm1(-discount * y)
        customer_variance = extra_table_customers * (
            1 + first_table_customers
        ) + first_table_customers * (1 + odds)
        return 1 + extra_tables, np.sqrt(
            np.maximum(extra_tables - extra_table_customers**2 / customer_variance, 0)
            + 0.5
        )
