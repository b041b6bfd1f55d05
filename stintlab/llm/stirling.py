"""Generalised Stirling numbers `S(c, t)` for the Chinese restaurant process.

`S(c, t)` is the weight of seating `c` customers at `t` tables. For small `c`, the recurrence fills
a lookup table. For larger `c`, individual values are computed from

    S(c, t) = (c - 1)! / (t - 1)! * [z^(c - 1)] (1 - z)^(d - 1) * ((1 - (1 - z)^d) / d)^(t - 1),

where `d` is the discount. The coefficient is a Cauchy integral around zero. Along the path of
steepest descent from the saddle point the integrand is smooth and bell-shaped, so a fixed
quadrature rule is accurate to at least seven digits, apart from rounding error in logarithms as
large as `c`. The cost of the quadrature does not depend on `c`.
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np

# Largest customer count in the lookup table, which takes 8 MB at this size.
MAX_TABULATED_CUSTOMERS = 1024

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(40)
# The integration path is truncated where the log integrand is this far below its peak.
_NEGLIGIBLE_CUTOFF = 24


class StirlingNumbers:
    """Stirling numbers for one discount, looked up for small counts and integrated for large ones."""

    def __init__(self, discount: float) -> None:
        self.discount = discount

    def __reduce__(self) -> tuple:
        """Pickle without the cached lookup table; tasks rebuild it on demand."""
        return type(self), (self.discount,)

    @cached_property
    def table(self) -> np.ndarray:
        """Lookup table of `log S(c, t)`, indexed by `[c, t]`."""
        return log_stirling_numbers(self.discount, MAX_TABULATED_CUSTOMERS + 1)

    def tangents(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `log_stirling_tangents`, but log values may differ by a term that depends only on `c`."""
        log_values, slopes = np.empty((2, len(customers)))
        is_tabulated = customers <= MAX_TABULATED_CUSTOMERS
        log_values[is_tabulated] = self.table[
            customers[is_tabulated], tables[is_tabulated]
        ]
        slopes[is_tabulated] = (
            self.table[customers[is_tabulated], tables[is_tabulated] + 1]
            - log_values[is_tabulated]
        )
        if not is_tabulated.all():
            integrated = log_stirling_tangents(
                self.discount, customers[~is_tabulated], tables[~is_tabulated]
            )
            log_values[~is_tabulated], slopes[~is_tabulated] = integrated
        return log_values, slopes


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute the log-gamma function element-wise."""
    return np.vectorize(math.lgamma, otypes=[float])(values)


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate `log S(c, t)`, indexed by `[c, t]`, for `c` up to `max_customers`."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(table, 0)
    for c in range(1, max_customers):
        prev_row = table[c, : c + 1]
        join_existing = prev_row[1:] + np.log(c - discount * np.arange(1, c + 1))
        table[c + 1, 1 : c + 1] = np.logaddexp(join_existing, prev_row[:-1])
    return table


def log_stirling_tangents(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logarithms of `S(c, t) / (c - 1)!` and, where `t < c`, of `S(c, t + 1) / S(c, t)`."""
    c_minus_1 = customers[:, None] - 1.0
    t_minus_1 = tables[:, None] - 1.0
    log_saddle, curvature, width = _steepest_descent_path(
        discount, c_minus_1, t_minus_1
    )

    def log_integrand(angle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log integrand on the path and the integrand's factor per additional table."""
        log_z = log_saddle + angle * (curvature * angle + 1j)
        log1m_z = _complex_log1m(log_z)
        factor = -np.expm1(discount * log1m_z) / discount
        return (discount - 1) * log1m_z + t_minus_1 * np.log(
            factor
        ) - c_minus_1 * log_z, factor

    peak = log_integrand(np.zeros_like(width))[0].real
    end = np.minimum(width * math.sqrt(2.5 * _NEGLIGIBLE_CUTOFF), np.pi)
    while (
        too_short := (end < np.pi)
        & (log_integrand(end)[0].real > peak - _NEGLIGIBLE_CUTOFF)
    ).any():
        end[too_short] = np.minimum(end[too_short] * 1.5, np.pi)

    angle = end * (_NODES + 1) / 2
    log_values, factor = log_integrand(angle)
    terms = (
        np.exp(log_values - peak)
        * (1 - 2j * curvature * angle)
        * (end * _WEIGHTS / (2 * np.pi))
    )
    integral = terms.real.sum(axis=1)
    next_integral = (terms * factor).real.sum(axis=1)
    ratio = np.maximum(next_integral / (integral * tables), np.finfo(float).tiny)
    return peak[:, 0] + np.log(integral) - log_gamma(tables), np.log(ratio)


def solve_tilt_parameter(
    mean_fn: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve `mean_fn(y) = target` for `y = -log(1 - z)`, where `mean_fn` is increasing.

    Bisection stops well within the standard deviation of the count, which is at least the square
    root of `target`.
    """
    y = np.full(target.shape, math.exp(-18))
    step = math.exp(11)
    for _ in range(11 + int(target.max()).bit_length() // 2):
        y = y * np.where(mean_fn(y) > target, 1 / step, step)
        step = math.sqrt(step)
    return y


def _complex_log1m(log_z: np.ndarray) -> np.ndarray:
    """Compute `log(1 - z)` for complex `z` without losing precision near 0 or 1."""
    z, one_minus_z = np.exp(log_z), -np.expm1(log_z)
    log_modulus = np.log(np.abs(one_minus_z))
    is_small = log_z.real < -1
    log_modulus[is_small] = (
        np.log1p(np.abs(z[is_small]) ** 2 - 2 * z[is_small].real) / 2
    )
    return log_modulus + 1j * np.angle(one_minus_z)


def _steepest_descent_path(
    discount: float, c_minus_1: np.ndarray, t_minus_1: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `log z` at the saddle point, the parabolic path's curvature, and the peak's width.

    Under exponential tilting by `z` per customer, table sizes are independent, and at the saddle
    point their expected total matches the customer count. `variance` and `third_cumulant` are the
    second and third cumulants of that total.
    """

    def mean_sizes(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odds = np.expm1(y)
        return (1 - discount) * odds, discount * odds / np.expm1(discount * y)

    def expected_customers(y: np.ndarray) -> np.ndarray:
        mean_first, mean_other = mean_sizes(y)
        return mean_first + t_minus_1 * mean_other

    # Adding 0.5 keeps the path away from zero when every table has one customer (t == c).
    y = solve_tilt_parameter(expected_customers, c_minus_1 + 0.5)
    (mean_first, mean_other), odds = mean_sizes(y), np.expm1(y)
    var_first = mean_first * (1 + odds)
    var_other = mean_other * (1 + mean_first - mean_other)
    variance = var_first + t_minus_1 * var_other
    third_cumulant = var_first * (1 + 2 * odds)
    third_cumulant += t_minus_1 * (
        var_other * (1 + mean_first - 2 * mean_other) + mean_other * var_first
    )
    return -np.log1p(1 / odds), third_cumulant / (6 * variance), variance**-0.5
