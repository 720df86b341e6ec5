"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

See Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", ACL 2006, and
Buntine and Hutter, "A Bayesian view of the Poisson-Dirichlet process", 2012. Predictions depend on
a seating arrangement only through the table count per dish, so all ``c`` customers of a dish are
resampled in one step. The arrangements with ``t`` tables have total weight ``S(c, t) * rate ** t``,
where ``S`` is the generalised Stirling number for the discount, and ``rate`` is the weight of a new
table.
"""

from __future__ import annotations

import math

import numpy as np

MAX_TABULATED_CUSTOMERS = 512

# Candidate values for the strength (concentration) parameter, with a uniform prior over the grid.
STRENGTH_GRID = 2.0 ** np.arange(-2, 22, 0.5)


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0.0
    for c in range(max_customers):
        t = np.arange(1, c + 1)
        existing_table_term = log_stirling[c, t] + np.log(c - discount * t)
        log_stirling[c + 1, t] = np.logaddexp(
            existing_table_term, log_stirling[c, t - 1]
        )
        log_stirling[c + 1, c + 1] = 0.0
    return log_stirling


def sample_tables(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count for each dish."""
    table_counts = np.minimum(customer_counts, 1)
    max_customers = min(customer_counts.max(initial=0), MAX_TABULATED_CUSTOMERS)
    log_stirling = log_stirling_numbers(discount, max_customers)
    lower = 1
    while lower < max_customers:
        upper = min(2 * lower, max_customers)
        bucket = np.flatnonzero((customer_counts > lower) & (customer_counts <= upper))
        for dishes in np.array_split(bucket, (len(bucket) * upper >> 20) + 1):
            log_rate_terms = np.log(rates[dishes])[:, None] * np.arange(1, upper + 1)
            table_counts[dishes] = 1 + sample_categorical(
                log_stirling[customer_counts[dishes], 1 : upper + 1] + log_rate_terms,
                rng,
            )
        lower = upper
    large_dishes = np.flatnonzero(customer_counts > MAX_TABULATED_CUSTOMERS)
    table_counts[large_dishes] = _sample_tables_saddle_point(
        customer_counts[large_dishes], rates[large_dishes], discount, rng
    )
    return table_counts


def strength_log_likelihoods(
    customer_counts: np.ndarray, table_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return log-likelihoods over ``STRENGTH_GRID`` for per-restaurant totals, up to a constant."""

    def sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unique_lengths, counts = np.unique(lengths, return_counts=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(bases[:, None] + unique_lengths) - log_gamma(bases)[:, None]
        ) @ counts

    log_numerator = sum_log_rising_factorials(STRENGTH_GRID / discount, table_counts)
    return log_numerator - sum_log_rising_factorials(STRENGTH_GRID, customer_counts)


def sample_categorical(log_weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample an index along the last axis, with probability proportional to its weight."""
    cum_weights = np.cumsum(
        np.exp(log_weights - log_weights.max(-1, keepdims=True)), -1
    )
    return (
        cum_weights < cum_weights[..., -1:] * rng.random(cum_weights[..., -1:].shape)
    ).sum(-1)


def _sample_tables_saddle_point(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> list[int]:
    """Sample table counts ``t`` for dishes too large for the Stirling lookup, in O(sqrt(t)) each.

    The saddle-point approximation of ``S(c, t + 1) / S(c, t)`` is ``gain / t``, where the gain
    depends only on the ratio ``t / c``. Both are evaluated here on a grid of saddle points.
    """
    saddle_complement = 1 / (1 + np.exp(np.linspace(300, -20, 8192)))
    gain = -np.expm1(discount * np.log(saddle_complement)) / discount
    table_ratio = gain * saddle_complement ** (1 - discount) / (1 - saddle_complement)
    modes = customer_counts * np.interp(
        rates / customer_counts, table_ratio / gain, table_ratio
    )
    samples = []
    for n_customers, rate, mode in zip(
        customer_counts.tolist(), rates.tolist(), modes.tolist()
    ):
        margin = 10 * math.sqrt(mode) + 10
        table_counts = np.arange(
            max(1, int(mode - margin)), min(n_customers, int(mode + margin))
        )
        log_weight_ratios = np.log(
            rate
            * np.interp(table_counts / n_customers, table_ratio, gain)
            / table_counts
        )
        samples.append(
            table_counts[0]
            + sample_categorical(np.cumsum(np.append(0.0, log_weight_ratios)), rng)
        )
    return samples
