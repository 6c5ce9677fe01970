"""Gibbs sampling of per-dish table counts in a Chinese restaurant process.

Conditioned on the rest of the model, ``n`` customers occupy ``t`` tables with probability
proportional to ``S(n, t) * rate ** t``. ``S`` is the generalized Stirling number for the discount,
which sums over all such seating arrangements (Teh, "A Bayesian Interpretation of Interpolated
Kneser-Ney", 2006).
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np

MAX_EXACT_CUSTOMERS = 64
_DISH_BATCH_SIZE = 1 << 14


def log_stirling_rows(discount: float) -> Iterator[np.ndarray]:
    """Yield the logarithms of ``S(n, 1)`` to ``S(n, n)`` for n = 1, 2, 3 and so on."""
    row = np.zeros(1)
    while True:
        yield row
        existing_table_term = row + np.log(
            len(row) - discount * np.arange(1, len(row) + 1)
        )
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish.

    Sampling is exact up to ``MAX_EXACT_CUSTOMERS``. Larger counts use a normal approximation of the
    same distribution, so a dish with millions of customers costs no more than one with a hundred.
    """
    table_counts = np.ones(len(customer_counts), np.int64)
    buckets = np.minimum(customer_counts, MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
    order = np.argsort(buckets, kind="stable")
    bucket_ends = np.cumsum(np.bincount(buckets, minlength=MAX_EXACT_CUSTOMERS + 1))
    for row in islice(log_stirling_rows(discount), 1, MAX_EXACT_CUSTOMERS):
        bucket_indices = order[bucket_ends[len(row) - 1] : bucket_ends[len(row)]]
        for start in range(0, len(bucket_indices), _DISH_BATCH_SIZE):
            batch = bucket_indices[start : start + _DISH_BATCH_SIZE]
            log_weights = row[:, None] + np.arange(len(row))[:, None] * np.log(
                rates[batch]
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[batch] += (
                cum_weights < rng.random(len(batch)) * cum_weights[-1]
            ).sum(axis=0)
    approx_indices = order[bucket_ends[MAX_EXACT_CUSTOMERS] :]
    remaining_customers = customer_counts[approx_indices] - 1
    samples = rng.normal(
        *_normal_approximation(remaining_customers, rates[approx_indices], discount)
    )
    table_counts[approx_indices] += np.clip(
        np.rint(samples), 0, remaining_customers
    ).astype(np.int64)
    return table_counts


def _normal_approximation(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the approximate mean and standard deviation of the table count.

    The numbers of tables of each size are independent Poisson variables, exponentially tilted by
    ``(1 - tilt) ** size``. Bisection finds the tilt at which the expected number of customers
    equals ``customer_counts``.
    """
    low = np.full(len(customer_counts), -300.0)
    high = np.zeros(len(customer_counts))
    for _ in range(45):
        tilt = np.exp(mid := (low + high) / 2)
        exceeds_target = rates * (1 - tilt) * tilt ** (discount - 1) > customer_counts
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = rates * (1 - tilt**discount) / discount
    variance = mean - customer_counts * tilt / (tilt + (1 - discount) * (1 - tilt))
    return mean, np.sqrt(np.maximum(variance, 0))
