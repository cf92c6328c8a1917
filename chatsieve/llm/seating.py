"""Sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process."""

import numpy as np

EXACT_CUSTOMERS = 256


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count in one step, given its customer count and new-table weight.

    Predictions depend only on the table count. Marginalized over seating arrangements, the
    probability of ``t`` tables is proportional to ``weight ** t`` times a generalized Stirling
    number (Teh, 2006). Up to ``EXACT_CUSTOMERS`` these numbers are computed by their recurrence.
    Above that, where one table barely affects a prediction, a saddle-point approximation is used.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    order = np.argsort(
        np.minimum(customers, EXACT_CUSTOMERS + 1).astype(np.uint16), kind="stable"
    )
    group_ends = np.cumsum(np.bincount(np.minimum(customers, EXACT_CUSTOMERS + 1)))
    log_stirling = np.zeros(1)
    for count in range(2, min(len(group_ends), EXACT_CUSTOMERS + 1)):
        log_existing_table = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
        )
        if len(dish_indices := order[group_ends[count - 1] : group_ends[count]]):
            log_weights = np.log(np.maximum(weights[dish_indices], 1e-300))
            logits = log_stirling[:, None] + np.arange(count)[:, None] * log_weights
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            draws = cumulative[-1] * rng.random(len(dish_indices))
            tables[dish_indices] = 1 + (cumulative < draws).sum(axis=0)
    is_large = customers > EXACT_CUSTOMERS
    mean, variance = _asymptotic_moments(
        customers[is_large], weights[is_large], discount
    )
    tables[is_large] = (
        rng.normal(mean, np.sqrt(variance)).round().clip(1, customers[is_large])
    )
    return tables


def _asymptotic_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple:
    """Approximate the mean and variance of a Poisson table count conditioned on total customers."""
    low = np.full(len(customers), -200.0)
    high = np.zeros(len(customers))
    for _ in range(40):
        mid = (low + high) / 2
        exceeds_count = (
            weights * -np.expm1(mid) * np.exp((discount - 1) * mid) > customers
        )
        low = np.where(exceeds_count, mid, low)
        high = np.where(exceeds_count, high, mid)
    gap = np.exp(low)
    poisson_rate = weights * (1 - gap**discount) / discount
    variance = poisson_rate - customers / (1 + (1 - discount) * (1 - gap) / gap)
    return poisson_rate + 1 - gap, np.maximum(variance, 0)
