"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table count. Conditional on all other
variables, ``c`` customers occupy ``t`` tables with probability proportional to
``w ** t * S(c, t)``, where ``w`` is the new-table weight and the generalised Stirling number ``S``
sums over all such arrangements (Teh, 2006). Sampling ``t`` directly updates all of a dish's
customers in one Gibbs step, without iterating over them.
"""

from functools import lru_cache

import numpy as np

from lapledger.llm.words import lengths_to_offsets, positions_in_runs

# Stirling ratios are precomputed up to this many customers. Larger counts use a saddle-point
# approximation, accurate to about 1%.
_RATIO_TABLE_SIZE = 1024


@lru_cache(4)
def _ratio_table(discount: float) -> np.ndarray:
    ratios = np.full(
        (_RATIO_TABLE_SIZE + 1, _RATIO_TABLE_SIZE + 1), -np.inf, np.float32
    )
    log_stirling = np.array([0.0])
    for customers in range(2, _RATIO_TABLE_SIZE + 1):
        log_existing = log_stirling + np.log(
            customers - 1 - discount * np.arange(1, customers)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
        )
        ratios[customers, 1:customers] = np.diff(log_stirling)
    return ratios


@lru_cache(4)
def _saddle_curve(discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Tabulate ``log(mean table size - 1)`` and ``log(1 - (1 - z) ** d)`` over ``0 < z < 1``."""
    grid = np.geomspace(1e-7, 600, 20_000)
    series = -np.expm1(-discount * grid)
    mean_size = -np.expm1(-grid) * discount * np.exp((1 - discount) * grid) / series
    return np.log(mean_size - 1), np.log(series)


def log_stirling_ratio(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute ``log S(c, t + 1) - log S(c, t)`` for ``1 <= t < c``."""
    indices = np.minimum(customers, _RATIO_TABLE_SIZE), np.minimum(
        tables, _RATIO_TABLE_SIZE
    )
    ratios = _ratio_table(discount)[indices].astype(float)
    needs_approx = customers > _RATIO_TABLE_SIZE
    customers = customers[needs_approx]
    tables = tables[needs_approx]
    log_series = np.interp(
        np.log((customers - tables) / tables), *_saddle_curve(discount)
    )
    ratios[needs_approx] = log_series - np.log(discount * tables)
    return ratios


def _table_count_mode(
    customers: np.ndarray, log_weights: np.ndarray, discount: float
) -> np.ndarray:
    """Find the modal table count by binary search, relying on the distribution's log-concavity."""
    low = np.ones_like(customers)
    high = customers.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        increasing = (
            log_weights[active] + log_stirling_ratio(customers[active], mid, discount)
            > 0
        )
        low[active[increasing]], high[active[~increasing]] = (
            mid[increasing] + 1,
            mid[~increasing],
        )
        active = active[low[active] < high[active]]
    return low


def sample_table_counts(
    customers: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count given its customer count, which must be at least 1.

    Args:
        new_table_weights: Per-dish weight of opening a new table, on a scale where an existing
            table with ``n`` customers has weight ``n - discount``.
    """
    log_weights = np.log(np.maximum(new_table_weights, np.finfo(float).tiny))
    mode = _table_count_mode(customers, log_weights, discount)
    # The variance is below the mean, so this covers over six standard deviations on each side.
    margin = 6 * np.sqrt(mode).astype(np.int64) + 8
    min_tables = np.maximum(mode - margin, 1)
    n_candidates = np.minimum(mode + margin, customers) - min_tables + 1
    dish_idx = np.repeat(np.arange(len(customers)), n_candidates)
    starts = lengths_to_offsets(n_candidates)[:-1]
    positions = positions_in_runs(n_candidates)
    tables = min_tables[dish_idx] + positions

    log_prob_deltas = np.zeros(len(dish_idx))
    has_prev = positions > 0
    ratios = log_stirling_ratio(
        customers[dish_idx[has_prev]], tables[has_prev] - 1, discount
    )
    log_prob_deltas[has_prev] = log_weights[dish_idx[has_prev]] + ratios
    # Gumbel-max trick. The cumulative sum is off by a constant per dish, which doesn't affect the
    # argmax.
    scores = np.cumsum(log_prob_deltas) + rng.gumbel(size=len(dish_idx))
    is_max = scores == np.maximum.reduceat(scores, starts)[dish_idx]
    return np.maximum.reduceat(tables * is_max, starts)
