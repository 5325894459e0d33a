"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend only on the table count of each dish, so individual seat assignments are marginalised out
(Buntine and Hutter, "A Bayesian view of the Poisson-Dirichlet process", 2010). With discount d and
strength s, a dish with c customers then has t tables with probability proportional to

    S(c, t) * p^t * (s + d * T) * (s + d * (T + 1)) * ... * (s + d * (T + t - 1)),

where S is a generalised Stirling number, p is the dish's probability in the parent restaurant, and T is the
table count of all other dishes. Sampling takes O(log c) time, so even the most frequent dish is cheap.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from bidweave.llm.chunks import counts_to_offsets

# Candidate table counts per sampling step, and the factor by which the stride shrinks between steps.
NUM_CANDIDATES = 16
REFINEMENT_FACTOR = 4
# Limits the memory used by the candidate arrays.
DISH_BATCH_SIZE = 1 << 15
# Stirling numbers are tabulated up to this many customers. Larger counts use an alternating series if its terms
# grow by at most about exp(SERIES_THRESHOLD), and a saddle-point approximation otherwise.
MAX_EXACT_CUSTOMERS = 512
SERIES_THRESHOLD = 2
MAX_DISCOUNT = 0.95
# Candidate values of the strength parameter, with a uniform prior.
STRENGTH_GRID = np.geomspace(0.1, 1e6, 43)


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount <= MAX_DISCOUNT and self.strength > 0):
            raise ValueError(
                f"the discount must be above 0 and at most {MAX_DISCOUNT}, and the strength above 0"
            )

    def own_share(
        self, customers: np.ndarray, tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the probability that a new customer joins one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(
        self, total_tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the probability that a new customer opens a table, backing off to the parent restaurant."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts that follow the asymptotic growth rate of the process."""
        return np.ceil(customers**self.discount).astype(np.int64)

    def draw_tables(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        other_tables: np.ndarray,
        parent_probs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample each dish's table count, conditioned on the previous counts of the other dishes.

        Dishes with many customers are sampled coarse-to-fine: first from evenly spaced counts over the full range,
        then from finer windows placed randomly around the current value. Each pass is a separate Gibbs step.
        """
        split_indices = range(DISH_BATCH_SIZE, len(customers), DISH_BATCH_SIZE)
        blocks = zip(
            *(
                np.split(values, split_indices)
                for values in (customers, tables, other_tables, parent_probs)
            )
        )
        return np.concatenate([self._draw_block(*block, rng) for block in blocks])

    def _draw_block(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        other_tables: np.ndarray,
        parent_probs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        tables = tables.copy()
        dishes = np.flatnonzero(customers > 1)
        strides = -(-customers[dishes] // NUM_CANDIDATES)
        steps_below = (tables[dishes] - 1) // strides
        while len(dishes):
            lower = tables[dishes] - strides * np.minimum(
                steps_below, (tables[dishes] - 1) // strides
            )
            upper = np.minimum(
                tables[dishes] + strides * (NUM_CANDIDATES - 1 - steps_below),
                customers[dishes],
            )
            widths = (upper - lower) // strides + 1
            offsets = counts_to_offsets(widths)[:-1]
            window = np.repeat(np.arange(len(dishes)), widths)
            counts = lower[window] + strides[window] * (
                np.arange(len(window)) - offsets[window]
            )
            dish = dishes[window]

            log_weights = log_stirling(
                customers[dish], counts, self.discount
            ) + rng.gumbel(size=len(counts))
            log_weights += counts * np.log(self.discount * parent_probs[dish])
            log_weights += log_gamma(
                self.strength / self.discount + other_tables[dish] + counts
            )
            is_selected = (
                log_weights == np.maximum.reduceat(log_weights, offsets)[window]
            )
            tables[dish[is_selected]] = counts[is_selected]

            dishes = dishes[strides > 1]
            strides = -(-strides[strides > 1] // REFINEMENT_FACTOR)
            steps_below = rng.integers(NUM_CANDIDATES, size=len(dishes))
        return tables

    def evidence(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the log likelihood of each ``STRENGTH_GRID`` value, given per-restaurant customer and table counts."""
        table_totals, table_freqs = np.unique(tables[customers > 1], return_counts=True)
        customer_totals, customer_freqs = np.unique(
            customers[customers > 1], return_counts=True
        )
        strengths = STRENGTH_GRID[:, None]
        log_numerator = (
            _log_rising_factorial(strengths / self.discount, table_totals) @ table_freqs
        )
        return (
            log_numerator
            - _log_rising_factorial(strengths, customer_totals) @ customer_freqs
        )

    def draw_strength(
        self, evidence: Iterable[Sequence[float]], rng: np.random.Generator
    ) -> "PitmanYor":
        """Resample the strength from partial :meth:`evidence` results that together cover all restaurants."""
        return replace(
            self,
            strength=float(
                STRENGTH_GRID[
                    np.argmax(sum(evidence, rng.gumbel(size=len(STRENGTH_GRID))))
                ]
            ),
        )


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using Stirling's series at x + 4, where it is accurate to nine digits."""
    x = np.asarray(x, float)
    z = x + 4
    inverse_square = 1 / (z * z)
    correction = (1 / 12 - (1 / 360 - inverse_square / 1260) * inverse_square) / z
    return (
        (z - 0.5) * np.log(z)
        - z
        + correction
        - np.log(x * (x + 1) * (x + 2) * (x + 3) / np.sqrt(2 * np.pi))
    )


def log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return log S(c, t), the log of the total weight of all ways to seat ``customers`` at ``tables``."""
    exact = _exact_log_stirling(discount)
    result = exact[
        np.minimum(customers, MAX_EXACT_CUSTOMERS),
        np.minimum(tables, MAX_EXACT_CUSTOMERS),
    ]
    needs_approx = (customers > MAX_EXACT_CUSTOMERS) & (tables < customers)
    customers = customers[needs_approx]
    tables = tables[needs_approx]
    use_series = tables <= (customers / discount) ** discount * (
        SERIES_THRESHOLD / (1 - discount)
    ) ** (1 - discount)
    approx = _saddle_log_stirling(customers, tables, discount)
    approx[use_series] = _series_log_stirling(
        customers[use_series], tables[use_series], discount
    )
    result[needs_approx] = approx
    return result


def _log_rising_factorial(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    return log_gamma(x + n) - log_gamma(x)


@lru_cache(4)
def _exact_log_stirling(discount: float) -> np.ndarray:
    """Tabulate log S using the recurrence S(c + 1, t) = S(c, t - 1) + (c - t * d) * S(c, t)."""
    log_s = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for customers in range(1, MAX_EXACT_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        log_join_weights = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers, tables - 1], log_join_weights
        )
    return log_s


def _series_log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Approximate log S(c, t) by binomial expansion of its generating function, scaling terms relative to the first.

    S(c, t) is c! / t! times the coefficient of z^c in (f(z) / d)^t, where f(z) = 1 - (1 - z)^d.
    """
    k = np.arange(1, 8 * SERIES_THRESHOLD / (1 - discount))[:, None]
    log_scales = log_gamma(customers - k * discount) + log_gamma(1 + k * discount)
    log_scales -= log_gamma(k + 1) + log_gamma(np.maximum(tables - k, 0) + 1)
    terms = (
        (-1) ** (k + 1)
        * np.sin(np.pi * k * discount)
        / np.pi
        * np.exp(log_scales - log_scales[0])
    )
    return (
        log_scales[0]
        + np.log(terms.sum(axis=0, where=k <= tables))
        - tables * np.log(discount)
    )


def _saddle_log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Approximate log S(c, t) at the saddle point z, where table sizes have mean c / t and a nearly normal sum."""

    def evaluate(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        log_z = -np.logaddexp(0, -log_odds)
        log_one_minus_z = -np.logaddexp(0, log_odds)
        f = -np.expm1(discount * log_one_minus_z)
        return log_z, f, discount * np.exp(log_z + (discount - 1) * log_one_minus_z) / f

    grid = np.arange(-20, 40 / (1 - discount), 0.05)
    log_odds = np.interp(
        np.log(customers / tables - 1), np.log(evaluate(grid)[2] - 1), grid
    )
    log_z, f, mean = evaluate(log_odds)
    log_variance = (
        np.log(mean) + log_odds + np.log(1 - discount - (mean - 1) * np.exp(-log_odds))
    )
    log_coeff = (
        tables * np.log(f / discount)
        - customers * log_z
        - (np.log(2 * np.pi * tables) + log_variance) / 2
    )
    return log_gamma(customers + 1) - log_gamma(tables + 1) + log_coeff
