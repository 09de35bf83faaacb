"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

A restaurant with `discount` d and `concentration` a, whose parent gives a dish probability p, seats that dish's
c customers at t tables. Prediction depends only on these counts, so the seating arrangements are marginalised out,
giving a generalised Stirling number S(c, t) (Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006).

A restaurant's dishes are coupled through its total table count T by the factor d^T Gamma(a / d + T). They are decoupled
by an auxiliary variable u = d * g, with g from Gamma(a / d + T) (see `draw_pulls`): given u, each dish's t is independent,
with probability proportional to S(c, t) (u * p)^t. Even the largest restaurant can therefore be resampled in parallel.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

EXACT_BITS = 10
MAX_CELLS_PER_BATCH = 2**18
BISECTION_STEPS = 60


@cache
def log_stirling_numbers(discount: float, customers: int = 2**EXACT_BITS) -> np.ndarray:
    """Return a matrix whose [c, t] entry is the log total weight of all seatings of c customers at t tables."""
    log_stirling = np.full((customers + 1, customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for seated in range(customers):
        join_terms = log_stirling[seated, 1 : seated + 1] + np.log(
            seated - discount * np.arange(1, seated + 1)
        )
        log_stirling[seated + 1, 1 : seated + 2] = np.logaddexp(
            log_stirling[seated, : seated + 1], np.append(join_terms, -np.inf)
        )
    return log_stirling


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    concentration: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "discount must be between 0 and 1, and concentration positive"
            )

    def parent_mass(self, tables: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalised backoff weight of the parent, on the same scale as the discounted customer counts."""
        return self.concentration + self.discount * tables

    def draw_pulls(
        self, tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray | float:
        return self.discount * rng.gamma(self.concentration / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, odds: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count given `odds`, the auxiliary variable times the parent's probability."""
        odds = np.maximum(odds, np.finfo(float).tiny)
        tables = np.minimum(customers, 1)
        log_stirling = log_stirling_numbers(self.discount)
        remaining = np.flatnonzero(customers > 1)
        for limit in 2 ** np.arange(1, EXACT_BITS + 1):
            within_limit = remaining[customers[remaining] <= limit]
            remaining = remaining[customers[remaining] > limit]
            for batch in np.array_split(
                within_limit, len(within_limit) * limit // MAX_CELLS_PER_BATCH + 1
            ):
                logits = log_stirling[customers[batch], 1 : limit + 1].T + np.outer(
                    np.arange(limit), np.log(odds[batch])
                )
                cum_weights = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
                tables[batch] = 1 + (
                    cum_weights < rng.random(len(batch)) * cum_weights[-1]
                ).sum(axis=0)
        tables[remaining] = self._draw_for_crowds(
            customers[remaining], odds[remaining], rng
        )
        return tables

    def _draw_for_crowds(
        self, customers: np.ndarray, odds: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for dishes with too many customers for the precomputed Stirling numbers.

        Uses a binomial approximation with the mean and variance at the saddle point. The generating function is
        exp(odds (1 - y^d) / d) in x = 1 - y, and its saddle point satisfies odds x y^(d - 1) = c.
        """
        discount = self.discount
        low = np.full(len(customers), -700.0)
        high = np.zeros(len(customers))
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            exceeds_target = np.log(odds) + np.log(-np.expm1(middle)) + (
                discount - 1
            ) * middle > np.log(customers)
            low = np.where(exceeds_target, middle, low)
            high = np.where(exceeds_target, high, middle)
        saddle = np.exp(low)
        mean = -odds * np.expm1(discount * low) / discount
        success_prob = np.clip(
            customers * saddle / (saddle + (1 - discount) * (1 - saddle)) / mean,
            1e-6,
            1,
        )
        trials = np.maximum(np.rint(mean / success_prob - 1), 0).astype(np.int64)
        return np.minimum(1 + rng.binomial(trials, success_prob), customers)
