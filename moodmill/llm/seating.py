"""Vectorised Gibbs sampling for the Chinese restaurant representation of Pitman-Yor processes.

Predictions depend on a seating arrangement only through each dish's table count. With discount ``d`` and strength
``a``, a restaurant with ``T`` tables in total has a likelihood proportional to ``d**T * Gamma(a / d + T)``, times
``S(c, t) * G(dish)**t`` for each dish with ``c`` customers at ``t`` tables. ``S`` is a generalised Stirling number and
``G`` the parent distribution (Teh, 2006). Writing the gamma function as an integral over an auxiliary variable makes
the dishes conditionally independent given that variable, so they can be resampled in parallel in any number of tasks.

Every sample is derived from a hash of a key, so task retries are deterministic and tasks that share a restaurant
sample the same values for it.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from moodmill.llm.batches import mix64

# Stirling numbers are tabulated up to this many customers per dish; larger counts use a saddle-point approximation.
TABULATED_CUSTOMERS = 256
_POISSON_MEAN = 30
_SAMPLING_BATCH_SIZE = 2**20


class KeyedRandomGenerator:
    """Deterministic random number generator with one stream per 64-bit key."""

    def __init__(self, keys: np.ndarray, *salt: object) -> None:
        self._state = keys.view(np.uint64) ^ np.uint64(
            xxhash.xxh3_64_intdigest(repr(salt).encode())
        )

    def uniform(self) -> np.ndarray:
        self._state = mix64(self._state + 1)
        return ((self._state >> 12) + 0.5) / 2**52

    def normal(self) -> np.ndarray:
        return np.sqrt(-2 * np.log(self.uniform())) * np.cos(2 * np.pi * self.uniform())

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Sample gamma variates by Marsaglia-Tsang (2000) rejection for ``shapes + 1``, then scale to ``shapes``."""
        scale = self.uniform() ** (1 / shapes)
        shifted_shapes = shapes + 2 / 3
        samples = np.zeros(len(shapes))
        while len(pending := np.flatnonzero(samples == 0)):
            normal = self.normal()[pending]
            pending_shapes = shifted_shapes[pending]
            cube = np.maximum(1 + normal / np.sqrt(9 * pending_shapes), 1e-100) ** 3
            accepted = np.log(
                self.uniform()[pending]
            ) < normal**2 / 2 + pending_shapes * (1 - cube + np.log(cube))
            samples[pending[accepted]] = (pending_shapes * cube)[accepted]
        return samples * scale


def _sample_categorical(
    log_weights: np.ndarray, log_rates: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    """Sample a zero-based index ``k`` for each rate, with probability proportional to ``weights[k] * rate**k``."""
    samples = np.zeros(len(uniform), np.int64)
    batch_size = _SAMPLING_BATCH_SIZE // len(log_weights)
    for start in range(0, len(uniform), batch_size):
        batch = slice(start, start + batch_size)
        logits = (
            log_weights[:, None]
            + np.arange(len(log_weights))[:, None] * log_rates[batch]
        )
        cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        samples[batch] = (cum_weights < uniform[batch] * cum_weights[-1]).sum(axis=0)
    return samples


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                f"the discount must lie between 0 and 1 and the strength be positive, got {self}"
            )

    def predict(
        self, n_customers, n_tables, total_customers, total_tables, parent_prob
    ):
        """Return a dish's predictive probability, given its probability under the parent distribution."""
        new_table_weight = self.strength + self.discount * total_tables
        return (
            n_customers - self.discount * n_tables + new_table_weight * parent_prob
        ) / (self.strength + total_customers)

    def draw_opening_rates(
        self, total_tables: np.ndarray, rng: KeyedRandomGenerator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, the rate at which it opens new tables."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_probabilities(
        self,
        n_customers,
        n_tables,
        total_customers,
        total_tables,
        parent_prob,
        rng: KeyedRandomGenerator,
    ) -> np.ndarray:
        """Like ``predict``, but sample from the posterior, fixing the normaliser and new-table mass at their means."""
        new_table_weight = self.strength + self.discount * total_tables
        return (
            rng.gamma(n_customers - self.discount * n_tables)
            + new_table_weight * parent_prob
        ) / (self.strength + total_customers)

    def draw_tables(
        self, n_customers: np.ndarray, rates: np.ndarray, rng: KeyedRandomGenerator
    ) -> np.ndarray:
        """Resample each dish's table count ``t`` with probability proportional to ``S(n_customers, t) * rate**t``.

        A dish's rate is its restaurant's opening rate times its probability under the parent distribution.
        """
        n_tables = np.ones(len(n_customers), np.int64)
        uniform = rng.uniform()
        log_rates = np.log(rates)
        order = np.argsort(n_customers)
        ends = np.searchsorted(
            n_customers[order], np.arange(TABULATED_CUSTOMERS + 1), "right"
        )
        log_stirling = np.zeros(1)
        for count in range(2, min(TABULATED_CUSTOMERS, n_customers.max(initial=0)) + 1):
            existing_table_term = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(existing_table_term, -np.inf),
                np.append(-np.inf, log_stirling),
            )
            indices = order[ends[count - 1] : ends[count]]
            n_tables[indices] += _sample_categorical(
                log_stirling, log_rates[indices], uniform[indices]
            )
        if len(large_indices := order[ends[-1] :]):
            normal = KeyedRandomGenerator(uniform[large_indices]).normal()
            n_tables[large_indices] = self._draw_crowded(
                n_customers[large_indices],
                rates[large_indices],
                uniform[large_indices],
                normal,
            )
        return n_tables

    def _draw_crowded(self, n_customers, rates, uniform, normal) -> np.ndarray:
        """Sample table counts for large customer counts using a saddle-point approximation.

        Table sizes have the generating function ``1 - (1 - z)**d``. The tilting parameter ``z`` is chosen so that the
        expected number of customers equals ``n_customers``.
        """
        discount = self.discount
        low = np.full(len(rates), -700.0)
        high = np.zeros(len(rates))
        for _ in range(60):
            log_gap = (low + high) / 2
            exceeds_target = (
                np.log(-np.expm1(log_gap) * rates / n_customers)
                + (discount - 1) * log_gap
                > 0
            )
            low = np.where(exceeds_target, log_gap, low)
            high = np.where(exceeds_target, high, log_gap)
        gap = np.exp(low)
        mean = -rates / discount * np.expm1(discount * low)
        variance = np.maximum(
            mean - n_customers * gap / (1 - discount + discount * gap), 0
        )
        log_factorials = np.log(np.maximum(np.arange(3 * _POISSON_MEAN), 1)).cumsum()
        poisson_samples = 1 + _sample_categorical(
            -log_factorials, np.log(mean), uniform
        )
        return np.clip(
            np.where(
                mean < _POISSON_MEAN,
                poisson_samples,
                np.rint(mean + np.sqrt(variance) * normal),
            ),
            1,
            n_customers,
        )
