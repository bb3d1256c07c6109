"""Fixed-point iteration for the mutually dependent ratings of two sets of opponents.

Each sweep updates the left ratings from the right, then the right from the left. Plain iteration
can take a hundred sweeps to converge, so each sweep starts from the combination of recent results
that minimizes the residual (Anderson acceleration; Walker and Ni, 2011). Pairs and ratings stay
distributed: only a few inner products are collected to the driver per sweep.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.skew import SALT, find_hot_keys
from chalkline.session import materialize

log = logging.getLogger(__name__)

SWEEP_HISTORY_SIZE = 8
MIN_PAIRS_PER_TASK = 50_000


@dataclass(frozen=True)
class Ratings:
    """The ``rating`` per key for both sides, with convergence diagnostics."""

    left: DataFrame
    right: DataFrame
    converged: bool
    sweeps: int
    last_change: float


def fit_mutual_ratings(
    pairs: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    rate: Column,
    tolerance: float = 1e-10,
    max_sweeps: int = 200,
) -> Ratings:
    """Iterate from ratings of 0 until no rating changes by more than ``tolerance``.

    ``pairs`` has one row per observed pair of opponents and should be materialized. ``rate`` is an
    aggregate over one entity's pairs, where the ``rating`` column is the opponent's current rating.
    """
    with (
        _rating_updater(pairs, right_keys, left_keys, rate) as update_left,
        _rating_updater(pairs, left_keys, right_keys, rate) as update_right,
    ):
        history = _SweepHistory(pairs.select(*right_keys).distinct(), right_keys)
        while history.last_change > tolerance and history.sweeps < max_sweeps:
            history.record(update_right(update_left(history.best_guess())))
        right_ratings = history.best_guess()
        left_ratings = materialize(update_left(right_ratings))

    converged = history.last_change <= tolerance
    log.log(
        logging.INFO if converged else logging.WARNING,
        "Ratings %s after %d sweeps; the largest last change was %.1e",
        "converged" if converged else "did not converge",
        history.sweeps,
        history.last_change,
    )
    return Ratings(
        left_ratings, right_ratings, converged, history.sweeps, history.last_change
    )


@contextmanager
def _rating_updater(
    pairs: DataFrame, known: Sequence[str], wanted: Sequence[str], rate: Column
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes the ``wanted`` side's ratings from the ``known`` side's.

    The pairs are salted, partitioned and cached once, so a sweep shuffles only ratings and partial
    sums. If an executor is lost, its cached partitions are recomputed from ``pairs``.
    """
    hot = find_hot_keys(pairs, known)
    join_keys = [*known, SALT] if hot else list(known)
    max_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With one partition, Spark would not reuse the partitioning and would reshuffle the pairs.
    partitions = max(2, min(pairs.count() // MIN_PAIRS_PER_TASK, max_partitions))
    cached = (
        (hot.scatter(pairs) if hot else pairs)
        .repartition(partitions, *join_keys)
        .persist()
    )

    def update_ratings(ratings: DataFrame) -> DataFrame:
        lookup = (hot.replicate(ratings) if hot else ratings).repartition(
            partitions, *join_keys
        )
        joined = cached.join(lookup.hint("shuffle_hash"), join_keys)
        return joined.groupBy(*wanted).agg(rate.alias("rating"))

    try:
        yield update_ratings
    finally:
        cached.unpersist()


class _SweepHistory:
    """Anderson acceleration state: each entity's results and residuals from recent sweeps."""

    def __init__(self, entities: DataFrame, keys: Sequence[str]):
        empty_array = F.array().cast("array<double>")
        self.sweeps = 0
        self.last_change = float("inf")
        self._keys = keys
        self._state = entities.withColumns(
            {"results": empty_array, "changes": empty_array}
        )
        self._products = np.zeros((0, 0))
        self._guess = F.lit(0.0)

    def best_guess(self) -> DataFrame:
        return self._state.select(*self._keys, self._guess.alias("rating"))

    def record(self, result: DataFrame) -> None:
        """Record the result of a sweep started from :meth:`best_guess` and update the estimate."""
        # Use a union: joining the state to a DataFrame derived from it would square the planner's
        # size estimate on every sweep.
        groups = self._state.unionByName(result, allowMissingColumns=True).groupBy(
            *self._keys
        )
        merged = groups.agg(
            *[F.max(name).alias(name) for name in ("results", "changes", "rating")]
        )
        latest = {"results": F.col("rating"), "changes": F.col("rating") - self._guess}
        history_cols = [
            F.slice(F.array_prepend(name, value), 1, SWEEP_HISTORY_SIZE).alias(name)
            for name, value in latest.items()
        ]
        self._state = materialize(merged.select(*self._keys, *history_cols))
        self.sweeps += 1

        size = min(self.sweeps, SWEEP_HISTORY_SIZE)
        sums = [
            f"sum(changes[0] * get(changes, {lag}))"
            for lag in range(SWEEP_HISTORY_SIZE)
        ]
        stats = self._state.selectExpr("max(abs(changes[0]))", *sums).first()
        self.last_change, *latest_products = (stat or 0.0 for stat in stats)
        self._products = np.pad(self._products, (1, 0))[:size, :size]
        self._products[0, :] = self._products[:, 0] = latest_products[:size]
        weights = ", ".join(
            f"{weight!r}D" for weight in _mixing_weights(self._products)
        )
        terms = (
            f"zip_with(results, array({weights}), (result, weight) -> result * weight)"
        )
        self._guess = F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")


def _mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the combined residuals."""
    norms = np.sqrt(np.diag(gram_matrix))
    if not norms.all():
        return np.eye(len(norms))[0].tolist()
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
