"""Logistic regression fitted from sums over a distributed table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def step_sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows, loss, gradient and curvature at ``weights`` over the batches of one task, as numbered values."""
    total = np.zeros(2 + len(weights) + len(weights) ** 2)
    for batch in batches:
        y, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        x = np.column_stack([np.ones(len(y)), *x])
        z = x @ weights
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        loss = np.logaddexp(0, z) - y * z
        total += np.concatenate(([len(y), loss.sum()], (p - y) @ x, ((x.T * (p * (1 - p))) @ x).ravel()))
    yield pa.record_batch([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], names=["at", "value"])


def _sums(rows: DataFrame, features: list[str], outcome: str, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss, gradient and curvature at ``weights`` (intercept first)."""
    parts = rows.select(outcome, *features).mapInArrow(lambda b: step_sums(b, weights), "at int, value double")
    found = {r["at"]: r.value for r in parts.groupBy("at").agg(F.sum("value").alias("value")).collect()}
    n, loss, *rest = (found[i] for i in range(len(found)))
    rest = np.array(rest) / n
    return loss / n, rest[:len(weights)], rest[len(weights):].reshape(len(weights), -1)


def fit_logistic(rows: DataFrame, features: list[str], outcome: str, ridge: float = 0.0, steps: int = 50) -> list[float] | None:
    """Intercept and effects that minimise the mean log loss plus ``ridge`` times the squared effects.

    ``features`` are doubles without NULLs and ``outcome`` is 0.0 or 1.0. Each
    Newton step sums a few numbers over all tasks, and only these reach the driver. None if the outcome does not take both values.
    """
    low, high = rows.agg(F.min(outcome), F.max(outcome)).first()
    if low == high:
        return None
    penalty = np.array([0.0] + [ridge] * len(features))
    weights = np.zeros(len(penalty))
    loss, slope, bend = _sums(rows, features, outcome, weights)
    for _ in range(steps):
        slope, bend = slope + 2 * penalty * weights, bend + np.diag(2 * penalty)
        if np.abs(slope).max() < 1e-9:
            break
        step, cost = np.linalg.lstsq(bend, slope, rcond=1e-12)[0], loss + penalty @ weights ** 2
        while True:
            moved = weights - step
            loss, slope, bend = _sums(rows, features, outcome, moved)
            if loss + penalty @ moved ** 2 <= cost + 1e-12 or np.abs(step).max() < 1e-12:
                break
            step = step / 2
        weights = moved
    return weights.tolist()


def standardised(rows: DataFrame, features: list[str]) -> tuple[DataFrame, list[float | None]]:
    """``rows`` with each feature minus its mean and divided by its standard deviation, and these deviations.

    A feature that never varies becomes 0.
    """
    found = rows.agg(*[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    means, units = found[::2], found[1::2]
    scaled = {c: (F.col(c) - m) / u if u else F.lit(0.0) for c, m, u in zip(features, means, units)}
    return rows.withColumns(scaled), list(units)


DRIVERS = ("delivery_delay", "freight_ratio", "price")


def low_rating_drivers(facts: DataFrame, most_score: int = 3, ridge: float = 0.005) -> DataFrame:
    """How much each of late delivery, freight share and price raises the odds of a low rating, the others held equal.

    ``facts`` are the rows of ``review_facts``; it is read once for each step
    of the fit. One row per factor: ``unit`` is the factor's standard deviation
    and ``odds_ratio`` what one unit more does to the odds. ``odds_ratio`` is
    NULL if all ratings are low or none is, and ``unit`` too without rows.
    """
    rows = facts.where(F.col("price").isNotNull() & F.col("freight_ratio").isNotNull()).select(
        (F.col("review_score") <= most_score).cast("double").alias("low"), *[F.col(c).cast("double").alias(c) for c in DRIVERS])
    rows, units = standardised(rows, list(DRIVERS))
    weights = fit_logistic(rows, list(DRIVERS), "low", ridge)
    ratios = [float(np.exp(w)) for w in weights[1:]] if weights else [None] * len(DRIVERS)
    return facts.sparkSession.createDataFrame(list(zip(DRIVERS, units, ratios)), "factor string, unit double, odds_ratio double")
