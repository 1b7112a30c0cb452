"""Predict a severity band itself: an ordered logit fitted by distributed Newton steps.

The odds that a band is ``b`` or milder are ``exp(t_b - s)``, with one threshold
for every band but the worst and a weighted sum ``s`` of the predictors. Every
step reads the training rows once: each task adds up the gradient and the
second derivatives of its rows, and the driver solves the small system. There is
no penalty, so the predictions don't depend on the predictors' units.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60
ENOUGH = 1e-9  # relative gain of the log-likelihood at which the fit ends


@dataclass(frozen=True)
class OrderedLogit:
    """``positions`` are the bands seen in training; ``weights`` apply to the predictors as they are stored."""

    predictors: tuple[str, ...]
    positions: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: tuple[float, ...]

    def band(self) -> Column:
        """The most probable band of a row, the milder of equals."""
        total = sum((F.col(name).cast("double") * weight for name, weight in zip(self.predictors, self.weights)), F.lit(0.0))
        upto = F.transform(F.array(*map(F.lit, self.thresholds)).cast("array<double>"), lambda t: 1 / (1 + F.exp(total - t)))
        shares = F.zip_with(F.concat(upto, F.array(F.lit(1.0))), F.concat(F.array(F.lit(0.0)), upto), lambda a, b: a - b)
        return F.element_at(F.array(*map(F.lit, self.positions)), F.array_position(shares, F.array_max(shares)).cast("int"))


def derivatives(x: np.ndarray, y: np.ndarray, thresholds: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and second derivatives over rows ``x`` with band numbers ``y``."""
    n, k = len(y), len(thresholds)
    padded = np.concatenate([[-np.inf], thresholds, [np.inf]])
    total = x @ weights
    above, below = padded[y + 1] - total, padded[y] - total
    logistic = lambda z: np.exp(-np.logaddexp(0, -z))
    upper, lower = logistic(above), logistic(below)
    # log(upper - lower), also where both are close to 0 or 1
    gap = np.where(np.isfinite(above) & np.isfinite(below), above - below, np.inf)
    log_share = -np.logaddexp(0, -above) - np.logaddexp(0, below) + np.log(-np.expm1(-gap))
    share = np.exp(log_share)
    a, b = upper * (1 - upper) / share, lower * (1 - lower) / share
    aa, bb, ab = a * (1 - 2 * upper) - a * a, -b * (1 - 2 * lower) - b * b, a * b
    rows = np.arange(n)
    design = np.zeros((2, n, k + 2 + x.shape[1]))
    design[0, rows, y + 1] = design[1, rows, y] = 1
    design[:, :, k + 2 :] = -x
    kept = np.r_[1 : k + 1, k + 2 : design.shape[2]]  # not the infinite thresholds
    up, low = design[0][:, kept], design[1][:, kept]
    second = up.T @ (up * aa[:, None] + low * ab[:, None]) + low.T @ (low * bb[:, None] + up * ab[:, None])
    return float(log_share.sum()), up.T @ a - low.T @ b, second


def summed(rows: DataFrame, thresholds: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The derivatives over all ``rows`` (x: standard predictors, y: band number); one row for each figure reaches the driver."""
    size = len(thresholds) + len(weights)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                value, first, second = derivatives(x, batch.column("y").to_numpy(), thresholds, weights)
                total += np.concatenate([[value], first, second.ravel()])
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    parts = rows.select("x", "y").mapInArrow(of_task, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(1 + size + size * size)
    for part in parts:
        total[part["at"]] = part["value"]
    return total[0], total[1 : 1 + size], total[1 + size :].reshape(size, size)


def fit_ordered_logit(training: DataFrame, predictors: tuple[str, ...], position: str) -> OrderedLogit:
    """Fit ``position`` (whole numbers, milder first) on ``predictors``. ``training`` should be a written table.

    Bands without a training row are never predicted. With one band alone it is always predicted.
    """
    counts = sorted((row[position], row["count"]) for row in training.where(F.col(position).isNotNull()).groupBy(position).count().collect())
    if not counts:
        raise ValueError("no training row has a band")
    stats = training.agg(*(f(c).alias(f"{name}_{c}") for c in predictors for name, f in (("mean", F.avg), ("std", F.stddev_pop)))).first()
    mean, std = (np.array([stats[f"{name}_{c}"] or 0.0 for c in predictors], float) for name in ("mean", "std"))
    std[std == 0] = 1.0
    standard = F.array(*((F.col(c).cast("double") - m) / s for c, m, s in zip(predictors, mean.tolist(), std.tolist())))
    number = F.array_position(F.array(*(F.lit(p) for p, _ in counts)), F.col(position)).cast("long") - 1
    rows = training.where(F.col(position).isNotNull()).select(standard.alias("x"), number.alias("y"))
    share = np.cumsum([n for _, n in counts])[:-1] / sum(n for _, n in counts)
    thresholds, weights = np.log(share / (1 - share)), np.zeros(len(predictors))
    value, first, second = summed(rows, thresholds, weights)
    for _ in range(MAX_STEPS):
        step = np.linalg.lstsq(-second, first, rcond=1e-10)[0]  # of predictors that follow from others, the shortest step
        for _ in range(30):
            tried = thresholds + step[: len(thresholds)], weights + step[len(thresholds) :]
            found = summed(rows, *tried) if (np.diff(tried[0]) > 0).all() else (-np.inf,)
            if found[0] >= value:
                break
            step = step / 2
        else:
            break
        gain, (thresholds, weights), (value, first, second) = found[0] - value, tried, found
        if gain <= ENOUGH * abs(value):
            break
    plain = weights / std
    return OrderedLogit(tuple(predictors), tuple(p for p, _ in counts), tuple((thresholds + plain @ mean).tolist()), tuple(plain.tolist()))


def weighted_kappa(table: np.ndarray) -> float | None:
    """Agreement of a square table of counts, with squared distances as weights; None where chance expects no distance."""
    table = np.asarray(table, float)
    distance = np.subtract.outer(np.arange(len(table)), np.arange(len(table))) ** 2
    expected = (distance * np.outer(table.sum(1), table.sum(0))).sum() / max(1.0, table.sum())
    return float(1 - (distance * table).sum() / expected) if expected else None
