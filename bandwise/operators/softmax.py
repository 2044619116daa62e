"""Multinomial logistic regression over rows of few kinds that differ in one number.

Newton's method needs about ten passes over the rows where a gradient method
needs hundreds when features resemble each other. A pass is one aggregation by
kind: the gradient and the curvature follow from a few sums per kind, so the driver
gets a table whose size does not depend on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sums(known: DataFrame, at_zero: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Per kind: the log of the summed powers, each class's share, and the products of two shares.

    Shares are summed plainly and times ``along``, products also times its square.
    """
    classes = range(at_zero.shape[1])
    lines = known.sparkSession.createDataFrame(
        [(kind, *map(float, [*low, *rise])) for kind, (low, rise) in enumerate(zip(at_zero, slope, strict=True))],
        ", ".join(["kind int", *[f"low{k} double" for k in classes], *[f"rise{k} double" for k in classes]]))
    along = F.col("along")
    scores = known.join(F.broadcast(lines), "kind").select(
        "kind", "along", *[(F.col(f"low{k}") + F.col(f"rise{k}") * along).alias(f"s{k}") for k in classes])
    most = scores.withColumn("most", F.greatest(*[f"s{k}" for k in classes]))
    powers = most.select("kind", "along", "most", *[F.exp(F.col(f"s{k}") - F.col("most")).alias(f"e{k}") for k in classes])
    total = powers.withColumn("total", sum((F.col(f"e{k}") for k in classes), F.lit(0.0)))
    shares = total.select("kind", "along", (F.log("total") + F.col("most")).alias("log"),
                          *[(F.col(f"e{k}") / F.col("total")).alias(f"p{k}") for k in classes])
    wanted = [F.col("log"), *[F.col(f"p{k}") * x for k in classes for x in (F.lit(1.0), along)],
              *[F.col(f"p{k}") * F.col(f"p{other}") * x for k, other in combinations(classes, 2) for x in (F.lit(1.0), along, along * along)]]
    rows = shares.groupBy("kind").agg(*[F.sum(x).alias(f"sum{n}") for n, x in enumerate(wanted)]).collect()
    return np.array(sorted(map(tuple, rows)))[:, 1:]


def fit_softmax(rows: DataFrame, kinds: Sequence[str], features: Sequence[Column], classes: int, penalty: float,
                passes: int = 100, tolerance: float = 1e-10) -> np.ndarray:
    """Weights per class of each feature and, last, of the constant.

    ``rows`` holds the columns ``kinds`` without nulls, a number ``along`` and the class ``label``, from 0 on.
    For rows of one kind, every feature must be a straight line over ``along``. The mean loss plus
    ``penalty`` / 2 times the squared weights of features scaled to unit deviation is least.
    """
    along, of_class = F.col("along"), [F.when(F.col("label") == k, 1.0).otherwise(0.0) for k in range(classes)]
    totals = rows.groupBy(*kinds).agg(F.count("*").alias("n"), F.sum(along).alias("sum"), F.sum(along * along).alias("squares"), F.array(
        *[F.sum(y * x) for y in of_class for x in (F.lit(1.0), along)]).alias("true"))
    for name, value in (("zero", 0.0), ("one", 1.0)):
        totals = totals.withColumn("along", F.lit(value)).withColumn(name, F.array(*[x.cast("double") for x in features])).drop("along")
    found = totals.collect()
    if not found:
        raise ValueError("there are no rows to learn from")
    n, first, squares = (np.array([r[c] for r in found], float)[:, None] for c in ("n", "sum", "squares"))
    true, base, one = (np.array([r[c] for r in found]) for c in ("true", "zero", "one"))
    rise, count = one - base, n.sum()
    variance = (n * base ** 2 + 2 * first * base * rise + squares * rise ** 2).sum(axis=0) / count \
        - ((n * base + first * rise).sum(axis=0) / count) ** 2
    scale = np.append(np.where(variance > 1e-12, 1 / np.sqrt(np.maximum(variance, 1e-12)), 0), 1.0)
    base, rise = np.c_[base, np.ones(len(found))] * scale, np.c_[rise, np.zeros(len(found))] * scale
    ids = rows.sparkSession.createDataFrame([(*[r[c] for c in kinds], i) for i, r in enumerate(found)], totals.select(*kinds, F.lit(0).alias("kind")).schema)
    known = rows.join(F.broadcast(ids), list(kinds)).select("kind", "along").persist()
    size = len(scale)
    ridge = np.tile([penalty] * (size - 1) + [0.0], classes)
    weights, step, least = np.zeros((classes, size)), None, np.inf
    for _ in range(passes):
        low, slope = base @ weights.T, rise @ weights.T
        sums = _sums(known, low, slope)
        flat = weights.ravel()
        loss = (sums[:, 0].sum() - (true[:, ::2] * low + true[:, 1::2] * slope).sum()) / count + (ridge * flat ** 2).sum() / 2
        if step is not None and loss > least + 1e-12:
            step = step / 2
            weights = weights - step
            continue
        least = loss
        off = sums[:, 1:1 + 2 * classes] - true
        gradient = (off[:, ::2].T @ base + off[:, 1::2].T @ rise).ravel() / count + ridge * flat
        second = np.zeros((classes, size, classes, size))
        for at, (k, other) in enumerate(combinations(range(classes), 2)):
            plain, once, twice = (sums[:, [1 + 2 * classes + 3 * at + power]] for power in range(3))
            part = (base.T @ (plain * base + once * rise) + rise.T @ (once * base + twice * rise)) / count
            for x, y, sign in ((k, k, 1), (other, other, 1), (k, other, -1), (other, k, -1)):
                second[x, :, y] += sign * part
        step = -np.linalg.lstsq(second.reshape(flat.size, flat.size) + np.diag(ridge), gradient, rcond=1e-13)[0].reshape(weights.shape)
        if -(gradient @ step.ravel()) < tolerance:
            known.unpersist()
            return weights * scale
        weights = weights + step
    raise RuntimeError(f"the model did not converge in {passes} passes")


def softmax(features: Sequence[Column], weights: np.ndarray) -> list[Column]:
    """Probability of each class."""
    scores = [sum((x * F.lit(float(w)) for x, w in zip(features, row[:-1], strict=True)), F.lit(float(row[-1]))) for row in weights]
    return [1 / sum((F.exp(other - score) for other in scores), F.lit(0.0)) for score in scores]
