"""A conditional logit fitted by Newton's method over Spark aggregates.

Each example has a set of candidates with feature vectors x; the probability
of candidate i is softmax(w . x) within the example. One Newton step needs the
gradient sum (y - p) x and the Hessian sum over examples of
E[x x^T] - E[x] E[x]^T; both are sums over examples, made in one pass together
with the likelihood: each task sums its examples. Only the weight vector (one
number per feature) and the d x d Hessian live on the driver. Each step is
halved until the penalised likelihood improves, so the fit cannot diverge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _dot(x: Column, w: list[float]) -> Column:
    weights = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def softmax_probabilities(pairs: DataFrame, group: list[str], w: list[float], x: str = "x") -> DataFrame:
    """Adds ``probability``: softmax of w . x within each group."""
    per_group = Window.partitionBy(*group)
    u = _dot(F.col(x), w)
    shifted = pairs.withColumn("_u", u).withColumn("_u", F.col("_u") - F.max("_u").over(per_group))
    weighted = shifted.withColumn("_e", F.exp("_u"))
    return weighted.withColumn("probability", F.col("_e") / F.sum("_e").over(per_group)).drop("_u", "_e")


def likelihood_sums(examples: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at ``w``, its gradient and the Hessian's negative, without the penalty.

    ``examples`` has one row per example, with its ``candidates`` as an array of (x, y). Each task sends on one row.
    """
    dim = len(w)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, grad, hess = 0.0, np.zeros(dim), np.zeros((dim, dim))
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column("candidates").value_lengths().to_numpy(zero_copy_only=False)
            first, example = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
            candidates = batch.column("candidates").flatten()
            x = candidates.field("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            y = candidates.field("y").to_numpy(zero_copy_only=False)
            u = x @ w
            u = u - np.maximum.reduceat(u, first)[example]
            e = np.exp(u)
            sums = np.add.reduceat(e, first)[example]
            p = e / sums
            mean = np.add.reduceat(p[:, None] * x, first)
            total += float(y @ (u - np.log(sums)))
            grad += (y - p) @ x
            hess += (p[:, None] * x).T @ x - mean.T @ mean
        yield pa.RecordBatch.from_pydict({"sums": [[total, *grad, *hess.ravel()]]})

    rows = examples.select("candidates").mapInArrow(summed, "sums array<double>")
    sums = rows.select(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()
    return float(sums[0]), sums[1:dim + 1], sums[dim + 1:].reshape(dim, dim)


def fit_conditional_logit(pairs: DataFrame, group: list[str], dim: int, x: str = "x", y: str = "y",
                          l2: float = 1.0, iterations: int = 12, tol: float = 1e-6) -> list[float]:
    """Weights maximising the conditional log-likelihood with an L2 penalty."""
    w = np.zeros(dim)
    candidate = F.struct(F.col(x).alias("x"), F.col(y).cast("double").alias("y"))
    data = pairs.groupBy(*group).agg(F.collect_list(candidate).alias("candidates")).persist()
    try:
        if data.isEmpty():
            return w.tolist()
        likelihood, grad, hess = likelihood_sums(data, w)
        for _ in range(iterations):
            step = np.linalg.solve(hess + l2 * np.eye(dim), grad - l2 * w)
            current = likelihood - 0.5 * l2 * float(w @ w)
            scale = 1.0
            for _ in range(20):
                trial = w + scale * step
                likelihood, grad, hess = likelihood_sums(data, trial)
                if likelihood - 0.5 * l2 * float(trial @ trial) >= current:
                    break
                scale /= 2
            w = trial
            if np.max(np.abs(scale * step)) < tol:
                break
    finally:
        data.unpersist()
    return w.tolist()
