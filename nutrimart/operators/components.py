"""Uncorrelated components of feature vectors, so that a quantity stored in two units counts once in a distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Components:
    """Means of the vectors, and the weights that give each component mean 0 and variance 1."""

    means: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]

    def of(self, vector: Column) -> Column:
        """The vector's coordinate on each component, as array<double>."""
        centred = [vector[j] - F.lit(mean) for j, mean in enumerate(self.means)]
        parts = [sum((x * F.lit(w) for x, w in zip(centred[1:], weights[1:])), centred[0] * F.lit(weights[0])) for weights in self.weights]
        return F.array(*parts).cast("array<double>")


def fit_components(df: DataFrame, vector_col: str, size: int, share: float = 0.99) -> Components:
    """The fewest principal components that hold ``share`` of the total variance, by falling variance.

    Means and covariances come from one aggregation over ``df``; only these reach the driver. In each component
    the largest weight is positive. There is none if no feature varies; an empty table is an error.
    """
    v, pairs = F.col(vector_col), [(i, j) for i in range(size) for j in range(i, size)]
    sums = df.agg(F.count("*").alias("n"), *[F.avg(v[j]).alias(f"m{j}") for j in range(size)], *[F.covar_samp(v[i], v[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    if not sums["n"]:
        raise ValueError("cannot find components of an empty table")
    covariance = np.zeros((size, size))
    for i, j in pairs:
        covariance[i, j] = covariance[j, i] = sums[f"c{i}_{j}"] or 0.0
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1].T
    held = np.cumsum(variances)
    kept = int(np.argmax(held >= share * held[-1])) + 1 if np.trace(covariance) > 0 else 0
    weights = [axis * np.sign(axis[np.abs(axis).argmax()]) / np.sqrt(variance) for axis, variance in zip(axes[:kept], variances)]
    return Components(tuple(float(sums[f"m{j}"]) for j in range(size)), tuple(tuple(map(float, w)) for w in weights))
