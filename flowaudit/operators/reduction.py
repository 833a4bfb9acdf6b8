"""Principal components of a prepared matrix (a column of fixed-width double arrays).

The covariance is built in one pass: each partition adds up the outer products of its rows around their own mean with
NumPy, and Spark joins these sums pair by pair. Only the k x k matrix, bounded by the design width and not by the rows,
reaches the driver, where NumPy's symmetric eigensolver gives the components. Projection is a JVM-side dot product with
the component vectors as literals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Number of rows, their mean, and the sum of the outer products of their distances from it."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    def joined(self, other: Moments) -> Moments:
        """Moments of the rows of both."""
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        apart = other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n),
                       self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))


def covariance(df: DataFrame, width: int, col: str = "features") -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, means, sample covariance) of the array column."""
    none = Moments(0, np.full(width, np.nan), np.zeros((width, width)))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = none
        for batch in batches:
            if len(batch):
                x = batch[col].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
                mean = x.mean(0)
                total = total.joined(Moments(len(x), mean, (x - mean).T @ (x - mean)))
        yield pa.record_batch([pa.array([total.n]), pa.array([total.mean.tobytes()]),
                               pa.array([total.products.tobytes()])], ["n", "mean", "products"])

    parts = df.select(col).mapInArrow(moments, "n bigint, mean binary, products binary").rdd.map(
        lambda r: Moments(r.n, np.frombuffer(r.mean), np.frombuffer(r.products).reshape(width, width)))
    n, mean, products = parts.treeAggregate(none, Moments.joined, Moments.joined)
    return n, mean, products / max(n - 1, 1)


def components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors as rows, each signed so that its
    largest-magnitude entry is positive (the first such entry on ties)."""
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order].T.copy()
    for v in vecs:
        mag = np.abs(v)
        j = int(np.flatnonzero(mag == mag.max())[0])
        if v[j] < 0:
            v *= -1
    return vals, vecs


def dot(col: str, weights: np.ndarray, shift: np.ndarray) -> Column:
    """Dot product of the (shifted) array column with constant weights, in the JVM."""
    return reduce(add, [(F.get(col, F.lit(i)) - float(m)) * float(w) for i, (w, m) in enumerate(zip(weights, shift))],
                  F.lit(0.0))
