"""k-means over integer vectors with exact sums, where each vector finds its centroid by Orchard's search.

For every centroid the others are listed by their distance from it. A vector starts at one centroid and walks its
list. As soon as it meets a closer centroid, it goes on with that one's list; it stops where the list is more than
twice as far away as the best centroid found, for no centroid from there on can be closer. Centroids met before
are not measured again. All vectors of a batch walk at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowaudit.llm.storage import stored

SCALE = 1024
# Scaled components stay below this, so that squared distances of up to 2**13 components fit 64 bits.
LARGEST = 1 << 24


class Clustering(NamedTuple):
    """``rows``: (vec_id, cluster, distance); ``centroids``: one row of integers per cluster number."""

    rows: DataFrame
    centroids: np.ndarray


class Orchard:
    """The lists of neighbours of some centroids, and the search for the nearest one."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        gaps = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
        self.near = np.argsort(gaps, axis=1, kind="stable")
        self.gap = np.take_along_axis(gaps, self.near, 1)
        self.start = int(gaps.sum(1, dtype=np.float64).argmin())

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equally near ones the first."""
        n, k = len(vectors), len(self.centroids)
        best = np.full(n, self.start)
        distance = ((vectors - self.centroids[self.start]) ** 2).sum(1)
        visited = np.zeros((n, k), bool)
        visited[:, self.start] = True
        place = np.zeros(n, np.int64)
        walking = np.arange(n)
        while len(walking):
            at, step = best[walking], place[walking]
            # A gap beyond twice the distance, both squared, ends the walk; an equal one may still hide a tie.
            going = self.gap[at, step] <= 4 * distance[walking]
            walking, met = walking[going], self.near[at, step][going]
            place[walking] += 1
            new = ~visited[walking, met]
            rows, met = walking[new], met[new]
            visited[rows, met] = True
            found = ((vectors[rows] - self.centroids[met]) ** 2).sum(1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = met[closer], found[closer], 0
            walking = walking[place[walking] < k]
        return best, distance


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(False).astype(np.int64).reshape(len(column), -1)


def whole_vectors(rows: DataFrame, size: int) -> DataFrame:
    """(vec_id, vector): the embeddings of ``size`` finite components, as integers floor(1024 * x).

    Left out are null embeddings, those of another size, those with a null, NaN or infinite component, and those with
    one of 16,384 or more, whose distances could leave 64 bits.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False)))
    return rows.where((F.size("embedding") == size) & fits).select("vec_id", scaled.cast("array<int>").alias("vector"))


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest with the seed, in that order; equal ids go by their components."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in vectors.orderBy(key, "vector").limit(k).collect()], np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floored mean of the vectors nearest to it; one without vectors stays."""
    search = Orchard(centroids)
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            found = _vectors(batch["vector"])
            cluster, _ = search.nearest(found)
            for c in np.unique(cluster):
                own = found[cluster == c]
                total[c, :size] += own.sum(0)
                total[c, size] += len(own)
        cluster, part = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster), pa.array(part), pa.array(total[cluster, part])],
                              ["cluster", "part", "value"])

    added = (vectors.select("vector").mapInArrow(sums, "cluster bigint, part bigint, value bigint")
             .groupBy("cluster", "part").agg(F.sum("value").alias("value")))
    total = np.zeros((k, size + 1), np.int64)
    for r in added.collect():  # k x (size + 1) rows at most
        total[r.cluster, r.part] = r.value
    filled = total[:, size] > 0
    out = centroids.copy()
    out[filled] = total[filled, :size] // total[filled, size:]
    return out


def clustered(rows: DataFrame, size: int = 64, k: int = 8, rounds: int = 10, seed: int = 3) -> Clustering:
    """Cluster the ``embedding`` column of ``rows`` (vec_id, embedding) in a fixed number of rounds.

    Every round assigns all vectors and moves the centroids; then the vectors are assigned once more. Everything is in
    integers, so reruns agree to the last digit however the rows are spread. Embeddings that ``whole_vectors`` leaves
    out get no row. With fewer than ``k`` vectors each is a centroid; without any there are no rows. Equal vectors and
    ids keep a row each, and other columns are ignored.
    """
    vectors = stored(whole_vectors(rows, size), "whole-vectors")
    centroids = starting_centroids(vectors, k, seed).reshape(-1, size)
    if not len(centroids):
        return Clustering(vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    search = Orchard(centroids)

    @F.arrow_udf("cluster int, distance bigint")
    def nearest(column: pa.Array) -> pa.Array:
        cluster, distance = search.nearest(_vectors(column))
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    return Clustering(vectors.select("vec_id", nearest("vector").alias("_n")).select("vec_id", "_n.*"), centroids)
