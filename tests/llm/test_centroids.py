"""k-means by Orchard's search against measuring every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from flowaudit.llm import centroids


def test_search_finds_the_first_nearest_centroid():
    draw = np.random.default_rng(0)
    for i in range(200):
        reach = [2, 5, 50][i % 3]  # small ranges give many ties and equal centroids
        own = draw.integers(-reach, reach, (draw.integers(1, 9), draw.integers(1, 4)))
        vectors = draw.integers(-reach, reach, (100, own.shape[1]))
        all_distances = ((vectors[:, None] - own[None]) ** 2).sum(2)
        cluster, distance = centroids.Orchard(own).nearest(vectors)
        assert (cluster == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def plain_kmeans(vectors: dict[int, np.ndarray], k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    ids = sorted(vectors)
    data = np.stack([vectors[i] for i in ids])
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    own = data[first].copy()
    for _ in range(rounds):
        nearest = ((data[:, None] - own[None]) ** 2).sum(2).argmin(1)
        for c in set(nearest.tolist()):
            own[c] = data[nearest == c].sum(0) // (nearest == c).sum()
    return own, ((data[:, None] - own[None]) ** 2).sum(2)


def test_clusters_equal_plain_kmeans_and_odd_vectors_get_no_row(spark):
    draw = np.random.default_rng(1)
    good = [(i, [float(x) for x in draw.normal(i % 3, 1, 4)], "x") for i in range(300)]
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0], [1e9] * 4]
    rows = spark.createDataFrame(good + [(1000 + i, x, "x") for i, x in enumerate(odd)],
                                 "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = centroids.clustered(rows, size=4, k=5, rounds=6)
    own, distances = plain_kmeans({i: np.floor(1024 * np.array(x)).astype(int) for i, x, _ in good}, 5, 6)
    assert (found.centroids == own).all()
    assert sorted(map(tuple, found.rows.collect())) == list(zip(range(300), distances.argmin(1), distances.min(1)))


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    found = centroids.clustered(rows, size=2, k=8, rounds=2)
    assert sorted(r.distance for r in found.rows.collect()) == [0, 0, 0] and len(found.centroids) == 3
    assert centroids.clustered(rows.limit(0), size=2).rows.collect() == []
