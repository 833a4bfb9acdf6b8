"""Principal component jobs against NumPy on the same prepared matrix."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from conftest import data_dir
from flowaudit.operators import reduction
from flowaudit.plans import feature_jobs as FJ
from flowaudit.plans import reduction_jobs as RJ


@pytest.fixture(scope="module")
def root() -> str:
    return os.path.join(data_dir(), "sf0.001")


def _train_matrix(spark, root, variant):
    rows = FJ.feature_matrix(spark, root).where(f"variant = '{variant}' AND partition = 'train'").collect()
    ids = [r.id for r in rows]
    return ids, np.array([r.features for r in rows], dtype=float)


def test_pca_matches_numpy(spark, root):
    ev = RJ.pca_explained_variance(spark, root).collect()
    load = RJ.pca_top_loadings(spark, root).collect()
    scores = RJ.pca_scores(spark, root).collect()
    blocks = RJ.variance_share_by_block(spark, root).collect()
    for variant in ("with_ttl", "without_ttl"):
        ids, x = _train_matrix(spark, root, variant)
        cov = np.cov(x, rowvar=False)
        want = np.sort(np.linalg.eigvalsh(cov))[::-1]
        got = sorted((r for r in ev if r.variant == variant), key=lambda r: r.component)
        assert len(got) == x.shape[1]
        assert np.allclose([r.explained_variance for r in got], want, atol=1e-9)
        assert math.isclose(got[-1].cumulative, 1.0, rel_tol=1e-9)
        need = next(r.component for r in got if r.cumulative >= 0.9 - 1e-12)
        assert all(r.components_for_90 == need for r in got)
        sc = {r.id: (r.pc1, r.pc2) for r in scores if r.variant == variant}
        assert set(sc) == set(ids)
        pc1 = np.array([sc[i][0] for i in ids])
        assert abs(pc1.mean()) < 1e-8 and math.isclose(pc1.var(ddof=1), want[0], rel_tol=1e-8)
        top = [r for r in load if r.variant == variant and r.component == 1]
        assert [r.rank for r in top] == list(range(1, 16))
        assert top[0].loading > 0 and all(abs(a.loading) >= abs(b.loading) for a, b in zip(top, top[1:]))
        share = [r for r in blocks if r.variant == variant]
        assert math.isclose(sum(r.share for r in share), 1.0, rel_tol=1e-9)
        assert math.isclose(sum(r.variance for r in share), np.trace(cov), rel_tol=1e-9)


def test_covariance_reads_rows_once_and_is_exact_far_from_the_origin(spark):
    x = 1e6 + np.random.default_rng(5).normal(0, 1, (500, 3))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>").repartition(7)
    n, mean, cov = reduction.covariance(rows.mapInArrow(counted, rows.schema), 3)
    assert read.value == n == len(x)
    assert np.allclose(mean, x.mean(0), rtol=1e-12) and np.allclose(cov, np.cov(x, rowvar=False), atol=1e-8)
