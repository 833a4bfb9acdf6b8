from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowaudit.operators import density
from flowaudit.plans import stored_clustering_jobs as sc

from conftest import assert_matches_sql

NAMES = ["cluster_sizes", "cluster_composition", "cluster_purity", "cluster_profile", "silhouette_scores",
         "internal_cluster_scores", "external_validation", "redraw_stability", "best_labelling",
         "nearest_neighbours", "kdistance_eps", "eps_neighbour_pairs", "trustworthiness"]


@pytest.mark.parametrize("name", NAMES)
def test_stored_clustering_jobs_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(sc, name)(spark, sf001), sf001, getattr(sc, name.upper() + "_SQL"))


def _brute_dbscan(x: np.ndarray, eps: float, ms: int):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    adj = d <= eps
    core = adj.sum(1) >= ms
    comp = -np.ones(len(x), int)
    c = 0
    for i in np.nonzero(core)[0]:
        if comp[i] >= 0:
            continue
        stack = [i]
        comp[i] = c
        while stack:
            u = stack.pop()
            for v in np.nonzero(adj[u] & core)[0]:
                if comp[v] < 0:
                    comp[v] = c
                    stack.append(v)
        c += 1
    return core, comp, c


def test_dbscan_matches_brute_force(spark, sf0001):
    out = sc.dbscan_labels(spark, sf0001).toPandas()
    pts = spark.read.parquet(f"{sf0001}/cluster_points.parquet").toPandas()
    eps = sc.kdistance_eps(spark, sf0001).toPandas()
    for run, g in pts.groupby("run_id"):
        e = eps[eps.run_id == run].iloc[0]
        g = g.sort_values("point_id")
        x = np.stack(g["coords"].to_numpy()).astype(float)
        core, comp, n = _brute_dbscan(x, float(e["eps"]), int(e["min_samples"]))
        got = out[out.run_id == run].set_index("point_id").loc[g["point_id"]]
        assert list(got["is_core"]) == list(core)
        # same core partition, same noise set, same cluster count
        gc = got["cluster"].to_numpy()
        assert len(set(gc[core])) == n
        pairs = {(a, b) for a, b in zip(comp[core], gc[core])}
        assert len(pairs) == n
        noise_brute = ~core & ~(np.sqrt(((x[:, None] - x[None, core]) ** 2).sum(-1)) <= float(e["eps"])).any(1)
        assert list(gc == -1) == list(noise_brute)


def test_knee_rules(spark):
    flat = [("flat", float(v)) for v in [2, 2, 2]]
    zero = [("zero", float(v)) for v in [0, 0, 0, 0, 3]]
    none = [("none", 0.0), ("none", 0.0)]
    df = spark.createDataFrame(flat + zero + none, "run string, kdist double")
    r = {x.run: x for x in density.knee_eps(df, ["run"]).collect()}
    assert (r["flat"].eps, r["flat"].rule) == (2.0, "degenerate_flat_curve")
    assert (r["zero"].eps, r["zero"].rule) == (3.0, "degenerate_zero_knee")
    assert (r["none"].eps, r["none"].rule) == (0.0, "no_positive_distance")


def test_kth_distances_are_measured_once(spark, sf0001):
    plan = sc.kdistance_eps(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInArrow") == 1
