"""Score differences between feature variants, and stored clusterings that are all noise or very small."""

from __future__ import annotations

import pytest

from flowaudit.plans import stored_clustering_jobs, variant_clustering_jobs as jobs

# Four points in two tight pairs that match their categories.
POINTS = [([0.0], "dos"), ([1.0], "dos"), ([10.0], "normal"), ([11.0], "normal")]


def rows(variant: str, method: str, clusters: list[int], start: int) -> list[tuple]:
    return [("s", variant, method, start + i, c, cat, vec) for i, (c, (vec, cat)) in enumerate(zip(clusters, POINTS))]


def test_deltas_pair_the_variants_and_keep_unpaired_ones(spark):
    labelled = spark.createDataFrame(
        rows("with_ttl", "kmeans", [0, 0, 1, 1], 0) + rows("without_ttl", "kmeans", [0, 1, 0, 1], 10)
        + rows("with_ttl", "ward", [0, 0, 1, 1], 0) + rows("with_ttl", "dbscan", [-1] * 4, 0)
        + rows("without_ttl", "dbscan", [0, 0, 1, -1], 10),
        "study_id string, variant string, method string, point_id bigint, cluster int, category string, vec array<double>")
    got = {(r.method, r.score): (r.with_ttl, r.without_ttl, r.delta) for r in jobs.variant_deltas(labelled).collect()}
    assert len(got) == 3 * len(jobs.SCORES)
    assert got["kmeans", "ari"] == pytest.approx((1.0, -0.5, -1.5))
    # (b - a) / b with a = 1 for all points, b = 10.5 for the outer and 9.5 for the inner ones
    assert got["kmeans", "silhouette"][0] == pytest.approx((19 / 21 + 17 / 19) / 2)
    assert got["ward", "ari"] == (1.0, None, None)
    assert got["dbscan", "noise_fraction"] == (1.0, 0.25, -0.75)
    assert got["dbscan", "clusters"] == (0.0, 2.0, 2.0)
    assert got["dbscan", "silhouette"][0] is None and got["dbscan", "silhouette"][1] is not None


def test_method_variant_deltas_cover_every_study_and_method(spark, sf0001):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    pairs = read("variant_labels").join(read("variant_points"), "point_id").select("study_id", "method").distinct()
    assert jobs.method_variant_deltas(spark, sf0001).count() == len(jobs.SCORES) * pairs.count()


def test_all_noise_labellings_and_small_runs_keep_their_rows(spark, tmp_path):
    points = [(i, "tiny", i, "dos", [float(i), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(5)]
    spark.createDataFrame(points, "point_id bigint, run_id string, flow_id bigint, attack_cat string, coords array<double>"
                          ).write.parquet(f"{tmp_path}/cluster_points.parquet")
    spark.createDataFrame([(i, "dbscan", 0, -1) for i in range(5)], "point_id bigint, method string, k int, cluster int"
                          ).write.parquet(f"{tmp_path}/cluster_labels.parquet")
    root = str(tmp_path)
    silhouette = stored_clustering_jobs.silhouette_scores(spark, root).collect()
    assert [tuple(r) for r in silhouette] == [("tiny", "dbscan", 0, None, "fewer_than_two_clusters")]
    assert [tuple(r) for r in stored_clustering_jobs.internal_cluster_scores(spark, root).collect()] == [
        ("tiny", "dbscan", 0, 0.0, None, None)]
    eps = stored_clustering_jobs.kdistance_eps(spark, root).collect()
    assert [(r.run_id, r.points, r.min_samples) for r in eps] == [("tiny", 5, 16)]
    labels = stored_clustering_jobs.dbscan_labels(spark, root).collect()
    assert sorted((r.point_id, r.cluster, r.is_core) for r in labels) == [(i, -1, False) for i in range(5)]


def test_labels_are_not_sent_whole_to_every_executor(spark, sf0001):
    plan = jobs.labelled_points(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
