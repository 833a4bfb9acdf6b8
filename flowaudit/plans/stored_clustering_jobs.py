"""Jobs over stored clustering runs: point coordinates (``cluster_points``) and labellings
(``cluster_labels``, one row per point and method).

A labelling is one (run_id, method). Points a method did not label (the 80% redraws) simply
have no row for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowaudit.operators.class_metrics import class_text
from flowaudit.operators import cluster_metrics as cmx
from flowaudit.operators import density, neighbours
from flowaudit.session import written
from flowaudit.sources.tables import read_table
from flowaudit.spec import FLOW_SPEC

LAB = ["run_id", "method"]
REDRAWS = tuple(f"kmeans_redraw_{i}" for i in range(5))
BASE_METHODS = ("kmeans", "ward", "dbscan", "spectral")
NEIGHBOURS_K = 5
TRUST_K = 5


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cluster_points")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, method, point_id, flow_id, cluster, k, category, vec) for every labelled point."""
    pts = _points(spark, root).select(
        "point_id", "run_id", "flow_id", class_text("attack_cat").alias("category"),
        F.col("coords").alias("vec"))
    lab = read_table(spark, root, "cluster_labels").select("point_id", "method", "k", "cluster")
    # Labels are small on disk and large in memory: never sent whole to every executor.
    return lab.hint("merge").join(pts, on="point_id")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per cluster of each labelling, with its noise share and cluster count."""
    return cmx.sizes(labelled(spark, root), LAB).select(*LAB, "cluster", "rows", "share", "noise_fraction",
                                                        "clusters")


def cluster_composition(spark: SparkSession, root: str) -> DataFrame:
    """Dense cluster-by-category counts with shares within cluster and within category."""
    return cmx.composition(labelled(spark, root), LAB).select(
        *LAB, "cluster", "category", "rows", "share_of_cluster", "share_of_category")


def cluster_purity(spark: SparkSession, root: str) -> DataFrame:
    """Dominant category and purity of every non-empty cluster."""
    return cmx.purity(cmx.composition(labelled(spark, root), LAB), LAB)


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster and numeric flow feature: cluster mean against the labelling's mean and spread."""
    cols = FLOW_SPEC.numeric_features
    flows = read_table(spark, root, "flow_train").select(F.col("id").alias("flow_id"), *cols)
    lab = labelled(spark, root).select(*LAB, "point_id", "flow_id", "cluster").join(flows, on="flow_id")
    fin = {c: F.when(~F.isnan(F.col(c).cast("double")) & (F.abs(F.col(c).cast("double")) != float("inf")),
                     F.col(c).cast("double")) for c in cols}
    per = lab.groupBy(*LAB, "cluster").agg(*[F.avg(fin[c]).alias(c) for c in cols])
    glob = lab.groupBy(*LAB).agg(*[F.avg(fin[c]).alias(f"m_{c}") for c in cols],
                                 *[F.stddev_pop(fin[c]).alias(f"s_{c}") for c in cols])
    per_l = per.unpivot([*LAB, "cluster"], cols, "column_name", "cluster_mean")
    gm = glob.unpivot(LAB, [f"m_{c}" for c in cols], "column_name", "global_mean").withColumn(
        "column_name", F.expr("substring(column_name, 3)"))
    gs = glob.unpivot(LAB, [f"s_{c}" for c in cols], "column_name", "global_std").withColumn(
        "column_name", F.expr("substring(column_name, 3)"))
    j = per_l.join(gm, on=[*LAB, "column_name"]).join(gs, on=[*LAB, "column_name"])
    return j.select(*LAB, "cluster", "column_name", "cluster_mean", "global_mean",
                    F.when(F.col("global_mean") != 0, F.col("cluster_mean") / F.col("global_mean")).alias("ratio"),
                    F.when(F.col("global_std") != 0,
                           (F.col("cluster_mean") - F.col("global_mean")) / F.col("global_std")).alias("gap"))


def silhouette_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean Euclidean silhouette of each labelling over its non-noise points."""
    lab = labelled(spark, root)
    scores = neighbours.silhouette(lab.where(F.col("cluster") != cmx.NOISE), LAB, "point_id", "vec", "cluster")
    # A labelling that is all noise has no points to score, but keeps its row.
    return lab.select(*LAB).distinct().join(scores, on=LAB, how="left").select(
        *LAB, F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), "silhouette",
        F.coalesce("status", F.lit("fewer_than_two_clusters")).alias("status"))


def internal_cluster_scores(spark: SparkSession, root: str) -> DataFrame:
    """Inertia, Calinski-Harabasz and Davies-Bouldin of each labelling on its coordinates."""
    return cmx.internal_scores(labelled(spark, root), LAB, "point_id")


def external_validation(spark: SparkSession, root: str) -> DataFrame:
    """ARI and NMI of each labelling against the category and against the attack flag."""
    lab = labelled(spark, root).withColumn("is_attack", F.col("category") != "normal")
    a = cmx.agreement(lab, LAB, "cluster", "category").withColumn("reference", F.lit("attack_cat"))
    b = cmx.agreement(lab, LAB, "cluster", "is_attack").withColumn("reference", F.lit("is_attack"))
    return a.unionByName(b).select(*LAB, "reference", "points", "ari", "nmi")


def redraw_stability(spark: SparkSession, root: str) -> DataFrame:
    """ARI between every pair of stored k-means redraws over their shared points, with summaries."""
    lab = read_table(spark, root, "cluster_labels").where(F.col("method").isin(*REDRAWS))
    pts = _points(spark, root).select("point_id", "run_id")
    lab = lab.join(pts, on="point_id").select("run_id", "point_id", "method", "cluster")
    a = lab.select("run_id", "point_id", F.col("method").alias("redraw_a"), F.col("cluster").alias("ca"))
    b = lab.select("run_id", "point_id", F.col("method").alias("redraw_b"), F.col("cluster").alias("cb"))
    shared = a.join(b, on=["run_id", "point_id"]).where(F.col("redraw_a") < F.col("redraw_b"))
    keys = ["run_id", "redraw_a", "redraw_b"]
    agr = cmx.agreement(shared, keys, "ca", "cb")
    runs = lab.select("run_id").distinct()
    grid = runs.select(
        "run_id", F.explode(F.array(*[F.struct(F.lit(x).alias("redraw_a"), F.lit(y).alias("redraw_b"))
                                      for x, y in combinations(REDRAWS, 2)])).alias("p")).select(
        "run_id", "p.redraw_a", "p.redraw_b")
    j = grid.join(agr, on=keys, how="left").select(
        *keys, F.coalesce("points", F.lit(0)).cast("bigint").alias("shared"),
        F.when(F.col("points") >= 2, F.col("ari")).alias("ari"))
    summ = j.groupBy("run_id").agg(F.avg("ari").alias("mean_ari"), F.min("ari").alias("min_ari"),
                                   F.max("ari").alias("max_ari"))
    return j.join(summ, on="run_id").select(*keys, "shared", "ari", "mean_ari", "min_ari", "max_ari")


def best_labelling(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the base methods side by side, ranked by silhouette (then k, then name)."""
    lab = labelled(spark, root).where(F.col("method").isin(*BASE_METHODS))
    ks = lab.groupBy(*LAB).agg(F.max("k").cast("int").alias("k"))
    sz = cmx.sizes(lab, LAB).select(*LAB, "clusters", "noise_fraction").distinct()
    sil = neighbours.silhouette(lab.where(F.col("cluster") != cmx.NOISE), LAB, "point_id", "vec", "cluster")
    ari = cmx.agreement(lab, LAB, "cluster", "category").select(*LAB, "ari")
    j = (ks.join(sz, on=LAB, how="left").join(sil.select(*LAB, "silhouette"), on=LAB, how="left")
           .join(ari, on=LAB, how="left"))
    w = Window.partitionBy("run_id").orderBy(F.col("silhouette").desc_nulls_last(), F.col("k").asc(),
                                             F.col("method").asc())
    return (j.withColumn("rank", F.row_number().over(w)).withColumn("best", F.col("rank") == 1)
             .select(*LAB, "k", "clusters", "noise_fraction", "silhouette", "ari", "rank", "best"))


def _run_points(spark: SparkSession, root: str, dims: int | None = None) -> DataFrame:
    p = _points(spark, root).select("run_id", "point_id", "coords")
    vec = F.slice("coords", 1, dims) if dims else F.col("coords")
    return p.select("run_id", F.col("point_id").alias("id"), vec.alias("vec"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest points of each stored point within its run, itself included."""
    p = _run_points(spark, root)
    nn = neighbours.top_k(p, p, ["run_id"], NEIGHBOURS_K, "id", "id", "vec")
    return nn.select(F.col("qid").alias("point_id"), F.col("rank").cast("int"), F.col("rid").alias("neighbour_id"),
                     "distance")


def _kdist(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, id, kdist, min_samples) with min_samples = min(2 * dims, 50), self counted first.

    In a run with fewer points than min_samples, kdist is the distance to the farthest one.
    """
    p = _run_points(spark, root)
    runs = p.groupBy("run_id").agg(F.max(F.size("vec")).alias("d"))
    ms = runs.select("run_id", F.least(F.col("d") * 2, F.lit(50)).cast("int").alias("min_samples"))
    kd = neighbours.kth_distance(p.join(ms, "run_id"), ["run_id"], "min_samples")
    return kd.join(ms, "run_id").select("run_id", "id", "kdist", "min_samples")


def kdistance_eps(spark: SparkSession, root: str) -> DataFrame:
    """Radius per stored run from the knee of its sorted k-distance curve."""
    # A run has one min_samples, so it can be a key, and the distances are only measured once.
    return density.knee_eps(_kdist(spark, root), ["run_id", "min_samples"]).select(
        "run_id", F.col("points").cast("bigint"), "min_samples", "eps", "rule")


def _with_radius(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, id, vec, radius, min_samples) of every stored point."""
    chosen = kdistance_eps(spark, root).select("run_id", F.col("eps").alias("radius"), "min_samples")
    chosen = written(chosen, "cluster-radius")
    return _run_points(spark, root).join(F.broadcast(chosen), "run_id")


def eps_neighbour_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of distinct points of a run within the run's radius."""
    pairs = neighbours.within_radius(_with_radius(spark, root), ["run_id"], "radius")
    return pairs.select(F.col("a").alias("point_id"), F.col("b").alias("other_id"), "distance")


def dbscan_labels(spark: SparkSession, root: str) -> DataFrame:
    """Density clusters of each stored run at its chosen radius; noise is -1."""
    return density.dbscan(_with_radius(spark, root), ["run_id"]).select(
        F.col("id").alias("point_id"), "run_id", "cluster", "is_core")


def trustworthiness(spark: SparkSession, root: str) -> DataFrame:
    """Trustworthiness of each run's first-two-coordinate view against all coordinates (k = 5)."""
    return trust_score(_run_points(spark, root), _run_points(spark, root, 2), ["run_id"], TRUST_K)


def trust_score(high: DataFrame, low: DataFrame, keys: list[str], k: int) -> DataFrame:
    """T = 1 - 2/(n k (2n - 3k - 1)) * sum over i, j in U(i) of (r(i, j) - k).

    U(i) are the k nearest in the low space that are not among the k nearest in the high space;
    r(i, j) is j's rank among i's neighbours in the high space (ties by id): one more than the points closer to i.
    """
    hi = neighbours.top_k(high, high, keys, k, exclude_self=True)
    lo = neighbours.top_k(low, low, keys, k, exclude_self=True)
    u = lo.join(hi, on=[*keys, "qid", "rid"], how="left_anti").select(*keys, "qid", "rid")
    target = high.select(*keys, F.col("id").alias("rid"), F.col("vec").alias("target"))
    pairs = (u.join(target, on=[*keys, "rid"])
             .join(high.select(*keys, F.col("id").alias("qid"), "vec"), on=[*keys, "qid"])
             .withColumn("id", F.xxhash64("qid", "rid")))

    def penalty(queries: pa.Table, refs: Iterator[pa.Table]) -> Iterator[dict]:
        qv, tv = neighbours.matrix(queries["vec"]), neighbours.matrix(queries["target"])
        qids, tids = queries["qid"].to_numpy(), queries["rid"].to_numpy()
        reach = neighbours.measured(qv, tv, np.arange(len(qids)), np.arange(len(qids)))
        closer = 0
        for batch in refs:
            rv, rids = neighbours.matrix(batch["vec"]), batch["id"].to_numpy()
            order = np.argsort(rids)
            itself = order[np.searchsorted(rids, qids, sorter=order) % len(rids)]
            for s, squared, error in neighbours.roughly_squared(qv, rv):
                edge, wide = (reach[s] ** 2)[:, None], 2 * error[:, None]
                squared[rids[itself[s]] == qids[s], itself[s][rids[itself[s]] == qids[s]]] = np.inf
                closer += int((squared < edge - wide).sum())
                i, j = np.nonzero(np.abs(squared - edge) <= wide)
                d, own, r = neighbours.measured(qv[s], rv, i, j), reach[s][i], rids[j]
                closer += int(((r != tids[s][i]) & ((d < own) | ((d == own) & (r < tids[s][i])))).sum())
        yield {"pen": [closer + len(qids) * (1 - k)]}

    pen = neighbours.against_all(pairs, high.select(*keys, "id", "vec"), keys, penalty, "pen bigint")
    pen = pen.groupBy(*keys).agg(F.sum("pen").alias("pen"))
    n = high.groupBy(*keys).agg(F.count(F.lit(1)).alias("points"))
    denom = F.col("points") * k * (2 * F.col("points") - 3 * k - 1)
    return (n.join(pen, on=keys, how="left")
             .select(*keys, F.col("points").cast("bigint"),
                     F.when(2 * F.col("points") - 3 * k - 1 > 0,
                            1 - 2.0 / denom * F.coalesce("pen", F.lit(0))).alias("trustworthiness")))


# ---------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over cluster_points, cluster_labels and flow_train.

_LAB = """
lab AS (SELECT p.run_id, l.method, l.point_id, l.k, l.cluster, p.flow_id, p.coords,
               lower(trim(p.attack_cat)) AS category
        FROM cluster_labels l JOIN cluster_points p USING (point_id))
"""

CLUSTER_SIZES_SQL = f"""WITH {_LAB},
c AS (SELECT run_id, method, cluster, count(*) AS rows FROM lab GROUP BY ALL)
SELECT run_id, method, cluster, rows, rows::DOUBLE / sum(rows) OVER w AS share,
       coalesce(sum(CASE WHEN cluster = -1 THEN rows END) OVER w / sum(rows) OVER w, 0.0) AS noise_fraction,
       count(CASE WHEN cluster >= 0 THEN 1 END) OVER w AS clusters
FROM c WINDOW w AS (PARTITION BY run_id, method)"""

_COMP = f"""{_LAB},
cl AS (SELECT DISTINCT run_id, method, cluster FROM lab),
ca AS (SELECT DISTINCT run_id, method, category FROM lab),
obs AS (SELECT run_id, method, cluster, category, count(*) AS rows FROM lab GROUP BY ALL),
d AS (SELECT cl.run_id, cl.method, cl.cluster, ca.category, coalesce(obs.rows, 0) AS rows
      FROM cl JOIN ca USING (run_id, method) LEFT JOIN obs USING (run_id, method, cluster, category)),
comp AS (SELECT *, rows::DOUBLE / sum(rows) OVER (PARTITION BY run_id, method, cluster) AS share_of_cluster,
                rows::DOUBLE / sum(rows) OVER (PARTITION BY run_id, method, category) AS share_of_category FROM d)
"""

CLUSTER_COMPOSITION_SQL = f"""WITH {_COMP}
SELECT run_id, method, cluster, category, rows, share_of_cluster, share_of_category FROM comp"""

CLUSTER_PURITY_SQL = f"""WITH {_COMP},
r AS (SELECT *, sum(rows) OVER (PARTITION BY run_id, method, cluster) AS size,
             row_number() OVER (PARTITION BY run_id, method, cluster ORDER BY rows DESC, category) AS rn
      FROM comp WHERE rows > 0)
SELECT run_id, method, cluster, size::BIGINT, category AS dominant, rows::DOUBLE / size AS purity FROM r WHERE rn = 1"""

_NUMCOLS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FLOW_SPEC.numeric_features)

CLUSTER_PROFILE_SQL = f"""WITH {_LAB},
j AS (SELECT lab.run_id, lab.method, lab.point_id, lab.cluster, {_NUMCOLS}
      FROM lab JOIN flow_train f ON f.id = lab.flow_id),
u AS (SELECT * FROM j UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(FLOW_SPEC.numeric_features)}))),
f AS (SELECT run_id, method, cluster, column_name, CASE WHEN isfinite(v) THEN v END AS v FROM u),
pc AS (SELECT run_id, method, cluster, column_name, avg(v) AS cluster_mean FROM f GROUP BY ALL),
g AS (SELECT run_id, method, column_name, avg(v) AS global_mean, stddev_pop(v) AS sd FROM f GROUP BY ALL)
SELECT pc.run_id, pc.method, pc.cluster, pc.column_name, cluster_mean, global_mean,
       CASE WHEN global_mean <> 0 THEN cluster_mean / global_mean END AS ratio,
       CASE WHEN sd <> 0 THEN (cluster_mean - global_mean) / sd END AS gap
FROM pc JOIN g USING (run_id, method, column_name)"""

_SIL = f"""{_LAB},
nn AS (SELECT * FROM lab WHERE cluster <> -1),
pairs AS (SELECT a.run_id, a.method, a.point_id, a.cluster AS own, b.cluster AS lab,
                 sum(list_distance(a.coords, b.coords)) AS s, count(*) AS n
          FROM nn a JOIN nn b ON a.run_id = b.run_id AND a.method = b.method GROUP BY ALL),
own AS (SELECT run_id, method, point_id, s AS own_s, n AS own_n FROM pairs WHERE own = lab),
oth AS (SELECT run_id, method, point_id, min(s / n) AS b FROM pairs WHERE own <> lab GROUP BY ALL),
per AS (SELECT o.run_id, o.method, CASE WHEN own_n <= 1 OR x.b IS NULL THEN 0.0
               WHEN greatest(own_s / (own_n - 1), x.b) = 0 THEN 0.0
               ELSE (x.b - own_s / (own_n - 1)) / greatest(own_s / (own_n - 1), x.b) END AS s
        FROM own o LEFT JOIN oth x USING (run_id, method, point_id)),
st AS (SELECT run_id, method, count(*) AS points, count(DISTINCT cluster) AS k FROM nn GROUP BY ALL),
sil AS (SELECT st.run_id, st.method, points, CASE WHEN k >= 2 AND k < points THEN m END AS silhouette,
               CASE WHEN k >= 2 AND k < points THEN 'ok' ELSE 'fewer_than_two_clusters' END AS status
        FROM st LEFT JOIN (SELECT run_id, method, avg(s) AS m FROM per GROUP BY ALL) USING (run_id, method))
"""

SILHOUETTE_SCORES_SQL = f"WITH {_SIL} SELECT run_id, method, points, silhouette, status FROM sil"

INTERNAL_CLUSTER_SCORES_SQL = f"""WITH {_LAB},
nn AS (SELECT * FROM lab WHERE cluster <> -1),
lg AS (SELECT run_id, method, point_id, cluster, unnest(coords) AS x, generate_subscripts(coords, 1) AS dim FROM nn),
cen AS (SELECT run_id, method, cluster, dim, avg(x) AS c FROM lg GROUP BY ALL),
gm AS (SELECT run_id, method, dim, avg(x) AS g FROM lg GROUP BY ALL),
sq AS (SELECT lg.run_id, lg.method, lg.cluster, point_id, sum((x - c) * (x - c)) AS sq
       FROM lg JOIN cen USING (run_id, method, cluster, dim) GROUP BY ALL),
pcl AS (SELECT run_id, method, cluster, sum(sq) AS w, avg(sqrt(sq)) AS s, count(*) AS n_c FROM sq GROUP BY ALL),
b AS (SELECT run_id, method, cluster, sum((c - g) * (c - g)) AS b2 FROM cen JOIN gm USING (run_id, method, dim) GROUP BY ALL),
tot AS (SELECT run_id, method, count(*) AS k, sum(n_c) AS n, sum(w) AS W, sum(n_c * b2) AS B
        FROM pcl JOIN b USING (run_id, method, cluster) GROUP BY ALL),
dij AS (SELECT x.run_id, x.method, x.cluster AS i, y.cluster AS j, sqrt(sum((x.c - y.c) * (x.c - y.c))) AS d
        FROM cen x JOIN cen y ON x.run_id = y.run_id AND x.method = y.method AND x.dim = y.dim AND x.cluster <> y.cluster
        GROUP BY ALL),
t AS (SELECT dij.run_id, dij.method, i, CASE WHEN d = 0 THEN 0.0 ELSE (si.s + sj.s) / d END AS t
      FROM dij JOIN pcl si ON si.run_id = dij.run_id AND si.method = dij.method AND si.cluster = i
               JOIN pcl sj ON sj.run_id = dij.run_id AND sj.method = dij.method AND sj.cluster = j),
db AS (SELECT run_id, method, avg(m) AS db FROM (SELECT run_id, method, i, max(t) AS m FROM t GROUP BY ALL) GROUP BY ALL)
SELECT tot.run_id, tot.method, k AS clusters, W AS inertia,
       CASE WHEN k >= 2 AND k < n THEN (CASE WHEN W = 0 THEN 1.0 ELSE (B / (k - 1)) / (W / (n - k)) END) END,
       CASE WHEN k >= 2 AND k < n THEN coalesce(db, 0.0) END
FROM tot LEFT JOIN db USING (run_id, method)"""


def _agreement_sql(src: str, keys: str, a: str, b: str) -> str:
    """ARI and NMI between columns a and b of relation src, per keys (comma list)."""
    return f"""(WITH cell AS (SELECT {keys}, {a} AS ua, {b} AS ub, count(*)::DOUBLE AS nij FROM {src} GROUP BY ALL),
ra AS (SELECT {keys}, ua, sum(nij) AS ai FROM cell GROUP BY ALL),
rb AS (SELECT {keys}, ub, sum(nij) AS bj FROM cell GROUP BY ALL),
tot AS (SELECT {keys}, sum(nij) AS n, sum(nij * nij) AS ss FROM cell GROUP BY ALL),
sa AS (SELECT {keys}, sum(ai * ai) AS sa2, count(*) AS ka FROM ra GROUP BY ALL),
sb AS (SELECT {keys}, sum(bj * bj) AS sb2, count(*) AS kb FROM rb GROUP BY ALL),
mi AS (SELECT {keys}, sum(nij / n * ln(n * nij / (ai * bj))) AS mi
       FROM cell JOIN ra USING ({keys}, ua) JOIN rb USING ({keys}, ub) JOIN tot USING ({keys}) GROUP BY ALL),
ha AS (SELECT {keys}, -sum(ai / n * ln(ai / n)) AS ha FROM ra JOIN tot USING ({keys}) GROUP BY ALL),
hb AS (SELECT {keys}, -sum(bj / n * ln(bj / n)) AS hb FROM rb JOIN tot USING ({keys}) GROUP BY ALL),
j AS (SELECT *, ss - n AS tp, sb2 - ss AS fp, sa2 - ss AS fn, n * n - (sb2 - ss) - (sa2 - ss) - ss AS tn
      FROM tot JOIN sa USING ({keys}) JOIN sb USING ({keys}) JOIN mi USING ({keys}) JOIN ha USING ({keys})
      JOIN hb USING ({keys}))
SELECT {keys}, n::BIGINT AS points,
       CASE WHEN fn = 0 AND fp = 0 THEN 1.0
            ELSE 2.0 * (tp * tn - fn * fp) / ((tp + fn) * (fn + tn) + (tp + fp) * (fp + tn)) END AS ari,
       CASE WHEN ka = 1 AND kb = 1 THEN 1.0 WHEN mi = 0 THEN 0.0 ELSE greatest(mi, 0) / ((ha + hb) / 2) END AS nmi
FROM j)"""


EXTERNAL_VALIDATION_SQL = f"""WITH {_LAB},
l2 AS (SELECT *, category <> 'normal' AS is_attack FROM lab)
SELECT run_id, method, 'attack_cat' AS reference, points, ari, nmi
FROM {_agreement_sql('l2', 'run_id, method', 'cluster', 'category')}
UNION ALL
SELECT run_id, method, 'is_attack', points, ari, nmi FROM {_agreement_sql('l2', 'run_id, method', 'cluster', 'is_attack')}"""

REDRAW_STABILITY_SQL = f"""WITH {_LAB},
rd AS (SELECT * FROM lab WHERE method LIKE 'kmeans_redraw_%'),
sh AS (SELECT a.run_id, a.method AS redraw_a, b.method AS redraw_b, a.cluster AS ca, b.cluster AS cb
       FROM rd a JOIN rd b ON a.run_id = b.run_id AND a.point_id = b.point_id AND a.method < b.method),
names AS (SELECT 'kmeans_redraw_' || i AS m FROM range(5) t(i)),
grid AS (SELECT DISTINCT r.run_id, x.m AS redraw_a, y.m AS redraw_b FROM rd r, names x, names y WHERE x.m < y.m),
ag AS {_agreement_sql('sh', 'run_id, redraw_a, redraw_b', 'ca', 'cb')},
j AS (SELECT g.*, coalesce(ag.points, 0) AS shared, CASE WHEN ag.points >= 2 THEN ag.ari END AS ari
      FROM grid g LEFT JOIN ag USING (run_id, redraw_a, redraw_b))
SELECT *, avg(ari) OVER w, min(ari) OVER w, max(ari) OVER w FROM j WINDOW w AS (PARTITION BY run_id)"""

BEST_LABELLING_SQL = f"""WITH {_SIL},
base AS (SELECT * FROM lab WHERE method IN ('kmeans', 'ward', 'dbscan', 'spectral')),
ks AS (SELECT run_id, method, max(k)::INTEGER AS k,
              count(DISTINCT CASE WHEN cluster >= 0 THEN cluster END) AS clusters,
              avg(CASE WHEN cluster = -1 THEN 1.0 ELSE 0.0 END) AS noise_fraction FROM base GROUP BY ALL),
ag AS {_agreement_sql('base', 'run_id, method', 'cluster', 'category')},
j AS (SELECT ks.*, sil.silhouette, ag.ari FROM ks LEFT JOIN sil USING (run_id, method) LEFT JOIN ag USING (run_id, method)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY silhouette DESC NULLS LAST, k, method) AS rank FROM j)
SELECT run_id, method, k, clusters, noise_fraction, silhouette, ari, rank::INTEGER, rank = 1 AS best FROM r"""

_DIST = """
pts AS (SELECT run_id, point_id, coords FROM cluster_points),
dd AS (SELECT a.run_id, a.point_id AS i, b.point_id AS j, list_distance(a.coords, b.coords) AS d
       FROM pts a JOIN pts b USING (run_id))
"""

NEAREST_NEIGHBOURS_SQL = f"""WITH {_DIST},
r AS (SELECT i, j, d, row_number() OVER (PARTITION BY i ORDER BY d, j) AS rank FROM dd)
SELECT i AS point_id, rank::INTEGER, j AS neighbour_id, d AS distance FROM r WHERE rank <= 5"""

_KDIST = f"""{_DIST},
ms AS (SELECT run_id, least(2 * max(len(coords)), 50) AS min_samples FROM pts GROUP BY ALL),
r AS (SELECT dd.run_id, i, d, row_number() OVER (PARTITION BY i ORDER BY d, j) AS rank FROM dd),
kd AS (SELECT r.run_id, i, d AS kdist, min_samples FROM r JOIN ms USING (run_id) WHERE rank = min_samples),
c AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY kdist) - 1 AS pos, count(*) OVER (PARTITION BY run_id) AS m,
             min(kdist) OVER (PARTITION BY run_id) AS f, max(kdist) OVER (PARTITION BY run_id) AS l FROM kd),
c2 AS (SELECT *, abs(CASE WHEN m > 1 THEN pos / (m - 1) ELSE 0 END
                     - CASE WHEN l > f THEN (kdist - f) / (l - f) ELSE 0 END) AS perp FROM c),
s AS (SELECT run_id, count(*) AS points, any_value(min_samples) AS min_samples, any_value(f) AS f, any_value(l) AS l,
             arg_max(kdist, perp * 1e9 - pos) AS knee, quantile_cont(kdist, 0.5) AS med,
             min(CASE WHEN kdist > 0 THEN kdist END) AS minpos FROM c2 GROUP BY ALL),
e0 AS (SELECT *, CASE WHEN l = f THEN med ELSE knee END AS eps0,
              CASE WHEN l = f THEN 'degenerate_flat_curve' ELSE 'chord' END AS rule0 FROM s),
eps AS (SELECT run_id, points, min_samples::INTEGER AS min_samples,
               CASE WHEN eps0 > 0 THEN eps0 WHEN minpos IS NOT NULL THEN minpos ELSE 0.0 END AS eps,
               CASE WHEN eps0 > 0 THEN rule0 WHEN minpos IS NOT NULL THEN 'degenerate_zero_knee'
                    ELSE 'no_positive_distance' END AS rule FROM e0)
"""

KDISTANCE_EPS_SQL = f"WITH {_KDIST} SELECT run_id, points, min_samples, eps, rule FROM eps"

EPS_NEIGHBOUR_PAIRS_SQL = f"""WITH {_KDIST}
SELECT i AS point_id, j AS other_id, d AS distance FROM dd JOIN eps USING (run_id) WHERE i <> j AND d <= eps.eps"""

TRUSTWORTHINESS_SQL = """WITH
pts AS (SELECT run_id, point_id, coords, coords[1:2] AS low FROM cluster_points),
dd AS (SELECT a.run_id, a.point_id AS i, b.point_id AS j, list_distance(a.coords, b.coords) AS dh,
              list_distance(a.low, b.low) AS dl FROM pts a JOIN pts b USING (run_id) WHERE a.point_id <> b.point_id),
r AS (SELECT *, row_number() OVER (PARTITION BY i ORDER BY dh, j) AS rh,
                row_number() OVER (PARTITION BY i ORDER BY dl, j) AS rl FROM dd),
pen AS (SELECT run_id, sum(rh - 5) AS pen FROM r WHERE rl <= 5 AND rh > 5 GROUP BY ALL),
n AS (SELECT run_id, count(*) AS points FROM pts GROUP BY ALL)
SELECT n.run_id, points, CASE WHEN 2 * points - 15 - 1 > 0
       THEN 1 - 2.0 / (points * 5 * (2 * points - 15 - 1)) * coalesce(pen, 0) END AS trustworthiness
FROM n LEFT JOIN pen USING (run_id)"""
