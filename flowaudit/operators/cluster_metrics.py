"""Scores of a labelling: sizes, composition, purity, internal scores and agreement indices.

A labelling is identified by ``keys`` (for stored runs: run_id and method). Every score is an
aggregate over per-cluster or per-cell counts, which are tiny next to the points; pair counts
of the agreement indices are carried as doubles so they cannot overflow at any row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOISE = -1


def sizes(lab: DataFrame, keys: list[str], cluster: str = "cluster") -> DataFrame:
    """(keys, cluster, rows, share, noise_fraction, clusters) with noise -1 as its own row."""
    c = lab.groupBy(*keys, cluster).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*keys)
    tot = F.sum("rows").over(w)
    return (c.withColumn("share", F.col("rows") / tot)
             .withColumn("noise_fraction", F.coalesce(
                 F.sum(F.when(F.col(cluster) == NOISE, F.col("rows"))).over(w) / tot, F.lit(0.0)))
             .withColumn("clusters", F.count(F.when(F.col(cluster) >= 0, 1)).over(w).cast("bigint")))


def composition(lab: DataFrame, keys: list[str], cluster: str = "cluster", category: str = "category") -> DataFrame:
    """Dense (cluster x category) counts per labelling with shares within cluster and category."""
    obs = lab.groupBy(*keys, cluster, category).agg(F.count(F.lit(1)).alias("rows"))
    lists = lab.groupBy(*keys).agg(F.collect_set(cluster).alias("_cl"), F.collect_set(category).alias("_ca"))
    grid = (lists.select(*keys, F.explode("_cl").alias(cluster), "_ca")
                 .select(*keys, cluster, F.explode("_ca").alias(category)))
    d = (grid.join(obs, on=[*keys, cluster, category], how="left")
             .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint")))
    cl_tot = F.sum("rows").over(Window.partitionBy(*keys, cluster))
    ca_tot = F.sum("rows").over(Window.partitionBy(*keys, category))
    return (d.withColumn("share_of_cluster", F.when(cl_tot == 0, 0.0).otherwise(F.col("rows") / cl_tot))
             .withColumn("share_of_category", F.when(ca_tot == 0, 0.0).otherwise(F.col("rows") / ca_tot)))


def purity(comp: DataFrame, keys: list[str], cluster: str = "cluster", category: str = "category") -> DataFrame:
    """Dominant category (alphabetically first on ties) and purity of each non-empty cluster."""
    c = comp.where(F.col("rows") > 0)
    w = Window.partitionBy(*keys, cluster)
    r = Window.partitionBy(*keys, cluster).orderBy(F.col("rows").desc(), F.col(category).asc())
    return (c.withColumn("size", F.sum("rows").over(w).cast("bigint"))
             .withColumn("_r", F.row_number().over(r))
             .where(F.col("_r") == 1)
             .select(*keys, cluster, "size", F.col(category).alias("dominant"),
                     (F.col("rows") / F.col("size")).alias("purity")))


def _dims(lab: DataFrame, keys: list[str], cluster: str, vec: str) -> DataFrame:
    return lab.select(*keys, "_pid", cluster, F.posexplode(vec).alias("dim", "x"))


def internal_scores(lab: DataFrame, keys: list[str], id_col: str, cluster: str = "cluster",
                    vec: str = "vec") -> DataFrame:
    """(keys, clusters, inertia, calinski_harabasz, davies_bouldin) over non-noise points.

    A labelling that is all noise has no clusters and an inertia of 0.
    """
    pts = lab.where(F.col(cluster) != NOISE).withColumn("_pid", F.col(id_col))
    long = _dims(pts, keys, cluster, vec)
    cen = long.groupBy(*keys, cluster, "dim").agg(F.avg("x").alias("c"))
    glob = long.groupBy(*keys, "dim").agg(F.avg("x").alias("g"))
    n_c = pts.groupBy(*keys, cluster).agg(F.count(F.lit(1)).alias("n_c"))
    # Squared distance of each point to its own centroid, and its square root for Davies-Bouldin.
    sq = (long.join(cen, on=[*keys, cluster, "dim"])
              .groupBy(*keys, cluster, "_pid").agg(F.sum((F.col("x") - F.col("c")) ** 2).alias("sq")))
    per_cluster = sq.groupBy(*keys, cluster).agg(F.sum("sq").alias("w"), F.avg(F.sqrt("sq")).alias("s"))
    b = (cen.join(glob, on=[*keys, "dim"]).groupBy(*keys, cluster)
            .agg(F.sum((F.col("c") - F.col("g")) ** 2).alias("b2"))
            .join(n_c, on=[*keys, cluster]))
    tot = (per_cluster.join(b, on=[*keys, cluster])
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("k"), F.sum("n_c").alias("n"),
                               F.sum("w").alias("W"), F.sum(F.col("n_c") * F.col("b2")).alias("B")))
    # Davies-Bouldin: centroid pairs within the labelling (k x k rows, k is the cluster count).
    ci = cen.select(*keys, F.col(cluster).alias("i"), "dim", F.col("c").alias("ci"))
    cj = cen.select(*keys, F.col(cluster).alias("j"), "dim", F.col("c").alias("cj"))
    dij = (ci.join(cj, on=[*keys, "dim"]).where(F.col("i") != F.col("j"))
             .groupBy(*keys, "i", "j").agg(F.sqrt(F.sum((F.col("ci") - F.col("cj")) ** 2)).alias("d")))
    si = per_cluster.select(*keys, F.col(cluster).alias("i"), F.col("s").alias("si"))
    sj = per_cluster.select(*keys, F.col(cluster).alias("j"), F.col("s").alias("sj"))
    term = (dij.join(si, on=[*keys, "i"]).join(sj, on=[*keys, "j"])
               .withColumn("t", F.when(F.col("d") == 0, F.lit(0.0))
                           .otherwise((F.col("si") + F.col("sj")) / F.col("d"))))
    db = term.groupBy(*keys, "i").agg(F.max("t").alias("m")).groupBy(*keys).agg(F.avg("m").alias("db"))
    ok = (F.col("k") >= 2) & (F.col("k") < F.col("n"))
    ch = F.when(F.col("W") == 0, F.lit(1.0)).otherwise(
        (F.col("B") / (F.col("k") - 1)) / (F.col("W") / (F.col("n") - F.col("k"))))
    return (lab.select(*keys).distinct().join(tot, on=keys, how="left").join(db, on=keys, how="left")
               .select(*keys, F.coalesce("k", F.lit(0)).cast("bigint").alias("clusters"),
                       F.coalesce("W", F.lit(0.0)).alias("inertia"),
                       F.when(ok, ch).alias("calinski_harabasz"),
                       F.when(ok, F.coalesce("db", F.lit(0.0))).alias("davies_bouldin")))


def agreement(lab: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """(keys, points, ari, nmi) between label columns ``a`` and ``b`` of each labelling.

    ARI in pair-confusion form (1.0 when no pair is split differently); NMI with the arithmetic
    mean of the two entropies, natural log, 1.0 when both sides have a single group.
    """
    cell = lab.groupBy(*keys, a, b).agg(F.count(F.lit(1)).cast("double").alias("nij"))
    ra = cell.groupBy(*keys, a).agg(F.sum("nij").alias("ai"))
    rb = cell.groupBy(*keys, b).agg(F.sum("nij").alias("bj"))
    tot = cell.groupBy(*keys).agg(F.sum("nij").alias("n"), F.sum(F.col("nij") ** 2).alias("ss"),
                                  F.count(F.lit(1)).alias("cells"))
    sa = ra.groupBy(*keys).agg(F.sum(F.col("ai") ** 2).alias("sa2"), F.count(F.lit(1)).alias("ka"))
    sb = rb.groupBy(*keys).agg(F.sum(F.col("bj") ** 2).alias("sb2"), F.count(F.lit(1)).alias("kb"))
    mi = (cell.join(ra, on=[*keys, a]).join(rb, on=[*keys, b]).join(tot.select(*keys, "n"), on=keys)
              .groupBy(*keys).agg(F.sum(F.col("nij") / F.col("n")
                                        * F.log(F.col("n") * F.col("nij") / (F.col("ai") * F.col("bj")))).alias("mi")))
    ha = (ra.join(tot.select(*keys, "n"), on=keys).groupBy(*keys)
            .agg((-F.sum(F.col("ai") / F.col("n") * F.log(F.col("ai") / F.col("n")))).alias("ha")))
    hb = (rb.join(tot.select(*keys, "n"), on=keys).groupBy(*keys)
            .agg((-F.sum(F.col("bj") / F.col("n") * F.log(F.col("bj") / F.col("n")))).alias("hb")))
    j = tot.join(sa, on=keys).join(sb, on=keys).join(mi, on=keys).join(ha, on=keys).join(hb, on=keys)
    n, ss = F.col("n"), F.col("ss")
    tp = ss - n
    fp = F.col("sb2") - ss
    fn = F.col("sa2") - ss
    tn = n * n - fp - fn - ss
    ari = F.when((fn == 0) & (fp == 0), F.lit(1.0)).otherwise(
        2.0 * (tp * tn - fn * fp) / ((tp + fn) * (fn + tn) + (tp + fp) * (fp + tn)))
    norm = (F.col("ha") + F.col("hb")) / 2
    nmi = (F.when((F.col("ka") == 1) & (F.col("kb") == 1), F.lit(1.0))
            .when(F.col("mi") == 0, F.lit(0.0))
            .otherwise(F.greatest(F.col("mi"), F.lit(0.0)) / norm))
    return j.select(*keys, n.cast("bigint").alias("points"), ari.alias("ari"), nmi.alias("nmi"))
