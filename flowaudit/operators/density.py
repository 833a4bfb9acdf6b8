"""Density clustering on Spark: radius choice from the k-distance knee, core points from neighbour
counts, and clusters as connected components of the core points within the radius of each other.

Connected components use min-label propagation with pointer jumping (each round a node takes
the smallest label among itself and its neighbours, then the label of that label), which
converges in a number of rounds logarithmic in the component diameter in practice. Lineage is
cut every round, as the labels are written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowaudit.operators import neighbours
from flowaudit.session import written


def knee_eps(kdist: DataFrame, keys: list[str], value: str = "kdist") -> DataFrame:
    """Pick a radius per group from its sorted k-distance curve: (keys, points, eps, rule).

    Positions 0..m-1 of the ascending curve are scaled to [0, 1] on both axes; the knee is the
    point farthest from the chord between first and last point (first position on ties): rule
    'chord'. A flat curve takes the median ('degenerate_flat_curve'); a radius <= 0 is replaced by
    the smallest positive value ('degenerate_zero_knee') or 0 when none is positive
    ('no_positive_distance').
    """
    w = Window.partitionBy(*keys).orderBy(value)
    g = Window.partitionBy(*keys)
    c = (kdist.withColumn("pos", F.row_number().over(w) - 1)
              .withColumn("m", F.count(F.lit(1)).over(g))
              .withColumn("first", F.min(value).over(g))
              .withColumn("last", F.max(value).over(g)))
    x = F.when(F.col("m") > 1, F.col("pos") / (F.col("m") - 1)).otherwise(F.lit(0.0))
    y = F.when(F.col("last") > F.col("first"),
               (F.col(value) - F.col("first")) / (F.col("last") - F.col("first"))).otherwise(F.lit(0.0))
    c = c.withColumn("perp", F.abs(x - y))
    summary = c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.first("first").alias("first"), F.first("last").alias("last"),
        F.max_by(F.struct(F.col("perp"), -F.col("pos"), F.col(value)), F.struct(F.col("perp"), -F.col("pos")))
         .getField(value).alias("knee"),
        F.percentile(value, 0.5).alias("median"),
        F.min(F.when(F.col(value) > 0, F.col(value))).alias("min_pos"))
    flat = F.col("last") == F.col("first")
    eps0 = F.when(flat, F.col("median")).otherwise(F.col("knee"))
    rule0 = F.when(flat, F.lit("degenerate_flat_curve")).otherwise(F.lit("chord"))
    eps = (F.when(eps0 > 0, eps0).when(F.col("min_pos").isNotNull(), F.col("min_pos")).otherwise(F.lit(0.0)))
    rule = (F.when(eps0 > 0, rule0).when(F.col("min_pos").isNotNull(), F.lit("degenerate_zero_knee"))
             .otherwise(F.lit("no_positive_distance")))
    return summary.select(*keys, "points", eps.alias("eps"), rule.alias("rule"))


def connected_components(edges: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, node, comp) with comp = the smallest node id of the node's component.

    ``edges`` has (keys, src, dst) and should hold both directions; ``nodes`` has (keys, node).
    Rounds go on until one changes no label.
    """
    e = written(edges.select(*keys, "src", "dst").distinct(), "component-edges")
    lab = written(nodes.select(*keys, "node", F.col("node").alias("comp")), "component-labels")
    while True:
        nb = (e.join(lab.select(*keys, F.col("node").alias("dst"), F.col("comp").alias("c")), on=[*keys, "dst"])
               .groupBy(*keys, F.col("src").alias("node")).agg(F.min("c").alias("c")))
        step = (lab.join(nb, on=[*keys, "node"], how="left")
                   .select(*keys, "node", F.least("comp", F.coalesce("c", "comp")).alias("comp")))
        jump = (step.join(step.select(*keys, F.col("node").alias("comp"), F.col("comp").alias("cc")),
                          on=[*keys, "comp"], how="left")
                    .join(lab.select(*keys, "node", F.col("comp").alias("old")), on=[*keys, "node"])
                    .select(*keys, "node", F.least("comp", F.coalesce("cc", "comp")).alias("comp"), "old"))
        # The round's labels are written to the checkpoint folder, so every round starts from a
        # short plan and a lost executor recomputes one round at most.
        jump = written(jump, "component-labels")
        changed = jump.where(F.col("comp") != F.col("old")).limit(1).count()
        lab = jump.drop("old")
        if changed == 0:
            return lab


def dbscan(points: DataFrame, keys: list[str]) -> DataFrame:
    """Density clusters of ``points`` (keys, id, vec, radius, min_samples): (keys, id, cluster, is_core).

    A point is core when at least min_samples points, itself included, lie within the radius. Core points within the
    radius of each other share a cluster; a border point joins the neighbouring cluster with the smallest number;
    everything else is noise (-1). Clusters are numbered 0.. per group in order of their smallest core id.

    Pairs within the radius can be far more than points. They are counted and joined to sets where they are found, and
    never kept.
    """
    pts = written(points.join(neighbours.count_within(points, keys), [*keys, "id"]).select(
        *keys, "id", "vec", "radius", (F.col("near") >= F.col("min_samples")).alias("is_core")), "density-points")
    core = pts.where("is_core")
    edges = written(neighbours.linking_edges(core, keys), "density-edges")
    both = edges.union(edges.select(*keys, "dst", "src"))
    comps = connected_components(both, core.select(*keys, F.col("id").alias("node")), keys)
    num = comps.select(*keys, "comp").distinct().withColumn(
        "cluster", (F.dense_rank().over(Window.partitionBy(*keys).orderBy("comp")) - 1).cast("int"))
    core_lab = comps.join(num, on=[*keys, "comp"]).select(*keys, F.col("node").alias("id"), "cluster")
    border = neighbours.least_within(pts.where("NOT is_core"), core.join(core_lab, [*keys, "id"]), keys, "cluster")
    return (pts.select(*keys, "id", "is_core").join(core_lab.union(border), [*keys, "id"], "left")
            .select(*keys, "id", F.coalesce("cluster", F.lit(-1)).alias("cluster"), "is_core"))
