"""How much clusterings depend on the suspect column pair: scores with it against scores without it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.operators.class_metrics import class_text
from flowaudit.operators import cluster_metrics as cmx
from flowaudit.operators import neighbours
from flowaudit.session import require_checkpoint_dir
from flowaudit.sources.tables import read_table

KEYS = ["study_id", "variant", "method"]
SCORES = ["clusters", "noise_fraction", "silhouette", "calinski_harabasz", "davies_bouldin", "ari", "nmi"]


def variant_deltas(labelled: DataFrame) -> DataFrame:
    """(study_id, method, score, with_ttl, without_ttl, delta) from one row per labelled point.

    ``labelled`` has study_id, variant, method, point_id, cluster, category and vec. ``delta`` is the score
    without the column pair minus the score with it. A variant that was not run, or whose labelling has no
    such score (all noise, a single cluster), leaves its value and the delta null.
    """
    clear = labelled.where(F.col("cluster") != cmx.NOISE)
    scores = (cmx.sizes(labelled, KEYS).select(*KEYS, "clusters", "noise_fraction").distinct()
              .join(neighbours.silhouette(clear, KEYS, "point_id", "vec", "cluster").select(*KEYS, "silhouette"), KEYS, "left")
              .join(cmx.internal_scores(labelled, KEYS, "point_id").drop("clusters", "inertia"), KEYS, "left")
              .join(cmx.agreement(labelled, KEYS, "cluster", "category").drop("points"), KEYS, "left"))
    long = scores.select(*KEYS, *[F.col(c).cast("double") for c in SCORES]).unpivot(KEYS, SCORES, "score", "value")
    sides = [F.max(F.when(F.col("variant") == v, F.col("value"))).alias(v) for v in ("with_ttl", "without_ttl")]
    return (long.groupBy("study_id", "method", "score").agg(*sides)
            .withColumn("delta", F.col("without_ttl") - F.col("with_ttl")))


def labelled_points(spark: SparkSession, root: str) -> DataFrame:
    """Every stored label of every study with its point.

    Labels take so little room on disk that Spark would send them all to every executor by way of the driver, where
    they are many times as large; so the join is by sorting.
    """
    points = read_table(spark, root, "variant_points").select(
        "point_id", "study_id", "variant", class_text("attack_cat").alias("category"), F.col("coords").alias("vec"))
    labels = read_table(spark, root, "variant_labels").select("point_id", "method", "cluster")
    return labels.hint("merge").join(points, "point_id")


def method_variant_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Every clustering score of every stored study and method, with and without the suspect column pair."""
    require_checkpoint_dir(spark)
    return variant_deltas(labelled_points(spark, root).checkpoint())
