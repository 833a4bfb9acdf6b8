"""Principal component jobs over the prepared training matrix of each variant: explained
variance, top loadings, the two leading scores of every flow, and variance by column block.

Each job takes ``(spark, root)`` where ``root`` holds the Parquet tables; the matrix is the
one of :func:`flowaudit.plans.feature_jobs.feature_matrix`, fitted on cleaned train.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.operators import features as fx
from flowaudit.operators import reduction as rd
from flowaudit.plans import feature_jobs as fj

TOP_COMPONENTS = 10
TOP_LOADINGS = 15
TARGET_SHARE = 0.9


def _fits(spark: SparkSession, root: str) -> dict:
    """Per variant: design names and blocks, the training matrix, its means, eigenpairs."""
    spec, res, preps = fj.fitted_preparation(spark, root)
    out = {}
    for v, prep in preps.items():
        names = prep.names()
        train = fx.transform(res.train, prep, [spec.id_column])
        n, mean, cov = rd.covariance(train, len(names))
        vals, vecs = rd.components(cov)
        out[v] = {"names": names, "train": train, "mean": mean, "cov": cov, "vals": vals, "vecs": vecs}
    return out


def pca_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """(variant, component, explained_variance, ratio, cumulative, components_for_90)."""
    rows = []
    for v, f in _fits(spark, root).items():
        vals = np.clip(f["vals"], 0.0, None)
        ratio = vals / vals.sum()
        cum = np.cumsum(ratio)
        need = int(np.flatnonzero(cum >= TARGET_SHARE - 1e-12)[0]) + 1
        rows += [(v, i + 1, float(f["vals"][i]), float(ratio[i]), float(cum[i]), need) for i in range(len(vals))]
    return spark.createDataFrame(rows, "variant string, component int, explained_variance double, "
                                       "ratio double, cumulative double, components_for_90 int")


def pca_top_loadings(spark: SparkSession, root: str, components: int = TOP_COMPONENTS,
                     top: int = TOP_LOADINGS) -> DataFrame:
    """Largest |loading| features of each leading component, ties by design position."""
    rows = []
    for v, f in _fits(spark, root).items():
        for c, vec in enumerate(f["vecs"][:components]):
            order = sorted(range(len(vec)), key=lambda j: (-abs(vec[j]), j))[:top]
            rows += [(v, c + 1, r + 1, f["names"][j][0], float(vec[j])) for r, j in enumerate(order)]
    return spark.createDataFrame(rows, "variant string, component int, rank int, feature_name string, loading double")


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """(variant, id, pc1, pc2) for every prepared cleaned-train flow."""
    frames = []
    for v, f in _fits(spark, root).items():
        frames.append(f["train"].select(
            F.lit(v).alias("variant"), "id",
            rd.dot("features", f["vecs"][0], f["mean"]).alias("pc1"),
            rd.dot("features", f["vecs"][1], f["mean"]).alias("pc2")))
    return reduce(DataFrame.unionByName, frames)


def variance_share_by_block(spark: SparkSession, root: str) -> DataFrame:
    """Per block: column count, summed sample variance, its share, and the block's share of the
    squared loadings of components 1 and 2."""
    rows = []
    for v, f in _fits(spark, root).items():
        var = np.diag(f["cov"])
        total = var.sum()
        lead = (f["vecs"][0] ** 2 + f["vecs"][1] ** 2) / 2
        for block in ("categorical", "skewed", "numeric"):
            idx = [j for j, (_, b) in enumerate(f["names"]) if b == block]
            if idx:
                rows.append((v, block, len(idx), float(var[idx].sum()), float(var[idx].sum() / total),
                             float(lead[idx].sum())))
    return spark.createDataFrame(rows, "variant string, block string, columns int, variance double, "
                                       "share double, loading_share double")

