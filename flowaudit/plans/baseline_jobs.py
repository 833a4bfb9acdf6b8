"""Predictions without a model, as the floor that every trained model has to beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.plans.cleaning_jobs import load_clean
from flowaudit.spec import VARIANTS

SEED = 42


def draw_by_priors(rows: DataFrame, counts: dict[str, int], keys: list[str], seed: int = SEED) -> DataFrame:
    """Add ``pred_cat``: per row a class drawn with probability in proportion to its count.

    The draw is a seeded hash of ``keys``, so a row keeps its class however the data is partitioned.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(max(1, sum(counts.values()))))
    below, pick = 0, F.when(F.lit(False), F.lit(""))
    for category in sorted(counts):
        below += counts[category]
        pick = pick.when(draw < below, F.lit(category))
    return rows.withColumn("pred_cat", pick)


def dummy_baseline(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """(variant, id, pred_cat): a random category for every cleaned test flow, by cleaned train's shares."""
    res = load_clean(spark, root, "full_row")
    label = res.spec.label_column
    counts = {r[label]: r["count"] for r in res.train.groupBy(label).count().collect()}
    flows = res.test.select(F.explode(F.array(*map(F.lit, VARIANTS))).alias("variant"), "id")
    return draw_by_priors(flows, counts, ["variant", "id"], seed)
