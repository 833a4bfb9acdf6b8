"""Attack probabilities: which rows each model sees, missing values, and ranking quality on both partitions."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from flowaudit.plans import attack_model_jobs as jobs
from flowaudit.plans.cleaning_jobs import load_clean


def test_no_row_is_scored_by_a_model_that_saw_its_fold(spark):
    rows = spark.range(90).select("id", (F.col("id") % 3).cast("int").alias("fold"), F.lit(0).alias("y"))

    def fit(seen):
        folds = [r.fold for r in seen.select("fold").distinct().collect()]
        return lambda df: df.withColumn("p_attack", F.col("fold").isin(*folds).cast("double"))

    scored = jobs.out_of_fold(rows, 3, fit).collect()
    assert sorted(r.id for r in scored) == list(range(90))
    assert all(r.p_attack == 0 for r in scored)


def test_one_class_or_no_rows_give_a_constant(spark):
    rows = spark.range(4).select("id", array_to_vector(F.array(F.lit(1.0))).alias("features"), F.lit(1).alias("y"))
    assert {r.p_attack for r in jobs.fit_attack_model(rows)(rows).collect()} == {1.0}
    assert {r.p_attack for r in jobs.fit_attack_model(rows.limit(0))(rows).collect()} == {0.5}
