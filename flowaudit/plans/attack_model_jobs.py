"""Attack probabilities from boosted trees: out-of-fold for a training sample, and for cleaned test.

The model learns from the stratified sample of cleaned train, whose size is a parameter of the sampling
job, so fitting costs the same however large the tables are. Scoring covers every row it is asked for and
is one projection. The scores have the columns that the threshold sweep and the curves read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.operators import features as fx
from flowaudit.plans.feature_jobs import fitted_preparation
from flowaudit.plans.sampling_jobs import FOLDS, stratified_folds
from flowaudit.session import require_checkpoint_dir

ROUNDS = 150
STEP = 0.3
SEED = 42

Scorer = Callable[[DataFrame], DataFrame]


def is_attack(category: Column) -> Column:
    return (F.lower(F.regexp_replace(category, r"^\s+|\s+$", "")) != "normal").cast("int")


def fit_attack_model(rows: DataFrame, rounds: int = ROUNDS, seed: int = SEED) -> Scorer:
    """Fit on (id, features, y) and return what adds ``p_attack`` to rows with features.

    A tenth of the rows, chosen by a hash of their id, tells when more rounds no longer help. Rows of a
    single class give that class's certainty, and no rows at all one half.
    """
    classes = [r.y for r in rows.select("y").distinct().collect()]  # at most two
    if len(classes) < 2:
        return lambda df: df.withColumn("p_attack", F.lit(float(classes[0]) if classes else 0.5))
    trees = GBTClassifier(featuresCol="features", labelCol="y", maxIter=rounds, stepSize=STEP, seed=seed,
                          validationIndicatorCol="watched")
    watched = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(10)) == 0
    model = trees.fit(rows.select("features", F.col("y").cast("double"), watched.alias("watched")))
    return lambda df: model.transform(df).withColumn("p_attack", vector_to_array("probability")[1])


def out_of_fold(rows: DataFrame, folds: int, fit: Callable[[DataFrame], Scorer] = fit_attack_model) -> DataFrame:
    """Score each fold of (id, fold, features, y) by a model fitted on the other folds only."""
    return reduce(DataFrame.unionByName, [
        fit(rows.where(F.col("fold") != f))(rows.where(F.col("fold") == f)).select("id", "fold", "y", "p_attack")
        for f in range(folds)])


def _designs(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Per variant the sampled training rows with their folds, written once, and all rows of cleaned test."""
    spec, clean, preps = fitted_preparation(spark, root)
    require_checkpoint_dir(spark)
    sampled = clean.train.join(stratified_folds(spark, root), spec.id_column)

    def design(df: DataFrame, prep: fx.FittedPrep, *keep: str) -> DataFrame:
        rows = fx.transform(fx.with_gaps_filled(df, prep).withColumn("y", is_attack(F.col(spec.label_column))),
                            prep, [spec.id_column, "y", *keep])
        return rows.withColumn("features", array_to_vector("features"))

    return ({v: design(sampled, p, "fold").checkpoint() for v, p in preps.items()},
            {v: design(clean.test, p) for v, p in preps.items()})


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """(variant, id, fold, y, p_attack) for every sampled training flow, by a model that never saw its fold."""
    train, _ = _designs(spark, root)
    return reduce(DataFrame.unionByName, [
        out_of_fold(rows, FOLDS).select(F.lit(v).alias("variant"), "id", "fold", "y", "p_attack")
        for v, rows in train.items()])


def binary_attack_scores(spark: SparkSession, root: str) -> DataFrame:
    """(variant, id, y, p_attack) for every flow of cleaned test, by a model of the whole training sample."""
    train, test = _designs(spark, root)
    return reduce(DataFrame.unionByName, [
        fit_attack_model(rows)(test[v]).select(F.lit(v).alias("variant"), "id", "y", "p_attack")
        for v, rows in train.items()])
