"""Multiclass scores from (true, predicted) label columns, per scoring pass.

Everything derives from one aggregate: the confusion cells ``(pass, true, pred) -> rows``, at
most classes² rows per pass however many predictions there are. Per-class precision, recall
and F1, the overall scores and the dense confusion table are small joins and windows on it.
A null prediction is wrong and counts toward no predicted class; any 0/0 is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NONE_CLASS = "(none)"


def class_text(col: str):
    """Class text used for matching: surrounding white space trimmed, lower-cased."""
    return F.lower(F.trim(F.col(col), F.lit(" \t\n\r\x0b\x0c")))


def confusion_cells(df: DataFrame, keys: list[str], true_col: str = "y", pred_col: str = "yhat") -> DataFrame:
    """(keys, y, yhat, rows): one partial-aggregated count per observed cell."""
    return df.groupBy(*keys, F.col(true_col).alias("y"), F.col(pred_col).alias("yhat")).agg(
        F.count(F.lit(1)).alias("rows"))


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def per_class(cells: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, class, tp, true_n, pred_n, precision, recall, f1) over the union of classes."""
    t = cells.groupBy(*keys, F.col("y").alias("class")).agg(
        F.sum("rows").alias("true_n"),
        F.sum(F.when(F.col("y") == F.col("yhat"), F.col("rows")).otherwise(0)).alias("tp"))
    p = (cells.where(F.col("yhat").isNotNull())
              .groupBy(*keys, F.col("yhat").alias("class")).agg(F.sum("rows").alias("pred_n")))
    j = t.join(p, on=[*keys, "class"], how="full_outer")
    j = j.select(*keys, "class", F.coalesce("tp", F.lit(0)).alias("tp"),
                 F.coalesce("true_n", F.lit(0)).alias("true_n"),
                 F.coalesce("pred_n", F.lit(0)).alias("pred_n"))
    prec = _safe_div(F.col("tp"), F.col("pred_n"))
    rec = _safe_div(F.col("tp"), F.col("true_n"))
    j = j.withColumn("precision", prec).withColumn("recall", rec)
    return j.withColumn("f1", F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0))
                        .otherwise(2 * F.col("precision") * F.col("recall")
                                   / (F.col("precision") + F.col("recall"))))


def overall(pc: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, rows, accuracy, balanced_accuracy, macro_f1, weighted_f1, macro_precision, macro_recall)."""
    agg = pc.groupBy(*keys).agg(
        F.sum("true_n").alias("rows"),
        F.sum("tp").alias("correct"),
        F.avg(F.when(F.col("true_n") > 0, F.col("recall"))).alias("balanced_accuracy"),
        F.avg("f1").alias("macro_f1"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.sum(F.col("f1") * F.col("true_n")).alias("wf1"),
        F.sum(F.col("precision") * F.col("true_n")).alias("wp"),
        F.sum(F.col("recall") * F.col("true_n")).alias("wr"),
    )
    rows = F.col("rows")
    return agg.select(
        *keys, rows.cast("bigint").alias("rows"),
        _safe_div(F.col("correct"), rows).alias("accuracy"),
        F.coalesce("balanced_accuracy", F.lit(0.0)).alias("balanced_accuracy"),
        F.col("macro_f1"),
        _safe_div(F.col("wf1"), rows).alias("weighted_f1"),
        F.col("macro_precision"), F.col("macro_recall"),
        _safe_div(F.col("wp"), rows).alias("weighted_precision"),
        _safe_div(F.col("wr"), rows).alias("weighted_recall"),
    )


def report(pc: DataFrame, ov: DataFrame, keys: list[str]) -> DataFrame:
    """Class rows then 'accuracy', 'macro avg' and 'weighted avg' rows, like a text report."""
    classes = pc.select(*keys, F.col("class").alias("row_name"), "precision", "recall", "f1",
                        F.col("true_n").cast("bigint").alias("support"))
    acc = ov.select(*keys, F.lit("accuracy").alias("row_name"), F.col("accuracy").alias("precision"),
                    F.col("accuracy").alias("recall"), F.col("accuracy").alias("f1"),
                    F.col("rows").alias("support"))
    mac = ov.select(*keys, F.lit("macro avg").alias("row_name"), F.col("macro_precision").alias("precision"),
                    F.col("macro_recall").alias("recall"), F.col("macro_f1").alias("f1"),
                    F.col("rows").alias("support"))
    wei = ov.select(*keys, F.lit("weighted avg").alias("row_name"),
                    F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
                    F.col("weighted_f1").alias("f1"), F.col("rows").alias("support"))
    return classes.unionByName(acc).unionByName(mac).unionByName(wei)


def dense_confusion(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Full grid of (true class, predicted class) per pass, zero cells included, row shares.

    Grid rows: the union of true and predicted classes; grid columns: the same plus
    ``(none)`` when the pass has a null prediction. Both sides are per-pass class lists, so the
    grid is classes² rows per pass, built by exploding the pass's class array.
    """
    cls = (cells.select(*keys, F.col("y").alias("c"))
                .unionByName(cells.where(F.col("yhat").isNotNull()).select(*keys, F.col("yhat").alias("c")))
                .groupBy(*keys).agg(F.array_sort(F.collect_set("c")).alias("classes")))
    has_none = cells.groupBy(*keys).agg(F.max(F.col("yhat").isNull()).alias("has_none"))
    grid = (cls.join(has_none, on=keys)
               .withColumn("pred_classes", F.when(F.col("has_none"),
                                                  F.concat("classes", F.array(F.lit(NONE_CLASS))))
                           .otherwise(F.col("classes")))
               .select(*keys, F.explode("classes").alias("true_class"), "pred_classes")
               .select(*keys, "true_class", F.explode("pred_classes").alias("pred_class")))
    obs = cells.select(*keys, F.col("y").alias("true_class"),
                       F.coalesce(F.col("yhat"), F.lit(NONE_CLASS)).alias("pred_class"), "rows")
    dense = (grid.join(obs, on=[*keys, "true_class", "pred_class"], how="left")
                 .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint")))
    tot = F.sum("rows").over(Window.partitionBy(*keys, "true_class"))
    return dense.withColumn("row_share", _safe_div(F.col("rows"), tot))
