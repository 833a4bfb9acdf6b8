"""Feature preparation jobs: rare-category levels and report, the design columns of each
variant, the prepared matrices of cleaned train and test, and their checks.

Each job takes ``(spark, root)`` where ``root`` holds the Parquet tables. Everything is fitted
on cleaned train only and applied to both partitions. With ``out_dir``, ``feature_matrix``
stores the fitted parameters and the matrices per variant so reduction, clustering and model
jobs read them instead of preparing again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.operators import features as fx
from flowaudit.plans.cleaning_jobs import _CLEAN_CTES, load_clean
from flowaudit.plans.ingest_jobs import roles_spec
from flowaudit.spec import VARIANTS, TableSpec


def _levels(spec: TableSpec, train: DataFrame) -> DataFrame:
    return fx.category_levels(train, spec.categorical, fx.RARE_THRESHOLD)


def rare_category_levels(spark: SparkSession, root: str) -> DataFrame:
    """Rows, share and frequent flag of every non-null categorical value of cleaned train."""
    spec = roles_spec(spark, root)
    levels = _levels(spec, load_clean(spark, root, "full_row", spec).train)
    if levels.where(F.col("frequent") & (F.col("value") == fx.OTHER)).limit(1).count():
        raise fx.FitError(f"'{fx.OTHER}' is itself a frequent value; it cannot name the rare group")
    return levels


def rare_category_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per non-frequent categorical value in cleaned train and cleaned test."""
    spec = roles_spec(spark, root)
    res = load_clean(spark, root, "full_row", spec)
    frequent = _levels(spec, res.train).where("frequent").select("column_name", "value")
    parts = [fx.long_values(df, spec.categorical).withColumn("partition", F.lit(p))
             for p, df in (("train", res.train), ("test", res.test))]
    cells = reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull())
    rare = cells.join(F.broadcast(frequent), ["column_name", "value"], "left_anti")
    return rare.groupBy("partition", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def fitted_preparation(spark: SparkSession, root: str):
    """The table spec, the cleaned pair, and the preparation of each variant fitted on cleaned train."""
    spec = roles_spec(spark, root)
    res = load_clean(spark, root, "full_row", spec)
    levels = _levels(spec, res.train)
    preps = {}
    for v in VARIANTS:
        used = set(spec.variant_features(v))
        preps[v] = fx.fit(res.train, [c for c in spec.categorical if c in used],
                          [c for c in spec.skewed if c in used], [c for c in spec.numeric if c in used], levels)
    return spec, res, preps


def design_columns(spark: SparkSession, root: str) -> DataFrame:
    """(variant, position, feature_name, block) of each fitted design matrix."""
    _, _, preps = fitted_preparation(spark, root)
    rows = [(v, i + 1, name, block) for v, p in preps.items() for i, (name, block) in enumerate(p.names())]
    return spark.createDataFrame(rows, "variant string, position int, feature_name string, block string")


def feature_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """(variant, partition, id, features) for usable rows of cleaned train and test.

    With ``out_dir``: ``out_dir/params`` holds the fitted levels, means and sds per variant and
    ``out_dir/matrix`` the matrices, partitioned by variant and partition.
    """
    spec, res, preps = fitted_preparation(spark, root)
    frames = [fx.transform(df, prep, [spec.id_column]).select(
        F.lit(v).alias("variant"), F.lit(p).alias("partition"), spec.id_column, "features")
        for v, prep in preps.items() for p, df in (("train", res.train), ("test", res.test))]
    matrix = reduce(DataFrame.unionByName, frames)
    if out_dir is not None:
        params = spark.createDataFrame(
            [(v, *r) for v, prep in preps.items() for r in prep.param_rows()],
            "variant string, kind string, column_name string, value string, number double")
        params.write.mode("overwrite").parquet(f"{out_dir}/params")
        matrix.write.mode("overwrite").partitionBy("variant", "partition").parquet(f"{out_dir}/matrix")
        matrix = spark.read.parquet(f"{out_dir}/matrix").select("variant", "partition", spec.id_column, "features")
    return matrix


def design_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept, dropped, width and non-finite cells of every prepared matrix."""
    spec, res, preps = fitted_preparation(spark, root)
    inputs = {"train": res.train.count(), "test": res.test.count()}
    out = []
    for v, prep in preps.items():
        width = len(prep.names())
        for p, df in (("train", res.train), ("test", res.test)):
            m = fx.transform(df, prep, [spec.id_column])
            bad = F.aggregate("features", F.lit(0).cast("bigint"),
                              lambda acc, x: acc + (F.isnan(x) | (F.abs(x) == float("inf"))).cast("bigint"))
            agg = m.agg(F.count(F.lit(1)).alias("rows"), F.sum(bad).alias("nf"),
                        F.count_if(F.size("features") != width).alias("short"))
            out.append(agg.select(
                F.lit(v).alias("variant"), F.lit(p).alias("partition"),
                F.lit(inputs[p]).cast("bigint").alias("input_rows"), "rows",
                (F.lit(inputs[p]) - F.col("rows")).cast("bigint").alias("dropped_rows"),
                F.lit(width).alias("width"), F.coalesce("nf", F.lit(0)).cast("bigint").alias("non_finite_cells"),
                ((F.coalesce("nf", F.lit(0)) == 0) & (F.col("short") == 0)).alias("ok")))
    return reduce(DataFrame.unionByName, out)


# ---------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over flow_train and flow_test.

def _cells_sql(table: str, part: str = "") -> str:
    sel = f"'{part}' AS partition, " if part else ""
    return " UNION ALL ".join(f"SELECT {sel}'{c}' AS column_name, {c} AS value FROM {table}"
                              for c in ("proto", "service", "state"))


_LEVELS_CTE = f"""{_CLEAN_CTES},
n AS (SELECT count(*) AS total FROM tr),
lv AS (SELECT column_name, value, count(*) AS rows FROM ({_cells_sql('tr')}) WHERE value IS NOT NULL GROUP BY ALL),
levels AS (SELECT column_name, value, rows, rows / total AS share, rows * 100 >= total AS frequent FROM lv, n)"""

RARE_CATEGORY_LEVELS_SQL = f"WITH {_LEVELS_CTE} SELECT * FROM levels"

RARE_CATEGORY_REPORT_SQL = f"""WITH {_LEVELS_CTE},
cells AS ({_cells_sql('tr', 'train')} UNION ALL {_cells_sql('te', 'test')})
SELECT partition, column_name, value, count(*) AS rows FROM cells c
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM levels l WHERE l.frequent AND l.column_name = c.column_name AND l.value = c.value)
GROUP BY ALL"""
