"""Cleaning jobs over the stored flow partitions: timeline, diagnostics, class balance,
state counts, label-conflict groups and the leakage-key comparison.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the Parquet tables.
The SQL constants state the same results in plain SQL over tables named ``flow_train`` and
``flow_test``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowaudit.operators.cleaning import (
    CleanResult, clean_pair, drop_duplicate_rows, label_conflict_groups as conflict_groups,
    normalized_train, validate_partition,
)
from flowaudit.plans.publish import write_frame
from flowaudit.sources.tables import read_pair
from flowaudit.spec import FLOW_SPEC, TableSpec


def load_clean(spark: SparkSession, root: str, key: str = "full_row", spec: TableSpec = FLOW_SPEC,
               validate: bool = True) -> CleanResult:
    """Read both partitions, run the validation gate, then the six cleaning steps."""
    train, test = read_pair(spark, root)
    if validate:
        validate_partition(train, spec, "flow_train")
        validate_partition(test, spec, "flow_test")
    return clean_pair(train, test, spec, key)


TIMELINE_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("step_name", T.StringType()),
    T.StructField("partition", T.StringType()), T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()), T.StructField("rows_removed", T.LongType()),
])


def clean_partitions(spark: SparkSession, root: str, key: str = "full_row",
                     out_dir: str | None = None) -> DataFrame:
    """Row-count timeline of the six cleaning steps; optionally writes the cleaned tables.

    With ``out_dir`` the cleaned train and test (41 kept columns, canonical order) are written
    as Parquet under ``out_dir/cleaned_train`` and ``out_dir/cleaned_test``.
    """
    res = load_clean(spark, root, key)
    if out_dir is not None:
        write_frame(res.train.select(*res.spec.kept), f"{out_dir}/cleaned_train")
        write_frame(res.test.select(*res.spec.kept), f"{out_dir}/cleaned_test")
    return spark.createDataFrame(res.timeline_rows(), TIMELINE_SCHEMA)


DIAGNOSTIC_NAMES: tuple[str, ...] = (
    "train_rows_raw", "test_rows_raw", "service_dash_train", "service_dash_test",
    "train_duplicates_dropped", "train_rows_final", "test_internal_duplicates",
    "test_leakage_rows_dropped", "test_rows_final", "test_contradictory_rows",
    "test_contradictory_share_of_retained", "train_label_conflict_groups", "train_label_conflict_rows",
)


def cleaning_diagnostics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One (name, value) row per scalar diagnostic of cleaning with key full_row."""
    res = load_clean(spark, root, "full_row")
    c = res.counts()
    rows = [(n, float(c[n])) for n in DIAGNOSTIC_NAMES]
    df = spark.createDataFrame(rows, "name string, value double")
    if out_dir is not None:
        write_frame(df, f"{out_dir}/cleaning_metrics")
    return df


def class_balance_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Rows per attack category in raw/cleaned train and test, ranked by cleaned-train rows."""
    res = load_clean(spark, root, "full_row")
    label = res.spec.label_column
    tagged = (res.train_raw.select(F.col(label), F.lit("train_before").alias("state"))
              .unionByName(res.train.select(F.col(label), F.lit("train_after").alias("state")))
              .unionByName(res.test_raw.select(F.col(label), F.lit("test_before").alias("state")))
              .unionByName(res.test.select(F.col(label), F.lit("test_after").alias("state"))))
    counts = tagged.groupBy(label).agg(
        *[F.count_if(F.col("state") == s).alias(s)
          for s in ("train_before", "train_after", "test_before", "test_after")])
    # One row per category: the window runs over a table as small as the class list.
    order = Window.orderBy(F.col("train_after").desc(), F.col(label).asc())
    return (counts.withColumn("rank", F.row_number().over(order))
                  .select(F.col(label).alias("attack_cat"), "train_before", "train_after",
                          "test_before", "test_after", "rank"))


def state_counts_dedupe(spark: SparkSession, root: str, state_col: str = "state") -> DataFrame:
    """Training rows per connection state before and after exact-duplicate removal."""
    train_raw, _ = read_pair(spark, root)
    spec = FLOW_SPEC
    before = normalized_train(train_raw, spec)
    after = drop_duplicate_rows(before, spec.kept, spec.id_column)
    tagged = (before.select(state_col, F.lit(True).alias("is_before"))
              .unionByName(after.select(state_col, F.lit(False).alias("is_before"))))
    return (tagged.groupBy(state_col)
                  .agg(F.count_if("is_before").alias("rows_before"),
                       F.count_if(~F.col("is_before")).alias("rows_after"))
                  .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
                  .select(F.col(state_col).alias("state"), "rows_before", "rows_after", "removed"))


def label_conflict_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every feature combination of cleaned train with 2+ categories, one row per category."""
    res = load_clean(spark, root, "full_row")
    spec = res.spec
    label, feats = spec.label_column, spec.features
    per_label = res.train.groupBy(*feats, label).agg(
        F.count(F.lit(1)).alias("rows"), F.min(spec.id_column).alias("min_id"))
    grp = Window.partitionBy(*feats)
    return (per_label
            .withColumn("n_labels", F.count(F.lit(1)).over(grp))
            .where(F.col("n_labels") > 1)
            .withColumn("group_rows", F.sum("rows").over(grp))
            .withColumn("group_id", F.min("min_id").over(grp))
            .select("group_id", F.col(label).alias("attack_cat"), "rows", "group_rows"))


def leakage_key_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Removed, retained and contradictory test rows under both comparison keys."""
    rows, full = [], load_clean(spark, root, "full_row")
    for res in (full, full.with_key("features_only")):
        c = res.counts()
        rows.append((res.key_name, c["test_leakage_rows_dropped"], c["test_rows_final"],
                     c["test_contradictory_rows"], float(c["test_contradictory_share_of_retained"])))
        res.test.unpersist()
    full.release()
    return spark.createDataFrame(
        rows, "comparison_key string, removed bigint, retained bigint, contradictory bigint, "
              "contradictory_share double")


def conflict_summary(res: CleanResult) -> DataFrame:
    """Number of conflicting combinations and rows in them, as a one-row frame."""
    spec = res.spec
    return conflict_groups(res.train, spec.features, spec.label_column).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("rows").alias("rows"))


# ---------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over tables flow_train and flow_test.

def _norm_select(spec: TableSpec, table: str) -> str:
    cols = []
    for c in spec.kept:
        if c == spec.service_column:
            cols.append(f"CASE WHEN {c} = '-' THEN 'none' ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"SELECT id, {', '.join(cols)} FROM {table}"


def _match(cols: list[str], a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


_KEPT = ", ".join(FLOW_SPEC.kept)
_FEATS = ", ".join(FLOW_SPEC.features)

_CLEAN_CTES = f"""
tr_norm AS ({_norm_select(FLOW_SPEC, 'flow_train')}),
te_norm AS ({_norm_select(FLOW_SPEC, 'flow_test')}),
tr AS (SELECT min(id) AS id, {_KEPT} FROM tr_norm GROUP BY ALL),
te AS (SELECT * FROM te_norm n WHERE NOT EXISTS (SELECT 1 FROM tr WHERE {_match(FLOW_SPEC.kept, 'tr', 'n')})),
te_fo AS (SELECT * FROM te_norm n WHERE NOT EXISTS (SELECT 1 FROM tr WHERE {_match(FLOW_SPEC.features, 'tr', 'n')})),
contra AS (SELECT count(*) AS n FROM te n WHERE EXISTS (SELECT 1 FROM tr WHERE {_match(FLOW_SPEC.features, 'tr', 'n')})),
conf AS (SELECT count(*) AS groups, coalesce(sum(rows), 0) AS rows FROM (
    SELECT count(DISTINCT attack_cat) AS nl, count(*) AS rows FROM tr GROUP BY {_FEATS}) WHERE nl > 1),
c AS (SELECT (SELECT count(*) FROM flow_train) AS trn, (SELECT count(*) FROM flow_test) AS ten,
             (SELECT count(*) FROM tr) AS trf, (SELECT count(*) FROM te) AS tef,
             (SELECT count(*) FROM te_fo) AS tef_fo,
             (SELECT count(*) FROM (SELECT DISTINCT {_KEPT} FROM te_norm)) AS ted)
"""

CLEAN_PARTITIONS_SQL = f"""
WITH {_CLEAN_CTES}
SELECT step, step_name, partition, rows_before, rows_after, rows_before - rows_after AS rows_removed FROM (
  SELECT 1 AS step, 'drop_unused_columns' AS step_name, 'train' AS partition, trn AS rows_before, trn AS rows_after FROM c
  UNION ALL SELECT 1, 'drop_unused_columns', 'test', ten, ten FROM c
  UNION ALL SELECT 2, 'normalize_service', 'train', trn, trn FROM c
  UNION ALL SELECT 2, 'normalize_service', 'test', ten, ten FROM c
  UNION ALL SELECT 3, 'drop_train_duplicates', 'train', trn, trf FROM c
  UNION ALL SELECT 4, 'count_test_internal_duplicates', 'test', ten, ten FROM c
  UNION ALL SELECT 5, 'drop_test_leakage', 'test', ten, tef FROM c
  UNION ALL SELECT 6, 'count_label_conflicts', 'train', trf, trf FROM c
) t
"""

CLEANING_DIAGNOSTICS_SQL = f"""
WITH {_CLEAN_CTES},
d AS (SELECT
  (SELECT count(*) FROM flow_train WHERE service = '-') AS dtr,
  (SELECT count(*) FROM flow_test WHERE service = '-') AS dte)
SELECT name, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'train_rows_raw' AS name, trn AS value FROM c
  UNION ALL SELECT 'test_rows_raw', ten FROM c
  UNION ALL SELECT 'service_dash_train', dtr FROM d
  UNION ALL SELECT 'service_dash_test', dte FROM d
  UNION ALL SELECT 'train_duplicates_dropped', trn - trf FROM c
  UNION ALL SELECT 'train_rows_final', trf FROM c
  UNION ALL SELECT 'test_internal_duplicates', ten - ted FROM c
  UNION ALL SELECT 'test_leakage_rows_dropped', ten - tef FROM c
  UNION ALL SELECT 'test_rows_final', tef FROM c
  UNION ALL SELECT 'test_contradictory_rows', n FROM contra
  UNION ALL SELECT 'test_contradictory_share_of_retained',
     CASE WHEN tef = 0 THEN 0 ELSE n::DOUBLE / tef END FROM contra, c
  UNION ALL SELECT 'train_label_conflict_groups', groups FROM conf
  UNION ALL SELECT 'train_label_conflict_rows', rows FROM conf
) t
"""

CLASS_BALANCE_BEFORE_AFTER_SQL = f"""
WITH {_CLEAN_CTES},
tagged AS (
  SELECT attack_cat, 'trb' AS s FROM flow_train UNION ALL SELECT attack_cat, 'tra' FROM tr
  UNION ALL SELECT attack_cat, 'teb' FROM flow_test UNION ALL SELECT attack_cat, 'tea' FROM te),
agg AS (SELECT attack_cat, count(*) FILTER (WHERE s = 'trb') AS train_before,
          count(*) FILTER (WHERE s = 'tra') AS train_after,
          count(*) FILTER (WHERE s = 'teb') AS test_before,
          count(*) FILTER (WHERE s = 'tea') AS test_after FROM tagged GROUP BY attack_cat)
SELECT *, CAST(row_number() OVER (ORDER BY train_after DESC, attack_cat ASC) AS INTEGER) AS rank FROM agg
"""

STATE_COUNTS_DEDUPE_SQL = f"""
WITH tr_norm AS ({_norm_select(FLOW_SPEC, 'flow_train')}),
tr AS (SELECT DISTINCT {_KEPT} FROM tr_norm),
b AS (SELECT state, count(*) AS n FROM tr_norm GROUP BY state),
a AS (SELECT state, count(*) AS n FROM tr GROUP BY state)
SELECT b.state, b.n AS rows_before, coalesce(a.n, 0) AS rows_after, b.n - coalesce(a.n, 0) AS removed
FROM b LEFT JOIN a ON a.state IS NOT DISTINCT FROM b.state
"""

LABEL_CONFLICT_GROUPS_SQL = f"""
WITH {_CLEAN_CTES},
pl AS (SELECT {_FEATS}, attack_cat, count(*) AS rows, min(id) AS min_id FROM tr GROUP BY ALL),
w AS (SELECT *, count(*) OVER g AS nl, sum(rows) OVER g AS group_rows, min(min_id) OVER g AS group_id
      FROM pl WINDOW g AS (PARTITION BY {_FEATS}))
SELECT group_id, attack_cat, rows, CAST(group_rows AS BIGINT) AS group_rows FROM w WHERE nl > 1
"""

LEAKAGE_KEY_COMPARISON_SQL = f"""
WITH {_CLEAN_CTES},
contra_fo AS (SELECT count(*) AS n FROM te_fo n WHERE EXISTS (SELECT 1 FROM tr WHERE {_match(FLOW_SPEC.features, 'tr', 'n')}))
SELECT 'full_row' AS comparison_key, ten - tef AS removed, tef AS retained, n AS contradictory,
       CASE WHEN tef = 0 THEN 0 ELSE n::DOUBLE / tef END AS contradictory_share FROM c, contra
UNION ALL
SELECT 'features_only', ten - tef_fo, tef_fo, n, CASE WHEN tef_fo = 0 THEN 0 ELSE n::DOUBLE / tef_fo END
FROM c, contra_fo
"""
