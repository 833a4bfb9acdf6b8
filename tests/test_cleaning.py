from __future__ import annotations

import pytest
from pyspark.sql import types as T

from flowaudit.operators.cleaning import clean_pair, drop_leaking_rows
from flowaudit.plans import cleaning_jobs as cj
from flowaudit.spec import FLOW_SPEC

from conftest import assert_matches_sql

CASES = [
    ("clean_partitions", cj.CLEAN_PARTITIONS_SQL),
    ("cleaning_diagnostics", cj.CLEANING_DIAGNOSTICS_SQL),
    ("class_balance_before_after", cj.CLASS_BALANCE_BEFORE_AFTER_SQL),
    ("state_counts_dedupe", cj.STATE_COUNTS_DEDUPE_SQL),
    ("label_conflict_groups", cj.LABEL_CONFLICT_GROUPS_SQL),
    ("leakage_key_comparison", cj.LEAKAGE_KEY_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_cleaning_jobs_match_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(cj, name)(spark, sf001), sf001, sql)


def test_key_laws(spark, sf001):
    rows = {r.comparison_key: r for r in cj.leakage_key_comparison(spark, sf001).collect()}
    full, feat = rows["full_row"], rows["features_only"]
    assert full.removed + full.contradictory == feat.removed
    assert feat.contradictory == 0


def _frame(spark, rows):
    schema = T.StructType([T.StructField(c, T.LongType() if t == "bigint" else
                                         T.DoubleType() if t == "double" else T.StringType())
                           for c, t, _ in FLOW_SPEC.columns])
    return spark.createDataFrame(rows, schema)


def _row(i, **kw):
    base = {c: (0.0 if t == "double" else 0 if t == "bigint" else "x") for c, t, _ in FLOW_SPEC.columns}
    base.update(id=i, service="-", attack_cat="normal", label=0)
    base.update(kw)
    return tuple(base[c] for c in FLOW_SPEC.raw)


def test_null_nan_and_signed_zero_keys(spark):
    nan = float("nan")
    train = _frame(spark, [_row(1, dur=None), _row(2, dur=nan), _row(3, dur=0.0), _row(4, dur=nan)])
    test = _frame(spark, [_row(10, dur=None), _row(11, dur=nan), _row(12, dur=-0.0), _row(13, dur=5.0)])
    res = clean_pair(train, test)
    assert res.train.count() == 3  # the two NaN rows collapse
    assert sorted(r.id for r in res.train.collect()) == [1, 2, 3]
    assert [r.id for r in res.test.collect()] == [13]
    kept = drop_leaking_rows(res.test_norm, res.train, FLOW_SPEC.kept)
    assert kept.count() == 1


def test_service_dash_becomes_none_exactly(spark):
    train = _frame(spark, [_row(1, service="-"), _row(2, service=" -"), _row(3, service=None)])
    test = _frame(spark, [_row(9, service="http")])
    res = clean_pair(train, test)
    assert sorted((r.service or "null") for r in res.train.collect()) == [" -", "none", "null"]


def test_cleaned_train_is_shared_by_both_comparison_keys(spark, sf0001):
    full = cj.load_clean(spark, sf0001)
    other = full.with_key("features_only")
    own = cj.load_clean(spark, sf0001, "features_only")
    assert other.train is full.train
    full.counts()
    assert other.counts() == own.counts() != full.counts()
