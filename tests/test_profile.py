"""Profiling jobs against SQL over the stored tables, and the order-statistic and correlation
operators against brute force on small frames with ties, gaps, infinities and constants."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from conftest import  duck
from flowaudit.operators import correlation as corr


def _sorted_values(con, col, cat=None):
    where = f" AND attack_cat = '{cat}'" if cat is not None else ""
    return np.array(sorted(v for (v,) in con.execute(
        f"SELECT CAST({col} AS DOUBLE) FROM tr WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE)){where}"
    ).fetchall()))


def _rank_ok(vals: np.ndarray, got: float, p: float) -> bool:
    n = len(vals)
    lo, hi = np.searchsorted(vals, got, "left"), np.searchsorted(vals, got, "right") - 1
    exact = p * (n - 1)
    # Any rank the returned value occupies counts; the allowed gap is 0.01 n, at least one rank.
    tol = max(0.01 * n, 1.0)
    return hi >= lo and (lo - tol <= exact <= hi + tol)


def _clean_con(root):
    from flowaudit.plans.cleaning_jobs import _CLEAN_CTES
    con = duck(root)
    con.execute(f"CREATE TEMP TABLE tr AS WITH {_CLEAN_CTES} SELECT * FROM tr")
    return con


# --- operators on small built frames ------------------------------------------------------

ODD = [  # (g, x): ties, a lone value, an infinity and a group of one
    ("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", 5.0), ("a", float("inf")),
    ("b", -3.0), ("b", -3.0), ("b", -3.0),
    ("c", 7.5),
]


def _odd_frame(spark):
    return spark.createDataFrame(ODD + [("a", None), ("b", float("nan"))], "g string, x double")


def test_pairwise_correlation_with_gaps(spark):
    rng = np.random.default_rng(7)
    n = 60
    a = rng.normal(size=n)
    b = a * 2 + rng.normal(size=n) * 0.1
    c = np.round(rng.normal(size=n))  # many ties
    d = np.full(n, 3.0)  # constant
    b[[3, 9, 20]] = np.nan
    c[[5]] = np.inf
    rows = [(i, *(None if np.isnan(v) else float(v) for v in (a[i], b[i], c[i], d[i]))) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    got = {(r.column_a, r.column_b): r for r in corr.correlation_pairs(df, ["a", "b", "c", "d"], "id").collect()}
    cols = {"a": a, "b": b, "c": c, "d": d}

    def ranks(v):
        order = np.argsort(v, kind="mergesort")
        r = np.empty(len(v))
        r[order] = np.arange(1, len(v) + 1)
        for u in np.unique(v):
            r[v == u] = r[v == u].mean()
        return r

    for (x, y) in corr.column_pairs(["a", "b", "c", "d"]):
        ok = np.isfinite(cols[x]) & np.isfinite(cols[y])
        vx, vy = cols[x][ok], cols[y][ok]
        r = got[(x, y)]
        assert r.rows == ok.sum()
        if vx.std() == 0 or vy.std() == 0:
            assert r.pearson is None and r.spearman is None
            continue
        assert r.pearson == pytest.approx(np.corrcoef(vx, vy)[0, 1], rel=1e-9)
        assert r.spearman == pytest.approx(np.corrcoef(ranks(vx), ranks(vy))[0, 1], rel=1e-9)


def test_spearman_is_the_same_however_few_ranks_every_task_holds(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(200, 3)) * [1, 4, 100], 1)
    rows = [(i, *map(float, r)) if i % 9 else (i, None, *map(float, r[1:])) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    complete = pd.DataFrame(rows, columns=["id", "a", "b", "c"])
    for held in (0, 20, 10_000):
        monkeypatch.setattr(corr, "FREQUENT_RANKS", held)
        got = corr.spearman_table(df, ["a", "b", "c"], "id").collect()
        assert len(got) == 3
        for r in got:
            both = complete[[r.column_a, r.column_b]].dropna().rank()
            assert r.spearman == pytest.approx(np.corrcoef(both.T)[0, 1], rel=1e-9)


def test_correlations_count_every_row_of_an_id(spark, monkeypatch):
    monkeypatch.setattr(corr, "FREQUENT_RANKS", 4)
    x = np.random.default_rng(3).normal(size=(40, 2))
    df = spark.createDataFrame([(i // 2 or None, float(a), float(b)) for i, (a, b) in enumerate(x)],
                               "id long, a double, b double")
    got = corr.correlation_pairs(df, ["a", "b"], "id").first()
    assert got.rows == 40
    assert got.spearman == pytest.approx(pd.DataFrame(x).rank().corr().iloc[0, 1], rel=1e-9)


def test_value_ranks_have_one_row_per_distinct_value(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 5.0), (2.0, 5.0), (3.0, None)], "a double, b double")
    got = {(r.place, r.value): (r.n, r.ranks) for r in corr.value_ranks(df, ["a", "b"], ["b"]).collect()}
    assert got[0, 1.0] == (2, [1.5, 1.0])
    assert got[0, 2.0] == (1, [3.0, 2.0])
    assert got[1, 5.0] == (2, [1.5, 1.5])
    assert len(got) == 4


def test_vif_statuses():
    cov = np.array([[1.0, 0.5, 0.0], [0.5, 1.0, 0.0], [0.0, 0.0, 0.0]])
    out = {c: (v, s) for c, v, s in corr.vif_from_covariance(cov, ["x", "y", "z"])}
    assert out["z"] == (None, "zero_variance")
    assert out["x"][1] == "ok" and out["x"][0] == pytest.approx(1 / (1 - 0.25))
    dup = np.array([[1.0, 1.0], [1.0, 1.0]])
    assert {s for _, _, s in corr.vif_from_covariance(dup, ["x", "y"])} == {"perfect_collinearity"}
