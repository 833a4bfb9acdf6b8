"""Shared fixtures: one local Spark session, the test-data folder, and a SQL comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from flowaudit.session import build_session, ensure_checkpoint_dir


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (required)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8, app="flowaudit-tests")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="flowaudit-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


TABLES = ("flow_train", "flow_test", "flow_csv_lines", "run_manifests", "run_files",
          "flow_predictions", "cluster_points", "cluster_labels", "column_roles")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        # Compare to ``places`` decimals or 10 significant digits, whichever is coarser.
        digits = min(places, 9 - int(math.floor(math.log10(abs(v)))))
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, root: str, sql: str, places: int = 6) -> None:
    """Same multiset of rows (doubles rounded) as DuckDB gives for ``sql`` over the tables."""
    got = rows_of(df, places)
    exp = sorted((tuple(_norm(v, places) for v in r) for r in duck(root).execute(sql).fetchall()), key=repr)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    assert got == exp, next((g, e) for g, e in zip(got, exp) if g != e)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_close_to_sql(df, root: str, sql: str, key: int, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Rows matched on their first ``key`` columns; doubles equal within the tolerances."""
    got = {tuple(r[:key]): tuple(r) for r in df.collect()}
    exp = {tuple(r[:key]): tuple(r) for r in duck(root).execute(sql).fetchall()}
    assert set(got) == set(exp), (sorted(set(got) ^ set(exp), key=repr)[:5])
    for k, g in got.items():
        e = exp[k]
        assert len(g) == len(e), (g, e)
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)), (g, e)
