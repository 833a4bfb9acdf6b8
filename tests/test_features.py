"""Feature preparation against SQL and a NumPy restatement of the fit and transform."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from conftest import assert_matches_sql, data_dir, duck
from flowaudit.plans import feature_jobs as FJ
from flowaudit.spec import FLOW_SPEC


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request) -> str:
    return os.path.join(data_dir(), request.param)


def test_levels_and_report_match_sql(spark, root):
    assert_matches_sql(FJ.rare_category_levels(spark, root), root, FJ.RARE_CATEGORY_LEVELS_SQL)
    assert_matches_sql(FJ.rare_category_report(spark, root), root, FJ.RARE_CATEGORY_REPORT_SQL)


def _brute(root: str, variant: str):
    """Design names and train/test matrices from DuckDB rows and NumPy."""
    con = duck(root)
    tr = con.execute(f"WITH {FJ._CLEAN_CTES} SELECT * FROM tr").df()
    te = con.execute(f"WITH {FJ._CLEAN_CTES} SELECT * FROM te").df()
    used = FLOW_SPEC.variant_features(variant)
    cats = [c for c in FLOW_SPEC.categorical if c in used]
    skew = [c for c in FLOW_SPEC.skewed if c in used]
    num = [c for c in FLOW_SPEC.numeric if c in used]
    n = len(tr)
    fitted = {}
    for c in cats:
        counts = tr[c].dropna().value_counts()
        freq = sorted(v for v, k in counts.items() if k * 100 >= n)
        other = counts[freq].sum() < n if freq else n > 0
        fitted[c] = (freq, sorted(freq + (["other"] if other else []), key=str.encode))
    names = [f"{c}_{v}" for c in cats for v in fitted[c][1]] + skew + num

    def usable(df):
        ok = np.ones(len(df), bool)
        for c in skew + num:
            x = df[c].astype(float).to_numpy()
            ok &= np.isfinite(x)
        for c in skew:
            ok &= df[c].astype(float).to_numpy() > -1
        return df[ok]

    tru = usable(tr)
    stats = {}
    for c in skew + num:
        x = tru[c].astype(float).to_numpy()
        x = np.log1p(x) if c in skew else x
        sd = x.std()
        stats[c] = (x.mean(), sd if sd != 0 else 1.0)

    def matrix(df):
        df = usable(df)
        out = {}
        for _, r in df.iterrows():
            vec = []
            for c in cats:
                g = r[c] if isinstance(r[c], str) and r[c] in fitted[c][0] else "other"
                vec += [1.0 if g == v else 0.0 for v in fitted[c][1]]
            for c in skew + num:
                x = float(r[c])
                x = math.log1p(x) if c in skew else x
                vec.append((x - stats[c][0]) / stats[c][1])
            out[int(r["id"])] = vec
        return out

    return names, matrix(tr), matrix(te), len(tr), len(te)


def test_design_and_matrix_match_numpy(spark, root):
    cols = FJ.design_columns(spark, root).collect()
    mat = FJ.feature_matrix(spark, root).collect()
    checks = {(r.variant, r.partition): r for r in FJ.design_checks(spark, root).collect()}
    for variant in ("with_ttl", "without_ttl"):
        names, tr, te, ntr, nte = _brute(root, variant)
        got_names = [r.feature_name for r in sorted(cols, key=lambda r: r.position) if r.variant == variant]
        assert got_names == names
        assert not {"attack_cat", "label"} & set(got_names)
        for part, want, n in (("train", tr, ntr), ("test", te, nte)):
            got = {r.id: r.features for r in mat if r.variant == variant and r.partition == part}
            assert set(got) == set(want)
            for i, vec in want.items():
                assert np.allclose(got[i], vec, rtol=1e-9, atol=1e-9), i
            c = checks[(variant, part)]
            assert (c.input_rows, c.rows, c.dropped_rows, c.width, c.non_finite_cells, c.ok) == (
                n, len(want), n - len(want), len(names), 0, True)
