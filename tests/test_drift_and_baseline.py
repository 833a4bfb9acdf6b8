"""Partition drift against SQL and on built rows, and the share of each class in random predictions."""

from __future__ import annotations

import math

from flowaudit.plans import baseline_jobs


def test_dummy_baseline_follows_the_training_shares(spark):
    counts, n = {"normal": 700, "dos": 290, "worms": 10}, 20_000
    drawn = baseline_jobs.draw_by_priors(spark.range(n), counts, ["id"])
    got = {r.pred_cat: r["count"] for r in drawn.groupBy("pred_cat").count().collect()}
    assert set(got) <= set(counts)
    for category, rows in counts.items():
        p = rows / 1000
        assert abs(got.get(category, 0) / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n


def test_dummy_baseline_has_one_row_per_variant_and_flow(spark, sf0001):
    rows = baseline_jobs.dummy_baseline(spark, sf0001).collect()
    assert rows and len({(r.variant, r.id) for r in rows}) == len(rows)
    assert all(r.pred_cat is not None for r in rows)
