from __future__ import annotations

import json
import os

import pytest

from flowaudit.plans.publish import PublishError, RunWriter
from flowaudit.plans.publish_jobs import publish_run_results


def _lines(folder: str) -> list[str]:
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return [line for p in parts for line in open(f"{folder}/{p}", encoding="utf-8").read().splitlines()]


def test_published_cleaning_run_is_whole_and_repeatable(spark, sf0001, tmp_path):
    when = "2026-03-01T00:00:00Z"
    first, second = (publish_run_results(spark, sf0001, f"{tmp_path}/{n}", when).collect() for n in "ab")
    assert [r[1:] for r in first] == [r[1:] for r in second]
    assert {r.path for r in first if r.section == "tables"} == {"tables/row_counts", "tables/category_counts"}
    for name in ("manifest.json", "sidecar.json"):
        assert open(f"{tmp_path}/a/{name}").read() == open(f"{tmp_path}/b/{name}").read()
    for name in ("row_counts", "category_counts"):
        assert _lines(f"{tmp_path}/a/tables/{name}") == _lines(f"{tmp_path}/b/tables/{name}")
    rows = {r.name: r.value_double for r in first if r.section == "metrics"}
    counted = [line.split(",") for line in _lines(f"{tmp_path}/a/tables/category_counts") if not line.startswith("partition")]
    assert sum(int(c[2]) for c in counted if c[0] == "train") == rows["train_rows_final"]


def test_no_manifest_after_a_failure_and_none_replaced(spark, tmp_path):
    run = RunWriter(f"{tmp_path}/run", "made_up_study", "2026-03-01T00:00:00Z")
    run.table("numbers", spark.createDataFrame([(2, float("nan")), (1, 0.5), (3, float("-inf"))], "k int, v double"), ["k"])
    run.metric("share", float("inf"))
    run.figures.append({"name": "gone", "path": "figures/gone.png", "title": "", "type": "figure", "description": ""})
    with pytest.raises(PublishError, match="missing"):
        run.close(spark)
    assert not os.path.exists(f"{tmp_path}/run/manifest.json")
    assert [x for x in _lines(f"{tmp_path}/run/tables/numbers") if x != "k,v"] == ["1,0.500000", "2,nan", "3,-inf"]
    done = RunWriter(f"{tmp_path}/done", "made_up_study")
    done.metric("share", float("inf"))
    done.close(spark)
    assert json.load(open(f"{tmp_path}/done/manifest.json"))["metrics"][0]["value"] == "inf"
    with pytest.raises(PublishError, match="already"):
        done.close(spark)


@pytest.mark.parametrize("name", ["", "Upper", "1st", "a-b", "x" * 65])
def test_bad_and_repeated_names_are_refused(name):
    run = RunWriter("unused", "made_up_study")
    run.metric("fine", 1)
    for bad in (name, "fine"):
        with pytest.raises(PublishError):
            run.metric(bad, 1)
