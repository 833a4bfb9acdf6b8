"""Streaming queries against their batch counterparts, with a restart half-way through."""

from __future__ import annotations

import os

import pytest

from flowaudit.plans import cleaning_jobs, ingest_jobs
from flowaudit.streaming import replay

from conftest import data_dir


def _root(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stream_leak_filter_equals_batch(spark, name):
    got = sorted(map(tuple, replay.stream_leak_filter(spark, _root(name)).collect()))
    want = cleaning_jobs.load_clean(spark, _root(name)).test.select("id", "attack_cat")
    assert got == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stream_ingest_equals_batch(spark, name):
    got = sorted(map(tuple, replay.stream_ingest_csv_lines(spark, _root(name)).collect()), key=repr)
    want = ingest_jobs.ingest_flow_csv(spark, _root(name))
    assert got == sorted(map(tuple, want.collect()), key=repr)


@pytest.mark.parametrize("name, table", [("stream_leak_filter", "flow_test"), ("stream_ingest_csv_lines", "flow_csv_lines")])
def test_batches_do_not_grow_with_landed_files(spark, sf0001, tmp_path, monkeypatch, name, table):
    for other in ("flow_train", "flow_test", "flow_csv_lines", "column_roles"):
        rows = spark.read.parquet(f"{sf0001}/{other}.parquet")
        rows.repartition(6 if other == table else 1).write.parquet(f"{tmp_path}/{other}.parquet")
    monkeypatch.setattr(replay, "new_folder", lambda _, folder: f"{tmp_path}/{folder}")
    getattr(replay, name)(spark, str(tmp_path))
    batches = [f for f in os.listdir(f"{tmp_path}/{name}/checkpoint/commits") if f.isdigit()]
    assert len(batches) == 2  # one for each run
