from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from flowaudit.plans import ingest_jobs as ij
from flowaudit.spec import FLOW_SPEC

from conftest import assert_matches_sql


@pytest.mark.parametrize("name", ["ingest_flow_csv", "validate_sources"])
def test_ingest_jobs_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(ij, name)(spark, sf001), sf001, getattr(ij, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["ingest_flow_csv", "validate_sources"])
def test_ingest_jobs_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(getattr(ij, name)(spark, odd), odd, getattr(ij, name.upper() + "_SQL"))


def _line(i, **kw):
    vals = {c: ("1.5" if t == "double" else "3" if t == "bigint" else "x") for c, t, _ in FLOW_SPEC.columns}
    vals.update(id=str(i), service="-")
    vals.update(kw)
    return ",".join(vals[c] for c in FLOW_SPEC.raw)


def test_typed_round_trip_and_reasons(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    ts = datetime(2026, 3, 1)
    header = ",".join(FLOW_SPEC.raw)
    # made-up landed lines: a good file (one line delivered twice), a file with a bad header
    rows = [("a_training.csv", 0, ts, header), ("a_training.csv", 1, ts, _line(1, dur="inf", sload="NA")),
            ("a_training.csv", 1, ts, _line(1, dur="inf", sload="NA")),
            ("a_training.csv", 2, ts, _line(2, sbytes="12x")), ("a_training.csv", 3, ts, "1,2,3"),
            ("b_testing.csv", 0, ts, header.replace("dur,proto", "proto,dur")), ("b_testing.csv", 1, ts, _line(5))]
    spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, line string") \
        .write.parquet(f"{root}/flow_csv_lines.parquet")
    spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/column_roles.parquet") \
        .write.parquet(f"{root}/column_roles.parquet")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    got = {(r.file_name, r.line_no): (r.partition, r.accepted, r.reason)
           for r in ij.ingest_flow_csv(spark, root, out_dir=out).collect()}
    assert got == {("a_training.csv", 1): ("train", True, None), ("a_training.csv", 2): ("train", False, "bad_value"),
                   ("a_training.csv", 3): ("train", False, "field_count"),
                   ("b_testing.csv", 1): ("test", False, "bad_header")}
    train = spark.read.parquet(f"{out}/train").collect()
    assert len(train) == 1 and train[0].dur == float("inf") and train[0].sload is None
    assert train[0].service == "-" and spark.read.parquet(f"{out}/train").columns == FLOW_SPEC.raw
    assert spark.read.parquet(f"{out}/quarantine").count() == 3
    val = {r.file_name: r for r in ij.validate_sources(spark, root).collect()}
    assert val["a_training.csv"].bad_lines == 1 and val["a_training.csv"].non_numeric_columns == 1
    assert val["a_training.csv"].null_cells == 1 and not val["a_training.csv"].ok
    assert val["b_testing.csv"].header_ok is False and val["b_testing.csv"].null_cells is None
