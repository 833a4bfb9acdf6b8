"""Replay of stored tables through the streams.

A stored table is written into a landing folder in several appends, in arrival order, and the stream runs
twice over it: after half of them and after the rest. The second run starts from the first one's checkpoint. Each run
takes what has landed as one batch, so the number of batches does not grow with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.plans.cleaning_jobs import load_clean
from flowaudit.plans.ingest_jobs import roles_spec
from flowaudit.session import new_folder
from flowaudit.sources.tables import read_table
from flowaudit.streaming.csv_ingest import ingested_verdicts, run_csv_ingest
from flowaudit.streaming.leak_filter import run_leak_filter

PARTS = 4


def arrivals(df: DataFrame, order: str, of: int = PARTS) -> DataFrame:
    """Add ``_slice``, 0 to ``of`` - 1: about equal ranges of ``order``. Nulls arrive first."""
    bounds = df.agg(F.percentile_approx(order, [i / of for i in range(1, of)]).alias("b")).first().b or []
    later = [F.when(F.col(order) > F.lit(b), 1).otherwise(0) for b in bounds]
    return df.withColumn("_slice", sum(later, F.lit(0)))


def land(sliced: DataFrame, landing_dir: str, parts: range) -> None:
    """Append the rows of the slices ``parts``, one after the other."""
    for i in parts:
        sliced.where(F.col("_slice") == i).drop("_slice").write.mode("append").parquet(landing_dir)


def stream_leak_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arriving test flows that equal no training flow, after the cleaning steps."""
    base = new_folder(spark, "stream_leak_filter")
    test = arrivals(read_table(spark, sf_dir, "flow_test"), "id")
    train = load_clean(spark, sf_dir, "full_row").train
    for half in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        land(test, f"{base}/landing", half)
        run_leak_filter(spark, f"{base}/landing", train, f"{base}/sink", f"{base}/checkpoint",
                        files_per_trigger=None)
    return spark.read.parquet(f"{base}/sink")


def stream_ingest_csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every arriving CSV line."""
    base = new_folder(spark, "stream_ingest_csv_lines")
    lines = arrivals(read_table(spark, sf_dir, "flow_csv_lines"), "landed_at")
    spec = roles_spec(spark, sf_dir)
    for half in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        land(lines, f"{base}/landing", half)
        run_csv_ingest(spark, f"{base}/landing", f"{base}/out", f"{base}/checkpoint", spec, files_per_trigger=None)
    return ingested_verdicts(spark, f"{base}/out")
