"""Streaming leak filter: testing flows arrive as Parquet files and are checked against the
static cleaned training partition as they land.

Each arriving row gets cleaning steps 1 and 2 (column selection, service remap) and is then
dropped when all kept columns equal those of some cleaned-train row (null-safe; Spark's join
normalises NaN so NaN matches NaN). This is the batch leakage step as a stream-static left
anti join. Retained rows are appended to a Parquet table through the file sink, whose commit
log and the checkpoint make a restarted query resume with no lost or repeated rows.

The static side is the distinct set of cleaned-train rows; keep it persisted (``load_clean``
does) so each micro-batch joins against it without recomputing the cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowaudit.operators.cleaning import normalized_train, null_safe_condition
from flowaudit.spec import FLOW_SPEC, TableSpec
from flowaudit.streaming.landing import landed_stream


def spec_schema(spec: TableSpec = FLOW_SPEC) -> str:
    """DDL schema of the raw table, in canonical order; streams need it up front."""
    return ", ".join(f"{c} {t}" for c, t in spec.types().items())


def leak_filter_stream(spark: SparkSession, landing_dir: str, train: DataFrame,
                       spec: TableSpec = FLOW_SPEC, files_per_trigger: int | None = 1) -> DataFrame:
    """Streaming (id, attack_cat) of landed test rows that match no cleaned-train row."""
    stream = landed_stream(spark, landing_dir, spec_schema(spec), files_per_trigger)
    norm = normalized_train(stream, spec)
    key = spec.key("full_row")
    build = train.select(*key).distinct()
    kept = norm.join(build, null_safe_condition(norm, build, key), "left_anti")
    return kept.select(spec.id_column, "attack_cat")


def run_leak_filter(spark: SparkSession, landing_dir: str, train: DataFrame, sink_dir: str,
                    checkpoint_dir: str, spec: TableSpec = FLOW_SPEC, files_per_trigger: int | None = 1) -> None:
    """Process every file landed so far and stop; a later call resumes from the checkpoint.

    Each batch is joined with the whole training table, so many small batches cost far more than a large one. Without
    ``files_per_trigger`` all files landed since the last call are one batch.
    """
    query = (leak_filter_stream(spark, landing_dir, train, spec, files_per_trigger)
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(sink_dir))
    query.awaitTermination()
