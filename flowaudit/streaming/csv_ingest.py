"""Streaming ingest of landed CSV lines with the batch acceptance rules.

Lines arrive in landing order, possibly late and possibly twice. The stream

1. drops re-delivered lines with ``dropDuplicates(file_name, line_no)`` (keys kept in the
   state store, spread over shuffle partitions);
2. routes each line to a (file_name, salt) group: data lines by ``line_no`` modulo the salt
   count, the header (line 0) to every salt of its file, so one huge file is spread over many
   tasks instead of one;
3. in ``applyInPandasWithState`` per group, holds data lines until the file's header has
   landed, then releases them with the header; the state is the header plus only the lines
   still waiting for it;
4. judges each released line exactly like the batch ingest (header match, field count,
   numeric fields) and, per micro-batch, writes verdicts, typed train/test rows and the
   quarantine under a folder named for the batch id, so a replayed batch overwrites its own
   output and every line is written exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from flowaudit.sources import csv_lines as cl
from flowaudit.spec import TableSpec
from flowaudit.streaming.landing import landed_stream

SALTS = 16
LINE_SCHEMA = "file_name string, line_no bigint, landed_at timestamp, line string"
_OUT_SCHEMA = "file_name string, line_no bigint, landed_us bigint, line string, header string"
_STATE_SCHEMA = "header string, line_no array<bigint>, landed_us array<bigint>, line array<string>"


def _release_when_headed(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per (file, salt): emit data lines once the header is known, hold the rest in state."""
    pdf = pd.concat(list(batches), ignore_index=True)
    header, held = None, pd.DataFrame({"line_no": [], "landed_us": [], "line": []})
    if state.exists:
        header, nos, landed, lines = state.get
        held = pd.DataFrame({"line_no": list(nos), "landed_us": list(landed), "line": list(lines)})
    heads = pdf[pdf["line_no"] == 0]
    if header is None and len(heads):
        header = heads["line"].iloc[0]
    data = pd.concat([held, pdf[pdf["line_no"] > 0][["line_no", "landed_us", "line"]]], ignore_index=True)
    if header is None:
        state.update((None, data["line_no"].astype("int64").tolist(), data["landed_us"].astype("int64").tolist(),
                      data["line"].tolist()))
        return
    state.update((header, [], [], []))
    if len(data):
        yield pd.DataFrame({"file_name": key[0], "line_no": data["line_no"].astype("int64"),
                            "landed_us": data["landed_us"].astype("int64"), "line": data["line"],
                            "header": header})


def judged_stream(lines: DataFrame, spec: TableSpec, salts: int = SALTS) -> DataFrame:
    """Streaming verdicts (plus fields and provenance) of every distinct data line with a header."""
    d = lines.dropDuplicates(["file_name", "line_no"])
    salt = F.when(F.col("line_no") == 0, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
        F.array(F.pmod(F.col("line_no"), F.lit(salts)).cast("int")))
    routed = d.select("file_name", "line_no", F.unix_micros("landed_at").alias("landed_us"), "line",
                      F.explode(salt).alias("salt"))
    released = routed.groupBy("file_name", "salt").applyInPandasWithState(
        _release_when_headed, _OUT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    with_fields = released.select(
        "file_name", "line_no", F.timestamp_micros("landed_us").alias("landed_at"), "line", "header",
        F.split(F.col("line"), ",", -1).alias("fields"))
    return cl.judge(with_fields, spec)


def _writer(out_dir: str, spec: TableSpec):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        part = f"batch_id={batch_id}"
        (batch.select("file_name", "line_no", "partition", "accepted", "reason")
              .write.mode("overwrite").parquet(f"{out_dir}/verdicts/{part}"))
        typed = cl.typed_rows(batch, spec)
        for name in ("train", "test"):
            (typed.where(F.col("partition") == name).select(*spec.raw)
                  .write.mode("overwrite").parquet(f"{out_dir}/{name}/{part}"))
        (batch.where(~F.col("accepted")).select("file_name", "line_no", "landed_at", "line", "reason")
              .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}"))
        batch.unpersist()
    return write


def run_csv_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                   spec: TableSpec, files_per_trigger: int | None = 1, salts: int = SALTS) -> None:
    """Ingest every file of lines landed so far and stop; a later call resumes from the checkpoint.

    Without ``files_per_trigger`` all files landed since the last call are one batch.
    """
    lines = landed_stream(spark, landing_dir, LINE_SCHEMA, files_per_trigger)
    query = (judged_stream(lines, spec, salts).writeStream.foreachBatch(_writer(out_dir, spec))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All verdicts written so far, one row per distinct data line."""
    return spark.read.parquet(f"{out_dir}/verdicts").select(
        "file_name", "line_no", "partition", "accepted", "reason")
