"""Publishing a run: tables, metrics, notes, a sidecar, and the manifest written last.

A run folder is complete only when ``manifest.json`` exists: every declared artifact is written first
(each one by Spark's committer, which leaves ``_SUCCESS``), the manifest goes last and appears whole, by
a rename. All files go through Spark's file systems, so a run can be published to any store that Spark
writes to. A folder is written once: publishing again needs a new one. Tables are sorted by their key and
then by all other columns, so the same input gives the same lines. Metric values keep numbers and text
apart; non-finite numbers become the text ``inf``, ``-inf`` or ``nan``.
"""

from __future__ import annotations

import json
import math
import os
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALID_NAME = re.compile(r"^[a-z][a-z0-9_]{0,63}$")
SCHEMA_VERSION = "1.0"


class PublishError(ValueError):
    """Raised for a bad name, a repeated name or an artifact missing when the manifest is due."""


def write_frame(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a DataFrame, replacing what was there; Spark's committer makes it atomic per job."""
    df.write.mode("overwrite").format(fmt).save(path)


def format_doubles(df: DataFrame, decimals: int = 6) -> DataFrame:
    """Doubles as fixed-point text with ``decimals`` places; non-finite values as inf/-inf/nan."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = (F.when(F.isnan(c), F.lit("nan"))
                  .when(c == float("inf"), F.lit("inf"))
                  .when(c == float("-inf"), F.lit("-inf"))
                  .otherwise(F.format_string(f"%.{decimals}f", c)))
        out.append(c.alias(f.name))
    return df.select(*out)


def finite_text(value):
    """A finite number stays; NaN and infinities become the text nan, inf, -inf."""
    if isinstance(value, float) and not math.isfinite(value):
        return "nan" if math.isnan(value) else ("inf" if value > 0 else "-inf")
    return value


def iso_utc(ts: datetime | None = None) -> str:
    """ISO-8601 UTC text; explicit time, else SOURCE_DATE_EPOCH, else now."""
    if ts is None:
        epoch = os.environ.get("SOURCE_DATE_EPOCH")
        ts = (datetime.fromtimestamp(int(epoch), tz=timezone.utc) if epoch
              else datetime.now(tz=timezone.utc))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


@dataclass
class RunWriter:
    """Collects a run's artifacts; :meth:`close` writes metrics, notes, sidecar, then the manifest."""

    folder: str
    notebook_id: str
    generated_at: str | None = None
    tables: list[dict] = field(default_factory=list)
    figures: list[dict] = field(default_factory=list)
    metrics: list[dict] = field(default_factory=list)
    notes: list[dict] = field(default_factory=list)

    def _check_name(self, name: str, seen: list[str], what: str) -> None:
        if not VALID_NAME.match(name):
            raise PublishError(f"bad {what} name {name!r}")
        if name in seen:
            raise PublishError(f"{what} {name!r} declared twice")

    def table(self, name: str, df: DataFrame, sort_by: list[str] | None = None, title: str = "",
              description: str = "") -> str:
        """Write one CSV table (a folder of files with headers, doubles with 6 decimals), sorted stably."""
        self._check_name(name, [t["name"] for t in self.tables], "table")
        keys = list(sort_by or []) + [c for c in df.columns if c not in (sort_by or [])]
        path = f"tables/{name}"
        (format_doubles(df.orderBy(*keys)).write
            .option("header", True).option("lineSep", "\n").csv(f"{self.folder}/{path}"))
        self.tables.append({"name": name, "path": path, "title": title or name.replace("_", " ").capitalize(),
                            "type": "table", "description": description})
        return path

    def metric(self, name: str, value, description: str = "") -> None:
        self._check_name(name, [m["name"] for m in self.metrics], "metric")
        if isinstance(value, bool) or isinstance(value, (int, str)):
            v = value
        else:
            v = finite_text(float(value))
        self.metrics.append({"name": name, "value": v, "description": description})

    def note(self, note_id: str, text: str) -> None:
        self._check_name(note_id, [n["id"] for n in self.notes], "note")
        self.notes.append({"id": note_id, "text": text})

    def manifest(self) -> dict:
        def strip(d: dict) -> dict:
            return {k: v for k, v in d.items() if k != "name"}

        return {
            "schema_version": SCHEMA_VERSION,
            "notebook_id": self.notebook_id,
            "generated_at": self.generated_at or iso_utc(),
            "tables": [strip(t) for t in self.tables],
            "figures": [strip(f) for f in self.figures],
            "metrics": self.metrics,
            "notes": self.notes,
        }

    def close(self, spark: SparkSession) -> dict:
        """Write metrics, notes and the sidecar, check every declared artifact, then the manifest."""
        if _exists(spark, f"{self.folder}/manifest.json"):
            raise PublishError(f"{self.folder} already holds a published run")
        mrows = [(m["name"], json.dumps(m["value"]), m["description"]) for m in self.metrics]
        (spark.createDataFrame(mrows, "name string, value string, description string").coalesce(1)
         .write.json(f"{self.folder}/metrics"))
        nrows = [(n["id"], n["text"]) for n in self.notes]
        spark.createDataFrame(nrows, "id string, text string").coalesce(1).write.json(f"{self.folder}/notes")
        sidecar = {"metrics": {m["name"]: m["value"] for m in self.metrics},
                   "notes": {n["id"]: n["text"] for n in self.notes}}
        _write_text(spark, f"{self.folder}/sidecar.json", json.dumps(sidecar, indent=2, sort_keys=True))
        for t in self.tables + self.figures:
            written = f"{self.folder}/{t['path']}" + ("/_SUCCESS" if t["type"] == "table" else "")
            if not _exists(spark, written):
                raise PublishError(f"declared artifact {t['path']} is missing")
        man = self.manifest()
        _write_text(spark, f"{self.folder}/manifest.json", json.dumps(man, indent=2))
        return man


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it wants it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _exists(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a temporary name, then rename it."""
    files, draft = _file_system(spark, f"{path}.draft")
    out = files.create(draft, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    if not files.rename(draft, _file_system(spark, path)[1]):
        raise PublishError(f"{path} could not be written")
