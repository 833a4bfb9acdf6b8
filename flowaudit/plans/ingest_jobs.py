"""Batch jobs over landed CSV lines: typed ingest with a quarantine, and per-file validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.plans.publish import write_frame
from flowaudit.sources import csv_lines as cl
from flowaudit.sources.tables import read_table
from flowaudit.spec import FLOW_SPEC, TableSpec, spec_from_roles


def roles_spec(spark: SparkSession, root: str) -> TableSpec:
    """The table spec described by the column_roles table (45 rows)."""
    rows = read_table(spark, root, "column_roles").select(
        "position", "column_name", "spark_type", "role", "shortcut").collect()
    return spec_from_roles([tuple(r) for r in rows])


def ingest_flow_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Acceptance of every distinct landed data line; optionally writes typed tables and quarantine.

    With ``out_dir``: ``out_dir/train`` and ``out_dir/test`` hold accepted lines as typed rows in
    canonical column order, ``out_dir/quarantine`` the rejected lines with their reason.
    """
    spec = roles_spec(spark, root)
    judged = cl.judge(cl.with_headers(read_table(spark, root, "flow_csv_lines")), spec)
    if out_dir is not None:
        judged = judged.persist()
        typed = cl.typed_rows(judged, spec)
        for part in ("train", "test"):
            write_frame(typed.where(F.col("partition") == part).select(*spec.raw), f"{out_dir}/{part}")
        write_frame(judged.where(~F.col("accepted")).select("file_name", "line_no", "landed_at", "line", "reason"),
                    f"{out_dir}/quarantine")
    return judged.select("file_name", "line_no", "partition", "accepted", "reason")


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """One validation row per landed file; never fails on bad input."""
    spec = roles_spec(spark, root)
    return cl.validation(read_table(spark, root, "flow_csv_lines"), spec)


_NULLS = "('', 'NA', 'nan', 'NULL', 'None', 'n/a')"
_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _field_ok_sql(i: int, t: str) -> str:
    f = f"f[{i + 1}]"
    extra = f" OR {f} IN ('inf', '-inf')" if t == "double" else ""
    return f"({f} IS NULL OR {f} IN {_NULLS} OR regexp_matches({f}, {_NUM}){extra})"


def _roles_sql(spec_types: list[tuple[int, str]]) -> str:
    return " AND ".join(_field_ok_sql(i, t) for i, t in spec_types)


_NUMERIC_POS = [(i, t) for i, (c, t, _) in enumerate(FLOW_SPEC.columns) if t in ("bigint", "double")]
_HEADER = ",".join(FLOW_SPEC.raw)

INGEST_FLOW_CSV_SQL = f"""WITH d AS (SELECT DISTINCT file_name, line_no, line FROM flow_csv_lines),
h AS (SELECT file_name, line AS header FROM d WHERE line_no = 0),
x AS (SELECT d.file_name, d.line_no, string_split(d.line, ',') AS f, h.header FROM d LEFT JOIN h USING (file_name)
      WHERE d.line_no > 0),
j AS (SELECT *, CASE WHEN header IS DISTINCT FROM '{_HEADER}' THEN 'bad_header'
                     WHEN len(f) <> 45 THEN 'field_count'
                     WHEN NOT ({_roles_sql(_NUMERIC_POS)}) THEN 'bad_value' END AS reason FROM x)
SELECT file_name, line_no, CASE WHEN contains(file_name, 'training') THEN 'train' ELSE 'test' END AS partition,
       reason IS NULL AS accepted, reason FROM j"""

_BAD_COLS = " + ".join(
    f"max(CASE WHEN len(f) = columns AND NOT {_field_ok_sql(i, t)} THEN 1 ELSE 0 END)" for i, t in _NUMERIC_POS)
_NULL_CELLS = f"sum(CASE WHEN len(f) = columns THEN len(list_filter(f, lambda v: v IN {_NULLS})) ELSE 0 END)"

VALIDATE_SOURCES_SQL = f"""WITH d AS (SELECT DISTINCT file_name, line_no, line FROM flow_csv_lines),
files AS (SELECT DISTINCT file_name FROM d),
h AS (SELECT file_name, len(string_split(line, ',')) AS columns, line = '{_HEADER}' AS header_ok FROM d WHERE line_no = 0),
x AS (SELECT d.file_name, string_split(d.line, ',') AS f, h.columns, h.header_ok FROM d LEFT JOIN h USING (file_name)
      WHERE d.line_no > 0),
a AS (SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE len(f) IS DISTINCT FROM columns) AS bad_lines,
             {_BAD_COLS} AS nnc, {_NULL_CELLS} AS nc FROM x GROUP BY file_name),
o AS (SELECT files.file_name, coalesce(rows, 0) AS rows, columns::INTEGER AS columns,
             coalesce(header_ok, false) AS header_ok, coalesce(bad_lines, 0) AS bad_lines,
             CASE WHEN coalesce(header_ok, false) THEN coalesce(nnc, 0) END::INTEGER AS non_numeric_columns,
             CASE WHEN coalesce(header_ok, false) THEN coalesce(nc, 0) END::BIGINT AS null_cells
      FROM files LEFT JOIN h USING (file_name) LEFT JOIN a USING (file_name))
SELECT *, header_ok AND rows > 0 AND bad_lines = 0 AND non_numeric_columns = 0 AND null_cells = 0 AS ok FROM o"""
