"""Cleaning of a train/test pair in a fixed order, and the diagnostics of each step.

Order (it is part of the semantics): 1 drop unused columns (both), 2 remap the service
placeholder '-' to 'none' (both), 3 drop exact duplicates from train, 4 count duplicates inside
test (read-only), 5 drop test rows that equal a cleaned-train row on the comparison key, 6 count
feature combinations of cleaned train that carry more than one label (read-only).

Row comparisons are null-safe (null equals null; Spark normalises NaN and -0.0 in grouping
and join keys), text is compared exactly. Every comparison is a hash aggregate or a semi/anti
join, so nothing fans out and nothing is collected: the only driver-side values are counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowaudit.spec import FLOW_SPEC, SpecError, TableSpec

SERVICE_PLACEHOLDER = "-"
SERVICE_REPLACEMENT = "none"

STEP_NAMES: tuple[str, ...] = (
    "drop_unused_columns",
    "normalize_service",
    "drop_train_duplicates",
    "count_test_internal_duplicates",
    "drop_test_leakage",
    "count_label_conflicts",
)


class SourceValidationError(RuntimeError):
    """Raised when an input partition fails the gate that runs before cleaning."""


def validate_partition(df: DataFrame, spec: TableSpec = FLOW_SPEC, name: str = "partition") -> None:
    """Gate run before cleaning: exact ordered columns and at least one row."""
    try:
        spec.check_frame(df)
    except SpecError as exc:
        raise SourceValidationError(f"{name}: {exc}") from exc
    if df.limit(1).count() == 0:
        raise SourceValidationError(f"{name}: no rows")


def drop_and_order(df: DataFrame, keep: list[str], id_column: str | None = "id") -> DataFrame:
    """Keep ``keep`` in canonical order (plus the row identity column first)."""
    missing = [c for c in keep if c not in df.columns]
    if missing:
        raise SpecError(f"columns to keep are missing: {missing}")
    cols = ([id_column] if id_column else []) + list(keep)
    return df.select(*cols)


def remap_value(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Exact value replacement: only cells equal to ``old`` change."""
    return df.withColumn(column, F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(F.col(column)))


def null_safe_condition(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def drop_duplicate_rows(df: DataFrame, cols: list[str], id_column: str = "id") -> DataFrame:
    """One row per distinct ``cols``; the surviving id is the smallest id among the copies.

    A hash aggregate: copies collapse map-side before the shuffle, so a signature repeated
    millions of times costs one row per task, not one hot reducer.
    """
    return df.groupBy(*cols).agg(F.min(id_column).alias(id_column)).select(id_column, *cols)


def drop_leaking_rows(test: DataFrame, train: DataFrame, key: list[str]) -> DataFrame:
    """Null-safe anti join: test rows equal on ``key`` to no train row. Only test shrinks."""
    build = train.select(*key).distinct()
    return test.join(build, null_safe_condition(test, build, key), "left_anti")


def rows_matching(test: DataFrame, train: DataFrame, key: list[str]) -> DataFrame:
    """Null-safe semi join: test rows equal on ``key`` to some train row."""
    build = train.select(*key).distinct()
    return test.join(build, null_safe_condition(test, build, key), "left_semi")


def label_conflict_groups(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Feature combinations holding two or more distinct labels, with their row counts."""
    return (df.groupBy(*features)
              .agg(F.countDistinct(label).alias("n_labels"), F.count(F.lit(1)).alias("rows"))
              .where(F.col("n_labels") > 1))


@dataclass
class CleanResult:
    """Lazy cleaned partitions plus the inputs needed to derive every diagnostic."""

    spec: TableSpec
    key_name: str
    train_raw: DataFrame
    test_raw: DataFrame
    train_norm: DataFrame
    test_norm: DataFrame
    train: DataFrame
    test: DataFrame
    _counts: dict = field(default_factory=dict)
    _same_for_all_keys: dict = field(default_factory=dict)

    def counts(self) -> dict[str, float]:
        """Every scalar diagnostic, computed once; a handful of count jobs over persisted frames."""
        if self._counts:
            return self._counts
        same = self._counts_for_all_keys()
        test_final = self.test.count()
        contradictory = rows_matching(self.test, self.train, self.spec.features).count()
        self._counts.update(same | {
            "test_leakage_rows_dropped": same["test_rows_raw"] - test_final,
            "test_rows_final": test_final,
            "test_contradictory_rows": contradictory,
            "test_contradictory_share_of_retained": (contradictory / test_final) if test_final else 0.0,
        })
        return self._counts

    def _counts_for_all_keys(self) -> dict[str, int]:
        """The diagnostics that the comparison key does not change."""
        if self._same_for_all_keys:
            return self._same_for_all_keys
        spec = self.spec
        svc = spec.service_column
        dash = (F.count_if(F.col(svc) == SERVICE_PLACEHOLDER) if svc else F.lit(0))
        tr = self.train_raw.agg(F.count(F.lit(1)).alias("n"), dash.alias("dash")).first()
        te = self.test_raw.agg(F.count(F.lit(1)).alias("n"), dash.alias("dash")).first()
        train_final = self.train.count()
        test_distinct = self.test_norm.select(*spec.kept).distinct().count()
        conf = label_conflict_groups(self.train, spec.features, spec.label_column).agg(
            F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first()
        self._same_for_all_keys.update({
            "train_rows_raw": tr["n"],
            "test_rows_raw": te["n"],
            "service_dash_train": tr["dash"],
            "service_dash_test": te["dash"],
            "train_duplicates_dropped": tr["n"] - train_final,
            "train_rows_final": train_final,
            "test_internal_duplicates": te["n"] - test_distinct,
            "train_label_conflict_groups": conf["groups"],
            "train_label_conflict_rows": conf["rows"],
        })
        return self._same_for_all_keys

    def with_key(self, key: str) -> CleanResult:
        """The same cleaning with test rows compared on another key; cleaned train and what follows from it is shared."""
        test = drop_leaking_rows(self.test_norm, self.train, self.spec.key(key)).persist(StorageLevel.MEMORY_AND_DISK)
        return replace(self, key_name=key, test=test, _counts={})

    def timeline_rows(self) -> list[tuple]:
        """(step, step_name, partition, before, after, removed) in execution order."""
        c = self.counts()
        tr, te = c["train_rows_raw"], c["test_rows_raw"]
        trf, tef = c["train_rows_final"], c["test_rows_final"]
        steps = [
            (1, "train", tr, tr), (1, "test", te, te),
            (2, "train", tr, tr), (2, "test", te, te),
            (3, "train", tr, trf),
            (4, "test", te, te),
            (5, "test", te, tef),
            (6, "train", trf, trf),
        ]
        return [(s, STEP_NAMES[s - 1], p, b, a, b - a) for s, p, b, a in steps]

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def clean_pair(train_raw: DataFrame, test_raw: DataFrame, spec: TableSpec = FLOW_SPEC,
               key: str = "full_row", persist: bool = True) -> CleanResult:
    """Run the six cleaning steps in order; returns lazy frames of ``id`` + the kept columns.

    The surviving train ``id`` is the smallest raw id among merged copies; test keeps every
    row's own id and is never de-duplicated.
    """
    key_cols = spec.key(key)
    kept = spec.kept
    train1 = drop_and_order(train_raw, kept, spec.id_column)
    test1 = drop_and_order(test_raw, kept, spec.id_column)
    if spec.service_column:
        train2 = remap_value(train1, spec.service_column, SERVICE_PLACEHOLDER, SERVICE_REPLACEMENT)
        test2 = remap_value(test1, spec.service_column, SERVICE_PLACEHOLDER, SERVICE_REPLACEMENT)
    else:
        train2, test2 = train1, test1
    train3 = drop_duplicate_rows(train2, kept, spec.id_column)
    if persist:
        train3 = train3.persist(StorageLevel.MEMORY_AND_DISK)
    test5 = drop_leaking_rows(test2, train3, key_cols)
    if persist:
        test5 = test5.persist(StorageLevel.MEMORY_AND_DISK)
    return CleanResult(spec=spec, key_name=key, train_raw=train_raw, test_raw=test_raw,
                       train_norm=train2, test_norm=test2, train=train3, test=test5)


def normalized_train(train_raw: DataFrame, spec: TableSpec = FLOW_SPEC) -> DataFrame:
    """Steps 1 and 2 only, on one partition."""
    df = drop_and_order(train_raw, spec.kept, spec.id_column)
    if spec.service_column:
        df = remap_value(df, spec.service_column, SERVICE_PLACEHOLDER, SERVICE_REPLACEMENT)
    return df
