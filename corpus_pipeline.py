"""From a raw document table to packed training sequences, in five stages.

Every stage gets the documents that the stage before it kept. They are written as Parquet between the
stages, so a stage never repeats earlier work and a lost executor costs one stage at most. What a stage stores on the
way is deleted when the next one begins, as its result has been written by then.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.llm import bpe, mixing, packing, quality, similarity_join, site_lines
from flowaudit.llm.storage import delete_tables, noting_tables, stored
from flowaudit.llm.tables import table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Tables of the last stage that this thread ran.
_last = threading.local()


def stage(work: Stage) -> Stage:
    """Make ``work`` a stage: its ``docs`` have been read from Parquet files, and so will be its result."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_tables(spark, getattr(_last, "tables", []))
        with noting_tables() as _last.tables:
            return work(spark, docs, sf_dir)

    return run_stage


@stage
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good(docs)


@stage
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats over its documents."""
    cleaned = site_lines.without_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


@stage
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, a similarity of 0.8 or more."""
    return similarity_join.one_per_class(docs, size=5, percent=80, from_files=True)


@stage
def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as its source's target asks for."""
    return mixing.mixed(docs)


@stage
def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of packed sequences with their token ids."""
    return packing.packed(docs.select("doc_id", "text"), bpe.rank_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, work in STAGES[:-1]:
        docs = stored(work(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
