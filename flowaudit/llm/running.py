"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowaudit.llm.storage import stored
from flowaudit.llm.tables import with_matches


def range_blocks(rows: DataFrame, group: str, order: str, value: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """Sort ``rows`` into blocks of consecutive (group, order) and sum ``value`` per block.

    Returns the stored rows with their ``_block``, and one row per (group, _block) with ``_before`` (the
    group's total in earlier blocks), ``_total`` and ``_last`` (the largest order value). A group of any
    size spreads over many blocks; only the block totals of a group meet in one task.
    """
    placed = stored(rows.repartitionByRange(group, order).withColumn("_block", F.spark_partition_id()), name)
    totals = placed.groupBy(group, "_block").agg(F.sum(value).alias("_total"), F.max(order).alias("_last"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return placed, stored(totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))),
                          f"{name}-blocks")


def numbered(rows: DataFrame, group: str, order: str, out: str, name: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2 ... by ``order``, gapless."""
    placed, blocks = range_blocks(rows, group, order, F.lit(1), name)
    local = Window.partitionBy(group, "_block").orderBy(order)
    return (with_matches(placed.withColumn("_local", F.row_number().over(local) - 1),
                         blocks.select(group, "_block", "_before"), [group, "_block"], "inner")
            .withColumn(out, (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_block", "_local", "_before"))
