"""Reading the tables of a data folder, and joins on keys that may be null."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_matches(rows: DataFrame, small: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``small`` to ``rows`` on ``keys``, where null equals null; ``small``'s keys are dropped."""
    right = small.select(*[F.col(k).alias(f"_match_{k}") for k in keys],
                         *[c for c in small.columns if c not in keys])
    same: Column = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_match_{k}")) for k in keys])
    return rows.join(right, same, how).drop(*[f"_match_{k}" for k in keys])


def likely_among(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` is not in the one column of ``ids``; never one whose key is.

    Keys are compared by one of 2**20 hash buckets, so what is broadcast has a fixed greatest size. Put
    before a join with few ids, this saves the shuffle of all other rows.
    """
    def bucket(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(1 << 20))

    buckets = ids.select(bucket(F.col(ids.columns[0])).alias("_bucket")).distinct()
    return rows.withColumn("_bucket", bucket(F.col(key))).join(F.broadcast(buckets), "_bucket", "left_semi").drop("_bucket")
