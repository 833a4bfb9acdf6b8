"""Read the stored Parquet tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_pair(spark: SparkSession, root: str, train: str = "flow_train",
              test: str = "flow_test") -> tuple[DataFrame, DataFrame]:
    """Both partitions through one reader so their types are identical."""
    return read_table(spark, root, train), read_table(spark, root, test)
