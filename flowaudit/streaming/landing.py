"""Landing folders as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landed_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    """Parquet files as they land, at most ``files_per_trigger`` in a batch, or all that are there."""
    stream = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(landing_dir)
