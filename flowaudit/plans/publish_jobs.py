"""Publishing the results of the library's jobs as run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.plans.cleaning_jobs import TIMELINE_SCHEMA, load_clean
from flowaudit.plans.publish import RunWriter
from flowaudit.session import new_folder
from flowaudit.sources import manifests


def publish_run_results(spark: SparkSession, root: str, folder: str | None = None,
                        generated_at: str | None = None) -> DataFrame:
    """Clean the flow partitions and publish what came out; returns the entries of the manifest as read back.

    The run has the row counts of each cleaning step, the categories of the cleaned partitions, every
    count as a metric, and a note. Without ``folder`` it goes to a new one in the checkpoint folder.
    """
    folder = folder or new_folder(spark, "data_cleaning")
    cleaned = load_clean(spark, root)
    run = RunWriter(folder, "data_cleaning", generated_at)
    run.table("row_counts", spark.createDataFrame(cleaned.timeline_rows(), TIMELINE_SCHEMA), ["step", "partition"],
              description="Rows before and after each cleaning step")
    categories = [part.groupBy(F.lit(name).alias("partition"), "attack_cat").agg(F.count(F.lit(1)).alias("rows"))
                  for name, part in (("train", cleaned.train), ("test", cleaned.test))]
    run.table("category_counts", categories[0].unionByName(categories[1]), ["partition", "attack_cat"],
              description="Rows of each category after cleaning")
    for name, value in sorted(cleaned.counts().items()):
        run.metric(name, value)
    run.note("leakage", "Test rows that equal a training row in every feature were dropped.")
    run.close(spark)
    text = spark.read.text(f"{folder}/manifest.json", wholetext=True).withColumnRenamed("value", "manifest_text")
    return manifests.entries(manifests.parsed(text.withColumn("folder", F.lit(folder))), ["folder"])
