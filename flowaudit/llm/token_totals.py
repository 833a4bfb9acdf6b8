"""Token totals by source, language and tokenizer, kept up to date by batches of changes.

A store has two tables, both partitioned by batch. ``ledger`` records what each batch said about its
documents; ``totals`` holds the signed sums by which the batch changed every group. A batch touches only
its own documents: their counts of before are taken out, the new ones added. Totals are the sum of
all batches, so no count over the whole corpus is ever repeated.

A batch is written by overwriting its own partition, and depends only on its changes and on earlier
batches. Committing it again after a failure, or by mistake, therefore leaves the same totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowaudit.llm import bpe

GROUP = ("source", "lang", "tokenizer")


def token_count(text: Column, ranks: bytes) -> Column:
    """Tokens of each whole text under a byte-level BPE; none for a null text."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((len(bpe.encode(t.as_py(), ranks)) for t in texts), np.int64, len(texts)))

    return counted(text)


def commit(store: str, batch: int, changes: DataFrame) -> None:
    """Commit batch number ``batch`` (0, 1, 2 ... in order) of changes.

    ``changes`` has doc_id, source, lang, tokenizer and tokens. A document new to a tokenizer is
    inserted, a known one revised (its source and language too), and null tokens delete it. Deleting an
    unknown document changes nothing. Of several changes to one document in a batch, the one with the
    most tokens counts. Rows without doc_id are left out; null sources and languages are groups.
    """
    spark = changes.sparkSession
    first = Window.partitionBy("doc_id", "tokenizer").orderBy(F.desc_nulls_last("tokens"), "source", "lang")
    (changes.where("doc_id is not null").select("doc_id", *GROUP, F.col("tokens").cast("long").alias("tokens"))
     .withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
     .write.mode("overwrite").parquet(f"{store}/ledger/batch={batch}"))
    now = spark.read.parquet(f"{store}/ledger/batch={batch}")
    signed = now.select(*GROUP, "tokens", F.lit(1).alias("sign"))
    if batch:
        earlier = (spark.read.parquet(f"{store}/ledger").where(F.col("batch") < batch)
                   .join(now.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi"))
        last = earlier.groupBy("doc_id", "tokenizer").agg(
            F.max_by(F.struct("source", "lang", "tokens"), "batch").alias("was"))
        signed = signed.union(last.select("was.source", "was.lang", "tokenizer", "was.tokens", F.lit(-1)))
    (signed.where("tokens is not null").groupBy(*GROUP)
     .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
     .write.mode("overwrite").parquet(f"{store}/totals/batch={batch}"))


def totals(spark: SparkSession, store: str, through: int | None = None) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) after batch ``through``, or after all batches.

    Emptied groups are left out.
    """
    batches = spark.read.parquet(f"{store}/totals")
    if through is not None:
        batches = batches.where(F.col("batch") <= through)
    return (batches.groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0"))
