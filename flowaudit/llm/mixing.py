"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight (Efraimidis and Spirakis), so
the documents of a source in key order are a weighted random order. A source's target is met by
complete passes over the source first, and then by the start of that order up to the words still
missing. The start is found from running sums, and ends at a cutoff key: whether a document is taken
depends only on its own key and one small row per source, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowaudit.llm.running import range_blocks
from flowaudit.llm.storage import stored
from flowaudit.llm.tables import with_matches

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for plain prose, falling to 0.1 with the number of markup symbols per word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - symbols / F.greatest(size, F.lit(1)))


def sampling_key(doc_id: Column, weight: Column) -> Column:
    """An exponential variate of rate ``weight``, the same in every run.

    A null, non-positive or non-finite weight counts as the smallest positive one used, 1e-9.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sound = F.when((weight > 1e-9) & (weight < float("inf")), weight).otherwise(F.lit(1e-9))
    return -F.log(uniform) / sound


def targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size).

    Sources by name, null last, weigh 1, 2, 3, 1, 2, 3 ... and share the sum of all sizes. A target
    stops at three times its source's size, and the excess goes to the others by weight until none
    is above. With sources in order of (cap / weight), the capped ones come first; the first source
    whose fair share fits under its cap settles the share of all that follow. One row per source
    passes through the windows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    weighed = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
                    .withColumn("cap", (MAX_PASSES * F.col("source_size")).cast("double")))
    shared = (weighed.withColumn("left", F.sum("source_size").over(everyone) - F.coalesce(
                         F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                     .withColumn("share", F.col("left") / F.sum("weight").over(
                         by_room.rowsBetween(0, Window.unboundedFollowing))))
    fits = F.when(F.col("share") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "share"))
    settled = shared.withColumn("settled", F.min(fits).over(everyone)["share"])
    return settled.select("source", "source_size", F.least(
        "cap", F.coalesce(F.col("settled") * F.col("weight"), F.col("cap"))).alias("target"))


def plan(rows: DataFrame) -> DataFrame:
    """One row per source: source_size, target, passes and cutoff.

    ``rows`` has source, size and key. Documents are taken whole: the last one is taken when at least
    half of it still fits.
    """
    blocks_of, blocks = range_blocks(rows.select("source", "size", "key"), "source", "key", F.col("size"), "mix")
    wanted = stored(
        targets(blocks.groupBy("source").agg(F.sum("_total").cast("long").alias("source_size")))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(F.lit(0)).cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    placed = with_matches(blocks, wanted.select("source", "rest"), ["source"], "inner")
    whole = placed.where(F.col("_before") + F.col("_total") <= F.col("rest")).groupBy("source").agg(
        F.max("_last").alias("cutoff"))
    split = placed.where((F.col("_before") < F.col("rest")) & (F.col("_before") + F.col("_total") > F.col("rest")))
    order = Window.partitionBy("source", "_block").orderBy("key", "size")
    edge = (with_matches(blocks_of, split.select("source", "_block", "_before", "rest"), ["source", "_block"], "inner")
            .withColumn("before", F.col("_before") + F.sum("size").over(order) - F.col("size"))
            .where(F.col("before") + F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max("key").alias("cutoff")))
    cut = whole.unionByName(edge).groupBy("source").agg(F.max("cutoff").alias("cutoff"))
    return stored(with_matches(wanted, cut, ["source"]), "mix-plan")


def mix(rows: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with source, size and key.

    ``copies`` is how often the mix takes the row, 0 to 3. Rows of equal id are taken together. Null
    sources are one source, the last. Reruns agree. An empty table stays empty.
    """
    chosen = with_matches(rows, plan(rows), ["source"])
    extra = ((F.col("rest") > 0) & (F.col("key") <= F.col("cutoff"))).cast("int")
    return chosen.withColumn("copies", F.col("passes") + F.coalesce(extra, F.lit(0))).drop("passes", "rest", "cutoff")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, each as often as the mix takes it.

    ``docs`` needs doc_id, text and source.
    """
    sized = docs.select(F.struct(*docs.columns).alias("row"), "source", "doc_id", "text",
                        word_count(F.col("text")).alias("size"))
    keyed = sized.select("row", "source", "size", sampling_key(
        F.col("doc_id"), quality_weight(F.col("text"), F.col("size"))).alias("key"))
    return (mix(keyed).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
