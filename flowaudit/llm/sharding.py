"""A uniform random shuffle of a table into shards whose sizes differ by one row at most.

How many rows each stored part sends to each shard is drawn first, from the exact distribution that
a uniform shuffle would give (multivariate hypergeometric counts). Then every part permutes its own
rows and deals them out by those counts, and every shard permutes what it received. Only the matrix
of counts has to know about all parts; rows move once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowaudit.llm.running import numbered
from flowaudit.llm.storage import stored
from flowaudit.llm.tables import with_matches

SEED = 29


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _uniform(*keys: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def hypergeometric(draws: Column, marked: Column, total: Column, uniform: Column) -> Column:
    """How many of ``draws`` rows, taken from ``total`` without replacement, are among ``marked``.

    Inverts the distribution at ``uniform``. Its terms follow from each other by a ratio, so they are
    summed unnormalised over twelve standard deviations to both sides of the mean; what lies beyond
    has a probability under 1e-25.
    """
    n, k, size = (c.cast("double") for c in (draws, marked, total))
    mean = n * k / F.greatest(size, F.lit(1.0))
    spread = F.sqrt(mean * (1 - k / F.greatest(size, F.lit(1.0)))) * 12 + 12
    ends = F.struct(n.alias("n"), k.alias("k"), size.alias("size"), uniform.alias("u"),
                    F.greatest(F.lit(0.0), n + k - size, F.floor(mean - spread)).cast("long").alias("low"),
                    F.least(n, k, F.ceil(mean + spread)).cast("long").alias("high"))

    def next_term(e: Column, term: Column, x: Column) -> Column:
        return term * (e["k"] - x) * (e["n"] - x) / ((x + 1) * (e["size"] - e["k"] - e["n"] + x + 1))

    def draw(e: Column) -> Column:
        steps = F.sequence(e["low"], e["high"])
        weight = F.aggregate(
            steps, F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
            lambda s, x: F.struct(next_term(e, s["term"], x).alias("term"), (s["sum"] + s["term"]).alias("sum")),
            lambda s: s["sum"])
        return _let(weight * e["u"], lambda goal: F.aggregate(
            steps, F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"), e["low"].alias("at")),
            lambda s, x: F.struct(
                next_term(e, s["term"], x).alias("term"), (s["sum"] + s["term"]).alias("sum"),
                (s["at"] + F.when(s["sum"] + s["term"] < goal, F.lit(1)).otherwise(F.lit(0))).alias("at")),
            lambda s: F.least(s["at"], e["high"])))

    return _let(ends, draw)


def _deal_one(rows: Column, room: Column, *keys: Column) -> Column:
    """Split ``rows`` uniformly drawn rows over shards that still have ``room`` (an array)."""
    start = F.struct(rows.cast("long").alias("rows"),
                     F.aggregate(room, F.lit(0).cast("long"), lambda a, b: a + b).alias("total"),
                     F.array().cast("array<bigint>").alias("out"))

    def step(s: Column, here: Column) -> Column:
        u = _uniform(*keys, F.size(s["out"]))
        return _let(hypergeometric(s["rows"], here, s["total"], u), lambda x: F.struct(
            (s["rows"] - x).alias("rows"), (s["total"] - here).alias("total"),
            F.concat(s["out"], F.array(x)).alias("out")))

    return F.aggregate(room, start, step, lambda s: s["out"])


def deal(sizes: Column, room: Column, *keys: Column) -> Column:
    """For each of ``sizes`` in turn, how many of its rows go to each shard (array of arrays)."""
    start = F.struct(room.alias("room"), F.array().cast("array<array<bigint>>").alias("out"))

    def step(s: Column, rows: Column) -> Column:
        return _let(_deal_one(rows, s["room"], *keys, F.size(s["out"])), lambda x: F.struct(
            F.zip_with(s["room"], x, lambda a, b: a - b).alias("room"), F.concat(s["out"], F.array(x)).alias("out")))

    return F.aggregate(sizes, start, step, lambda s: s["out"])


def communication_matrix(parts: DataFrame, shards: int) -> DataFrame:
    """(part, counts): rows that each part sends to each shard, from (part, rows).

    Counts are drawn in two levels, first for groups of about sqrt(parts) parts and then within each
    group, so neither an array nor a task grows with the number of parts itself.
    """
    ranked = parts.withColumn("place", F.row_number().over(Window.orderBy("part")) - 1)
    width = F.ceil(F.sqrt(F.count(F.lit(1)).over(Window.partitionBy()))).cast("long")
    groups = (ranked.withColumn("group", F.floor(F.col("place") / width))
              .groupBy("group").agg(F.sort_array(F.collect_list(F.struct("part", "rows"))).alias("parts"),
                                    F.sum("rows").alias("rows")))
    total = F.aggregate("all.rows", F.lit(0).cast("long"), lambda a, b: a + b)
    shard_sizes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: (
        F.floor(total / shards) + F.when(s < total % shards, F.lit(1)).otherwise(F.lit(0))).cast("long"))
    rooms = (groups.groupBy().agg(F.sort_array(F.collect_list(F.struct("group", "rows"))).alias("all"))
             .select(F.col("all.group").alias("group"), deal(F.col("all.rows"), shard_sizes, F.lit(-1)).alias("room"))
             .select(F.explode(F.arrays_zip("group", "room")).alias("x")).select("x.group", "x.room"))
    return (groups.join(rooms, "group")
            .select("parts", deal(F.col("parts.rows"), F.col("room"), F.col("group")).alias("counts"))
            .select(F.explode(F.arrays_zip("parts", "counts")).alias("x"))
            .select("x.parts.part", F.col("x.counts").alias("counts")))


def shuffle_into_shards(rows: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (0, 1, 2 ... within the shard) to every row.

    Every assignment with these shard sizes is equally likely, whatever order or copies the input
    has. All columns pass through, nulls included; an empty table stays empty. The input is written
    once with its part numbers, so a repeated task sees the same parts.
    """
    parts_of = stored(rows.select(F.struct(*rows.columns).alias("row"), F.spark_partition_id().alias("part"),
                                  F.monotonically_increasing_id().alias("place")), "shuffle-parts")
    matrix = stored(communication_matrix(parts_of.groupBy("part").agg(F.count(F.lit(1)).alias("rows")), shards),
                    "shuffle-matrix")
    inside = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(SEED), "part", "place"), "place")
    permuted = with_matches(parts_of.withColumn("turn", F.row_number().over(inside)), matrix, ["part"], "inner")
    # The shard whose share of the part's permuted rows holds this turn.
    spot = F.aggregate("counts", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).alias("shard")),
                       lambda s, c: F.struct((s["end"] + c).alias("end"), (s["shard"] + F.when(
                           s["end"] + c < F.col("turn"), F.lit(1)).otherwise(F.lit(0))).alias("shard")),
                       lambda s: s["shard"])
    sent = permuted.select("row", spot.alias("shard"), F.struct(
        F.xxhash64(F.lit(SEED + 1), "place"), "place").alias("order"))
    return numbered(sent, "shard", "order", "slot", "shuffle-shards").select("row.*", "shard", "slot")
