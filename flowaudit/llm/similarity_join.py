"""Classes of texts with a high Jaccard similarity of word shingles, by a grouped prefix join.

Shingles have one order for the whole corpus, frequent ones last. Two sets that are similar enough must
share a shingle among the first few of each, their prefixes. Equal sets are one node, and nodes with
equal prefix and size are one group, so pairs are looked for and sifted between groups, and only those
that remain are expanded to their members and verified on the texts.

Only classes are wanted, so pairs inside a class that is already known need no look. A first round
compares every member with one pivot per prefix shingle and size band, which is linear and settles large
groups of near copies. The second round covers every pair that is left: for each shingle, the groups
outside its largest class against all others. Together they find every class exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowaudit.llm import text_arrays as ta
from flowaudit.llm.components import components
from flowaudit.llm.storage import stored
from flowaudit.llm.tables import likely_among

SIZE = 3
PERCENT = 90
# Shingles fall into this many buckets, whose counts tell frequent ones from rare ones.
BUCKETS = 1 << 20
ID_BITS = 57

SIGNATURE = T.StructType([T.StructField(c, T.LongType()) for c in ("n", "h1", "h2")]
                         + [T.StructField("prefix", T.ArrayType(T.LongType()))])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts (with repeats) and where each text's begin.

    A text with fewer words than a shingle has one, its whole word sequence.
    """
    words = ta.words(ta.text_bytes(texts), lower=True)
    counts = np.diff(words.first)
    found, whole = ta.shingles(words.hashes, words.first, size)
    for short in range(1, size):
        at = words.first[:-1][counts == short]
        found[at] = ta.shingles(words.hashes, words.first, short)[0][at] ^ np.uint64(short)
        whole[at] = True
    return found[whole], np.concatenate([[0], np.cumsum(ta.per_text(whole, words.first))])


def _frequent(size: int):
    """Per task, the buckets that hold many times the mean number of shingles."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)

        def add(texts: pa.Array) -> pa.Array:
            hashes, _ = shingle_sets(texts, size)
            np.add(total, np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=BUCKETS), out=total)
            return pa.array([], pa.int64())

        for batch in batches:
            ta.in_slices(add, batch["text"])
        high = np.flatnonzero(total >= max(16, 8 * total.mean()))
        yield pa.record_batch([pa.array(high), pa.array(total[high])], ["bucket", "n"])

    return count


def frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """A level per bucket, 0 for rare shingles and growing with the logarithm of the count."""
    counted = docs.select("text").mapInArrow(_frequent(size), "bucket bigint, n bigint")
    levels = np.zeros(BUCKETS, np.uint8)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        levels[bucket] = int(n).bit_length()
    return levels


def signatures(text: Column, levels: np.ndarray, size: int, percent: int) -> Column:
    """Set size, two hashes of the whole set, and the prefix: the first shingles in corpus order."""
    def sign(texts: pa.Array) -> pa.Array:
        hashes, first = shingle_sets(texts, size)
        level = levels[(hashes >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
        keys = (level << np.uint64(ID_BITS)) | (hashes >> np.uint64(64 - ID_BITS))
        sets = [np.unique(keys[a:b]) for a, b in zip(first[:-1], first[1:])]
        prefixes = [s[:len(s) - -(-percent * len(s) // 100) + 1] if len(s) else s for s in sets]
        ends = np.cumsum([0, *map(len, prefixes)])
        sums = [np.array([ta.mix(s ^ np.uint64(salt)).sum() for s in sets], np.uint64).view(np.int64) for salt in (1, 2)]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64)))],
            SIGNATURE.names)

    @F.arrow_udf(SIGNATURE)
    def signed(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.struct([("n", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()),
                                           ("prefix", pa.list_(pa.int64()))]))
        return ta.in_slices(sign, texts)

    return signed(text)


def similar(a: Column, b: Column, size: int, percent: int) -> Column:
    """Whether two texts reach the similarity, from their whole shingle sets."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        (x, i), (y, j) = shingle_sets(left, size), shingle_sets(right, size)
        out = np.zeros(len(left), bool)
        for k in range(len(left)):
            p, q = np.unique(x[i[k]:i[k + 1]]), np.unique(y[j[k]:j[k + 1]])
            both = len(p) + len(q) - len(np.unique(np.concatenate([p, q])))
            out[k] = 100 * both >= percent * (len(p) + len(q) - both)
        return pa.array(out)

    @F.arrow_udf("boolean")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        return ta.in_slices(compare, left, right)

    return compared(a, b)


def _sifted(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Drop group pairs (a, b) whose prefixes already differ by more shingles than two similar sets may.

    Up to the smaller of the two prefix ends, both sets are fully known.
    """
    pairs = stored(pairs, "join-pairs")

    def side(name: str) -> DataFrame:
        wanted = likely_among(groups, "gid", pairs.select(name))
        return wanted.select(F.col("gid").alias(name), F.col("n").alias(f"n_{name}"), F.col("prefix").alias(f"p_{name}"))

    known = pairs.join(side("a"), "a").join(side("b"), "b")
    end = F.least(F.element_at("p_a", -1), F.element_at("p_b", -1))
    p, q = (F.filter(c, lambda x: x <= end) for c in ("p_a", "p_b"))
    differ = F.size(F.array_except(p, q)) + F.size(F.array_except(q, p))
    total = F.col("n_a") + F.col("n_b")
    # An overlap of at least percent/(100 + percent) of both sizes leaves this many shingles unshared.
    return known.where(differ * (100 + percent) <= total * (100 - percent)).select("a", "b")


def _verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The member pairs (a, b) whose texts are similar; ``pairs`` is a stored table."""
    texts = documents.select("row", "doc.text")
    both = (pairs.join(likely_among(texts, "row", pairs.select("a")).toDF("a", "text_a"), "a")
            .join(likely_among(texts, "row", pairs.select("b")).toDF("b", "text_b"), "b"))
    return stored(both.where(similar(F.col("text_a"), F.col("text_b"), size, percent)).select("a", "b"), "join-links")


def _close_in_size(a: Column, b: Column, percent: int) -> Column:
    return (F.least(a, b) * 100) >= (F.greatest(a, b) * percent)


def _sharing(pairs: DataFrame, percent: int, most: int | None = None) -> DataFrame:
    """Group pairs (a, b) whose prefixes share enough shingles, from one row (a, b, n_a, n_b) per shared one.

    The prefix that ends first is known in the other set too, and it can lack only as many shingles there
    as its set may have outside the overlap. ``most`` caps what is asked for.
    """
    overlap = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))

    def needed(n: Column) -> Column:
        return n - F.ceil(percent * n / 100) + 1 - (n - overlap)

    need = F.greatest(F.lit(1), F.least(needed(F.col("n_a")), needed(F.col("n_b"))))
    counted = pairs.groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("both"))
    return counted.where(F.col("both") >= (need if most is None else F.least(need, F.lit(most)))).select("a", "b")


def _candidates(shared: DataFrame, members: DataFrame, groups: DataFrame, classes: DataFrame,
                percent: int) -> DataFrame:
    """All member pairs that lie in different classes and may be similar."""
    placed = stored(members.join(classes.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")), "join-placed")
    spans = placed.groupBy("gid").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    spread = shared.join(spans, "gid")
    by_class = spread.groupBy("token", "low").agg(F.count(F.lit(1)).alias("held"), F.max("high").alias("high"))
    largest = (by_class.groupBy("token").agg(F.max_by("low", F.struct("held", "low")).alias("main"),
                                             F.min("low").alias("first"), F.max("high").alias("last"))
               .where("first < last").select("token", "main"))
    left = stored(spread.join(largest, "token").withColumn(
        "inside", (F.col("low") == F.col("high")) & (F.col("low") == F.col("main"))), "join-open")
    a, b = left.where("not inside").alias("a"), left.alias("b")
    between = a.join(b, (F.col("a.token") == F.col("b.token")) & _close_in_size(F.col("a.n"), F.col("b.n"), percent)
                     & (F.col("b.inside") | (F.col("a.gid") < F.col("b.gid")))
                     & ~((F.col("a.low") == F.col("a.high")) & (F.col("b.low") == F.col("b.high"))
                         & (F.col("a.low") == F.col("b.low"))))
    x, y = F.struct("a.gid", "a.n"), F.struct("b.gid", "b.n")
    once = between.select(F.least(x, y).alias("x"), F.greatest(x, y).alias("y")).select(
        F.col("x.gid").alias("a"), F.col("y.gid").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"))
    pairs = _sifted(_sharing(once, percent), groups, percent)
    inner = spans.where("low < high").select(F.col("gid").alias("a"), F.col("gid").alias("b"))
    ends = placed.select("gid", "id", "component")
    return (pairs.union(inner).join(ends.toDF("a", "id_a", "class_a"), "a").join(ends.toDF("b", "id_b", "class_b"), "b")
            .where("class_a != class_b").select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
            .distinct())


def similarity_classes(docs: DataFrame, size: int = SIZE, percent: int = PERCENT, from_files: bool = False) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``, which has doc_id and text.

    Texts are linked when 100 * shared shingles >= percent * shingles in either. ``component_id`` is the
    smallest doc_id that links reach. Null texts and texts without words have no shingles and stand
    alone. Rows of equal id are rows of their own; null ids are allowed. An empty table stays empty.

    ``from_files`` says that ``docs`` is a plain read of Parquet files. They are then read again where texts are
    compared, and not stored a second time.
    """
    documents = numbered_documents(docs, from_files)
    return _classes(documents, size, percent).select("doc_id", "n_shingles", "component_id")


def one_per_class(docs: DataFrame, size: int = SIZE, percent: int = PERCENT, from_files: bool = False) -> DataFrame:
    """One document of each similarity class, the one with the smallest doc_id, with its own columns."""
    documents = numbered_documents(docs, from_files)
    first = _classes(documents, size, percent).where("first").select("row")
    return documents.join(first, "row", "left_semi").select("doc.*")


def numbered_documents(docs: DataFrame, from_files: bool) -> DataFrame:
    """(row, doc): each document with a number that it also has in every later read."""
    doc = F.struct(*docs.columns).alias("doc")
    if not from_files:
        return stored(docs.select(F.monotonically_increasing_id().alias("row"), doc), "join-documents")
    placed = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"), doc)
    files = sorted(r.file for r in placed.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "file string, first long")
    return placed.join(F.broadcast(numbers), "file").select((F.col("first") + F.col("place")).alias("row"), "doc")


def _classes(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, first) of numbered documents; ``first`` marks one row per class."""
    levels = frequency_levels(documents.select("doc.text"), size)
    rows = stored(documents.select("row", "doc.doc_id", signatures(F.col("doc.text"), levels, size, percent).alias("s"))
                  .select("row", "doc_id", "s.*", F.xxhash64("s.prefix").alias("p1"),
                          F.xxhash64(F.lit(1), "s.prefix").alias("p2")), "join-rows")
    # Prefixes are long, so nodes and groups are found by the hashes and only a group's own prefix is fetched.
    nodes = stored(rows.where("n > 0").groupBy("n", "h1", "h2", "p1", "p2").agg(F.min("row").alias("id")), "join-nodes")
    heads = stored(nodes.groupBy("n", "p1", "p2").agg(F.min("id").alias("gid")), "join-heads")
    members = stored(nodes.select("id", "n", "p1", "p2").join(heads, ["n", "p1", "p2"]).select("id", "gid"), "join-members")
    prefixes = likely_among(rows.select(F.col("row").alias("gid"), "prefix"), "gid", heads.select("gid"))
    groups = stored(heads.select("gid", "n").join(prefixes, "gid"), "join-groups")
    tokens = groups.select("gid", "n", F.explode("prefix").alias("token"))
    several = tokens.groupBy("token").count().where("count > 1")  # a prefix holds a shingle once
    shared = stored(tokens.join(several.select("token"), "token"), "join-shared")

    band = F.floor(F.log("n") / -np.log(percent / 100)) if percent < 100 else F.col("n")
    banded = shared.withColumn("band", band)
    pivots = banded.groupBy("token", "band").agg(F.min(F.struct("gid", "n")).alias("pivot"))
    star = banded.join(pivots, ["token", "band"]).where("pivot.gid != gid").select(
        F.col("pivot.gid").alias("a"), F.col("gid").alias("b"), F.col("pivot.n").alias("n_a"), F.col("n").alias("n_b"))
    star = _sifted(_sharing(star, percent, most=2), groups, percent)
    tried = stored(star.join(members.withColumnRenamed("gid", "b"), "b").select("a", F.col("id").alias("b"))
                   .union(members.where("id != gid").select(F.col("gid").alias("a"), F.col("id").alias("b"))), "join-tried")
    links = _verified(tried, documents, size, percent)
    rest = _candidates(shared, members, groups, components(links), percent)
    rest = stored(rest.join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"],
                            "left_anti"), "join-rest")
    classes = components(links.union(_verified(rest, documents, size, percent)))

    node_class = stored(nodes.select("n", "h1", "h2", "id").join(classes.withColumnRenamed("node", "id"), "id", "left")
                        .select("n", "h1", "h2", F.coalesce("component", "id").alias("class")), "join-classes")
    placed = stored(rows.select("row", "doc_id", "n", "h1", "h2").join(node_class, ["n", "h1", "h2"], "left")
                    .select("row", "doc_id", "n", F.coalesce("class", "row").alias("class")), "join-result")
    smallest = placed.groupBy("class").agg(F.min("doc_id").alias("component_id"),
                                           F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("kept"))
    return placed.join(smallest, "class").select(
        "row", "doc_id", F.col("n").alias("n_shingles"), "component_id", (F.col("row") == F.col("kept")).alias("first"))
