"""Near-duplicate vectors by sorted projection passes and exact comparison within what they gather.

In every pass each vector gets a key of concatenated random hashes, the signs of its products with
random directions. Vectors that point the same way share long prefixes of such keys, so they come to
lie close together when all vectors of a label are sorted by key. Neighbours within a fixed window are
compared, and those that are close gather in one group. A pair that one pass tears apart is found by
another.

Then all vectors of a group are compared with each other, however many there are. A large group is cut
into blocks, and every pair of blocks is a piece of work of its own. Links are counted where they are
found, so their number, which grows with the square of a group, is never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowaudit.llm.components import components
from flowaudit.llm.storage import stored
from flowaudit.llm.tables import with_matches

MIN_COSINE = 0.93
PASSES = 16
WINDOW = 256
BITS = 30
# Single precision decides a cosine that is further than this from the limit.
MARGIN = 1e-4
# Where a window is half full of vectors this close, more of them lie beyond it: all of them gather.
CROWD_COSINE = MIN_COSINE ** 2
# A group of n vectors has about sqrt(n / BLOCK_ROOT) blocks, none much larger than MAX_BLOCK.
BLOCK_ROOT = 64
MAX_BLOCK = 8192
# Rows of a block compared at once.
STRIP = 256


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose lists are equally long."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def sort_keys(vectors: pa.Array) -> pa.Array:
    """One key per pass. Vectors of one length share their random directions."""
    out = np.zeros((len(vectors), PASSES), np.int32)
    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        directions = np.random.default_rng(int(length)).normal(size=(length, PASSES * BITS))
        signs = (_matrix(vectors.take(pa.array(rows))) @ directions > 0).reshape(len(rows), PASSES, BITS)
        out[rows] = signs @ (1 << np.arange(BITS - 1, -1, -1))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * PASSES, pa.int32()), pa.array(out.ravel()))


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after places ``a`` and ``b`` were linked; a set's label is its first place."""
    while (labels[a] != labels[b]).any():
        x, y = labels[a], labels[b]
        low = np.minimum(x, y)
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _close_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every sorted row with the ``WINDOW`` rows before it, over batch borders too.

    Each row that is close to others comes with the first row of its set, which joins the set as well
    as all its pairs would.
    """
    held: pa.Table | None = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rows = (pa.concat_tables([held, new]) if held is not None else new).combine_chunks()
        fresh = len(rows) - len(new)
        ids, runs = rows["id"].to_numpy(), rows["run"].to_numpy()
        vectors = rows["vector"].combine_chunks()
        lengths, labels = np.diff(vectors.offsets.to_numpy()), np.arange(len(rows))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            unit = _matrix(vectors.take(pa.array(at))).astype(np.float32)
            for block in range(int(np.searchsorted(at, fresh)), len(at), WINDOW):
                here, there = at[block:block + WINDOW], at[max(0, block - WINDOW):block + WINDOW]
                cosines = unit[block:block + WINDOW] @ unit[max(0, block - WINDOW):block + WINDOW].T
                back = np.arange(len(here))[:, None] + min(block, WINDOW) - np.arange(len(there))
                near = (back > 0) & (back <= WINDOW) & (runs[here][:, None] == runs[there])
                crowd = near & (cosines >= CROWD_COSINE)
                full = crowd.sum(axis=1) >= WINDOW // 2
                i, j = np.nonzero((near & (cosines >= MIN_COSINE - MARGIN)) | (crowd & full[:, None]))
                labels = _joined(labels, here[i], there[j])
        held = rows.slice(max(0, len(rows) - WINDOW))
        others = np.flatnonzero(labels != np.arange(len(rows)))
        yield pa.record_batch([pa.array(ids[others]), pa.array(ids[labels[others]])], ["a", "b"])


def _compared(unit: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of every row, and labels of the sets they join, from all pairs of ``left`` and ``right``.

    Both are places of rows; they are the same block or have no row in common.
    """
    links, labels, single = np.zeros(len(unit)), np.arange(len(unit)), unit.astype(np.float32)
    same = left is right
    for start in range(0, len(left), STRIP):
        strip = left[start:start + STRIP]
        cosines = single[strip] @ single[right].T
        linked = cosines >= MIN_COSINE
        i, j = np.nonzero(np.abs(cosines - np.float32(MIN_COSINE)) < MARGIN)
        linked[i, j] = np.einsum("ij,ij->i", unit[strip[i]], unit[right[j]]) >= MIN_COSINE
        if same:
            linked[np.arange(len(strip)), np.arange(start, start + len(strip))] = False
        weights = linked.astype(np.float64)
        links[strip] += weights @ copies[right]
        if not same:
            links[right] += copies[strip] @ weights
        i, j = np.nonzero(linked & (labels[strip][:, None] != labels[right]))
        labels = _joined(labels, strip[i], right[j])
    return links, labels


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, others, first) for the rows of every pair of blocks, which come one pair after the other."""

    def counted(rows: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        ids, copies, low, high, own = (rows[c].to_numpy() for c in ("id", "copies", "low", "high", "own"))
        vectors, links, firsts = rows["vector"].combine_chunks(), [], []
        for a, b in zip(ends[:-1], ends[1:]):
            left = np.flatnonzero(own[a:b] == low[a])
            right = left if low[a] == high[a] else np.flatnonzero(own[a:b] == high[a])
            found, labels = _compared(_matrix(vectors.slice(a, b - a)), copies[a:b].astype(np.float64), left, right)
            links.append(found.astype(np.int64))
            firsts.append(ids[a:b][labels])
        return pa.record_batch([pa.array(ids[:ends[-1]]), pa.array(np.concatenate(links)),
                                pa.array(np.concatenate(firsts))], ["id", "others", "first"])

    held: pa.Table | None = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = (pa.concat_tables([held, new]) if held is not None else new).combine_chunks()
        keys = np.stack([held[c].to_numpy() for c in ("group", "low", "high")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        if len(starts) > 1:
            yield counted(held, starts)
            held = held.slice(starts[-1])
    if held is not None and len(held):
        yield counted(held, np.array([0, len(held)]))


def _within_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, others, first) from all pairs of members (id, copies, vector) that share a group (id, group).

    ``others`` counts linked vectors with their copies. An id has a row for each pair of blocks it is in.
    """
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.greatest(F.ceil(F.sqrt(F.col("n") / BLOCK_ROOT)), F.ceil(F.col("n") / MAX_BLOCK)).cast("int")
    dealt = (members.join(groups.join(sizes.select("group", blocks.alias("blocks")), "group"), "id")
             .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    pairs = dealt.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "own", "id", "copies", "vector")
    return (pairs.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
            .mapInArrow(_block_links, "id bigint, others bigint, first bigint"))


def linked_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, label, embedding).

    Two vectors are linked when their labels are equal and their cosine is at least ``MIN_COSINE``.
    Equal vectors of a label are one node, however many there are; each counts all others as links.
    A null label, and a vector that is null, empty, zero or has a null or non-finite component, links
    with nothing and stands alone. ``kept`` marks the smallest vec_id of each component.
    """
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    marked = rows.select("vec_id", F.when(sound, F.struct(
        "label", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"))).alias("key"),
        "label", "embedding")
    nodes = stored(marked.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-nodes")
    unique = marked.join(nodes.select(F.col("id").alias("vec_id"), "key", "copies"), ["vec_id", "key"]).dropDuplicates(["vec_id"])
    members = unique.select(F.col("vec_id").alias("id"), "label", "copies", F.col("embedding").alias("vector"))
    keyed = members.select("id", "label", "vector", F.posexplode(sort_keys("vector")).alias("pass", "order"))
    runs = keyed.select("id", F.xxhash64("pass", "label").alias("run"), "order", "vector")
    placed = runs.repartitionByRange("run", "order", "id").sortWithinPartitions("run", "order", "id")
    close = stored(placed.select("id", "run", "vector").mapInArrow(_close_neighbours, "a bigint, b bigint").distinct(),
                   "vector-neighbours")
    groups = components(close).toDF("id", "group")
    found = stored(_within_groups(members.drop("label"), groups), "vector-links")
    counted = found.groupBy("id").agg(F.sum("others").alias("others"))
    pairs = found.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    joined = (nodes.join(counted, "id", "left").join(components(pairs).withColumnRenamed("node", "id"), "id", "left")
              .select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    classes = with_matches(marked.select("vec_id", "key"), stored(joined, "vector-classes"), ["key"])
    return classes.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          F.coalesce("component_id", "vec_id").alias("component_id"),
                          F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
