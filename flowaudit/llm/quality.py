"""Quality rules whose thresholds follow each language and source.

Two fixed base rules throw out texts that are too short or mostly repeat themselves. Everything
else is judged against its own (language, source) group: the group's documents are summarised in
mergeable quantile sketches, one per measured share, and a document goes when a share lies far
outside the group's middle half. A group with few documents borrows the sketch merged over all
sources of its language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowaudit.llm import text_arrays as ta
from flowaudit.llm.storage import stored
from flowaudit.llm.tables import with_matches

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

# How far above the upper quartile a share may lie, in widths of the middle half.
SPREADS = 3.0
# What is always tolerated above the upper quartile, for groups whose shares hardly vary.
TOLERANCE = {"symbols": 0.25, "repeats": 0.2, "copied_lines": 0.4, "capitals": 0.3, "word_length": 6.0}
# Groups with fewer documents use the sketch of their language.
MIN_GROUP = 200
SKETCH_SIZE = 400

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of every whole text; a null text has none of anything."""
    return ta.in_slices(_text_counts, texts)


# Many rules read the counts of a row. Spark repeats a deterministic function for each of them, this one it calls once.
text_counts = text_counts.asNondeterministic()


def _text_counts(texts: pa.Array) -> pa.Array:
    text = ta.text_bytes(texts)
    words, lines = ta.words(text), ta.lines(text)
    codes = np.arange(256)
    solid = ((codes & 0xC0) != 0x80) & ~np.isin(codes, list(ta.BLANKS))
    copied, _ = ta.repeated(ta.within_text(lines.hashes, lines.first))
    windows, whole = ta.shingles(ta.within_text(words.hashes, words.first), words.first, WINDOW)
    at = np.flatnonzero(whole)
    at = at[ta.repeated(windows[at])[1]]
    edges = np.zeros(len(windows) + 1, np.int64)
    edges[at] += 1
    edges[at + WINDOW] -= 1
    counts = (np.diff(words.first), ta.bytes_per_text(text, solid),
              ta.bytes_per_text(text, np.isin(codes, list(SYMBOLS))), np.diff(lines.first),
              ta.per_text(copied, lines.first), ta.per_text(np.cumsum(edges)[:-1] > 0, words.first),
              ta.bytes_per_text(text, (codes >= ord("A")) & (codes <= ord("Z"))))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], list(COUNTS))


def shares(counts: Column) -> dict[str, Column]:
    """What is compared within a group; all are defined for texts with at least one word."""
    words = F.greatest(counts["n_words"], F.lit(1))
    return {"symbols": counts["n_symbols"] / words,
            "repeats": counts["n_repeat_words"] / words,
            "copied_lines": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
            "capitals": counts["n_capitals"] / F.greatest(counts["word_chars"], F.lit(1)),
            "word_length": counts["word_chars"] / words}


def base_failed(counts: Column) -> Column:
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))


def group_limits(counted: DataFrame) -> DataFrame:
    """(lang, source, limits): the highest share allowed of each kind, from the group's sketches.

    ``counted`` has lang, source and counts. Only texts that pass the base rules are sketched. Partial
    sketches merge before the shuffle, so a source that holds most rows costs no single task.
    """
    passed = counted.where(~base_failed(F.col("counts")))
    kinds = shares(F.col("counts"))
    groups = stored(passed.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias(k) for k, v in kinds.items()]), "quality-sketches")
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(f"{k}_lang") for k in kinds])
    both = with_matches(groups, languages, ["lang"])

    def limit(kind: str) -> Column:
        sketch = F.when(F.col("rows") >= MIN_GROUP, F.col(kind)).otherwise(F.col(f"{kind}_lang"))
        low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
        high = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
        return high + F.greatest(SPREADS * (high - low), F.lit(TOLERANCE[kind]))

    return stored(both.select("lang", "source", F.struct(*[limit(k).alias(k) for k in kinds]).alias("limits")),
                  "quality-limits")


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with lang, source and counts (of ``text_counts``).

    Null languages and sources are groups of their own. Copies of a text in one group get the same
    verdict. An empty table stays empty. Other columns pass through.
    """
    judged = with_matches(counted, group_limits(counted), ["lang", "source"])
    inside = F.lit(True)
    for kind, share in shares(F.col("counts")).items():
        inside = inside & (share <= F.col("limits")[kind])
    failed = base_failed(F.col("counts"))
    return (judged.withColumn("base_failed", failed)
                  .withColumn("kept", ~failed & F.coalesce(inside, F.lit(True))).drop("limits"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns. ``docs`` needs text, lang and source."""
    row = F.struct(*docs.columns).alias("row")
    counted = docs.select(row, "lang", "source", text_counts("text").alias("counts"))
    return judge(counted).where("kept").select("row.*")
