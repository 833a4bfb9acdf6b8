"""The data-preparation jobs over a folder of Parquet tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowaudit.llm import (
    best_fit, bpe, centroids, language_model, mixing, packing, quality, sharding, similarity_join, site_lines,
    token_totals, toxicity, vector_links, word_ids,
)
from flowaudit.llm.storage import stored
from flowaudit.llm.tables import table, with_matches
from flowaudit.session import require_checkpoint_dir


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rules and verdict of the adaptive quality rules for every document."""
    docs = table(spark, root, "documents")
    counted = stored(docs.select("doc_id", "lang", "source", quality.text_counts("text").alias("counts")),
                     "quality-counts")
    return quality.judge(counted).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", "base_failed", "kept", "lang", "source", "counts.n_lines", "counts.n_capitals")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and its source's target."""
    text = F.col("text")
    sized = table(spark, root, "documents").select(
        "doc_id", "source", "text", mixing.word_count(text).alias("size"))
    keyed = stored(sized.select("doc_id", "source", "size", mixing.sampling_key(
        F.col("doc_id"), mixing.quality_weight(text, F.col("size"))).alias("key")), "mix-keys")
    return mixing.mix(keyed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def uniform_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into 16 shards of equal row counts."""
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, root: str, limit: float = 0.3) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents lends the model no labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    machine = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-duplicate embeddings within each label."""
    return vector_links.linked_vectors(table(spark, root, "embeddings"))


def site_line_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The text of every web page without the lines its host repeats over its pages."""
    pages = table(spark, root, "pages").select(
        "page_id", site_lines.host(F.col("url")).alias("site"), site_lines.html_text(F.col("html")).alias("text"))
    return site_lines.clean_lines(stored(pages, "page-texts"))


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per source and language of the whole corpus, and of its part not labelled toxic.

    The first batch inserts every document with a quick estimate, a token for four bytes of text. The second
    revises them to the tokenizer's counts, which gives the totals of the corpus. The third deletes documents
    labelled toxic. Rows without doc_id are left out.
    """
    store = f"{require_checkpoint_dir(spark).rstrip('/')}/token-totals-{uuid.uuid4().hex}"
    name = F.lit("byte_bpe_50k").alias("tokenizer")
    docs = table(spark, root, "documents").select("doc_id", "source", "lang", name, "text")
    estimate = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)
    token_totals.commit(store, 0, docs.withColumn("tokens", estimate))
    token_totals.commit(store, 1, docs.withColumn("tokens", token_totals.token_count(F.col("text"), bpe.rank_file())))
    none = F.lit(None).cast("string")
    token_totals.commit(store, 2, table(spark, root, "labels").where("toxic = 1").select(
        "doc_id", none.alias("source"), none.alias("lang"), name, F.lit(None).cast("long").alias("tokens")))
    clean = token_totals.totals(spark, store).withColumnsRenamed({"documents": "clean_documents", "tokens": "clean_tokens"})
    return with_matches(token_totals.totals(spark, store, through=1), clean, list(token_totals.GROUP)).fillna(
        0, ["clean_documents", "clean_tokens"])


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.packed(table(spark, root, "documents").select("doc_id", "text"), bpe.rank_file())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fitted_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in as few sequences of 4096 tokens as best-fit packing finds."""
    pieces = best_fit.packed(table(spark, root, "documents"), word_ids.tokenizer_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset", "doc_tokens")


def nearest_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every 64-part embedding, with the inertia of its cluster and of all, and its centroid's hash."""
    found = centroids.clustered(table(spark, root, "embeddings"))
    rows = stored(found.rows, "nearest-centroids")
    inertia = {r.cluster: r.inertia for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
         for c, row in enumerate(found.centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-equal documents that every document belongs to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return similarity_join.similarity_classes(docs, from_files=True).select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is kept from the model."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = language_model.score_texts(docs, docs.where(~held_out), bpe.rank_file())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
