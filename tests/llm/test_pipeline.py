"""The corpus pipeline on a small made-up corpus: what each stage keeps, and what it leaves on disk."""

from __future__ import annotations

import random

import corpus_pipeline
from flowaudit.llm import similarity_join
from flowaudit.llm.storage import delete_tables, noting_tables, stored


def made_up_corpus(spark, folder: str):
    draw = random.Random(7)
    word = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choice(word) for _ in range(60)) for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], "en", "s0", len(texts[i])) for i in range(5)]  # copies of the first five
    rows += [(200, "same " * 50, "en", "s1", 250), (201, None, None, None, None), (202, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(
        3).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, tmp_path):
    docs = made_up_corpus(spark, str(tmp_path))
    columns = docs.columns
    for name, work in corpus_pipeline.STAGES[:3]:
        docs = stored(work(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == columns, name
    assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == list(range(60))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and {r.doc_id for r in pieces} <= set(range(60))


def test_documents_from_files_give_the_same_classes(spark, tmp_path):
    docs = made_up_corpus(spark, str(tmp_path))
    found = [sorted(map(tuple, similarity_join.similarity_classes(docs, 5, 80, from_files=f).collect()))
             for f in (False, True)]
    assert found[0] == found[1]
    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").where("doc_id < 0")
    assert similarity_join.similarity_classes(empty, from_files=True).collect() == []


def test_only_noted_tables_are_deleted(spark):
    before = stored(spark.range(3), "kept")
    with noting_tables() as paths:
        inside = stored(spark.range(4), "dropped")
    assert inside.count() == 4 and len(paths) == 1
    folder = paths[0]
    delete_tables(spark, paths)
    assert before.count() == 3 and paths == []
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    assert not files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files)
