"""The data-preparation operators against brute force, on small tables built here.

All texts are made up for these tests. Each table has null, empty, repeated and very long texts.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowaudit.llm import (
    attention_model, bpe, jobs, language_model, mixing, packing, quality, sharding, similarity_join, site_lines,
    text_arrays, token_totals, toxicity, vector_links,
)
from flowaudit.session import require_checkpoint_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, size int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4))) for _ in range(words))


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(12, 60)), rng.choice(["en", "fr"]), f"s{i % 4}", i) for i in range(120)]
    base = sentence(rng, 200)
    rows += [(200 + i, base + f" tail{i % 3}", "en", "s0", None) for i in range(12)]
    rows += [(300, None, "en", "s1", 1), (301, "", None, None, 2), (302, " \n\t ", "en", None, 3), (303, "One", "en", "s1", 4),
             (304, "one", "en", "s1", 4), (305, sentence(rng, 30_000), "en", "s2", 5), (305, "a repeated id", "en", "s2", 5),
             (None, "no id here at all", "en", "s3", 6)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_match_words():
    texts = ["Foo bar", "", None, " a\tb\nfoo  BAR x", "é ü É", "x" * 1_200_000 + " y"]
    found = text_arrays.words(text_arrays.text_bytes(pa.array(texts)), lower=True)
    expected = [w for t in texts for w in (t or "").encode().lower().split()]
    seen: dict[bytes, int] = {}
    assert len(expected) == len(found.hashes)
    assert all(seen.setdefault(w, h) == h for w, h in zip(expected, found.hashes))
    assert len(set(seen.values())) == len(seen)


def test_quality_counts_and_verdicts(spark):
    texts = ["a b c d e f a b c d e x", "l one\nl one\n \n \nl two #", None, "", "Ünï çödé %% words"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(quality.text_counts("text").alias("c")).collect()
    for t, r in zip(texts, got):
        w = words(t)
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        assert (r.c.n_words, r.c.word_chars, r.c.n_repeat_words, r.c.n_dup_lines, r.c.n_symbols) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", t or "")))


def test_quality_filter_keeps_columns_and_clean_rows(docs):
    junk = docs.limit(5).withColumn("text", F.regexp_replace("text", " ", "### "))
    kept = quality.keep_good(docs.union(junk))
    assert kept.columns == docs.columns
    assert kept.where("text like '%###%'").count() == 0
    assert kept.where("doc_id < 120").count() == 120
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats(docs):
    keyed = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                        mixing.sampling_key(F.col("doc_id"), F.lit(1.0)).alias("key"))
    rows = mixing.mix(keyed).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(keyed).collect()))
    by = defaultdict(list)
    for r in rows:
        by[r.source].append(r)
    total = sum(r.size for r in rows)
    assert math.isclose(sum(v[0].target for v in by.values()), total)
    for source, own in by.items():
        size = sum(r.size for r in own)
        assert own[0].source_size == size and own[0].target <= 3 * size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_variance(spark):
    n, k, total = 40, 300, 1000
    drawn = spark.range(4000).select(sharding.hypergeometric(
        F.lit(n), F.lit(k), F.lit(total), (F.col("id") + 0.5) / 4000).alias("x")).agg(F.avg("x"), F.var_pop("x")).first()
    share = k / total
    assert abs(drawn[0] - n * share) < 0.05
    assert abs(drawn[1] - n * share * (1 - share) * (total - n) / (total - 1)) < 0.15


def test_shards_are_even_and_keep_every_row(docs):
    rows = sharding.shuffle_into_shards(docs.repartition(5), 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(v) for v in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r[0], r[1]) for r in made_up_rows())
    assert sharding.shuffle_into_shards(docs.limit(0), 7).count() == 0


@pytest.mark.parametrize("size,percent", [(3, 90), (2, 60)])
def test_similarity_classes_equal_brute_force(docs, size, percent):
    rows = [(r[0], r[1]) for r in made_up_rows()]
    sets = []
    for _, t in rows:
        w = [x.lower() for x in words(t)]
        sets.append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                label = [label[i] if x == label[j] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    expected = Counter((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label))
    assert Counter(map(tuple, similarity_join.similarity_classes(docs, size, percent).collect())) == expected
    assert similarity_join.one_per_class(docs, size, percent).count() == len(set(label))


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 8))
    rows = [(i, int(i % 2), (centres[i % 20] + rng.normal(scale=0.1, size=8)).tolist()) for i in range(200)]
    rows += [(200 + i, 0, centres[0].tolist()) for i in range(5)]
    rows += [(300, None, centres[0].tolist()), (301, 0, None), (302, 0, [0.0] * 8), (303, 0, [float("nan")] * 8),
             (304, 0, [None] * 8), (305, 0, [])]
    got = {r.vec_id: r for r in vector_links.linked_vectors(
        spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")).collect()}
    sound = [r for r in rows if r[0] < 300]
    unit = np.array([r[2] for r in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[1] for r in sound])
    linked = (unit @ unit.T >= vector_links.MIN_COSINE) & (labels[:, None] == labels[None, :])
    assert [got[r[0]].n_links for r in sound] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i in range(300, 306))


def test_vectors_of_a_large_group_count_all_their_links(spark):
    rng = np.random.default_rng(2)
    unit = rng.normal(size=64) + rng.normal(scale=0.26, size=(4000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = [(i, 0, v) for i, v in enumerate(unit.tolist())]
    got = {r.vec_id: r.n_links for r in vector_links.linked_vectors(
        spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")).collect()}
    expected = (unit @ unit.T >= vector_links.MIN_COSINE).sum(axis=1) - 1
    assert expected.max() > 1000
    assert [got[i] for i in range(len(unit))] == expected.tolist()


def test_packing_round_trip(docs):
    ranks = bpe.rank_file()
    rows = packing.packed(docs.select("doc_id", "text"), ranks).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        texts[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for doc_id, text, *_ in made_up_rows():
        if doc_id != 305:
            joined = np.concatenate([x for _, x in sorted(texts[doc_id], key=lambda p: p[0])])
            assert joined.tolist() == [*bpe.encode(text, ranks).tolist(), packing.END_ID]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1].tolist()]
        assert ends[-1] <= packing.LENGTH and ends[-1] & (ends[-1] - 1) == 0
    assert packing.packed(docs.select("doc_id", "text").limit(0), ranks).count() == 0


def test_boilerplate_equals_a_plain_recount(spark):
    rng = random.Random(12)
    rows = [(i, rng.choice(["a.example", "b.example", None]), "\n".join(rng.choice(
        ["menu", " menu ", "notice", "", f"own line {i}", f"line {rng.randint(0, 30)}"]) for _ in range(4))) for i in range(300)]
    rows += [(400 + i, "a.example", "notice") for i in range(40)] + [(500, "c.example", "menu\nx"), (501, None, None), (502, "a.example", "")]
    pages = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows],
                                  "page_id int, site string, text string, rest int, known int, boilerplate int, lines int")
    cleaned = site_lines.clean_lines(pages)
    assert cleaned.columns == [*pages.columns, "n_lines", "n_dropped"]
    totals, holders = Counter(r[1] for r in rows), Counter()
    for _, site, text in rows:
        holders.update({(site, x.strip()) for x in (text or "").split("\n") if x.strip()})
    expected = {}
    for i, site, text in rows:
        lines = [] if text is None else text.split("\n")
        left = [x for x in lines if holders[site, x.strip()] < 5 or holders[site, x.strip()] <= 0.1 * totals[site]]
        expected[i] = (None if text is None else "\n".join(left), len(lines), len(lines) - len(left), 1, 2, 3, 4)
    assert {r.page_id: (r.text, r.n_lines, r.n_dropped, r.rest, r.known, r.boilerplate, r.lines)
            for r in cleaned.collect()} == expected
    assert site_lines.clean_lines(pages.limit(0)).count() == 0


def test_copies_are_spared_and_pages_stay(spark):
    rows = [(i, "a.example", f"menu\nown line {i}\n\nmenu") for i in range(20)]
    rows += [(20 + i, "a.example", "menu") for i in range(3)] + [(30 + i, "a.example", "one text\nin copies") for i in range(30)]
    got = {r.page_id: r for r in site_lines.clean_lines(
        spark.createDataFrame(rows, "page_id int, site string, text string"), spare_copies=True).collect()}
    assert got[3].text == "own line 3\n" and got[3].n_dropped == 2
    assert got[20].text == "menu" and got[35].text == "one text\nin copies"


def test_long_passage_of_a_large_source_goes_and_everyday_lines_stay(spark):
    passage = "This made-up notice stands below many texts of the source and says nothing about any of them. " * 2
    rows = [(i, "s", f"text number {i}" + ("\nThank you." if i % 20 == 0 else "") + (f"\n{passage}" if i % 50 == 1 else "")
             + ("\na long line that only the near copies of one single text have in common" if i < 8 else ""))
            for i in range(3000)]
    cleaned = site_lines.without_boilerplate(spark.createDataFrame(rows, "doc_id int, source string, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: t.replace(f"\n{passage}", "") for i, _, t in rows}


def test_token_totals_survive_repeated_commits(spark):
    store = f"{require_checkpoint_dir(spark)}/token-totals-test"
    schema = "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
    batches = [[(1, "a", "en", "t", 10), (2, "a", None, "t", 5), (3, "b", "en", "t", 7), (None, "b", "en", "t", 99)],
               [(1, "b", "en", "t", 12), (2, None, None, "t", None), (9, None, None, "t", None)],
               [(2, "a", "en", "t", 1)]]
    for number in (0, 0, 1, 1, 2, 1, 2):
        token_totals.commit(store, number, spark.createDataFrame(batches[number], schema))
    assert {tuple(r) for r in token_totals.totals(spark, store).collect()} == {("b", "en", "t", 2, 19), ("a", "en", "t", 1, 1)}


def test_corpus_totals_equal_a_recount(docs, spark):
    root = f"{require_checkpoint_dir(spark)}/token-totals-tables"
    known = docs.where("doc_id is not null and doc_id <> 305")
    known.write.mode("overwrite").parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0), (300, 1), (999, 1)], "doc_id bigint, toxic int").write.mode(
        "overwrite").parquet(f"{root}/labels.parquet")
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in known.collect():
        tokens = len(bpe.encode(r.text, bpe.rank_file()))
        for at in (0, 2) if r.doc_id not in (1, 300) else (0,):
            expected[r.source, r.lang][at] += 1
            expected[r.source, r.lang][at + 1] += tokens
    got = {(r.source, r.lang): [r.documents, r.tokens, r.clean_documents, r.clean_tokens]
           for r in jobs.corpus_token_totals(spark, root).collect()}
    assert got == dict(expected)


def test_toxic_pair_of_neutral_terms_is_found(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(4000):  # made-up texts, toxic when exactly one of two words stands in them
        one, two = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, " ".join([sentence(rng, 12), "amber" * one, "violet" * two])))
        labels.append((i, int(one != two)))
    rows += [(9000, None), (9001, ""), (9002, "amber " * 300_000), (9002, "amber " * 300_000), (None, "amber violet")]
    docs, marks = (spark.createDataFrame(rows, "doc_id bigint, text string"),
                   spark.createDataFrame(labels + [(9000, None), (None, 1)], "doc_id bigint, toxic int"))
    machine = toxicity.train(docs, marks.where("doc_id is null or doc_id % 4 <> 2"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.score(F.col("text"), machine).alias("p")).collect()}
    held_out = [(got[i], toxic) for i, toxic in labels if i % 4 == 2]
    assert sum((p > 0.5) == (toxic == 1) for p, toxic in held_out) > 0.98 * len(held_out)
    assert got[9000] == got[9001] < 0.5 < got[9002] and got[None] < 0.5
    nothing = toxicity.train(docs.limit(0), marks.limit(0))
    assert docs.limit(0).select(toxicity.score(F.col("text"), nothing)).count() == 0


def test_machine_learns_a_pair_that_no_single_term_gives():
    rng = np.random.default_rng(1)
    present = rng.random((4000, 3)) < 0.5
    toxic = (present[:, 0] & present[:, 1]).astype(float)
    row, term = np.nonzero(present)
    m = toxicity.fit(row, term, toxic, np.arange(3, dtype=np.uint64))
    logits, _ = toxicity._logits(row, term, len(toxic), m)
    assert ((logits > 0) == (toxic > 0)).mean() > 0.99


def test_attention_gradient_and_windows():
    units, first = np.arange(70) % 5, np.array([0, 0, 30, 70])
    inputs, targets, text = attention_model.windows(units, first, 5)
    assert targets[targets != 5].tolist() == units.tolist() and set(text) == {1, 2}
    w = {k: v.astype(np.float64) for k, v in attention_model.start_weights(np.ones(6)).items()}
    _, grads = attention_model.gradients(w, inputs, targets)
    for name in w:
        at, step = tuple(0 for _ in w[name].shape), 1e-4
        sides = []
        for sign in (1, -1):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][at] += sign * step
            sides.append(attention_model.gradients(moved, inputs, targets)[0])
        assert abs((sides[0] - sides[1]) / (2 * step) - grads[name][at]) < 1e-3


def test_language_model_learns_from_long_texts(spark):
    rng = random.Random(6)
    short = [(i, sentence(rng, 20)) for i in range(40)]
    long = [(100 + i, "zyx wvu tsr qpo " * 12_000) for i in range(6)]
    known, other = (200, "zyx wvu tsr qpo " * 20), (201, "zyx qpo tsr wvu " * 20)
    training = spark.createDataFrame(short + long, "doc_id bigint, text string")
    counts = language_model.count_words(training)
    model = language_model.fit(training, counts, bpe.rank_file())
    texts = spark.createDataFrame([known, other], "doc_id bigint, text string")
    got = {r.doc_id: r.s.score for r in texts.select(
        "doc_id", language_model.head_scores(F.col("text"), model, bpe.rank_file()).alias("s")).collect()}
    assert got[200] > got[201] + 5


def test_every_part_of_a_long_word_counts(docs, spark):
    rng = random.Random(8)
    letters = "".join(rng.choice("abcdefgh") for _ in range(4000))  # made up, like a run of encoded data
    texts = spark.createDataFrame([(1, letters[:2000]), (2, letters)], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(
        texts, docs.select("doc_id", "text"), bpe.rank_file()).collect()}
    assert got[2] < 1.5 * got[1] < -450


def test_language_model_base_score(docs):
    rows = made_up_rows()
    tokens = [[*[w.lower() for w in words(t)], "\n"] for _, t, *_ in rows]
    counts = Counter(w for t in tokens for w in t)
    total, distinct = sum(counts.values()), len(counts)
    pairs = docs.select("doc_id", "text")
    got = sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in
                 language_model.score_texts(pairs, pairs, bpe.rank_file()).collect())
    assert got == sorted((len(t), len(t), round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t), 4))
                         for t in tokens)
