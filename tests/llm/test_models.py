import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sylvan.llm.language_id import build_trees, document_languages, judge, keep_recognised, learn_contexts, predict_language
from sylvan.llm.language_model import count_sequences, cut_blocks, pack_numbers, score_texts, unpack_numbers
from sylvan.llm.quality import document_quality, fit_additive, learn_quality, score_quality


def test_context_probabilities_sum_to_one():
    grams = Counter()
    for text in (b"abracadabra", b"abba"):
        x = bytes(3) + text
        grams.update((x[i - 3] << 24) + (x[i - 2] << 16) + (x[i - 1] << 8) + x[i] for i in range(3, len(x)))
    trees = build_trees(["x"], pd.DataFrame([("x", g, n) for g, n in grams.items()], columns=["lang", "gram", "n"]))
    for before in (b"", b"a", b"abr", b"zzb"):
        base = trees.code_lengths(before)[0]
        total = sum(2 ** -(trees.code_lengths(before + bytes([b]))[0] - base) for b in range(256))
        assert total == pytest.approx(1, rel=1e-4)
    assert trees.code_lengths(b"abra")[0] < trees.code_lengths(b"arab")[0]


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98


def test_texts_without_a_language(docs):
    table = docs((1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "12 ½ _?"), (5, ""), (None, "the dog"), (7, "le chien " * 300_000))
    trees = learn_contexts(table)
    rows = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(table, trees, "doc_id").collect()}
    assert [rows[i] for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert (rows[None][0], rows[7][0]) == ("en", "fr")
    kept = keep_recognised(table, trees)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {1, 2, None, 7}
    # Made up for the test: random letters in no language.
    junk = "".join(random.Random(8).choices("QXZJKVWYBGPqxzjkvwybgp0123456789+/", k=4000))
    assert [r.doc_id for r in keep_recognised(docs((8, junk), (9, "the dog")), trees).collect()] == [9]
    assert learn_contexts(table.where("lang is null")) is None and judge("text", None)[0] == "und"
    assert keep_recognised(docs(), trees).count() == 0


def test_foreign_texts_are_left_out_and_keys_do_not_matter(spark, docs, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    trees = learn_contexts(table)
    foreign = ["Kaupungin keskustassa on vanha tori, jossa myydään joka päivä tuoreita kaloja ja marjoja. Ihmiset tulevat sinne aamulla varhain.",
               "Şehrin merkezinde her gün taze balık ve meyve satılan eski bir pazar var. İnsanlar sabah erkenden oraya geliyor.",
               "W centrum miasta jest stary rynek, na którym codziennie sprzedaje się świeże ryby i owoce. Ludzie przychodzą tam wcześnie rano."]
    # Made up for the test: a key and an address in a short sentence.
    known = ["The and in of the", "There is the key aG9xQz81LkPw0vTTxE5nU2mJr7Yc at https://example.com/a/b?c=91 in the house", "THE HOUSE AND THE TION!!"]
    rows = [(i, t) for i, t in enumerate(foreign + known)]
    assert {r.doc_id for r in keep_recognised(docs(*rows), trees).collect()} == {3, 4, 5}
    lettered = table.where(F.col("text").rlike(r"\p{L}"))
    assert keep_recognised(table, trees).count() == lettered.count()


def test_empty_training_texts_teach_nothing(docs):
    table = docs((1, "", "en"), (2, None, "fr"), (3, "some words"))
    assert learn_contexts(table) is None
    assert [r.lang_pred for r in predict_language(table, None, "doc_id").collect()] == ["und"] * 3


def test_quality_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_quality(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert sum(r.quality == r.predicted for r in rows) / len(rows) > 0.95


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(5)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    assert ((fit_additive(rows, labels).score(rows) > 0.5) == labels).mean() > 0.95


def test_quality_without_labels_and_odd_texts(spark, docs):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    table = docs((1, None), (2, ""), (None, "x" * 500_000), (4, "fine"), (4, "fine"))
    assert [r.score for r in score_quality(table, learn_quality(table, labels), "doc_id").collect()] == [0.5] * 5


def word_probability(counts, history, word, prior):
    """The model's definition, for one word after a history."""
    total, distinct = sum(n for k, n in counts.items() if len(k) == 1), sum(len(k) == 1 for k in counts)
    p = (counts[word,] + 0.1) / (total + 0.1 * (distinct + 1))
    for k in range(1, len(history) + 1):
        p = (counts[*history[-k:], word] + prior * p) / (counts[history[-k:]] + prior)
    return p


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_counts(docs, order):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice("the The of a b c d e f".split()) + rng.choice(["", "", str(rng.randint(0, 99))]) for _ in range(30))) for i in range(80)]
    rows += [(80, None), (81, " "), (None, "the of new"), (83, "the of\ta "), (84, "f e d the c b a " * 160_000), (85, " " * 3_000_000)]  # the last two are cut in parts
    counts = Counter()
    for i, text in rows:
        words = (*(text or "").lower().split(), "")
        if i is not None and i % 4:
            for k in range(order):
                counts.update(zip(*(words[j:] for j in range(k + 1))))
        elif i == 84:
            long_words = words
    total = sum(n for k, n in counts.items() if len(k) == 1)
    for history in [(), ("the",), ("of",), ("the", "of"), ("new",), ("new", "the")][:6 if order == 3 else 3]:
        known = sum(word_probability(counts, history, w, 20) for w, in [k for k in counts if len(k) == 1])
        assert known + word_probability(counts, history, "never seen", 20) == pytest.approx(1)

    got = {r.doc_id: r for r in score_texts(docs(*rows), F.col("doc_id") % 4 != 0, order=order, prior=20, block_bytes=1 << 20, shard_bytes=1 << 18).collect()}
    assert len(got) == len(rows) and len(long_words) > 1_000_000
    known_scores = {}
    for i, text in rows:
        words, r, score, base = (*(text or "").lower().split(), ""), got[i], 0.0, 0.0
        for at, word in enumerate(words):
            history = words[max(0, at - order + 1):at]
            if (history, word) not in known_scores:
                known_scores[history, word] = [math.log10(word_probability(counts, h, word, 20)) for h in (history, ())]
            score, base = score + known_scores[history, word][0], base + known_scores[history, word][1]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w,] > 0 for w in words), total)
        assert (r.score, r.base_score) == (pytest.approx(score), pytest.approx(base))


def test_scores_without_training_texts(docs):
    assert [(r.n_known, r.score) for r in score_texts(docs((1, "a b")), F.lit(False)).collect()] == [(0, 0)]
    assert score_texts(docs(), F.lit(True)).count() == 0


def test_two_words_of_history_count_unless_told_otherwise(docs):
    rows = [(i, text) for i, text in enumerate(["red tea cold", "hot tea warm"] * 20)]
    pairs, default = (sum(r.score for r in score_texts(docs(*rows), F.lit(True), prior=1, **kw).collect()) for kw in ({"order": 2}, {}))
    assert default > pairs + 5


def test_packed_numbers_come_back():
    for numbers in ([0], [0, 255], [3, 256, 0], [2 ** 64 - 1, 7]):
        packed = pack_numbers(np.array(numbers, np.uint64))
        assert unpack_numbers(packed, len(numbers)).tolist() == numbers
    assert len(pack_numbers(np.arange(1000) % 3)) < 1000


def test_blocks_send_few_bytes_for_each_sequence(spark, docs, folder):
    rng = random.Random(3)
    table = docs(*[(i, " ".join(str(rng.randint(0, 10 ** 6)) for _ in range(2000))) for i in range(50)])
    blocks = cut_blocks(table.select("doc_id", F.lit(True).alias("learned"), "text"), 3, 1 << 22, folder)
    sizes = count_sequences(blocks, 3, 4).agg(F.sum("size"), F.sum(F.length("counts"))).first()
    assert sizes[0] > 200_000 and sizes[1] < sizes[0]
