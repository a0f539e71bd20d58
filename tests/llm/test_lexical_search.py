import math
import random
import re
from collections import Counter

from sylvan.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(docs, items, limit=20):
    docs = [(i, Counter(t)) for i, text in docs if (t := terms(text))]
    n_docs, n_terms = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    ranking = {}
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            scores += [(-score, i is None, i or 0, i)] if score > 0 else []
        for rank, (score, _, _, i) in enumerate(sorted(scores)[:limit], 1):
            ranking[item, rank] = i, -score
    return ranking


def found(result):
    rows = result.collect()
    ranking = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(ranking) == len(rows)
    return ranking


def test_ranking_matches_brute_force(spark, docs, folder):
    rng = random.Random(3)
    words = [f"Wört{i}" if i % 3 else f"x{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 40, 700]))) for _ in range(300)]
    texts += texts[:40] + [None, "", "--- \n", "a_b-C d", "x0 " * 5000, "Ähre ähre"]  # equal scores, no terms, long texts
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[3])]
    items = [(i, " ".join(rng.choices(words, k=25))) for i in range(12)] + [(20, "x0 x0 X0 c"), (21, None), (22, "nowhere"), (23, "ähre C")]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    index = build_index(docs(*rows).repartition(5), folder, block_docs=16)
    want = brute_force(rows, items)
    assert found(search(index, asked)) == want
    assert found(search(index, asked, terms_at_once=60)) == want


def test_empty_tables(spark, docs, folder):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert search(build_index(docs(), f"{folder}/none"), items).count() == 0
    assert search(build_index(docs((1, "some words")), f"{folder}/one"), items.limit(0)).count() == 0
    assert found(search(build_index(docs((1, "some words"), (1, "some words")), f"{folder}/two"), items)).keys() == {(1, 1), (1, 2)}
