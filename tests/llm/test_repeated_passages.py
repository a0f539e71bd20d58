import random

import pytest

from sylvan.llm.repeated_passages import drop_repeated_passages


def brute_force(rows, window=13):
    def age(doc_id):
        return doc_id is None, doc_id or 0

    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, age(i)), age(i))
    result = []
    for i, words in split:
        gone = {k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < age(i) for k in range(at, at + window)}
        result.append((str(i), len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(result)


def removed(table, **settings):
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(table, **settings).collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)

    def prose(n, kinds=5000):
        return [f"wörd{rng.randrange(kinds)}" for _ in range(n)]

    passages = [prose(n) for n in (13, 14, 30, 55, 200)]
    texts = []
    for _ in range(120):
        words = prose(rng.choice([0, 5, 12, 13, 60, 300]))
        for p in rng.choices(passages, k=rng.choice([0, 1, 3])):
            at, a = rng.randint(0, len(words)), rng.choice([0, 0, 1, 7])
            words[at:at] = p[a:] if rng.random() < 0.7 else p[:len(p) - a]
        texts.append(words)
    near = list(texts[5])
    near[len(near) // 2:len(near) // 2 + 1] = ["changed"]
    texts += [texts[1], texts[1], near, ["a", "b"] * 40, ["b", "a"] * 30, ["a"] * 500, ["a"] * 20, prose(30_000), texts[40] * 3]
    ids = rng.sample(range(1000), len(texts))
    joined = [(i, rng.choice([" ", "\n", " \t "]).join(t)) for i, t in zip(ids, texts)]
    return [*joined, (None, joined[3][1]), (None, joined[3][1]), joined[7], (1001, None), (1002, ""), (1003, " \n ")]


@pytest.mark.parametrize("settings", [{}, {"block_bytes": 3000, "shard_bytes": 20_000}])
def test_what_stays_matches_brute_force(docs, rows, settings):
    assert removed(docs(*rows).repartition(4), **settings) == brute_force(rows)


def test_short_windows_and_empty_tables(docs):
    few = [(3, "a b c d"), (1, "x b c y"), (2, "b c"), (2, "b c")]
    assert removed(docs(*few), window=2, anchor=1) == brute_force(few, 2)
    assert removed(docs()) == []
