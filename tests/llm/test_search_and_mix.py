import random

import pytest
from pyspark.sql import Row

from sylvan.llm.decontamination import drop_leaks, find_test_items, hash_limit
from sylvan.llm.mixing import mix_sources, mixed_documents
from sylvan.llm.url_filters import judge_urls


def shingles(text, size=5):
    words = (text or "").lower().split()
    return {" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_items_found_as_by_brute_force(spark, docs):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, say(n)) for i, n in enumerate([5, 6, 9, 12, 30, 60, 3])] + [(50, None), (51, ""), (52, "Short One"), (None, say(8))]
    texts = [say(4000), None, "", "short one", "a short one here"]
    for _, item in items:
        if item:
            part = item.split()
            texts += [f"{say(30)} {item.upper()} {say(700)}", f"{say(9)} {' '.join(part[len(part) // 8:])} {say(9)}", " ".join(part[:len(part) // 2])]
    rows = list(enumerate(texts))
    want = {(d, i): len(shingles(t, min(5, len(x.split()))) & shingles(x)) / len(shingles(x)) for d, t in rows for i, x in items if shingles(x)}
    want = {k: v for k, v in want.items() if v >= 0.8}
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_test_items(docs(*rows, *rows), table)
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == pytest.approx(want)
    assert found.count() == len(want) > 10
    kept = drop_leaks(docs(*rows, *rows, (None, "free text")), table)
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted([*(str(d) for d, _ in rows for _ in "ab" if d not in {k[0] for k in want}), "None"])
    assert find_test_items(docs(*rows), table.limit(0)).count() == 0
    assert find_test_items(docs(), table).count() == 0


def test_short_documents_leave_out_partitions_of_large_items(spark):
    partitions = [Row(hash=-5, size=1), Row(hash=70, size=10), Row(hash=30, size=100)]
    sizes = spark.createDataFrame([(1,), (7,), (8,), (500,)], "doc_size int")
    assert [r[0] for r in sizes.select(hash_limit(partitions, 0.8)).collect()] == [-5, -5, 70, 70]
    assert sizes.select(hash_limit([], 0.8)).first()[0] == -(1 << 63)


def test_short_items_are_found_in_long_documents(docs, spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "two plus two"), (3, "is it so often"), (4, "one two three four five six")], "item_id long, text string")
    long = "filler words " * 50
    rows = [(1, f"{long}in  PARIS {long}"), (2, f"{long}two plus\ntwo is it so"), (3, f"two plus {long}two"), (4, "paris"), (5, "is it so often"),
            (6, f"{long}one two three four five six"), (7, "parisian")]
    found = {(r.doc_id, r.item_id, r.containment) for r in find_test_items(docs(*rows), items).collect()}
    assert found == {(1, 1, 1.0), (2, 2, 1.0), (4, 1, 1.0), (5, 3, 1.0), (6, 4, 1.0)}


def test_targets_and_totals_of_a_mix(docs):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 40), None, s) for i, s in enumerate(rng.choices(["a", "b", "c", "d", None], [60, 5, 10, 20, 5], k=900))]
    rows += [(1000, None, None, "a"), (1001, "", None, "empty"), (1002, " x\ty ", None, "b")]
    got = mix_sources(docs(*rows)).collect()
    size = {i: len((t or "").split()) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in got} == size
    source = {i: s for i, _, _, s in rows}
    sizes, taken, target = {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        sizes[s], taken[s], target[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r.taken, r.target
        assert 0 <= r.taken <= 2 * r["size"]
    order = ["a", "b", "c", "d", "empty", None]
    weights, left, full = dict(zip(order, [5, 2, 1] * 2)), 1.5 * sum(sizes.values()), set()
    while True:  # share what is left by weight until no source is over twice its size
        share = {s: left * weights[s] / sum(weights[x] for x in order if x not in full) for s in order if s not in full}
        over = {s for s in share if share[s] >= 2 * sizes[s]}
        if not over:
            break
        full |= over
        left -= sum(2 * sizes[s] for s in over)
    assert target == pytest.approx({s: share.get(s, 2 * sizes[s]) for s in order})
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs(*reversed(rows))).collect()), key=str)


def test_mix_interleaves_sources_and_replaces_clashing_columns(docs):
    table = docs(*[(i, "one two three", None, "ab"[i % 2]) for i in range(400)])
    mixed = mixed_documents(table, weights=(1, 1), budget=0.5)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "row_key", "taken", "finish"]
    rows = mixed.collect()
    assert [r.finish for r in rows] == sorted(r.finish for r in rows)
    assert all(abs(sum(1 if r.source == "a" else -1 for r in rows[:n])) <= 2 for n in range(len(rows)))
    assert mixed_documents(docs()).count() == 0


def test_rules_and_aliases(spark):
    rules = spark.createDataFrame([("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "b.com", "/x")], "action string, host string, path string")
    links = spark.createDataFrame([("http://free.org/1", "http://m.net/2"), ("http://free.org/0", "http://free.org/1"),
                                   ("http://free.org/5", "http://z.net/5"), ("http://z.net/5", "http://A.net/en/5?q"), (None, "http://m.net/2")],
                                  "from_url string, to_url string")
    urls = spark.createDataFrame([(u,) for u in ["http://free.org/0", "http://free.org/0", "http://m.net/2", "http://free.org/5", "http://sub.A.net/en/9#x",
                                                 "http://z.net/5", "https://B.com", "https://B.com/xy?u=http://q.net/", "net/", None, "http://xnet/"]], "url string")
    got = {r.url: tuple(r)[1:] for r in judge_urls(urls, rules, links).collect()}
    assert got == {
        "http://free.org/0": ("free.org", "/0", None, "block"),
        "http://m.net/2": ("m.net", "/2", "net/", "block"),
        "http://free.org/5": ("free.org", "/5", None, "allow"),
        "http://sub.A.net/en/9#x": ("sub.a.net", "/en/9", "a.net/en/", "allow"),
        "http://z.net/5": ("z.net", "/5", "net/", "block"),
        "https://B.com": ("b.com", "", None, "allow"),
        "https://B.com/xy?u=http://q.net/": ("b.com", "/xy", "b.com/x", "block"),
        "net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://xnet/": ("xnet", "/", None, "allow"),
    }
    assert judge_urls(urls.limit(0), rules, links.limit(0)).count() == 0
