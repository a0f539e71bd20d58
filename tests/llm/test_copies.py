import hashlib
import random
import re

import xxhash
from tests.oracle import assert_same, duck
from pyspark.sql import functions as F

from sylvan.llm.components import connected_components
from sylvan.llm.exact_dedup import TEXT_COPIES_SQL, deduplicate, drop_copies, open_index, text_copies
from sylvan.llm.simhash import drop_near_copies, near_duplicates, near_links


def test_report_matches_reference_sql(spark, sf0001):
    assert_same(text_copies(spark, sf0001), duck(sf0001), TEXT_COPIES_SQL)


def test_white_space_nulls_and_repeated_rows(spark, docs, folder):
    table = docs((5, "a  b"), (2, "a\t\nb"), (None, "a b"), (7, None), (3, ""), (9, " "), (4, "x" * 200_000), (4, "x" * 200_000))
    rows = deduplicate(table, open_index(spark, f"{folder}/a")).collect()
    got = sorted((str(r.doc_id), r.keep_key.id, r.group_size, r.kept) for r in rows)
    assert got == sorted([("5", 2, 3, False), ("2", 2, 3, True), ("None", 2, 3, False), ("7", 3, 2, False), ("3", 3, 2, True),
                          ("9", 9, 1, True), ("4", 4, 2, True), ("4", 4, 2, True)])
    assert {bytes(r.digest).hex() for r in rows if r.doc_id == 9} == {hashlib.sha256(b" ").hexdigest()}
    kept = drop_copies(table, open_index(spark, f"{folder}/b"))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 9]


def test_later_batches_meet_the_index(spark, docs, folder):
    index = open_index(spark, f"{folder}/index", buckets=3)
    assert [r.kept for r in deduplicate(docs((10, "one"), (11, "two")), index).collect()] == [True, True]
    again = open_index(spark, f"{folder}/index", buckets=3)  # as another session would
    rows = {r.doc_id: (r.keep_key.id, r.kept) for r in deduplicate(docs((1, "one"), (2, "three")), again).collect()}
    assert rows == {1: (10, False), 2: (2, True)}
    assert again.spark.read.parquet(again.location).count() == 3
    assert deduplicate(docs(), again).count() == 0


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(docs):
    rng = random.Random(1)
    words = [f"Wörd{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 80, 600]))) for _ in range(60)]
    texts += [t + " changed" for t in texts[:30]] + [None, "", " \n", "dup", "dup"]
    rows = [(i, t) for i, t in enumerate(texts)]
    want = {i: brute_fingerprint(t) for i, t in rows}
    group = {i: i for i in want}
    for _ in want:  # labels spread along links until nothing changes
        group = {i: min(group[j] for j in want if (want[i] ^ want[j]).bit_count() <= 4) for i in want}
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.first_key.id) for r in near_duplicates(docs(*rows)).collect()}
    assert got == {i: (want[i], group[i]) for i in want}
    assert {r.doc_id for r in drop_near_copies(docs(*rows, *rows)).collect()} == set(group.values())
    assert drop_near_copies(docs(*rows, *rows)).count() == len(set(group.values()))
    assert near_duplicates(docs()).count() == 0


def test_split_cells_lose_no_link(spark, folder):
    rng = random.Random(2)
    base = rng.getrandbits(63)
    prints = {base ^ (1 << a) ^ (1 << b) for a in range(0, 60, 3) for b in range(1, 60, 7)} | {rng.getrandbits(63) for _ in range(50)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = near_links(table, 4, f"{folder}/links", tile_rows=7, slab_rows=20)
    assert all((r.a ^ r.b).bit_count() <= 64 for r in links.collect())
    roots = {r.node: r.root for r in connected_components(links, f"{folder}/components").collect()}
    group = {p: p for p in prints}
    for _ in range(12):
        group = {i: min(group[j] for j in prints if (i ^ j).bit_count() <= 4) for i in prints}
    assert {p: roots.get(p, p) for p in prints} == group


def test_components_of_chains_and_hubs(spark, folder):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *hub, (5, 5), (None, 3), (7, 200)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links, f"{folder}/x").collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}
    assert connected_components(links.where(F.lit(False)), f"{folder}/y").count() == 0
