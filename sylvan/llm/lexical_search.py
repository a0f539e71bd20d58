"""Ranked word search over bit-sliced Bloom signatures.

An index cuts the documents into blocks of similar length.  A block has one bitmap
for each row of its signatures, with one bit for each document.  A term sets a few
rows of its document, and again for every doubling of how often it occurs there.
Looking a term up is an AND of its rows' bitmaps: it may name documents
that lack the term, but never misses one.  Adding up the terms' weights over these
bitmaps therefore bounds every document's score from above.  Documents that could
still be among the best are scored exactly from their own terms; all others are
provably worse.
"""

from __future__ import annotations

import re
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.llm.rows import encoded_texts, row_key, stored
from sylvan.session import ship_package
from sylvan.sources.workspace import new_run_dir

#: Terms are runs of ASCII letters and digits and of everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ROWS_PER_TERM = 3
BITS_PER_TERM = 10  # about a quarter of all bits are set, so a document is named wrongly once in 60 look-ups
TERMS_AT_ONCE = 512


@dataclass(frozen=True)
class SearchIndex:
    """Signature blocks, the number of documents that each term occurs in, and totals over documents with a term."""

    blocks: DataFrame
    dictionary: DataFrame
    n_docs: int
    n_terms: int


def text_terms(text: Column | str) -> Column:
    """The terms of a text in order, A-Z in lower case; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(TERM), F.lit(0))


def signature_rows(hashes: np.ndarray, doubling: int, width: int) -> list[np.ndarray]:
    """The rows of a signature that terms set when they occur ``2 ** doubling`` times or more."""
    rows = []
    for k in range(ROWS_PER_TERM):
        x = (hashes ^ np.uint64(doubling * ROWS_PER_TERM + k + 1)) * np.uint64(0x9E3779B185EBCA87)
        rows.append(((x ^ x >> np.uint64(32)) % np.uint64(width)).astype(np.int64))
    return rows


def hash_terms(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))


def make_block(texts: list[tuple[object, bytes]]) -> dict[str, object] | None:
    """One index row for some ``(doc_id, text)``; None if no text has a term."""
    docs = [(doc_id, b" ".join(terms), Counter(terms)) for doc_id, text in texts if (terms := text.translate(_BYTES).split())]
    if not docs:
        return None
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    term = np.concatenate([np.fromiter(map(numbers.__getitem__, c), np.int64, len(c)) for *_, c in docs])
    times = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for *_, c in docs])
    doc = np.repeat(np.arange(len(docs)), [len(c) for *_, c in docs])
    hashes, most = hash_terms(list(numbers)), np.array([max(c.values()) for *_, c in docs])
    set_by_each = np.bincount(doc, np.frexp(times)[1])  # a term counts once for each doubling
    width = 64 + int(set_by_each.max()) * BITS_PER_TERM
    bits = np.zeros((width, len(docs)), bool)
    for doubling in range(int(most.max()).bit_length()):
        often = times >= 1 << doubling
        for rows in signature_rows(hashes[term[often]], doubling, width):
            bits[rows, doc[often]] = True
    return {"doc_ids": [d for d, *_ in docs], "terms": [t for _, t, _ in docs], "sizes": [c.total() for *_, c in docs], "most": most.tolist(),
            "width": width, "slices": np.packbits(bits, axis=1).tobytes(), "vocabulary": [t.decode() for t in numbers],
            "doc_counts": np.bincount(term).tolist()}


def build_index(docs: DataFrame, folder: str, block_docs: int = 2048, block_bytes: int = 1 << 22) -> SearchIndex:
    """Write an index of ``docs(doc_id, text)`` below ``folder``.

    A block holds at most ``block_docs`` documents and, unless a single one is longer, ``block_bytes`` of text.
    Documents without a term, null texts among them, are left out.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType
    schema = (f"doc_ids array<{id_type.simpleString()}>, terms array<binary>, sizes array<bigint>, most array<bigint>, width bigint, "
              "slices binary, vocabulary array<string>, doc_counts array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = pa.schema([("doc_ids", pa.list_(batch.schema.field(0).type)), ("terms", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())),
                               ("most", pa.list_(pa.int64())), ("width", pa.int64()), ("slices", pa.binary()), ("vocabulary", pa.list_(pa.string())),
                               ("doc_counts", pa.list_(pa.int64()))])
            ids, texts, block, size = batch.column(0).to_pylist(), encoded_texts(batch.column(1)), [], 0
            order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
            for place, i in enumerate(order, 1):
                block.append((ids[i], texts[i]))
                size += len(texts[i])
                if place == len(order) or len(block) == block_docs or size + len(texts[order[place]]) > block_bytes:
                    if made := make_block(block):
                        yield pa.RecordBatch.from_pylist([made], kinds)
                    block, size = [], 0

    blocks = stored(docs.select("doc_id", "text").mapInArrow(run, schema), folder, "blocks")
    counted = blocks.select(F.explode(F.arrays_zip("vocabulary", "doc_counts")).alias("t"))
    dictionary = stored(counted.groupBy(F.col("t.vocabulary").alias("term")).agg(F.sum("t.doc_counts").alias("df")), folder, "dictionary")
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    n_docs, n_terms = blocks.agg(F.sum(F.size("sizes")), F.sum(total)).first()
    return SearchIndex(blocks, dictionary, n_docs or 0, n_terms or 0)


def saturated(times: np.ndarray | int, damping: np.ndarray | int) -> np.ndarray | int:
    """What a term that occurs ``times`` times counts in a document of a given ``damping``; at most a million."""
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


def upper_bounds(hashes: np.ndarray, weights: np.ndarray, slices: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Bound each document's score for some terms; ``steps[j]`` is what the j-th doubling of a term adds at most."""
    total = np.zeros(len(steps[0]))
    for at in range(0, len(hashes), TERMS_AT_ONCE):
        some, weight, named = hashes[at:at + TERMS_AT_ONCE], weights[at:at + TERMS_AT_ONCE].astype(np.float64), None
        for doubling, step in enumerate(steps):
            for rows in signature_rows(some, doubling, len(slices)):
                named = slices[rows] if named is None else named & slices[rows]
            left = named.any(axis=1)
            if not left.any():
                break
            some, weight, named = some[left], weight[left], named[left]
            total += step * (weight @ np.unpackbits(named, axis=1, count=len(step)).astype(np.float64))
    return total


class Best:
    """The ``limit`` best documents so far: highest score first, then the smallest id, a null id last."""

    def __init__(self, limit: int):
        self.limit, self.rows = limit, []

    def admits(self, score: float, doc_id: object) -> bool:
        return len(self.rows) < self.limit or self.key(score, doc_id) < self.rows[-1][0]

    def add(self, score: int, doc_id: object) -> None:
        insort(self.rows, (self.key(score, doc_id), score, doc_id), key=lambda r: r[0])
        del self.rows[self.limit:]

    @staticmethod
    def key(score: float, doc_id: object) -> tuple:
        return -score, doc_id is None, 0 if doc_id is None else doc_id


def search_block(block: dict[str, object], items: list[tuple[int, list[bytes], np.ndarray, np.ndarray]], best: dict[int, Best], mean_size: tuple[int, int]) -> None:
    """Let the documents of one index block compete for the ``best`` of each item ``(number, terms, hashes, weights)``."""
    n_docs, n_terms = mean_size
    most, ids = np.array(block["most"]), block["doc_ids"]
    damping = 75 + np.array([25 * n * n_docs // n_terms for n in block["sizes"]])
    slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
    bounds = [saturated(np.minimum((2 << j) - 1, most), damping) for j in range(int(most.max()).bit_length())]
    steps = [bounds[0], *(b - a for a, b in zip(bounds, bounds[1:], strict=False))]
    counts: dict[int, Counter] = {}
    for number, terms, hashes, weights in items:
        bound, top = upper_bounds(hashes, weights, slices, steps), best[number]
        lowest = -top.rows[-1][0][0] if len(top.rows) == top.limit else 1
        hopeful = np.flatnonzero(bound >= lowest)
        for d in hopeful[np.argsort(-bound[hopeful], kind="stable")].tolist():
            if not top.admits(bound[d], ids[d]):
                if bound[d] < -top.rows[-1][0][0]:
                    break
                continue
            if d not in counts:
                counts[d] = Counter(block["terms"][d].split())
            held, damped = counts[d], int(damping[d])
            score = sum(w * saturated(held[t], damped) for t, w in zip(terms, weights.tolist(), strict=True) if t in held)
            if score > 0 and top.admits(score, ids[d]):
                top.add(score, ids[d])


def weigh_items(items: DataFrame, index: SearchIndex) -> DataFrame:
    """``item, terms`` for each distinct row of ``items(item_id, text)``: its terms, and the weight of each times its repeats."""
    rare = F.floor(1000 * F.log((2.0 * index.n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    every = items.select(row_key("item_id").alias("item"), text_terms("text").alias("terms")).distinct()
    counted = every.select("item", F.explode("terms").alias("term")).groupBy("item", "term").agg(F.count("*").alias("times"))
    return (counted.join(index.dictionary, "term").select("item", F.struct("term", (F.col("times") * rare).alias("weight")).alias("t"))
            .groupBy("item").agg(F.array_sort(F.collect_list("t")).alias("terms")))


def search(index: SearchIndex, items: DataFrame, limit: int = 20, terms_at_once: int = 200_000) -> DataFrame:
    """Find the ``limit`` best documents for every row of ``items(item_id, text)``: ``item_id, rank, doc_id, score``.

    A term weighs the more, the fewer documents hold it, and repeats within a document count less and less, the more so
    in long ones.  Only scores above 0 count; of equal scores the smaller doc_id goes first, a null id last.  Items that are
    null, empty or share no term with the documents get no rows.  Repeated item rows count once; an id with
    several texts has a ranking for each.  Repeated documents are ranked each for itself.  Items go to the
    executors in parts of about ``terms_at_once`` terms, and each part reads the index once.
    """
    spark, folder = index.blocks.sparkSession, new_run_dir(index.blocks.sparkSession, "lexical_search")
    ship_package(spark)
    weighed = stored(weigh_items(items, index), folder, "items")
    n_parts = 1 + (weighed.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms_at_once
    id_type, item_type = (index.blocks.schema["doc_ids"].dataType.elementType.simpleString(), items.schema["item_id"].dataType.simpleString())
    found, mean_size = [], (index.n_docs, index.n_terms)
    for part in range(n_parts):
        asked = weighed.where(F.pmod(F.xxhash64("item"), F.lit(n_parts)) == part).collect()
        shared = spark.sparkContext.broadcast([(r.item.id, [t.term for t in r.terms], [t.weight for t in r.terms]) for r in asked])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words = [[t.encode() for t in terms] for _, terms, _ in shared.value]
            asked = [(i, terms, hash_terms(terms), np.array(shared.value[i][2], np.int64)) for i, terms in enumerate(words)]
            best, kind = {i: Best(limit) for i, *_ in asked}, None
            for batch in batches:
                kind = batch.schema.field("doc_ids").type.value_type
                for at in range(batch.num_rows):
                    search_block(batch.slice(at, 1).to_pylist()[0], asked, best, mean_size)
            rows = [(i, score, doc_id) for i, top in best.items() for _, score, doc_id in top.rows]
            if rows:
                number, score, doc_id = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(doc_id, kind), pa.array(score, pa.int64())], ["number", "doc_id", "score"])

        ids = spark.createDataFrame([(i, r.item.id) for i, r in enumerate(asked)], f"number long, item_id {item_type}")
        blocks = index.blocks.select("doc_ids", "terms", "sizes", "most", "width", "slices")
        best = blocks.mapInArrow(run, f"number bigint, doc_id {id_type}, score bigint")
        order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
        found.append(ranked.join(F.broadcast(ids), "number").select("item_id", "rank", "doc_id", "score"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def benchmark_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the documents that share most with each benchmark item, as a first look at what training may have leaked."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet").select("item_id", "text")
    return search(build_index(docs, new_run_dir(spark, "search_index")), items)
