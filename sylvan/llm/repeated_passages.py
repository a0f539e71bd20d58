"""Remove passages that repeat across documents, by compacting a De Bruijn graph of word windows.

Every window of 13 words is an edge of the graph, from its first 12 words to its last
12.  Where all occurrences of a window go on with the same word, and all occurrences
of the next one come from the same word, the path doesn't branch, and both windows
occur in exactly the same documents.  Such windows are joined into one path, so a
copied document or passage is a few long paths instead of thousands of windows.
Paths meet in a join, keyed by a digest of the words at their place in the source text.

Finding out whether a window repeats and branches takes a look at all its occurrences.
Texts are cut into blocks; a block sends each distinct window once, as a hash, to the
shard that answers for it, so no window is hot.  Most windows don't repeat and aren't
even sent: of the 8-word runs in a window the one with the lowest hash must repeat too,
and neighbouring windows mostly share theirs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.rows import encoded_texts, stored
from sylvan.session import ship_package
from sylvan.sources.workspace import new_run_dir

REPEATED, ONE_BEFORE, ONE_AFTER = 1, 2, 4
EDGE_OF_TEXT = 1  # stands for the word before the first and after the last


def cut_blocks(docs: DataFrame, block_bytes: int, folder: str) -> DataFrame:
    """Write ``docs(doc_id, text)`` as ``block, row, doc_id, text``, bucketed by ``block``, and read it back."""
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        block, row, size = task << 32, task << 40, 0
        for batch in batches:
            texts, blocks = encoded_texts(batch.column(1)), []
            for text in texts:
                if size and size + len(text) > block_bytes:
                    block, size = block + 1, 0
                size += len(text) + 1
                blocks.append(block)
            rows = pa.array(np.arange(row, row + len(texts)))
            row += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), rows, batch.column(0), pa.array(texts, pa.binary())], ["block", "row", "doc_id", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    table = f"passage_blocks_{uuid.uuid4().hex}"
    (docs.select("doc_id", "text").mapInArrow(run, f"block bigint, row bigint, doc_id {id_type}, text binary")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option("compression", "zstd")
     .option("path", f"{folder}/blocks").saveAsTable(table))
    return spark.table(table)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B185EBCA87) ^ b
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ x >> np.uint64(29)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words that start at each place; near the end of ``words`` it means nothing."""
    def later(x: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate((x[by:], np.zeros(min(by, len(x)), np.uint64)))

    total, covered, doubled = None, 0, words
    for bit in range(size.bit_length()):
        if size >> bit & 1:
            total = later(doubled, covered) if total is None else _mixed(total, later(doubled, covered))
            covered += 1 << bit
        doubled = _mixed(doubled, later(doubled, 1 << bit))
    return total


@dataclass
class Windows:
    """All windows of a block's texts: where they start among its ``words``, and what decides whether they are joined.

    ``anchors`` has the lowest hash of a shorter run in each window, ``before`` and ``after`` a code of the word next to it.
    """

    words: list[bytes]
    sizes: np.ndarray
    start: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def those(self, which: np.ndarray) -> Windows:
        return Windows(self.words, self.sizes, *(x[which] for x in (self.start, self.text, self.hashes, self.anchors, self.before, self.after)))


def find_windows(texts: list[bytes], size: int, anchor: int) -> Windows:
    words, sizes = [], []
    for text in texts:
        before = len(words)
        words += text.split()
        sizes.append(len(words) - before)
    sizes = np.array(sizes, np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    left = np.cumsum(sizes)[text] - np.arange(len(words))
    word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    start = np.flatnonzero(left >= size)
    runs, anchors = run_hashes(word, anchor), np.full(len(start), ~np.uint64(0))
    for k in range(size - anchor + 1):
        np.minimum(anchors, runs[start + k], out=anchors)
    code = np.append((word >> np.uint64(32)).astype(np.uint32) | np.uint32(2), np.uint32(0))
    before = np.where(left[start] == sizes[text[start]], np.uint32(EDGE_OF_TEXT), code[start - 1])
    after = np.where(left[start] == size, np.uint32(EDGE_OF_TEXT), code[np.minimum(start + size, len(words))])
    return Windows(words, sizes, start, text[start], run_hashes(word, size)[start], anchors, before, after)


def _grouped(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``hashes`` in order, an order that brings equal ones together, and where each of them starts in it."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return ordered[starts], order, starts


def _agreed(codes: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group the code that all its members have; 0 if they differ or one is 0."""
    if not len(codes):
        return codes
    low, high = (f.reduceat(codes[order], starts) for f in (np.minimum, np.maximum))
    return np.where(low == high, low, 0).astype(codes.dtype)


def question(block: int, hashes: np.ndarray, text: np.ndarray, codes: list[np.ndarray], shards: int) -> pa.Table:
    """What a block sends to the shards: its distinct hashes, whether each stands in one text only, and the agreed codes."""
    distinct, order, starts = _grouped(hashes)
    alone = (_agreed(text + 1, order, starts) > 0).astype(np.uint8)
    agreed = [_agreed(c, order, starts) for c in codes]
    shard = (distinct >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(shard)) + 1
    columns = [[x.tobytes() for x in np.split(y, cuts)] if len(distinct) else [] for y in (distinct, alone, *agreed)]
    return pa.table({"shard": pa.array(shard[np.append(0, cuts)[:len(distinct)]].astype(np.int32)), "block": pa.array([block] * len(columns[0]), pa.int64()),
                     "hashes": pa.array(columns[0], pa.binary()), "alone": pa.array(columns[1], pa.binary()),
                     "codes": pa.array([list(c) for c in zip(*columns[2:], strict=True)] or [[]] * len(columns[0]), pa.list_(pa.binary()))})


QUESTION = "shard int, block bigint, hashes binary, alone binary, codes array<binary>"


def answer(shard: pa.Table) -> pa.Table:
    """Flags for every hash that was sent, in the order of each block: ``REPEATED`` in several texts, and on which codes all agree."""
    parts = [np.frombuffer(x, np.uint64) for x in shard["hashes"].to_pylist()]
    _, order, starts = _grouped(np.concatenate(parts))
    sizes = np.diff(np.append(starts, len(order)))
    alone = np.frombuffer(b"".join(shard["alone"].to_pylist()), np.uint8)[order][starts] * (sizes == 1)
    flags = np.where(alone, 0, REPEATED).astype(np.uint8)
    codes = shard["codes"].to_pylist()
    for k in range(len(codes[0])):
        flags |= (_agreed(np.frombuffer(b"".join(c[k] for c in codes), np.uint32), order, starts) > 0).astype(np.uint8) * np.uint8(2 << k)
    back = np.empty(len(order), np.uint8)
    back[order] = np.repeat(flags, sizes)
    answers = np.split(back, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"block": shard["block"], "shard": shard["shard"], "flags": pa.array([a.tobytes() for a in answers], pa.binary())})


def _flags(answers: pa.Table, step: int, hashes: np.ndarray) -> np.ndarray:
    """The flags of each of a block's ``hashes``."""
    rows = answers.filter(pa.array(answers["step"].to_numpy() == step)).sort_by("shard")
    flags = np.frombuffer(b"".join(rows["flags"].to_pylist()), np.uint8)
    return flags[np.searchsorted(np.unique(hashes), hashes)] if len(hashes) else flags


def repeated_paths(blocks: DataFrame, size: int, anchor: int, shards: int, folder: str) -> DataFrame:
    """Every occurrence of every path that several texts share: ``block, row, doc_id, start, stop, path``.

    ``start`` and ``stop`` count words; ``path`` is a digest of the words between them.
    """
    def asked(by: DataFrame, step: int) -> DataFrame:
        return stored(by.groupBy("shard").applyInArrow(answer, "block bigint, shard int, flags binary"), folder, f"answers{step}").withColumn("step", F.lit(step))

    def ask_anchors(block: pa.Table) -> pa.Table:
        found = find_windows(block["text"].to_pylist(), size, anchor)
        return question(block["block"][0].as_py(), found.anchors, found.text, [], shards)

    def hopeful(block: pa.Table, answers: pa.Table) -> Windows:
        found = find_windows(block["text"].to_pylist(), size, anchor)
        return found.those((_flags(answers, 0, found.anchors) & REPEATED) > 0)

    def ask_windows(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = hopeful(block, answers)
        return question(block["block"][0].as_py(), found.hashes, found.text, [found.before, found.after], shards)

    def join_windows(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = hopeful(block, answers)
        flags = _flags(answers, 1, found.hashes)
        repeated = (flags & REPEATED) > 0
        found, flags = found.those(repeated), flags[repeated]
        follows = (np.diff(found.start) == 1) & (np.diff(found.text) == 0)
        joined = follows & ((flags[:-1] & ONE_AFTER) > 0) & ((flags[1:] & ONE_BEFORE) > 0)
        first = np.flatnonzero(np.append(True, ~joined)[:len(flags)])
        last = np.append(first[1:], len(flags))[:len(first)] - 1
        begin, end = found.start[first], found.start[last] + size
        digests = [blake2b(b" ".join(found.words[a:b]), digest_size=16).digest() for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        text, offset = found.text[first], np.cumsum(found.sizes) - found.sizes
        rows = block.select(["block", "row", "doc_id"]).take(pa.array(text))
        return (rows.append_column("start", pa.array(begin - offset[text])).append_column("stop", pa.array(end - offset[text]))
                .append_column("path", pa.array(digests, pa.binary())))

    def with_answers(answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

    anchors = asked(blocks.groupBy("block").applyInArrow(ask_anchors, QUESTION), 0)
    windows = asked(with_answers(anchors, ask_windows, QUESTION), 1)
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    return with_answers(anchors.union(windows), join_windows, f"block bigint, row bigint, doc_id {id_type}, start bigint, stop bigint, path binary")


def drop_repeated_passages(docs: DataFrame, window: int = 13, anchor: int = 8, block_bytes: int = 1 << 22, shard_bytes: int = 1 << 23) -> DataFrame:
    """Remove from every row of ``docs(doc_id, text)`` what a document with a smaller doc_id has too.

    Any ``window`` words in a row that also stand in such a document go, as judged on the input.  Returns one row per input row:
    ``doc_id, n_words, n_removed`` and ``kept``, the words that stay, joined by one blank.  Words are compared as they
    are.  A null id counts as the largest.  Rows with the same id don't remove anything from each other.
    Null, empty and short texts lose nothing.  ``anchor`` (at most ``window``), ``block_bytes`` and ``shard_bytes``
    don't change the result; the last two bound what one task holds, though a single longer text is held whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "repeated_passages")
    blocks = cut_blocks(docs, block_bytes, folder)
    shards = 1 + (blocks.agg(F.sum(F.length("text"))).first()[0] or 0) // shard_bytes
    paths = stored(repeated_paths(blocks, window, anchor, shards, folder), folder, "paths")
    age = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")
    sources = stored(paths.groupBy("path").agg(F.min(age).alias("source")), folder, "sources")
    later = stored(paths.join(sources, "path").where(F.col("source") < age).select("block", "row", "start", "stop"), folder, "later")

    def remove(block: pa.Table, spans: pa.Table) -> pa.Table:
        place = {row: i for i, row in enumerate(block["row"].to_pylist())}
        cuts: dict[int, list[tuple[int, int]]] = {}
        for row, start, stop in zip(*(spans[c].to_pylist() for c in ("row", "start", "stop")), strict=True):
            cuts.setdefault(place[row], []).append((start, stop))
        n_words, n_removed, kept = [], [], []
        for i, text in enumerate(block["text"].to_pylist()):
            words, left, at = text.split(), [], 0
            for start, stop in sorted(cuts.get(i, ())):
                left += words[at:max(at, start)]
                at = max(at, stop)
            left += words[at:]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        return pa.table([block["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                        ["doc_id", "n_words", "n_removed", "kept"])

    id_type = blocks.schema["doc_id"].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(later.groupBy("block"))
            .applyInArrow(remove, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Say for every document how many of its words repeat an earlier one, with a digest of those that stay."""
    left = drop_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
