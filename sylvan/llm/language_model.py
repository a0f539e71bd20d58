"""Score texts with a smoothed n-gram language model, run as a weighted backoff automaton.

Every word sequence of the training texts counts, so the model grows with them and no
task holds it whole.  Texts are cut into blocks.  Each block sends its distinct
sequences, as sorted 56-bit hashes, to the shards of the hash range; a shard adds up
the training counts and answers each block.  A block then runs the part of the
automaton that its own texts visit: sequences seen in training are states, each
with arcs to its continuations and a failure arc to the next shorter history, whose
weight makes the probabilities sum to one.  The state before a token is the longest
history seen in training, so all tokens of a block take their steps at once.

A hash is sent once by each block, however common the sequence is, so no shard is hot.
Sorted hashes travel as the gaps between them, and all numbers are compressed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.rows import SPACE, encoded_texts, stored
from sylvan.llm.splits import held_out
from sylvan.session import ship_package
from sylvan.sources.workspace import new_run_dir

END = b""  # no word is empty
ADDED = 0.1
HASH_BITS = 56  # among ten billion sequences, one in seven million shares its hash
ROOT = -1
_SPACE = re.compile(SPACE.encode())


def parts(text: bytes, order: int, size: int) -> Iterator[tuple[int, bytes, bool]]:
    """Cut a text at white space after each ``size`` bytes: ``lead, part, last``.

    A part opens with the ``lead`` words before it, which are only its history.
    """
    at, before = 0, []
    while space := _SPACE.search(text, at + size):
        part = text[at:space.start()]
        if words := part.split():
            yield len(before), b" ".join([*before, part]), False
        before, at = [*before, *words][1 - order:], space.start()
    yield len(before), b" ".join([*before, text[at:]]), True


def cut_blocks(docs: DataFrame, order: int, block_bytes: int, folder: str) -> DataFrame:
    """Write ``docs(doc_id, learned, text)`` as parts of texts, bucketed by ``block``, and read them back."""
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        block, row, size = task << 32, task << 40, 0
        for batch in batches:
            found = []
            for at, text in enumerate(encoded_texts(batch.column(2))):
                row += 1
                for lead, part, last in parts(text.lower(), order, block_bytes // 2):
                    if size >= block_bytes:
                        block, size = block + 1, 0
                    size += len(part) + 1
                    found.append((at, block, row, lead, last, part))
            places, *columns = zip(*found, strict=True) if found else [()] * 6
            places = pa.array(places, pa.int64())
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(places), batch.column(1).take(places), *map(pa.array, columns, kinds)],
                                             ["doc_id", "learned", "block", "row", "lead", "last", "part"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    table = f"text_blocks_{uuid.uuid4().hex}"
    (docs.select("doc_id", "learned", "text")
     .mapInArrow(run, f"doc_id {id_type}, learned boolean, block bigint, row bigint, lead int, last boolean, part binary")
     .write.option("compression", "zstd").bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option("path", f"{folder}/blocks").saveAsTable(table))
    return spark.table(table)


@dataclass
class Sequences:
    """The distinct word sequences of a block, as sorted hashes, and where they stand.

    ``at[k]`` gives for each token the sequence of ``k + 1`` words that ends there, or ``ROOT`` if the text
    has fewer.  ``own`` is false for words that are only history; ``ends`` is where each part ends.
    """

    hashes: np.ndarray
    at: list[np.ndarray]
    own: np.ndarray
    ends: np.ndarray


def _hash_pair(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    x = history * np.uint64(0x9E3779B185EBCA87) ^ word
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (x ^ x >> np.uint64(29)) >> np.uint64(64 - HASH_BITS) & ~np.uint64(1)


def find_sequences(block: pa.Table, order: int) -> Sequences:
    """Hash every sequence of up to ``order`` words; single words have odd hashes, longer sequences even ones."""
    words, ends = [], []
    for part, last in zip(block["part"].to_pylist(), block["last"].to_pylist(), strict=True):
        words += part.split()
        if last:
            words.append(END)
        ends.append(len(words))
    ends = np.array(ends, np.int64)
    sizes = np.diff(ends, prepend=0)
    place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(64 - HASH_BITS) | np.uint64(1)
    del words
    levels = [word]
    for _ in range(order - 1):
        levels.append(np.concatenate((word[:1], _hash_pair(levels[-1][:-1], word[1:]))))
    hashes, at = np.unique(np.concatenate([x[place >= k] for k, x in enumerate(levels)]), return_inverse=True)
    placed, used = [], 0
    for k in range(order):
        whole = place >= k
        found = np.full(len(word), ROOT)
        found[whole] = at[used:used + whole.sum()]
        used += whole.sum()
        placed.append(found)
    return Sequences(hashes, placed, place >= np.repeat(block["lead"].to_numpy(), sizes), ends)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress unsigned numbers: first all lowest bytes, then the next, so that unused high bytes take no room."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack_numbers(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that :func:`pack_numbers` packed."""
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def own_counts(found: Sequences, block: pa.Table) -> np.ndarray:
    """How often each sequence of a block ends in its own training texts."""
    counted = found.own & np.repeat(block["learned"].to_numpy(), np.diff(found.ends, prepend=0))
    return sum(np.bincount(at[counted & (at != ROOT)], minlength=len(found.hashes)) for at in found.at)


def count_sequences(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Training counts of all sequences of each block in the other blocks: ``block, shard, size, counts, n_words, n_distinct``.

    ``size`` and packed ``counts`` stand for the block's hashes within the shard's range, in their order.  The last two
    columns add up to the number of training tokens and of distinct ones.  Only shards that a block has hashes for
    get a row from it, so there are never more rows than sequences.
    """

    def send(block: pa.Table) -> pa.Table:
        found = find_sequences(block, order)
        n = own_counts(found, block)
        shard = (found.hashes >> np.uint64(HASH_BITS - 32)) * np.uint64(shards) >> np.uint64(32)  # ranges of hashes, in order
        cuts = np.flatnonzero(np.diff(shard)) + 1
        starts = np.concatenate(([0], cuts))
        gaps = np.diff(found.hashes, prepend=np.uint64(0))
        gaps[starts] = 0
        gaps, counts = ([pack_numbers(x) for x in np.split(y, cuts)] for y in (gaps, n))
        return pa.table({"shard": pa.array(shard[starts].astype(np.int32)), "block": pa.array([block["block"][0].as_py()] * len(gaps), pa.int64()),
                         "size": pa.array(np.diff(starts, append=len(n)).astype(np.int32)), "first": pa.array(found.hashes[starts].view(np.int64)),
                         "gaps": pa.array(gaps, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def add_up(shard: pa.Table) -> pa.Table:
        sizes, firsts = shard["size"].to_pylist(), shard["first"].to_numpy().view(np.uint64)
        hashes = [first + np.cumsum(unpack_numbers(x, n)) for first, x, n in zip(firsts, shard["gaps"].to_pylist(), sizes, strict=True)]
        counts = np.concatenate([unpack_numbers(x, n) for x, n in zip(shard["counts"].to_pylist(), sizes, strict=True)])
        distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(at, counts, len(distinct)).astype(np.int64)
        words = total[(distinct & np.uint64(1)) > 0]
        answers = np.split(total[at] - counts.astype(np.int64), np.cumsum(sizes)[:-1])
        once = np.arange(len(hashes)) == 0
        return pa.table({"block": shard["block"], "shard": shard["shard"], "size": shard["size"], "counts": pa.array([pack_numbers(x) for x in answers], pa.binary()),
                         "n_words": pa.array(once * words.sum()), "n_distinct": pa.array(once * (words > 0).sum())})

    return (blocks.groupBy("block").applyInArrow(send, "shard int, block bigint, size int, first bigint, gaps binary, counts binary")
            .groupBy("shard").applyInArrow(add_up, "block bigint, shard int, size int, counts binary, n_words bigint, n_distinct bigint"))


def word_shares(counts: np.ndarray, n_words: int, n_distinct: int) -> np.ndarray:
    """Smoothed probabilities of single words."""
    return (counts + ADDED) / (n_words + ADDED * (n_distinct + 1))


def run_automaton(at: list[np.ndarray], counts: np.ndarray, n_words: int, n_distinct: int, prior: float) -> np.ndarray:
    """The log10 probability of each token, from training ``counts`` of the sequences that stand ``at`` the tokens.

    After a history seen c times, a word seen n times there has probability (n + prior * p) / (c + prior), where p is
    its probability after the next shorter history.  A state has arcs to the words seen there; for others its failure
    arc, of weight prior / (c + prior), leads to the next shorter history.
    """
    seen = np.append(counts, 0)  # the last place is for ROOT
    shares, fails = [word_shares(seen[at[0]], n_words, n_distinct)], []
    for shorter, longer in zip(at, at[1:], strict=False):
        history = np.where(longer == ROOT, 0, seen[np.roll(shorter, 1)])
        shares.append((seen[longer] + prior * shares[-1]) / (history + prior))
        fails.append(prior / (history + prior))
    result, waiting = np.ones(len(at[0])), np.full(len(at[0]), True)
    for sequence, share, fail in zip(at[:0:-1], shares[:0:-1], fails[::-1], strict=True):
        arc = waiting & (seen[sequence] > 0)
        waiting &= ~arc
        result *= np.where(arc, share, np.where(waiting, fail, 1))
    return np.log10(np.where(waiting, result * shares[0], result))


def score_texts(docs: DataFrame, learn: Column, order: int = 3, prior: float = 100.0, block_bytes: int = 1 << 22, shard_bytes: int = 1 << 23) -> DataFrame:
    """Learn from the rows of ``docs(doc_id, text)`` where ``learn`` is true, and score all rows.

    Returns one row per input row: ``doc_id, learned, n_tokens, n_known`` (tokens that training has),
    ``train_tokens, base_score`` (single words only) and ``score`` (the whole model), both as log10 probabilities.
    Tokens are the words, A-Z in lower case, and one end token.  ``order`` (2 or more) is the longest sequence counted;
    ``prior`` is the weight of the shorter history, in words.  Null and empty texts hold the end token only.
    Without training texts every token has the same probability.  Words and sequences are told apart by 56-bit hashes.
    ``block_bytes`` and ``shard_bytes`` of text are what one task counts and adds up at a time.  They don't change the
    result; with more memory for each task, larger ones move less data.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "language_model")
    blocks = cut_blocks(docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learned"), "text"), order, block_bytes, folder)
    size = blocks.agg(F.sum(F.length("part"))).first()[0] or 0
    shards = 1 + size * (order - 1) // shard_bytes
    counted = stored(count_sequences(blocks, order, shards), folder, "counts")
    n_words, n_distinct = (x or 0 for x in counted.agg(F.sum("n_words"), F.sum("n_distinct")).first())

    def walk(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = find_sequences(block, order)
        answers = answers.sort_by("shard")
        others = [unpack_numbers(x, n) for x, n in zip(answers["counts"].to_pylist(), answers["size"].to_pylist(), strict=True)]
        counts = own_counts(found, block) + np.concatenate(others).astype(np.int64)
        part = np.repeat(np.arange(len(found.ends)), np.diff(found.ends, prepend=0))[found.own]
        word = counts[found.at[0][found.own]]
        base, model = np.log10(word_shares(word, n_words, n_distinct)), run_automaton(found.at, counts, n_words, n_distinct, prior)[found.own]
        columns = [np.bincount(part, x, len(found.ends)) for x in (None, word > 0, base, model)]
        columns[1] = columns[1].astype(np.int64)
        return pa.table([block["row"], block["doc_id"], block["learned"], *columns], ["row", "doc_id", "learned", "n_tokens", "n_known", "base", "model"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    walked = (blocks.groupBy("block").cogroup(counted.select("block", "shard", "size", "counts").groupBy("block"))
              .applyInArrow(walk, f"row bigint, doc_id {id_type}, learned boolean, n_tokens bigint, n_known bigint, base double, model double"))
    return (walked.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("learned").alias("learned"), F.sum("n_tokens").alias("n_tokens"),
                                      F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("model").alias("score"))
            .select("doc_id", "learned", "n_tokens", "n_known", F.lit(n_words).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model of those that aren't held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return (score_texts(docs, ~held_out(0, 10))
            .select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
