"""Language identification by prediction by partial matching (PPM).

For every language, counts of bytes after contexts of up to three bytes form a
context tree.  A byte that is new to a context is coded by an escape to the next
shorter one, whose probabilities leave out the bytes already ruled out.  With
the counts frozen, each context's distribution is worked out once, so the exact
code length of a text is a sum of table look-ups.  The language whose tree codes
the text in the fewest bits wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.functions.schema import with_fields
from sylvan.llm.rows import encoded_texts
from sylvan.llm.splits import held_out
from sylvan.session import ship_package

ORDER = 3
BYTES_AT_ONCE = 1 << 20
LETTERS = re.compile(r"""[("'«“¿¡]*([^\W\d_]+(?:['’-][^\W\d_]+)*)[^\w]*""")  # a word, with marks around it
LONGEST_WORD = 40
USUAL_BYTES = 40


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths of every language over a shared set of contexts.

    ``symbols`` maps a byte to its column (0: before the text, or never seen), ``contexts`` maps
    three columns to a context, ``rows[l]`` maps a context to language l's row in ``bits[l]``.
    ``usual`` is what the words of labelled texts take in bits per byte; nearly all of them stay below ``most``.
    """

    languages: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    rows: list[np.ndarray]
    bits: list[np.ndarray]
    usual: float = 0.0
    most: float = float("inf")

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        total, width = np.zeros(len(self.languages)), self.bits[0].shape[1]
        for at in range(0, len(text), BYTES_AT_ONCE):
            part = text[max(0, at - ORDER):at + BYTES_AT_ONCE]
            x = self.symbols[np.frombuffer(part, np.uint8)]
            if at == 0:
                x = np.concatenate((np.zeros(ORDER, x.dtype), x))
            context = self.contexts[(x[:-3] * width + x[1:-2]) * width + x[2:-1]]
            for k, (rows, bits) in enumerate(zip(self.rows, self.bits, strict=True)):
                total[k] += bits.ravel()[rows[context] * width + x[3:]].sum(dtype=np.float64)
        return total


def prose(text: str) -> bytes:
    """The words of a text that are made of letters, in lower case, without marks, keys, numbers and addresses; all of it if it has no such word."""
    words = " ".join(found[1] for w in text.split() if len(w) <= LONGEST_WORD and (found := LETTERS.fullmatch(w)))
    return (words or text).lower().encode()


def strangeness(bits: float, size: int, usual: float) -> float:
    """Bits per byte of a text, with some bytes of ``usual`` text added so that a few words can't stand out."""
    return (bits + USUAL_BYTES * usual) / (size + USUAL_BYTES)


def labelled_sample(docs: DataFrame, max_docs: int) -> DataFrame:
    """About ``max_docs`` texts for each language that ``docs(doc_id, text, lang)`` names, chosen by a hash of the id."""
    labelled = docs.where("lang is not null and text <> ''")
    share = F.lit(1.0)
    for r in labelled.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == r.lang, max_docs / r["count"]).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 20)) < share * (1 << 20))


def learn_contexts(docs: DataFrame, max_docs: int = 4000) -> ContextTrees | None:
    """Learn from the texts of ``docs(doc_id, text, lang)`` that name a language; None if there are none.

    ``max_docs`` bounds the sample for each language: about so many documents are taken, by a hash of the id.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), encoded_texts(batch.column(1))
            for lang in sorted(set(langs)):
                joined = np.frombuffer(b"".join(bytes(ORDER) + texts[i] for i in np.flatnonzero(langs == lang)), np.uint8)
                x = joined.astype(np.uint32)
                grams = (x[:-3] << 24 | x[1:-2] << 16 | x[2:-1] << 8 | x[3:])[x[3:] > 0]
                gram, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = (labelled_sample(docs, max_docs).select("lang", "text").mapInArrow(run, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    if not len(counts):
        return None
    trees = build_trees(sorted(counts.lang.unique()), counts)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list(map(prose, batch.column(0).to_pylist()))
            bits = [float(shared.value.code_lengths(w).min()) for w in words]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.float64()), pa.array(list(map(len, words)), pa.int64())], ["bits", "size"])

    known = labelled_sample(docs, max_docs).select("text").mapInArrow(measure, "bits double, size bigint").toPandas()
    usual = float(known.bits.sum() / known["size"].sum())
    return replace(trees, usual=usual, most=float(np.quantile(strangeness(known.bits, known["size"], usual), 0.999)))


def build_trees(languages: list[str], counts: pd.DataFrame) -> ContextTrees:
    """Turn counts ``lang, gram, n`` of four-byte grams into code lengths for every context and byte."""
    grams = np.stack([counts.gram.to_numpy(np.int64) >> s & 255 for s in (24, 16, 8, 0)], axis=1)
    seen = np.setdiff1d(np.unique(grams), [0])
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width, x = len(seen) + 1, symbols[grams]
    keys = [np.zeros(len(x), np.int64), x[:, 2], x[:, 1] * width + x[:, 2], (x[:, 0] * width + x[:, 1]) * width + x[:, 2]]
    shared = [np.unique(k) for k in keys]  # contexts of each length that any language has
    starts = np.cumsum([0] + [len(k) for k in shared])
    contexts = np.zeros(1, np.int32)
    for length in range(1, ORDER + 1):
        contexts = np.tile(contexts, width)  # a context that was never seen acts as the next shorter one
        contexts[shared[length]] = starts[length] + np.arange(len(shared[length]))
    rows, bits = [], []
    for lang in languages:
        mine = (counts.lang == lang).to_numpy()
        n, symbol = counts.n.to_numpy(np.float64)[mine], x[mine, 3]
        table, row_of = [np.full((1, width), 1 / 256)], np.zeros(starts[-1], np.int32)
        for length in range(ORDER + 1):
            own, at = np.unique(keys[length][mine], return_inverse=True)
            found = np.zeros((len(own), width))
            np.add.at(found, (at, symbol), n)
            shorter = shared[length] % width ** max(0, length - 1)
            parents = row_of[starts[length - 1] + np.searchsorted(shared[length - 1], shorter)] if length else np.zeros(1, np.int32)
            row_of[starts[length]:starts[length + 1]] = parents
            mapped = np.searchsorted(shared[length], own)
            below = np.concatenate(table)[parents[mapped]]
            row_of[starts[length] + mapped] = sum(map(len, table)) + np.arange(len(own))
            kinds, total = (found > 0).sum(1, keepdims=True), found.sum(1, keepdims=True)
            left = np.maximum(1e-9, 1 - (below * (found > 0)).sum(1, keepdims=True))
            table.append(np.where(found > 0, found, kinds * below / left) / np.maximum(1, total + kinds))
        rows.append(row_of)
        bits.append(-np.log2(np.maximum(np.concatenate(table), 1e-12)).astype(np.float32))
    return ContextTrees(languages, symbols, contexts, rows, bits)


def judge(text: str | None, trees: ContextTrees | None) -> tuple[str, float, float | None]:
    """The language of one text, its share of the probability over all languages, and its code length per byte.

    A text that is null or has no letter, and every text if no language was learned, gives ``und``, 0 and None.
    Of equal code lengths the first language by name wins.
    """
    if trees is None or not any(map(str.isalpha, text or "")):
        return "und", 0.0, None
    data = text.encode()
    bits = trees.code_lengths(data)
    best = int(bits.argmin())
    return trees.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), bits[best] / len(data)


def predict_language(docs: DataFrame, trees: ContextTrees | None, *keep: Column | str) -> DataFrame:
    """Return the columns ``keep`` of ``docs(text)`` with ``lang_pred, score, bits_per_byte``; see :func:`judge`."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trees)
    named = docs.select(*keep, "text")
    added = (("lang_pred", T.StringType(), pa.string()), ("score", T.DoubleType(), pa.float64()), ("bits_per_byte", T.DoubleType(), pa.float64()))
    schema = with_fields(T.StructType(named.schema.fields[:-1]), *[a[:2] for a in added])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t, shared.value) for t in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [pa.array([f[i] for f in found], kind) for i, (_, _, kind) in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    return named.mapInArrow(run, schema)


def keep_recognised(docs: DataFrame, trees: ContextTrees | None, slack: float = 2.5) -> DataFrame:
    """The rows of ``docs(text)`` in a language that ``trees`` know, with all their columns.

    Null and empty texts and others without a letter are left out.  So is text that is strange to every known language:
    its words take more than ``slack`` times the bits per byte that 999 of 1,000 labelled texts stay below.  Keys, numbers and
    addresses between words don't count.  If no language was learned, nothing is recognised.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, at = spark.sparkContext.broadcast(trees), docs.columns.index("text")

    def recognised(text: str | None, known: ContextTrees | None) -> bool:
        if known is None or not any(map(str.isalpha, text or "")):
            return False
        words = prose(text)
        return strangeness(known.code_lengths(words).min(), len(words), known.usual) <= slack * known.most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([recognised(t, shared.value) for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document, learning only from those that aren't held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    trees = learn_contexts(docs.where(~held_out(1, 3)))
    return predict_language(docs, trees, "doc_id", held_out(1, 3).alias("held_out"))
