"""Text quality by a generalised additive model with pairwise interactions.

Boosting visits one feature after another and fits a shallow tree on that
feature alone, so all its trees add up to one look-up table.  The pairs that
still explain most of the error get small two-way tables.  Scoring finds each
feature's bin and adds table entries, for a whole batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.functions.schema import with_fields
from sylvan.llm.rows import encoded_texts
from sylvan.llm.splits import held_out
from sylvan.session import ship_package

FEATURES = ("log_bytes", "word_bytes", "upper", "digits", "marks", "other_script", "line_bytes", "distinct_words",
            "distinct_lines", "sentence_ends")
_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b"!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~-")), _BYTES >= 128, np.isin(_BYTES, list(b".?!"))], axis=1).astype(float)


def text_features(text: bytes) -> list[float]:
    """The values of ``FEATURES``; an empty text gives zeros."""
    counts = np.zeros(256)
    for at in range(0, len(text), 1 << 20):
        counts += np.bincount(np.frombuffer(text[at:at + (1 << 20)], np.uint8), minlength=256)
    n = max(1, len(text))
    upper, digits, marks, other, ends = (counts @ _CLASSES) / n
    words, lines = text.split(), text.split(b"\n")
    spread = len(set(words)) / max(1, len(words)) ** 0.75
    return [np.log1p(len(text)), n / max(1, len(words)) * (len(text) > 0), upper, digits, marks, other,
            np.log1p(len(text) / len(lines)), spread, len(set(lines)) / len(lines) * (len(text) > 0), ends]


@dataclass
class AdditiveModel:
    """Bin edges, a start value, a table for each feature and a two-way table for each chosen pair."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, rows.T, strict=True)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(rows)
        total = self.start + sum(t[b] for t, b in zip(self.tables, bins, strict=True))
        total = total + sum(t[bins[i], bins[j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_cut(gain: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to cut ordered bins in two so that the two sides' errors differ most, and how much that gains."""
    g, w = gain.cumsum(), weight.cumsum() + 1
    value = g ** 2 / w + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / w[-1]
    cut = int(value[:-1].argmax()) if len(value) > 1 else 0
    return cut + 1, float(value[cut])


def _tree(gain: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """A tree on ordered bins, grown at the best leaf each time; returns each bin's leaf value."""
    parts = [(0, len(gain))]
    while len(parts) < leaves:
        cuts = [(_best_cut(gain[a:b], weight[a:b]), (a, b)) for a, b in parts if b - a > 1]
        if not cuts:
            break
        (cut, _), (a, b) = max(cuts, key=lambda c: c[0][1])
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    value = np.zeros(len(gain))
    for a, b in parts:
        value[a:b] = gain[a:b].sum() / (weight[a:b].sum() + 1)
    return value


def _quarters(cells: np.ndarray) -> np.ndarray:
    """Sums of the four parts that a cut after each row and column leaves: low-low, low-high, high-low, high-high."""
    low = cells.cumsum(0).cumsum(1)
    rows, columns = low[:, -1:], low[-1:, :]
    return np.stack([low, rows - low, columns - low, low[-1, -1] - rows - columns + low])


def fit_additive(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, leaves: int = 3,
                 max_bins: int = 32, n_pairs: int = 4) -> AdditiveModel:
    """Fit by cyclic boosting of the log loss; without rows or with one label only, the model is its start value."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    steps = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x, steps)) if len(x) else np.zeros(0) for x in rows.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(rows), np.full(len(rows), model.start)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            gain, weight = (np.bincount(bins[k], x, len(table)) for x in errors())
            step = rate * _tree(gain, weight, leaves)
            table += step
            total += step[bins[k]]

    def quadrants(i: int, j: int) -> tuple[float, np.ndarray]:
        """Cut both features once, where the four parts' errors differ most; return the gain and each cell's value."""
        shape = len(model.tables[i]), len(model.tables[j])
        gain, weight = (np.bincount(bins[i] * shape[1] + bins[j], x, shape[0] * shape[1]).reshape(shape) for x in errors())
        g, w = (_quarters(x) for x in (gain, weight))
        won = (g ** 2 / (w + 1)).sum(0)
        a, b = np.unravel_index(int(won.argmax()), shape)
        value = (g / (w + 1))[:, a, b]
        part = 2 * (np.arange(shape[0]) > a)[:, None] + (np.arange(shape[1]) > b)
        return float(won[a, b]), value[part]

    chosen = sorted(combinations(range(rows.shape[1]), 2), key=lambda p: -quadrants(*p)[0])[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(rounds):
        for (i, j), table in model.pairs.items():
            step = rate * quadrants(i, j)[1]
            table += step
            total += step[bins[i], bins[j]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on ``docs(doc_id, text)`` joined to ``labels(doc_id, quality)``; null labels are left out.

    ``max_rows`` bounds the labelled rows used: those with the smallest hashes of their ids.
    """
    ship_package(docs.sparkSession)
    order = F.xxhash64("doc_id", F.lit("quality sample"))
    sample = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(order, "doc_id", "quality").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([text_features(t) for t in encoded_texts(batch.column(1))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["quality", "features"])

    # The sample holds max_rows pairs of numbers at most, so it can go to every task.
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("quality").cast("int"), "text")
             .mapInArrow(run, "quality int, features array<double>").toArrow())
    rows = np.array(found["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    labels_found = found["quality"].to_numpy().astype(float)
    order = np.lexsort([*rows.T, labels_found])  # the same model whatever order the rows came in
    return fit_additive(rows[order], labels_found[order])


def score_quality(docs: DataFrame, model: AdditiveModel, *keep: Column | str) -> DataFrame:
    """Return the columns ``keep`` of ``docs(text)`` with ``score`` from 0 to 1; null texts count as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    named = docs.select(*keep, "text")
    schema = with_fields(T.StructType(named.schema.fields[:-1]), ("score", T.DoubleType()))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t) for t in encoded_texts(batch.column(batch.num_columns - 1))], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shared.value.score(rows))], names)

    return named.mapInArrow(run, schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality, learning only from labels of documents that aren't held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out(1, 3))
    scored = score_quality(docs, learn_quality(docs, labels), "doc_id", held_out(1, 3).alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
