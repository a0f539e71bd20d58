"""Whiten embeddings: rotate them to their main axes and give each axis unit variance.

The axes are the top eigenvectors of the covariance.  They are found by subspace
iteration: a block of trial axes is multiplied by the covariance again and again,
each time as one distributed pass over the centred rows, which never builds the
covariance itself.  The passes follow the recurrence of Chebyshev polynomials, which stay
small over the unwanted part of the spectrum and grow fast beyond it.  Then the
block is made orthogonal (QR) and turned onto the eigenvectors within it
(Rayleigh-Ritz), until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.functions.schema import with_fields
from sylvan.llm.rows import stored
from sylvan.session import ship_package
from sylvan.sources.workspace import new_run_dir

MOST_DEGREE = 12  # passes between two certificates
MOST_ROUNDS = 60
PRECISION = 1e-13
ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Whitening:
    """``axes`` holds one unit eigenvector in each column, by falling ``variances``.

    ``n`` rows were fitted; ``sums`` are their totals by dimension and ``total_variance`` the trace of their covariance.
    ``identity_error`` is the largest entry of the whitened covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _packed(vectors: DataFrame, width: int, folder: str) -> DataFrame:
    """Write ``vectors(vector)`` once as ``rows``, binary matrices of some thousand rows, for many passes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_matrix(batch.column(0).slice(at, ROWS_AT_ONCE)) for at in range(0, batch.num_rows, ROWS_AT_ONCE)]
            assert all(x.shape[1] == width for x in parts)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in parts], pa.binary())], ["rows"])

    return stored(vectors.select("vector").mapInArrow(run, "rows binary"), folder, "vectors")


def _total(packed: DataFrame, shape: tuple[int, ...], measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``measure`` of all packed matrices, on the executors first so that few sums reach the driver."""
    width = shape[0]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for rows in batch.column(0).to_pylist():
                total += measure(np.frombuffer(rows).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["rows"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                total += np.frombuffer(part).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["rows"])

    parts = packed.mapInArrow(measured, "rows binary")
    few = max(1, round(packed.rdd.getNumPartitions() ** 0.5))
    return sum((np.frombuffer(r["rows"]).reshape(shape) for r in parts.repartition(few).mapInArrow(added, "rows binary").collect()), np.zeros(shape))


def fit_whitening(vectors: DataFrame, components: int = 32, guard: int = 16, seed: int = 42) -> Whitening | None:
    """Fit the top ``components`` axes of ``vectors(vector)``, arrays of finite numbers of one length; None without rows.

    ``guard`` more trial axes speed up convergence.  Axes without variance can't be whitened and are left out, so
    fewer may come back.  Raises ``ArithmeticError`` if the residuals stay above their bound.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    first = vectors.select(F.size("vector").alias("width")).first()
    if first is None or first["width"] < 1:
        return None
    width = first["width"]
    packed = _packed(vectors, width, new_run_dir(spark, "whitening"))
    n = packed.agg(F.sum(F.length("rows"))).first()[0] // (8 * width)
    sums = _total(packed, (width,), lambda x: x.sum(0))
    mean = sums / n
    total_variance = float(_total(packed, (width,), lambda x: np.square(x - mean).sum(0)).sum() / n)
    if total_variance == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)

    def times_covariance(block: np.ndarray) -> np.ndarray:
        """One pass: centred rows times ``block``, then their transpose times that."""
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return _total(packed, block.shape, product) / n

    size, wanted = min(width, components + guard), slice(0, min(width, components))
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))[0]
    for _ in range(MOST_ROUNDS):
        product = times_covariance(block)
        inner = block.T @ product
        found, turn = np.linalg.eigh((inner + inner.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product[:, wanted] - block[:, wanted] * found[wanted], axis=0).max()
        if residual <= PRECISION * width ** 0.5 * found[0]:
            break
        block = np.linalg.qr(_filtered(block, product, found, found[wanted][-1], times_covariance))[0]
    else:
        raise ArithmeticError(f"the axes did not converge: residual {residual:.3g} at variance {found[0]:.3g}")
    varied = found[wanted] > 1e-12 * found[0]
    axes, variances = block[:, wanted][:, varied], found[wanted][varied]
    spread = np.sqrt(variances)
    error = np.abs((axes / spread).T @ (product[:, wanted][:, varied] / spread) - np.eye(len(variances))).max()
    return Whitening(n, sums, axes, variances, total_variance, float(error))


def _filtered(block: np.ndarray, product: np.ndarray, found: np.ndarray, last: float, times: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Apply a Chebyshev polynomial of the covariance to ``block``, whose ``product`` with it is known.

    The polynomial is small between 0 and the smallest value ``found`` in the block, where the unwanted spectrum lies.  Its degree
    is kept so low that the first axis doesn't drown the ``last`` one wanted.
    """
    half = max(found[-1], found[0] * 1e-6) / 2
    growth = [np.arccosh(max(1.0, value / half - 1)) for value in (found[0], last)]
    degree = int(np.clip(np.log(1e6) / max(growth[0] - growth[1], 1e-9), 1, MOST_DEGREE))
    before, now = block, product / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
    return now / np.linalg.norm(now, axis=0)


def whiten(rows: DataFrame, fit: Whitening) -> DataFrame:
    """Add ``whitened``, the coordinates on the fitted axes in units of their spread, to ``rows(vector)``."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((fit.sums / fit.n, fit.axes / np.sqrt(fit.variances)))
    kept = rows.select(*[c for c in rows.columns if c.lower() != "whitened"])
    at, schema = kept.columns.index("vector"), with_fields(kept.schema, ("whitened", T.ArrayType(T.DoubleType())))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = shared.value
        for batch in batches:
            if batch.num_rows:
                turned = (_matrix(batch.column(at)) - mean) @ axes
                ends = pa.array(np.arange(len(turned) + 1) * axes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(turned.ravel()))], names)

    return kept.mapInArrow(run, schema)


def regular_vectors(rows: DataFrame) -> DataFrame:
    """The rows of ``rows(vector)`` with a usable vector of the most common length; of equally common ones the longest."""
    whole = rows.where(usable("vector"))
    common = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return whole.where(F.size("vector") == (common["width"] if common else 0))


def whitened_coordinates(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Whiten ``embeddings(vec_id, embedding)`` on a grid of 1/64: one row for each vector and component.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``; see :class:`Whitening`.
    ``deviation`` is the exact squared distance from the mean, times ``n`` squared, in grid steps; null if it exceeds
    a long.  Vectors that are null, hold null or non-finite entries, or have an unusual length are left out.
    Repeated rows count as often as they come.  Without variance there are no components and no rows.
    """
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("double"))
    rows = regular_vectors(embeddings.select("vec_id", F.col("embedding").alias("vector"))).select("vec_id", F.col("vector").alias("embedding"))
    rows = rows.select("vec_id", steps.alias("vector"))
    fit = fit_whitening(rows, components)
    if fit is None:
        fit = Whitening(1, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0, 0.0)
    n, sums = F.lit(fit.n).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in fit.sums]).cast("array<bigint>")
    apart = F.zip_with(F.col("vector").cast("array<bigint>"), sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    return (whiten(rows.withColumn("deviation", deviation), fit)
            .select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("place", "axis"))
            .select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "axis.whitened", "axis.explained",
                    F.lit(fit.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whiten the embeddings table on its 32 main axes."""
    return whitened_coordinates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
