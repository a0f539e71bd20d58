"""Reproducible splits and folds keyed by a hash of the row id.

``randomSplit`` depends on partitioning even when seeded; these operators
depend only on ids.  Exact ranks (for an exact test share and for folds) come
from ``row_number`` inside hash buckets plus the cumulative size of earlier
buckets, so no window ever runs over a whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.functions.hashing import hash_bucket, row_hash


def with_hash(df: DataFrame, id_col: str, seed: int = 42, out: str = "h") -> DataFrame:
    return df.withColumn(out, row_hash(id_col, seed))


def weighted_split(df: DataFrame, id_col: str, test_per_10000: int = 3000,
                   seed: int = 42) -> DataFrame:
    """Add ``h`` and ``split``: test when ``h mod 10000 < test_per_10000``.

    A pure projection: no shuffle, and every version of an id lands on the same side.
    """
    h = row_hash(id_col, seed)
    return df.withColumn("h", h).withColumn(
        "split", F.when(F.col("h") % 10000 < test_per_10000, "test").otherwise("train"))


# Rows aimed for per hash bucket when ranking, and the bucket-count bounds.
ROWS_PER_BUCKET = 250_000
MIN_BITS, MAX_BITS = 8, 20


def bucket_bits(n_rows: int) -> int:
    """Hash bits for ranking ``n_rows`` rows: about ROWS_PER_BUCKET rows per window."""
    need = math.ceil(math.log2(max(n_rows, 1) / ROWS_PER_BUCKET)) if n_rows > ROWS_PER_BUCKET else 0
    return min(MAX_BITS, max(MIN_BITS, need))


def exact_rank(df: DataFrame, order_cols: list[str], h_col: str = "h",
               group_cols: list[str] | None = None, bits: int | None = None) -> DataFrame:
    """Add ``rank`` (from 1) by ``order_cols`` within ``group_cols``.

    ``order_cols`` must start with the 32-bit hash ``h_col``.  Rows are ranked
    inside ``(group, bucket)`` windows, where the bucket is the top ``bits`` bits
    of the hash (sized from the row count so one window holds about
    ROWS_PER_BUCKET rows), and offset by the row count of earlier buckets.  The
    bucket count table (groups x 2**bits rows at most) is broadcast back.
    """
    if bits is None:
        bits = bucket_bits(df.count())
    g = list(group_cols or [])
    b = df.withColumn("_bucket", hash_bucket(h_col, bits))
    counts = b.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*g).orderBy("_bucket") if g else Window.orderBy("_bucket")
    offsets = counts.select(*g, "_bucket", (F.sum("_n").over(w_off) - F.col("_n")).alias("_off"))
    w = Window.partitionBy(*g, "_bucket").orderBy(*order_cols)
    ranked = b.withColumn("_r", F.row_number().over(w))
    return (ranked.join(F.broadcast(offsets), [*g, "_bucket"])
            .withColumn("rank", (F.col("_r") + F.col("_off")).cast("long"))
            .drop("_bucket", "_r", "_off"))


def exact_split(df: DataFrame, id_col: str, test_num: int = 3, test_den: int = 10,
                seed: int = 42) -> DataFrame:
    """Add ``h`` and ``split`` with exactly ``ceil(n * test_num / test_den)`` test rows.

    Rows are ranked by ``(h, id)``; the lowest ranks are test.  Integer
    arithmetic keeps the ceiling exact.
    """
    hashed = with_hash(df, id_col, seed)
    n = hashed.count()
    n_test = (n * test_num + test_den - 1) // test_den
    ranked = exact_rank(hashed, ["h", id_col])
    return (ranked.withColumn("split", F.when(F.col("rank") <= n_test, "test").otherwise("train"))
            .drop("rank"))


def assign_folds(df: DataFrame, id_col: str, k: int = 10, label_col: str | None = None,
                 h_col: str = "h", out: str = "fold") -> DataFrame:
    """Add ``out`` = ``(rank - 1) mod k``, ranking by ``(h, id)`` within each label.

    With ``label_col=None`` the folds are plain (unstratified).
    """
    groups = [label_col] if label_col else None
    ranked = exact_rank(df, [h_col, id_col], h_col=h_col, group_cols=groups)
    return ranked.withColumn(out, ((F.col("rank") - 1) % k).cast("int")).drop("rank")


def grouped_split(groups: DataFrame, id_col: str, size_col: str, test_num: int = 3, test_den: int = 10,
                  seed: int = 42) -> DataFrame:
    """Add ``h`` and ``split`` to groups of ``size_col`` rows each, so that no group is divided.

    In the order of ``(h, id)``, groups are test until these hold ``ceil(n * test_num / test_den)`` of all ``n`` rows.
    With groups of one row this is :func:`exact_split`.
    """
    hashed = with_hash(groups, id_col, seed)
    count, n = hashed.agg(F.count(F.lit(1)), F.coalesce(F.sum(size_col), F.lit(0))).first()
    placed = hashed.withColumn("_bucket", hash_bucket("h", bucket_bits(count)))
    totals = placed.groupBy("_bucket").agg(F.sum(size_col).alias("_n"))
    offsets = totals.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_off"))
    inside = Window.partitionBy("_bucket").orderBy("h", id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum(size_col).over(inside) - F.col(size_col)
    n_test = (n * test_num + test_den - 1) // test_den
    return (placed.withColumn("_before", before).join(F.broadcast(offsets), "_bucket")
            .withColumn("split", F.when(F.col("_before") + F.col("_off") < n_test, "test").otherwise("train"))
            .drop("_bucket", "_before", "_off"))
