"""Column profiles of table drops, kept as small summaries that add up.

A summary row holds what a profile needs to know about one column of one drop:
exact row and null counts, and a HyperLogLog sketch of its values.  Summaries of
any drops can be merged, so totals never go back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sketch has at most 2 ** SKETCH_BITS bytes; its standard error is 0.4 percent, and small sets are counted exactly.
SKETCH_BITS = 16


def summarise_drops(rows: DataFrame, drop: str) -> DataFrame:
    """``(drop, column_name, n_rows, null_count, sketch)`` for every column of every drop in ``rows``.

    Values enter the sketch by a 64-bit hash: sketches take only a few types, and would skip empty strings.
    """
    counts = [F.count(F.lit(1)).alias("n_rows")]
    parts = []
    for i, name in enumerate(rows.columns):
        value = F.col(f"`{name}`")
        counts += [F.count_if(value.isNull()).alias(f"nulls{i}"),
                   F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS).alias(f"sketch{i}")]
        parts.append(F.struct(F.lit(name).alias("column_name"), F.col(f"nulls{i}").alias("null_count"), F.col(f"sketch{i}").alias("sketch")))
    wide = rows.groupBy(F.col(f"`{drop}`").alias("drop")).agg(*counts)
    return wide.select("drop", "n_rows", F.explode(F.array(*parts)).alias("part")).select("drop", "part.column_name", "n_rows", "part.null_count", "part.sketch")


def profile_drops(summaries: DataFrame) -> DataFrame:
    """Profile each drop, and count distinct values up to and including it.

    A drop may have several summaries for a column, such as one for each of its files.  Drops follow each other by
    name in code-point order.  ``distinct_to_date`` passes over the summaries of one column in one task: as many small
    rows as there are drops, however large the drops are.
    """
    key = ["drop", "column_name"]
    merged = summaries.groupBy(*key).agg(F.sum("n_rows").alias("n_rows"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.partitionBy("column_name").orderBy("drop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.select(*key, "n_rows", "null_count", F.hll_sketch_estimate("sketch").alias("distinct_count"),
                         F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_to_date"))
