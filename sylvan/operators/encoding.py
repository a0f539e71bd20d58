"""Category dictionaries: codes by frequency and codes by sorted label.

A dictionary is a small DataFrame ``(column_name, value, code, row_count)``
fitted once and then applied to any number of splits, so train and test rows
always share codes.  Values compare exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dictionaries above this many entries are joined with a shuffle instead of broadcast.
BROADCAST_DICTIONARY_LIMIT = 1_000_000


def stack_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("s")).select("s.*")


def fit_frequency_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Code each column's values from 0, most frequent first, ties by text.

    One aggregate counts every column at once; the ranking window then runs
    over the distinct values only.
    """
    counts = (stack_columns(df, columns).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
    w = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), F.col("value"))
    return counts.select("column_name", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("code"), "row_count")


def fit_sorted_codes(values: DataFrame, column: str) -> DataFrame:
    """Code the distinct values of ``column`` in ascending code-point order from 0."""
    counts = values.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select(column, (F.row_number().over(Window.orderBy(column)) - 1)
                         .cast("int").alias("code"), "rows")


def _small(dictionary: DataFrame) -> DataFrame:
    n = dictionary.count()
    return F.broadcast(dictionary) if n <= BROADCAST_DICTIONARY_LIMIT else dictionary


def apply_codes(df: DataFrame, dictionary: DataFrame, columns: list[str],
                unseen: str = "error", suffix: str = "_index") -> DataFrame:
    """Add ``<column><suffix>`` codes from a fitted dictionary.

    ``unseen="keep"`` gives values without a code (and nulls) the code equal to
    the column's number of known values, and adds ``unseen`` (true when any
    column had no code).  ``unseen="error"`` leaves them null.
    """
    dictionary = dictionary.select("column_name", "value", "code").cache()
    d = _small(dictionary)
    sizes = None
    if unseen == "keep":
        sizes = {r["column_name"]: r["n"] for r in
                 dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    flags = []
    for c in columns:
        one = (d.filter(F.col("column_name") == c)
               .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")))
        out = out.join(one, out[c].cast("string").eqNullSafe(one[f"_v_{c}"]), "left").drop(f"_v_{c}")
        if sizes is not None:
            flags.append(F.col(f"_c_{c}").isNull())
            out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_c_{c}"), F.lit(sizes.get(c, 0))).cast("double"))
        else:
            out = out.withColumn(f"{c}{suffix}", F.col(f"_c_{c}").cast("double"))
    if flags:
        any_unseen = flags[0]
        for f in flags[1:]:
            any_unseen = any_unseen | f
        out = out.withColumn("unseen", any_unseen)
    return out.drop(*[f"_c_{c}" for c in columns])
