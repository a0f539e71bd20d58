"""Row identity, intermediate tables and Arrow text columns, shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words are runs of anything but these ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def row_key(id_column: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """Identify a row by its id and a hash of its text.

    A struct compares null fields as equal, so rows without an id still join.
    Rows alike in both id and text share a key.
    """
    return F.struct(F.col(id_column).alias("id") if isinstance(id_column, str) else id_column.alias("id"),
                    F.xxhash64(text).alias("text"))


def first_row(key: Column | str) -> Column:
    """Aggregate: the row key with the smallest id, a null id only if there is no other."""
    k = F.col(key) if isinstance(key, str) else key
    return F.min_by(k, F.struct(k["id"].isNull(), k["id"], k["text"]))


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each row key in ``keys`` (a column ``row_key``, without repeats)."""
    key, place = unused_name(docs, "row_key"), unused_name(docs, "row_place")
    found = docs.withColumn(key, row_key()).join(keys.select(F.col("row_key").alias(key)), key, "left_semi")
    repeats = Window.partitionBy(key).orderBy(key)
    return found.withColumn(place, F.row_number().over(repeats)).where(F.col(place) == 1).select(*docs.columns)


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row key is not in ``keys`` (a column ``row_key``)."""
    key = unused_name(docs, "row_key")
    return (docs.withColumn(key, row_key()).join(keys.select(F.col("row_key").alias(key)), key, "left_anti")
            .select(*docs.columns))


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``folder`` and read it back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def encoded_texts(column: pa.Array) -> list[bytes]:
    """The values of an Arrow string column as UTF-8 bytes; null becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]
