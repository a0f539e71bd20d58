"""CSV files with a header line, read by Spark's CSV source.

``read_csv`` infers column types (one extra pass over the files) unless an
explicit schema is given, which production ingest should always do.  An empty
field is null; the text ``NA`` stays text and makes its column a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "false")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def export_columns(df: DataFrame, columns: list[str], limit: int):
    """Hand a bounded, aligned set of result columns to the client as one pandas frame."""
    return df.select(*[F.col(c) for c in columns]).limit(limit).toPandas()
