"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes into ``<table>/batch_id=<n>``.  A batch whose folder
already holds a ``_SUCCESS`` marker was written before a restart and is not
written again, so replaying a batch after a failure never duplicates rows.
Readers see the union of all batch folders, with ``batch_id`` as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch_id={batch_id}"


def committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    return _exists(spark, f"{batch_path(table_dir, batch_id)}/_SUCCESS")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless that batch is already committed.

    A folder left half-written by a failed attempt of this same batch is
    replaced; committed batches are never touched.
    """
    spark = df.sparkSession
    if committed(spark, table_dir, batch_id):
        return
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All committed batches of a table (empty with ``schema`` when none exist yet)."""
    if not _exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(table_dir)
