"""Readers for the Parquet tables the jobs work on.

Every job takes the directory that holds the tables as an argument; nothing
here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as a file stream.

    A table that is a folder is watched for new part files.  The file source can't
    watch a single file, so for one it watches ``base_dir`` and keeps only that name.
    """
    path, schema = table_path(base_dir, name), read_table(spark, base_dir, name).schema
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(hadoop_path).isDirectory():
        return stream_directory(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(base_dir)


def stream_directory(spark: SparkSession, directory: str, schema,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file dropped into ``directory`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)
