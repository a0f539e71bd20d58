"""Streaming catalogue, HOG features and diagnoses of uploaded leaf images.

Images are de-duplicated by ``image_id`` in streaming state (rows sharing an
id are copies), so an image repeated in a later batch adds nothing.  Each
micro-batch then writes its catalogue rows, quarantines invalid images and,
for the feature stream, appends labelled HOG rows - all through idempotent
batch folders, so a restart from the checkpoint changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sylvan.sources import images as src
from sylvan.streaming.batches import read_batches, write_batch

CATALOG_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("origin", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()), T.StructField("valid", T.BooleanType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("origin", T.StringType()),
    T.StructField("reason", T.StringType())])
FEATURE_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("label", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType()))])

DIAGNOSIS_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("predicted", T.StringType())])


def quarantined(images: DataFrame) -> DataFrame:
    """Images that can't be used, with the reason."""
    return images.filter(~src.is_valid(F.col("image"))).select(
        "image_id", F.col("image.origin").alias("origin"), src.invalid_reason(F.col("image")).alias("reason"))


def catalog_stream(stream: DataFrame, table_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Catalogue and quarantine tables from a stream of image rows."""
    unique = stream.select("image_id", "image").dropDuplicates(["image_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(src.catalog(batch), f"{table_dir}/catalog", batch_id)
        write_batch(quarantined(batch), f"{table_dir}/quarantine", batch_id)
        batch.unpersist()

    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def features_stream(stream: DataFrame, table_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Labelled HOG feature rows from a stream of image rows."""
    from sylvan.plans.leaf_images import image_features

    unique = stream.select("image_id", "image").dropDuplicates(["image_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(image_features(src.distinct_images(batch)), f"{table_dir}/features", batch_id)
        batch.unpersist()

    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def diagnosis_stream(stream: DataFrame, classify: Callable[[DataFrame], DataFrame], table_dir: str, checkpoint: str,
                     trigger_once: bool = True) -> StreamingQuery:
    """Diagnoses of uploaded photographs; unusable ones go to a quarantine table.

    ``classify`` maps HOG rows ``(id, features)`` to ``(id, predicted)``.  To resume a stopped job, pass the
    same classifier again.
    """
    from sylvan.plans.leaf_images import image_features

    unique = stream.select("image_id", "uploaded_at", "image").dropDuplicates(["image_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(quarantined(batch), f"{table_dir}/quarantine", batch_id)
        features = image_features(src.distinct_images(batch.select("image_id", "image"))).persist()
        found = classify(features.select(F.col("image_id").alias("id"), "features")).withColumnRenamed("id", "image_id")
        write_batch(batch.select("image_id", "uploaded_at").join(found, "image_id"), f"{table_dir}/diagnoses", batch_id)
        features.unpersist()
        batch.unpersist()

    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table_dir(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    schema = {"catalog": CATALOG_SCHEMA, "quarantine": QUARANTINE_SCHEMA, "features": FEATURE_SCHEMA,
              "diagnoses": DIAGNOSIS_SCHEMA}[name]
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return read_batches(spark, f"{table_dir}/{name}", full).select(*[f.name for f in schema.fields])
