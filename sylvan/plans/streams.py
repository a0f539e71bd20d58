"""Streaming jobs run over a table directory until every file present has been read.

Each run gets its own output and checkpoint folders under the session's
checkpoint root; pointing a job at an existing checkpoint resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylvan.operators import listings as lst
from sylvan.plans import leaf_models
from sylvan.sources.tables import read_table, stream_table
from sylvan.sources.workspace import new_run_dir
from sylvan.streaming import diagnoses as sd, images as si, listings as sl, prices as sp, profiles


def listing_stream_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct listing row once, ingested as a stream."""
    run = new_run_dir(spark, "listing_stream_dedupe")
    q = sl.dedupe_stream(stream_table(spark, base_dir, "car_listings"), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(read_table(spark, base_dir, "car_listings").schema).parquet(f"{run}/table")


def listing_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed applied as a stream to the current listings."""
    run = new_run_dir(spark, "listing_stream_upsert")
    # Every batch joins the snapshot, so it is worked out once.
    lst.current_listings(read_table(spark, base_dir, "car_listings")).write.parquet(f"{run}/snapshot")
    current = spark.read.parquet(f"{run}/snapshot")
    q = sl.upsert_stream(stream_table(spark, base_dir, "listing_updates"), current, f"{run}/table",
                         f"{run}/checkpoint")
    q.awaitTermination()
    return sl.read_upserted(spark, current, f"{run}/table")


def listing_drop_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and distinct counts of every drop of listings, and distinct values up to each drop."""
    run = new_run_dir(spark, "listing_drop_profile")
    q = profiles.summary_stream(stream_table(spark, base_dir, "car_listings"), "source_file", f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return profiles.read_profile(spark, f"{run}/table").withColumnRenamed("drop", "source_file")


def price_model_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the price model after all listings have streamed in."""
    run = new_run_dir(spark, "price_model_stream")
    q = sp.price_model_stream(stream_table(spark, base_dir, "car_listings"), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return sp.latest_model(spark, f"{run}/table")


def image_stream_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image catalogue built from a stream of uploads (invalid ones also quarantined)."""
    run = new_run_dir(spark, "image_stream_catalog")
    q = si.catalog_stream(stream_table(spark, base_dir, "leaf_images"), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return si.read_table_dir(spark, f"{run}/table", "catalog")


def image_stream_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled HOG rows built from a stream of uploads."""
    run = new_run_dir(spark, "image_stream_features")
    q = si.features_stream(stream_table(spark, base_dir, "leaf_images"), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return si.read_table_dir(spark, f"{run}/table", "features")


def leaf_upload_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnose uploaded photographs with a classifier fitted on the labelled scans."""
    run = new_run_dir(spark, "leaf_upload_diagnosis")
    classify = leaf_models.photo_classifier(leaf_models.leaf_vectors(spark, base_dir, "leaf_scans"))
    q = si.diagnosis_stream(stream_table(spark, base_dir, "leaf_images"), classify, f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return si.read_table_dir(spark, f"{run}/table", "diagnoses")


def diagnosis_stream_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily scores per model version, kept up to date as diagnoses stream in."""
    run = new_run_dir(spark, "diagnosis_stream_metrics")
    q = sd.metrics_stream(stream_table(spark, base_dir, "leaf_diagnoses"), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return sd.read_daily(spark, f"{run}/table")
