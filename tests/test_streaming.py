"""Streaming jobs: any batch boundaries, stops and restarts give the batch result."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from sylvan.operators import listings as lst
from sylvan.plans import diagnoses as dg, leaf_images as li
from sylvan.sources.tables import read_table, stream_directory
from sylvan.streaming import diagnoses as sd, images as si, listings as sl
from tests.oracle import rows_of_spark


def _drop_files(df, folder, order_col, parts, start=0):
    """Write ``df`` as ``parts`` files in ``order_col`` order (one file per micro-batch)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)) - 1)
    for p in range(parts):
        chunk = ranked.filter(F.col("_part") == p).drop("_part")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{start + p:03d}"))


def _staged(spark, df, order_col, parts):
    """A source folder holding the first half of the files, and a function adding the rest."""
    root = tempfile.mkdtemp(prefix="run-")
    staging = os.path.join(root, "staging")
    _drop_files(df, staging, order_col, parts)
    src = os.path.join(root, "source")
    os.makedirs(src)
    names = sorted(os.listdir(staging))
    half = len(names) // 2

    def move(selected):
        for n in selected:
            for f in os.listdir(os.path.join(staging, n)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(staging, n, f), os.path.join(src, f"{n}-{f}"))

    move(names[:half])
    return root, src, lambda: move(names[half:])


def _run_twice(start_query, add_rest):
    q = start_query()
    q.awaitTermination()
    add_rest()
    q = start_query()
    q.awaitTermination()


def test_listing_stream_dedupe_survives_restart(spark, sf0001):
    listings = read_table(spark, sf0001, "car_listings")
    # repeats arriving in a later drop must not come back
    late_copies = listings.orderBy("listing_id").limit(25)
    data = listings.unionByName(late_copies)
    root, src, rest = _staged(spark, data, "loaded_at", 6)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")

    def start():
        return sl.dedupe_stream(stream_directory(spark, src, listings.schema, 1), out, ck)

    _run_twice(start, rest)
    got = spark.read.schema(listings.schema).parquet(out)
    assert rows_of_spark(got) == rows_of_spark(lst.distinct_listings(listings))


def test_listing_stream_upsert_equals_batch_merge(spark, sf0001):
    listings = read_table(spark, sf0001, "car_listings")
    updates = read_table(spark, sf0001, "listing_updates")
    current = lst.current_listings(listings).cache()
    root, src, rest = _staged(spark, updates, "received_at", 5)
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")

    def start():
        return sl.upsert_stream(stream_directory(spark, src, updates.schema, 1), current, table, ck)

    _run_twice(start, rest)
    got = sl.read_upserted(spark, current, table)
    assert rows_of_spark(got) == rows_of_spark(lst.upsert_listings(listings, updates))


def test_image_stream_catalog_survives_restart(spark, sf0001):
    images = read_table(spark, sf0001, "leaf_images")
    root, src, rest = _staged(spark, images, "uploaded_at", 4)
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")

    def start():
        return si.catalog_stream(stream_directory(spark, src, images.schema, 1), table, ck)

    _run_twice(start, rest)
    got = si.read_table_dir(spark, table, "catalog")
    assert rows_of_spark(got) == rows_of_spark(li.image_catalog(spark, sf0001))
    quarantined = si.read_table_dir(spark, table, "quarantine")
    assert rows_of_spark(quarantined) == rows_of_spark(li.invalid_images(spark, sf0001))


def test_upload_diagnosis_survives_restart(spark, sf0001):
    images = read_table(spark, sf0001, "leaf_images")
    root, src, rest = _staged(spark, images.unionByName(images.limit(3)), "uploaded_at", 2)
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")

    def classify(rows):
        return rows.select("id", F.concat(F.lit("width "), F.size("features")).alias("predicted"))

    def start():
        return si.diagnosis_stream(stream_directory(spark, src, images.schema, 1), classify, table, ck)

    _run_twice(start, rest)
    valid = li.valid_catalog(spark, sf0001).select("image_id")
    want = images.dropDuplicates(["image_id"]).join(valid, "image_id").select("image_id", "uploaded_at", F.lit("width 8100").alias("predicted"))
    assert rows_of_spark(si.read_table_dir(spark, table, "diagnoses")) == rows_of_spark(want)
    quarantined = si.read_table_dir(spark, table, "quarantine")
    assert rows_of_spark(quarantined) == rows_of_spark(li.invalid_images(spark, sf0001))


def test_diagnosis_stream_metrics_equal_batch(spark, sf0001):
    diag = read_table(spark, sf0001, "leaf_diagnoses")
    root, src, rest = _staged(spark, diag, "confirmed_at", 6)
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")

    def start():
        return sd.metrics_stream(stream_directory(spark, src, diag.schema, 1), table, ck)

    _run_twice(start, rest)
    got = sd.read_daily(spark, table)
    want = dg.daily_scores(dg.scored_rows(diag))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_replayed_batch_is_not_written_twice(spark):
    from sylvan.streaming.batches import read_batches, write_batch
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(df, root, 0)
    write_batch(df, root, 0)
    write_batch(df, root, 1)
    got = read_batches(spark, root, "x int, batch_id long")
    assert got.count() == 4
