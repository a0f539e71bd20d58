"""Planted leaf images: a leaf disc with class-specific spots on a light background.

The pixel table is made up for the test with integer arithmetic over ``range``:
60 images of 64x64, class ``id % 3`` (early blight spots, healthy, late blight
patches).
"""

import pytest
from pyspark.sql import functions as F

from sylvan.operators import images as im

LABELS = ["Early_Blight", "Healthy", "Late_Blight"]


def planted_pixels(spark, n_images=60):
    px = spark.range(n_images * 4096).select(
        (F.col("id") / 4096).cast("long").alias("image_id"),
        ((F.col("id") % 4096) / 64).cast("int").alias("y"),
        (F.col("id") % 64).cast("int").alias("x"))
    i, x, y = F.col("image_id"), F.col("x"), F.col("y")
    leaf = (x - 32) * (x - 32) + (y - 32) * (y - 32) <= (20 + i % 7) * (20 + i % 7)
    spot = (F.when(i % 3 == 0, ((x + i) % 8 < 2) & ((y + i) % 8 < 2))
            .when(i % 3 == 1, F.lit(False))
            .otherwise((x + y + i) % 16 < 5))
    other_g = 150 + (7 * x + 13 * y + 29 * i) % 16
    b = F.when(~leaf, 170).when(spot, 20).otherwise(40)
    g = F.when(~leaf, 150).when(spot, 90).otherwise(other_g)
    r = F.when(~leaf, 175).when(spot, 50).otherwise(60)
    return px.select("image_id", "y", "x", b.cast("int").alias("b"), g.cast("int").alias("g"),
                     r.cast("int").alias("r"))


def test_otsu_keeps_the_leaf(spark):
    px = planted_pixels(spark).repartition(8, "image_id").cache()
    t = {r.image_id: r for r in im.otsu_thresholds(im.with_lab_a(px)).collect()}
    assert (t[0].threshold, t[1].threshold, t[2].threshold) == (101, 81, 101)
    assert (t[0].kept_pixels, t[1].kept_pixels, t[2].kept_pixels) == (1257, 1373, 1517)
    leaf = (px.withColumn("leaf", (F.col("x") - 32) ** 2 + (F.col("y") - 32) ** 2
                          <= (20 + F.col("image_id") % 7) ** 2)
            .groupBy("image_id").agg(F.count_if("leaf").alias("n")))
    for r in leaf.collect():
        assert t[r.image_id].kept_pixels == r.n
