"""Image collections: Spark's image source and the catalogue of decoded rows.

An image row is ``image struct<origin, height, width, nChannels, mode, data>``
as Spark's ``image`` data source yields it: row-major pixels in BGR(A) order.
The class label is the name of the folder holding the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.text import path_segment, percent_decode


def read_image_dir(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under ``path`` as an image row, undecodable ones included.

    ``image_id`` is a 64-bit hash of the origin URI, stable across runs.
    """
    reader = (spark.read.format("image").option("recursiveFileLookup", "true")
              .option("dropInvalid", "false"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.xxhash64("image.origin").alias("image_id"), "image")


def is_valid(image: Column) -> Column:
    """Decoded, 1, 3 or 4 channels, and exactly height*width*nChannels bytes."""
    h, w, c = image["height"], image["width"], image["nChannels"]
    return (F.coalesce((h > 0) & (w > 0) & c.isin(1, 3, 4)
                       & (F.octet_length(image["data"]).cast("long")
                          == h.cast("long") * w.cast("long") * c.cast("long")), F.lit(False)))


def invalid_reason(image: Column) -> Column:
    h, w, c = image["height"], image["width"], image["nChannels"]
    return (F.when(~F.coalesce((h > 0) & (w > 0), F.lit(False)), F.lit("undecoded"))
            .when(~F.coalesce(c.isin(1, 3, 4), F.lit(False)), F.lit("channels"))
            .when(~is_valid(image), F.lit("size")))


def image_partitions(spark: SparkSession) -> int:
    """Partitions for per-image work: the shuffle setting, at least the core count."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def distinct_images(images: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per image id (rows sharing an id are copies), hash-partitioned by id.

    The explicit partition count keeps adaptive execution from folding a
    table of few but heavy rows into one task.  Every later per-image step is
    keyed by ``image_id``, so the pixel work that follows needs no further
    exchange.
    """
    n = partitions or image_partitions(images.sparkSession)
    return images.repartition(n, "image_id").dropDuplicates(["image_id"])


def catalog(images: DataFrame) -> DataFrame:
    """File name, label, size, channels and validity of every image; no pixel data."""
    origin = F.col("image.origin")
    return images.select(
        "image_id", origin.alias("origin"),
        percent_decode(path_segment(origin, 1)).alias("file_name"),
        percent_decode(path_segment(origin, 2)).alias("label"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        is_valid(F.col("image")).alias("valid"))


def labelled_valid_images(images: DataFrame) -> DataFrame:
    """Valid images with their label, pixel data kept for decoding steps."""
    return (images.filter(is_valid(F.col("image")))
            .select("image_id", percent_decode(path_segment(F.col("image.origin"), 2)).alias("label"),
                    "image"))
