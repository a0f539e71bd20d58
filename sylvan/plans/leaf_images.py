"""Leaf photograph jobs: catalogue, quarantine, splits, pixels and HOG features.

Images come as decoded rows (Spark's image-source layout) keyed by
``image_id``.  Rows sharing an id are copies and are collapsed first; that
shuffle also places each image's rows in one partition for all per-image work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.operators import compressed_search, encoding, images as im, pictures as px, splits
from sylvan.sources import images as src
from sylvan.sources.tables import read_table
from sylvan.sources.workspace import new_run_dir


def _images(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.distinct_images(read_table(spark, base_dir, "leaf_images").select("image_id", "image"))


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    # The catalogue never needs pixel bytes: validity only needs their length.
    imgs = read_table(spark, base_dir, "leaf_images").select("image_id", "image")
    return src.catalog(imgs).dropDuplicates(["image_id"])


def image_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every image with file name, class label, size, channels and validity."""
    return _catalog(spark, base_dir)


def invalid_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images that cannot be used as colour images, with a reason."""
    imgs = read_table(spark, base_dir, "leaf_images").select("image_id", "image")
    bad = imgs.filter(~src.is_valid(F.col("image")))
    return (bad.select("image_id", F.col("image.origin").alias("origin"),
                       src.invalid_reason(F.col("image")).alias("reason"))
            .dropDuplicates(["image_id"]))


def valid_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return _catalog(spark, base_dir).filter(F.col("valid"))


def class_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """One example per class: the valid image with the smallest origin."""
    v = valid_catalog(spark, base_dir)
    best = v.groupBy("label").agg(F.min(F.struct("origin", "image_id", "height", "width")).alias("s"))
    return best.select("label", "s.image_id", "s.origin", "s.height", "s.width")


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid images per label and their share of all valid images."""
    counts = valid_catalog(spark, base_dir).groupBy("label").agg(F.count(F.lit(1)).alias("images"))
    return counts.withColumn("share", F.col("images") / F.sum("images").over(Window.partitionBy()))


def image_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images and valid images per stored height, width and channel count."""
    return (_catalog(spark, base_dir).groupBy("height", "width", "n_channels")
            .agg(F.count(F.lit(1)).alias("images"), F.count_if("valid").alias("valid_images")))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid images whose pixels are byte-for-byte identical to another's.

    Images are told apart by size and a SHA-256 digest computed where the bytes are read, so no pixel data crosses
    a shuffle.  A group is a minimum and a count, added up before the shuffle: a common blank image fills no task.
    """
    imgs = read_table(spark, base_dir, "leaf_images").select("image_id", "image")
    keys = ["h", "w", "c", "digest"]
    keyed = (imgs.filter(src.is_valid(F.col("image")))
             .select("image_id", F.col("image.height").alias("h"), F.col("image.width").alias("w"),
                     F.col("image.nChannels").alias("c"), F.sha2(F.col("image.data"), 256).alias("digest"))
             .dropDuplicates(["image_id"]))
    groups = (keyed.groupBy(*keys).agg(F.min("image_id").alias("group_id"), F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
    grouped = keyed.join(groups, keys).select("image_id", "group_id", "copies")
    labels = valid_catalog(spark, base_dir).select("image_id", "label")
    return grouped.join(labels, "image_id").select("image_id", "group_id", "copies", "label")


def duplicate_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_groups(spark, base_dir)


def label_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labels of valid images coded in sorted order from 0."""
    return encoding.fit_sorted_codes(valid_catalog(spark, base_dir), "label").select("label", "code", F.col("rows").alias("images"))


def image_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid images with label, ``h`` and an exact 30 percent test split."""
    v = valid_catalog(spark, base_dir).select("image_id", "label")
    return splits.exact_split(v, "image_id").select("image_id", "label", "h", "split")


def image_split_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return image_split(spark, base_dir)


def image_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten stratified folds and ten plain folds over the train images."""
    train = image_split(spark, base_dir).filter(F.col("split") == "train")
    strat = splits.assign_folds(train, "image_id", 10, label_col="label", out="fold")
    both = splits.assign_folds(strat, "image_id", 10, label_col=None, out="fold_plain")
    return both.select("image_id", "label", "fold", "fold_plain")


def split_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate groups with members on both sides of the train-test split."""
    d = duplicate_groups(spark, base_dir)
    s = image_split(spark, base_dir).select("image_id", "split")
    j = d.join(s, "image_id")
    g = j.groupBy("group_id").agg(
        F.count_if(F.col("split") == "train").alias("train_images"),
        F.count_if(F.col("split") == "test").alias("test_images"),
        (F.count_distinct("label") == 1).alias("labels_agree"))
    return g.filter((F.col("train_images") > 0) & (F.col("test_images") > 0))


# ---------------------------------------------------------------- pixel work

def resized_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    imgs = _images(spark, base_dir).filter(src.is_valid(F.col("image")))
    return im.resize(imgs)


def resize_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid image resized to 64x64, one row per pixel."""
    return resized_pixels(spark, base_dir)


def lab_a_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab ``a`` of every resized pixel."""
    return im.with_lab_a(resized_pixels(spark, base_dir)).select("image_id", "y", "x", "a")


def otsu_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Otsu threshold on ``a`` and kept pixel count per valid image."""
    return im.otsu_thresholds(im.with_lab_a(resized_pixels(spark, base_dir)))


def masked_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resized pixels with the background (a above the threshold) set to zero."""
    return im.remove_background(resized_pixels(spark, base_dir))


def background_removed_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """One packed 64x64 BGR image per valid image, background removed, with its label."""
    packed = im.pack(masked_pixels(spark, base_dir))
    labels = valid_catalog(spark, base_dir).select("image_id", "label")
    return packed.join(labels, "image_id").select("image_id", "label", "height", "width", "n_channels", "data")


def mask_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, min and max share of kept leaf pixels per label."""
    t = otsu_thresholds(spark, base_dir)
    labels = valid_catalog(spark, base_dir).select("image_id", "label")
    share = F.col("kept_pixels") / float(im.SIZE * im.SIZE)
    return (t.join(labels, "image_id").groupBy("label")
            .agg(F.count(F.lit(1)).alias("images"), F.avg(share).alias("mean_kept_share"),
                 F.min(share).alias("min_kept_share"), F.max(share).alias("max_kept_share")))


def image_features(images: DataFrame, compact: bool = False) -> DataFrame:
    """Labelled HOG rows ``(image_id, label, features)`` from distinct image rows.

    Invalid images are dropped.  Resizing, background removal and HOG keep one row per image.
    """
    valid = src.labelled_valid_images(images).where("image_id is not null")
    return px.describe(px.resize(valid), compact)


def hog_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """8,100 HOG features of each background-removed 64x64 image."""
    return image_features(_images(spark, base_dir))


def compact_hog_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """1,764 distinct HOG block values per image, scaled to keep dot products."""
    return image_features(_images(spark, base_dir), compact=True)


def write_feature_table(features: DataFrame, path: str) -> None:
    features.write.mode("errorifexists").parquet(path)


def leaf_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode, validate, label, resize, mask and describe every image; write the table."""
    out = new_run_dir(spark, "leaf_feature_table")
    write_feature_table(image_features(_images(spark, base_dir)), out)
    return spark.read.parquet(out)


def similar_leaf_images(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The labelled scans most like each uploaded photograph, looked up in a saved index of short codes.

    Every 9 values of a scan's features, the gradient histogram of one cell, become one byte.  The compact features keep all distances.
    """
    out = new_run_dir(spark, "similar_leaf_images")
    for table in ("leaf_scans", "leaf_images"):
        images = src.distinct_images(read_table(spark, base_dir, table).select("image_id", "image"))
        write_feature_table(image_features(images, compact=True), f"{out}/{table}")
    scans = spark.read.parquet(f"{out}/leaf_scans").withColumnRenamed("image_id", "id")
    uploads = spark.read.parquet(f"{out}/leaf_images").withColumnRenamed("image_id", "qid")
    compressed_search.build_index(scans, part_width=im.BINS, entries=64).save(f"{out}/index")
    found = compressed_search.CompressedIndex.load(spark, f"{out}/index").nearest(uploads, scans, k)
    return (found.join(scans.select(F.col("id").alias("nid"), "label"), "nid")
            .select(F.col("qid").alias("image_id"), "rank", F.col("nid").alias("neighbour_id"), "label", "distance"))


def feature_shape_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows and width overall (split null) and per split."""
    feats = image_features(_images(spark, base_dir)).select("image_id", F.size("features").alias("w"))
    s = image_split(spark, base_dir).select("image_id", "split")
    j = feats.join(s, "image_id")
    shape = j.rollup("split").agg(F.count(F.lit(1)).alias("rows"), F.max("w").cast("int").alias("width"))
    wanted = spark.createDataFrame([("train",), ("test",), (None,)], "split string")
    return (wanted.join(shape, wanted["split"].eqNullSafe(shape["split"]), "left")
            .select(wanted["split"], F.coalesce(shape["rows"], F.lit(0)).alias("rows"),
                    F.when(F.coalesce(shape["rows"], F.lit(0)) > 0, shape["width"]).alias("width")))


_CATALOG_CTE = """
WITH imgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM leaf_images)
              WHERE rn = 1),
cat AS (
  SELECT image_id, image.origin AS origin,
         url_decode(string_split(image.origin, '/')[-1]) AS file_name,
         url_decode(string_split(image.origin, '/')[-2]) AS label,
         image.height AS height, image.width AS width, image.nChannels AS n_channels,
         coalesce(image.height > 0 AND image.width > 0 AND image.nChannels IN (1, 3, 4)
                  AND octet_length(image.data) = image.height::BIGINT * image.width * image.nChannels,
                  false) AS valid,
         image.data AS data
  FROM imgs)"""

CATALOG_SQL = _CATALOG_CTE + """
SELECT image_id, origin, file_name, label, height, width, n_channels, valid FROM cat"""

INVALID_SQL = _CATALOG_CTE + """
SELECT image_id, origin,
       CASE WHEN NOT coalesce(height > 0 AND width > 0, false) THEN 'undecoded'
            WHEN NOT coalesce(n_channels IN (1, 3, 4), false) THEN 'channels'
            ELSE 'size' END AS reason
FROM cat WHERE NOT valid"""

CLASS_SAMPLES_SQL = _CATALOG_CTE + """
SELECT label, arg_min(image_id, (origin, image_id)) AS image_id, min(origin) AS origin,
       arg_min(height, (origin, image_id)) AS height, arg_min(width, (origin, image_id)) AS width
FROM cat WHERE valid GROUP BY label"""

CLASS_BALANCE_SQL = _CATALOG_CTE + """
SELECT label, count(*)::BIGINT AS images, count(*) / sum(count(*)) OVER () AS share
FROM cat WHERE valid GROUP BY label"""

SIZE_PROFILE_SQL = _CATALOG_CTE + """
SELECT height, width, n_channels, count(*)::BIGINT AS images, count(*) FILTER (WHERE valid)::BIGINT AS valid_images
FROM cat GROUP BY ALL"""

DUPLICATES_SQL = _CATALOG_CTE + """,
g AS (SELECT image_id, label,
             min(image_id) OVER (PARTITION BY height, width, n_channels, data) AS group_id,
             count(*) OVER (PARTITION BY height, width, n_channels, data) AS copies
      FROM cat WHERE valid)
SELECT image_id, group_id, copies::BIGINT AS copies, label FROM g WHERE copies > 1"""

LABEL_CODES_SQL = _CATALOG_CTE + """
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS code, count(*)::BIGINT AS images
FROM cat WHERE valid GROUP BY label"""

_SPLIT_CTE = _CATALOG_CTE + """,
hv AS (SELECT image_id, label, ('0x' || substr(md5('42:' || image_id), 1, 8))::BIGINT AS h FROM cat WHERE valid),
ranked AS (SELECT *, row_number() OVER (ORDER BY h, image_id) AS rk, count(*) OVER () AS n FROM hv),
sp AS (SELECT image_id, label, h, CASE WHEN rk <= (3 * n + 9) // 10 THEN 'test' ELSE 'train' END AS split
       FROM ranked)"""

SPLIT_SQL = _SPLIT_CTE + "\nSELECT image_id, label, h, split FROM sp"

FOLDS_SQL = _SPLIT_CTE + """
SELECT image_id, label,
       ((row_number() OVER (PARTITION BY label ORDER BY h, image_id) - 1) % 10)::INTEGER AS fold,
       ((row_number() OVER (ORDER BY h, image_id) - 1) % 10)::INTEGER AS fold_plain
FROM sp WHERE split = 'train'"""

LEAKAGE_SQL = _SPLIT_CTE + """,
g AS (SELECT image_id, label, min(image_id) OVER (PARTITION BY height, width, n_channels, data) AS group_id,
             count(*) OVER (PARTITION BY height, width, n_channels, data) AS copies
      FROM cat WHERE valid)
SELECT group_id, count(*) FILTER (WHERE split = 'train')::BIGINT AS train_images,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS test_images,
       count(DISTINCT g.label) = 1 AS labels_agree
FROM g JOIN sp USING (image_id) WHERE copies > 1
GROUP BY group_id
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0"""
