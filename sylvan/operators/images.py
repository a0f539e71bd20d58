"""Per-image pixel operators as relational plans keyed by ``image_id``.

The working representation is a pixel table ``(image_id, y, x, b, g, r)`` with
4,096 rows per 64x64 image.  Callers hash-partition images by ``image_id``
before resizing; every later aggregate, window and join is keyed by
``image_id`` too, so Spark satisfies them within those partitions and no pixel
row is shuffled again.

Steps: bilinear resize, the CIE Lab ``a`` channel, Otsu thresholding of ``a``,
background masking, packing back into image rows, and histogram-of-oriented-
gradient (HOG) features.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.session import ship_package

SIZE = 64

# HOG settings: 32x32 window, 16x16 block, 8-pixel block and window stride,
# 8x8 cell, 9 orientation bins, Gaussian block weighting with sigma 4,
# L2-Hys block normalisation with clipping at 0.2.
WIN = 32
BLOCK = 16
STRIDE = 8
CELL = 8
BINS = 9
WIN_SIGMA = 4.0
L2HYS_CLIP = 0.2
BLOCKS_PER_AXIS = (SIZE - BLOCK) // STRIDE + 1            # 7
WINDOWS_PER_AXIS = (SIZE - WIN) // STRIDE + 1             # 5
BLOCKS_PER_WIN_AXIS = (WIN - BLOCK) // STRIDE + 1         # 3
CELLS_PER_BLOCK_AXIS = BLOCK // CELL                      # 2
BLOCK_LEN = CELLS_PER_BLOCK_AXIS ** 2 * BINS              # 36
WINDOW_LEN = BLOCKS_PER_WIN_AXIS ** 2 * BLOCK_LEN         # 324
HOG_LEN = WINDOWS_PER_AXIS ** 2 * WINDOW_LEN              # 8100
COMPACT_LEN = BLOCKS_PER_AXIS ** 2 * BLOCK_LEN            # 1764


def _byte(data: Column, offset: Column) -> Column:
    """Unsigned value of the byte at zero-based ``offset`` of a binary column."""
    return F.conv(F.hex(F.substring(data, offset + 1, 1)), 16, 10).cast("int")


def resize(images: DataFrame, size: int = SIZE) -> DataFrame:
    """Bilinear resize to ``size`` x ``size`` BGR pixels, ignoring aspect ratio.

    The source coordinate of output column x is ``(x + 0.5) * W / size - 0.5``
    clamped to the image; grey images repeat their one channel and an alpha
    channel is ignored.  The explode of output positions and the projection
    that reads source bytes are fused by whole-stage code generation, so the
    source bytes are referenced, not copied, for the 4,096 output rows.
    """
    img = F.col("image")
    h, w, c = img["height"], img["width"], img["nChannels"]
    data = img["data"]
    p = F.col("_p")
    y, x = (p / size).cast("int"), p % size

    def axis(pos: Column, length: Column):
        u = (pos.cast("double") + 0.5) * length.cast("double") / size - 0.5
        u = F.least(F.greatest(u, F.lit(0.0)), (length - 1).cast("double"))
        p0 = F.floor(u).cast("int")
        p1 = F.least(p0 + 1, length - 1)
        return p0, p1, u - p0

    y0, y1, fy = axis(y, h)
    x0, x1, fx = axis(x, w)
    chans = []
    for name, k in (("b", 0), ("g", 1), ("r", 2)):
        ch = F.when(c == 1, F.lit(0)).otherwise(F.lit(k))

        def at(yy, xx):
            return _byte(data, (yy * w + xx) * c + ch)

        v = ((1 - fy) * ((1 - fx) * at(y0, x0) + fx * at(y0, x1))
             + fy * ((1 - fx) * at(y1, x0) + fx * at(y1, x1)))
        chans.append(F.floor(v + 0.5).cast("int").alias(name))
    exploded = images.select("image_id", "image", F.explode(F.sequence(F.lit(0), F.lit(size * size - 1))).alias("_p"))
    return exploded.select("image_id", y.alias("y"), x.alias("x"), *chans)


def _linear(c: Column) -> Column:
    v = c.cast("double") / 255.0
    return F.when(v <= 0.04045, v / 12.92).otherwise(F.pow((v + 0.055) / 1.055, 2.4))


def _f(t: Column) -> Column:
    return F.when(t > 0.008856, F.cbrt(t)).otherwise(7.787 * t + 16.0 / 116.0)


def lab_a(b: Column, g: Column, r: Column) -> Column:
    """Green-to-red ``a`` of CIE Lab (D65), on the 0-255 scale of 8-bit images."""
    R, G, B = _linear(r), _linear(g), _linear(b)
    X = (0.412453 * R + 0.357580 * G + 0.180423 * B) / 0.950456
    Y = 0.212671 * R + 0.715160 * G + 0.072169 * B
    a = F.floor(500.0 * (_f(X) - _f(Y)) + 128.5)
    return F.least(F.greatest(a, F.lit(0)), F.lit(255)).cast("int")


def with_lab_a(pixels: DataFrame) -> DataFrame:
    return pixels.withColumn("a", lab_a(F.col("b"), F.col("g"), F.col("r")))


def _histogram_thresholds(pixels_a: DataFrame) -> DataFrame:
    """Otsu threshold per image from its histogram of ``a`` (at most 256 rows).

    Running sums over the histogram ordered by ``a`` give ``n0`` and ``s0`` for
    every candidate ``t``; the criterion ``(s*n0 - s0*n)^2 / (n0*(n - n0))`` is
    evaluated in double precision and the lowest ``t`` reaching the maximum
    wins.  With one distinct value there is no candidate and the threshold is 0.
    """
    hist = pixels_a.groupBy("image_id", "a").agg(F.count(F.lit(1)).alias("cnt"))
    upto = Window.partitionBy("image_id").orderBy("a").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("image_id")
    cnt, a = F.col("cnt").cast("double"), F.col("a").cast("double")
    h = (hist.withColumn("n0", F.sum(cnt).over(upto)).withColumn("s0", F.sum(cnt * a).over(upto))
         .withColumn("n", F.sum(cnt).over(whole)).withColumn("s", F.sum(cnt * a).over(whole)))
    n0, s0, n, s = F.col("n0"), F.col("s0"), F.col("n"), F.col("s")
    crit = F.when(n0 < n, F.pow(s * n0 - s0 * n, 2) / (n0 * (n - n0)))
    best = (h.groupBy("image_id")
            .agg(F.max(F.struct(crit.alias("c"), (-F.col("a")).alias("neg_a"))).alias("b"),
                 F.collect_list(F.struct("a", "cnt")).alias("hist")))
    threshold = F.when(F.col("b.c").isNull(), F.lit(0)).otherwise(-F.col("b.neg_a")).cast("int")
    best = best.withColumn("threshold", threshold)
    kept = F.aggregate("hist", F.lit(0).cast("long"),
                       lambda acc, e: acc + F.when(e["a"] <= F.col("threshold"), e["cnt"]).otherwise(0))
    return best.select("image_id", "threshold", kept.cast("int").alias("kept_pixels"))


def _otsu_columns(pixels_a: DataFrame) -> DataFrame:
    """Add ``threshold`` to every pixel row with windows over the image's own rows.

    A RANGE frame ordered by ``a`` gives, at each pixel, ``n0`` and ``s0`` for
    ``t = a``; the criterion ``(s*n0 - s0*n)^2 / (n0*(n - n0))`` is evaluated in
    double precision and the lowest ``t`` reaching the maximum wins.  With one
    distinct value there is no candidate and the threshold is 0.  All windows
    share the ``image_id`` partitioning, so the pixel rows are sorted once per
    image and never joined back.
    """
    upto = Window.partitionBy("image_id").orderBy("a").rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("image_id")
    a = F.col("a").cast("double")
    df = (pixels_a.withColumn("_n0", F.count(F.lit(1)).over(upto).cast("double"))
          .withColumn("_s0", F.sum(a).over(upto))
          .withColumn("_n", F.count(F.lit(1)).over(whole).cast("double"))
          .withColumn("_s", F.sum(a).over(whole)))
    n0, s0, n, s = F.col("_n0"), F.col("_s0"), F.col("_n"), F.col("_s")
    crit = F.when(n0 < n, F.pow(s * n0 - s0 * n, 2) / (n0 * (n - n0)))
    best = F.max(F.struct(crit.alias("c"), (-F.col("a")).alias("neg_a"))).over(whole)
    df = df.withColumn("_best", best)
    threshold = F.when(F.col("_best.c").isNull(), F.lit(0)).otherwise(-F.col("_best.neg_a"))
    return df.withColumn("threshold", threshold.cast("int")).drop("_n0", "_s0", "_n", "_s", "_best")


def otsu_thresholds(pixels_a: DataFrame) -> DataFrame:
    """Otsu threshold of ``a`` per image and how many pixels it keeps."""
    return _histogram_thresholds(pixels_a)


def mask(pixels_t: DataFrame) -> DataFrame:
    """Keep pixels with ``a <= threshold`` and black out the rest."""
    kept = F.col("a") <= F.col("threshold")
    return pixels_t.select("image_id", "y", "x",
                           *[F.when(kept, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("b", "g", "r")],
                           kept.alias("kept"))


def remove_background(pixels: DataFrame) -> DataFrame:
    """Lab ``a``, Otsu threshold and mask in sequence; returns masked pixels with ``kept``."""
    return mask(_otsu_columns(with_lab_a(pixels)))


def pack(pixels: DataFrame, size: int = SIZE) -> DataFrame:
    """Pack a pixel table back into one BGR image row per image.

    Pixels of one image (a bounded group) are ordered by position and turned
    into ``size*size*3`` bytes via a hex string.
    """
    hexed = F.concat(*[F.lpad(F.hex(F.col(c)), 2, "0") for c in ("b", "g", "r")])
    g = pixels.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct((F.col("y") * size + F.col("x")).alias("p"),
                                             hexed.alias("v")))).alias("px"))
    data = F.unhex(F.array_join(F.transform("px", lambda e: e["v"]), ""))
    return g.select("image_id", F.lit(size).alias("height"), F.lit(size).alias("width"),
                    F.lit(3).alias("n_channels"), data.alias("data"))


def _cell_weights() -> list[tuple[int, int, int, int, float]]:
    """``(y, x, block, cell, weight)``: Gaussian block weight ``exp(-((i-8)^2 + (j-8)^2) / (2 sigma^2))``
    times the linear share of each of the block's 2x2 cells."""
    rows = []
    for y in range(SIZE):
        for x in range(SIZE):
            for byi in range(BLOCKS_PER_AXIS):
                i = y - byi * STRIDE
                if not 0 <= i < BLOCK:
                    continue
                for bxi in range(BLOCKS_PER_AXIS):
                    j = x - bxi * STRIDE
                    if not 0 <= j < BLOCK:
                        continue
                    gauss = math.exp(-((i - BLOCK / 2) ** 2 + (j - BLOCK / 2) ** 2) / (2 * WIN_SIGMA ** 2))
                    ty = (i + 0.5) / CELL - 0.5
                    tx = (j + 0.5) / CELL - 0.5
                    for cy in range(CELLS_PER_BLOCK_AXIS):
                        wy = max(0.0, 1.0 - abs(ty - cy))
                        for cx in range(CELLS_PER_BLOCK_AXIS):
                            wx = max(0.0, 1.0 - abs(tx - cx))
                            if wy * wx > 0:
                                cell = cx * CELLS_PER_BLOCK_AXIS + cy   # cells column by column
                                rows.append((y, x, byi * BLOCKS_PER_AXIS + bxi, cell, gauss * wy * wx))
    return rows


def hog_weight_table(spark: SparkSession) -> DataFrame:
    """For each pixel of a 64x64 image: its blocks, cells and interpolation weights.

    The table depends only on the geometry (at most 64*64*16 rows), so broadcasting it is safe.
    """
    return spark.createDataFrame(_cell_weights(), "y int, x int, block int, cell int, weight double")


def _shares(w: pd.DataFrame) -> np.ndarray:
    shares = np.zeros((BLOCKS_PER_AXIS ** 2 * CELLS_PER_BLOCK_AXIS ** 2, SIZE * SIZE))
    shares[w["block"] * CELLS_PER_BLOCK_AXIS ** 2 + w["cell"], w["y"] * SIZE + w["x"]] = w["weight"]
    return shares


def cell_shares() -> np.ndarray:
    """The weight table as a matrix: cells of all blocks by pixels."""
    return _shares(pd.DataFrame(_cell_weights(), columns=["y", "x", "block", "cell", "weight"]))


def normalised_blocks(h: np.ndarray) -> np.ndarray:
    """L2-Hys: each block, the last axis, divided by its norm, clipped and divided again."""
    h = np.minimum(h / (np.linalg.norm(h, axis=-1, keepdims=True) + 0.1 * BLOCK_LEN), L2HYS_CLIP)
    return h / (np.linalg.norm(h, axis=-1, keepdims=True) + 1e-3)


def gradients(pixels: DataFrame) -> DataFrame:
    """Per pixel: magnitude and the two orientation bins with their shares.

    Central differences per channel, zero across the image border; the channel
    with the largest magnitude is kept (ties R, then G, then B).  The unsigned
    angle is spread linearly over the two nearest of 9 bins.
    """
    row = Window.partitionBy("image_id", "y").orderBy("x")
    col = Window.partitionBy("image_id", "x").orderBy("y")
    p = pixels.select("image_id", "y", "x", "b", "g", "r")
    # All row-window columns first, then all column-window columns: two sorts in all.
    inner_x = (F.col("x") > 0) & (F.col("x") < SIZE - 1)
    inner_y = (F.col("y") > 0) & (F.col("y") < SIZE - 1)
    p = p.select("*", *[F.when(inner_x, F.lead(c).over(row) - F.lag(c).over(row)).otherwise(0).alias(f"dx_{c}")
                        for c in ("r", "g", "b")])
    p = p.select("*", *[F.when(inner_y, F.lead(c).over(col) - F.lag(c).over(col)).otherwise(0).alias(f"dy_{c}")
                        for c in ("r", "g", "b")])
    m2 = {c: F.col(f"dx_{c}") * F.col(f"dx_{c}") + F.col(f"dy_{c}") * F.col(f"dy_{c}") for c in ("r", "g", "b")}
    pick_r = (m2["r"] >= m2["g"]) & (m2["r"] >= m2["b"])
    pick_g = ~pick_r & (m2["g"] >= m2["b"])
    dx = F.when(pick_r, F.col("dx_r")).when(pick_g, F.col("dx_g")).otherwise(F.col("dx_b")).cast("double")
    dy = F.when(pick_r, F.col("dy_r")).when(pick_g, F.col("dy_g")).otherwise(F.col("dy_b")).cast("double")
    theta = F.atan2(dy, dx)
    theta = F.when(theta < 0, theta + math.pi).otherwise(theta)
    theta = F.when(theta >= math.pi, theta - math.pi).otherwise(theta)
    u = theta * (BINS / math.pi) - 0.5
    lo = F.floor(u)
    frac = u - lo
    mag = F.sqrt(dx * dx + dy * dy)
    return p.select("image_id", "y", "x", mag.alias("mag"),
                    F.pmod(lo.cast("int"), F.lit(BINS)).alias("bin0"),
                    F.pmod(lo.cast("int") + 1, F.lit(BINS)).alias("bin1"),
                    frac.alias("frac"))


def block_histograms(grad: DataFrame, weights: DataFrame) -> DataFrame:
    """L2-Hys normalised 36-value histogram of each of the 49 blocks of every image.

    Each image's votes, a table of pixels by bins, are multiplied by the weights of pixels in cells, so no vote is a row.
    A block's values are divided by ``norm + 0.1 * 36``, clipped at 0.2 and divided by ``norm + 0.001`` of the clipped values.
    """
    ship_package(grad.sparkSession)
    shares = _shares(weights.toPandas())

    def describe(pixels: pa.Table) -> pa.Table:
        place, mag, frac, *bins = (pixels[c].to_numpy() for c in ("place", "mag", "frac", "bin0", "bin1"))
        votes = sum(np.bincount(place * BINS + b, mag * share, SIZE * SIZE * BINS) for b, share in zip(bins, (1 - frac, frac), strict=True))
        h = normalised_blocks((shares @ votes.reshape(-1, BINS)).reshape(-1, BLOCK_LEN))
        image_id = pixels["image_id"].take(np.zeros(len(h), np.int64))
        return pa.table([image_id, np.arange(len(h), dtype=np.int32), pa.array(list(h), pa.list_(pa.float64()))], ["image_id", "block", "h"])

    id_type = grad.schema["image_id"].dataType.simpleString()
    return (grad.select("image_id", (F.col("y") * SIZE + F.col("x")).alias("place"), "mag", "frac", "bin0", "bin1")
            .groupBy("image_id").applyInArrow(describe, f"image_id {id_type}, block int, h array<double>"))


def _image_blocks(blocks: DataFrame, image_ids: DataFrame | None = None) -> DataFrame:
    """All 49 block histograms per image as an array (zeros for empty blocks).

    ``image_ids`` lists every image that must get a row; an image without any
    gradient (a constant or fully masked image) has no block rows of its own.
    """
    g = blocks.groupBy("image_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "h"))).alias("bm"))
    if image_ids is not None:
        g = image_ids.select("image_id").join(g, "image_id", "left")
    zeros = F.array_repeat(F.lit(0.0), BLOCK_LEN)
    return g.withColumn("bl", F.transform(F.sequence(F.lit(0), F.lit(BLOCKS_PER_AXIS ** 2 - 1)),
                                          lambda b: F.coalesce(F.element_at(F.col("bm"), b), zeros))).drop("bm")


def hog_layout(blocks: DataFrame, image_ids: DataFrame | None = None) -> DataFrame:
    """The 8,100-wide descriptor per image.

    Windows slide by 8 and are emitted row by row; within a window, blocks go
    column by column, then the 36 block values (cells column by column, then bins).
    """
    img = _image_blocks(blocks, image_ids)
    order = F.array(*[F.lit(b + 1) for b in layout_blocks()])
    # The outer transform has one element, so the blocks are made once and not for each of the 225 slots.
    picked = F.transform(F.array("bl"), lambda blocks: F.flatten(F.transform(order, lambda b: F.element_at(blocks, b))))
    return img.select("image_id", picked[0].alias("features"))


def layout_blocks() -> list[int]:
    """Block index (row-major over the 7x7 blocks) of each of the 225 slots of the descriptor.

    Windows slide by 8 and go row by row; inside a window, blocks go column by column.
    """
    per = BLOCKS_PER_WIN_AXIS
    out = []
    for wy in range(WINDOWS_PER_AXIS):
        for wx in range(WINDOWS_PER_AXIS):
            for bxi in range(per):
                for byi in range(per):
                    out.append((wy + byi) * BLOCKS_PER_AXIS + wx + bxi)
    return out


def block_repeats(index: int) -> int:
    """How many windows contain block ``index`` along one axis (1, 2, 3, 3, 3, 2, 1)."""
    lo = max(0, index - (BLOCKS_PER_WIN_AXIS - 1))
    hi = min(index, WINDOWS_PER_AXIS - 1)
    return hi - lo + 1


def block_scales() -> list[float]:
    """The square root of the number of windows that hold each block."""
    return [math.sqrt(block_repeats(b // BLOCKS_PER_AXIS) * block_repeats(b % BLOCKS_PER_AXIS)) for b in range(BLOCKS_PER_AXIS ** 2)]


def hog_compact(blocks: DataFrame, image_ids: DataFrame | None = None) -> DataFrame:
    """The 1,764 distinct block values per image, row-major blocks.

    Each block is scaled by the square root of the number of windows holding
    it, so dot products (and Euclidean distances) equal those of the 8,100-wide
    layout.
    """
    scales = F.array(*[F.lit(s) for s in block_scales()])
    img = _image_blocks(blocks, image_ids)
    flat = F.flatten(F.transform(F.col("bl"), lambda arr, b: F.transform(arr, lambda v: v * F.element_at(scales, b + 1))))
    return img.select("image_id", flat.alias("features"))


def hog(pixels: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """8,100 HOG features per image of a 64x64 pixel table."""
    spark = spark or pixels.sparkSession
    ids = pixels.select("image_id").distinct()
    return hog_layout(block_histograms(gradients(pixels), hog_weight_table(spark)), ids)
