import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.operators import images as im
from sylvan.plans import leaf_images as li
from sylvan.sources import images as src
from tests import image_reference as ref
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", [
    (li.image_catalog, li.CATALOG_SQL),
    (li.invalid_images, li.INVALID_SQL),
    (li.class_samples, li.CLASS_SAMPLES_SQL),
    (li.class_balance, li.CLASS_BALANCE_SQL),
    (li.image_size_profile, li.SIZE_PROFILE_SQL),
    (li.duplicate_images, li.DUPLICATES_SQL),
    (li.label_codes, li.LABEL_CODES_SQL),
    (li.image_split_exact, li.SPLIT_SQL),
    (li.image_folds, li.FOLDS_SQL),
    (li.split_leakage, li.LEAKAGE_SQL),
])
def test_image_queries_match_reference_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def _image_rows(spark, rows):
    schema = ("image_id long, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,"
              "data:binary>")
    return spark.createDataFrame(rows, schema)


def _made_up_images():
    # Small images made up for the test: colour, grey, alpha, an undecodable
    # file and one with a short pixel buffer.
    rng = np.random.default_rng(7)
    colour = rng.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    grey = rng.integers(0, 256, (70, 40, 1), dtype=np.uint8)
    alpha = rng.integers(0, 256, (20, 20, 4), dtype=np.uint8)
    return [
        (1, ("file:///t/Training/Healthy/a.jpg", 9, 13, 3, 16, colour.tobytes())),
        (2, ("file:///t/Training/Early%20Blight/b.jpg", 70, 40, 1, 0, grey.tobytes())),
        (3, ("file:///t/Training/Late_Blight/Late_Blight/c.jpg", 20, 20, 4, 24, alpha.tobytes())),
        (4, ("file:///t/Training/Healthy/Thumbs.db", -1, -1, -1, -1, b"")),
        (5, ("file:///t/Training/Healthy/d.jpg", 4, 4, 3, 16, b"\x00" * 10)),
    ]


def test_catalog_validity_and_labels(spark):
    cat = {r.image_id: r for r in src.catalog(_image_rows(spark, _made_up_images())).collect()}
    assert [cat[i].valid for i in range(1, 6)] == [True, True, True, False, False]
    assert cat[2].label == "Early Blight" and cat[3].label == "Late_Blight"
    assert cat[4].file_name == "Thumbs.db"
    reasons = {r.image_id: r.reason for r in _image_rows(spark, _made_up_images())
               .select("image_id", src.invalid_reason(F.col("image")).alias("reason")).collect()}
    assert reasons[4] == "undecoded" and reasons[5] == "size" and reasons[1] is None


def test_resize_lab_and_otsu_match_numpy(spark):
    imgs = _image_rows(spark, _made_up_images()[:3])
    pixels = im.resize(imgs).toPandas()
    a = im.with_lab_a(im.resize(imgs)).toPandas()
    t = {r.image_id: r for r in im.otsu_thresholds(im.with_lab_a(im.resize(imgs))).collect()}
    for image_id, (origin, h, w, c, mode, data) in _made_up_images()[:3]:
        want = ref.resize(ref.decode(h, w, c, data))
        got = pixels[pixels.image_id == image_id].sort_values(["y", "x"])
        assert len(got) == 4096
        np.testing.assert_array_equal(got[["b", "g", "r"]].to_numpy().reshape(64, 64, 3), want)
        want_a = ref.lab_a(want)
        got_a = a[a.image_id == image_id].sort_values(["y", "x"])["a"].to_numpy().reshape(64, 64)
        np.testing.assert_array_equal(got_a, want_a)
        assert t[image_id].threshold == ref.otsu(want_a)
        assert t[image_id].kept_pixels == int((want_a <= ref.otsu(want_a)).sum())


def test_constant_image_gets_threshold_zero(spark):
    flat = bytes([120, 200, 90]) * 64 * 64
    imgs = _image_rows(spark, [(9, ("file:///t/x/Healthy/f.jpg", 64, 64, 3, 16, flat))])
    r = im.otsu_thresholds(im.with_lab_a(im.resize(imgs))).first()
    assert r.threshold == 0
    feats = im.hog(im.remove_background(im.resize(imgs))).first()
    assert len(feats.features) == im.HOG_LEN and max(feats.features) == 0.0


def test_hog_matches_numpy_on_real_images(spark, sf001):
    imgs = li._images(spark, sf001)
    valid = imgs.filter(src.is_valid(F.col("image"))).orderBy("image_id").limit(3)
    masked = im.remove_background(im.resize(valid)).cache()
    feats = {r.image_id: np.array(r.features) for r in im.hog(masked).collect()}
    px = masked.toPandas()
    for image_id, got in feats.items():
        p = px[px.image_id == image_id].sort_values(["y", "x"])
        img = p[["b", "g", "r"]].to_numpy().reshape(64, 64, 3)
        want = ref.hog(img)
        assert got.shape == (8100,)
        np.testing.assert_allclose(got, want, atol=1e-9)


def test_compact_hog_preserves_dot_products(spark, sf001):
    imgs = li._images(spark, sf001).filter(src.is_valid(F.col("image"))).orderBy("image_id").limit(4)
    masked = im.remove_background(im.resize(imgs))
    ids = masked.select("image_id").distinct()
    blocks = im.block_histograms(im.gradients(masked), im.hog_weight_table(spark)).cache()
    full = {r.image_id: np.array(r.features) for r in im.hog_layout(blocks, ids).collect()}
    compact = {r.image_id: np.array(r.features) for r in im.hog_compact(blocks, ids).collect()}
    keys = sorted(full)
    assert all(len(compact[k]) == im.COMPACT_LEN for k in keys)
    for i in keys:
        for j in keys:
            assert np.dot(compact[i], compact[j]) == pytest.approx(np.dot(full[i], full[j]), rel=1e-9)


def test_every_valid_image_gets_a_feature_row(spark, sf001):
    feats = li.hog_features(spark, sf001)
    assert feats.count() == li.valid_catalog(spark, sf001).count()
    assert feats.select(F.min(F.size("features"))).first()[0] == 8100


def test_packed_image_holds_masked_pixels(spark, sf001):
    packed = li.background_removed_images(spark, sf001).orderBy("image_id").first()
    masked = li.masked_pixels(spark, sf001).filter(F.col("image_id") == packed.image_id).toPandas()
    arr = np.frombuffer(packed.data, dtype=np.uint8).reshape(64, 64, 3)
    m = masked.sort_values(["y", "x"])[["b", "g", "r"]].to_numpy().reshape(64, 64, 3)
    np.testing.assert_array_equal(arr, m)


def test_votes_for_blocks_are_not_rows(spark, capsys):
    grad = spark.createDataFrame([(1, 0, 0, 2.0, 0, 1, 0.25), (2, 9, 9, 0.0, 8, 0, 0.5)],
                                 "image_id long, y int, x int, mag double, bin0 int, bin1 int, frac double")
    blocks = im.block_histograms(grad, im.hog_weight_table(spark))
    blocks.explain()
    assert "Generate" not in capsys.readouterr().out
    filled = {(r.image_id, r.block): [i for i, v in enumerate(r.h) if v] for r in blocks.collect() if any(r.h)}
    assert filled == {(1, 0): [0, 1]}


def test_features_match_the_pixel_steps_without_pixel_rows(spark, capsys):
    # The made-up images are noise, so every step has something to do.
    imgs = _image_rows(spark, _made_up_images())
    valid = imgs.filter(src.is_valid(F.col("image")))
    blocks = im.block_histograms(im.gradients(im.remove_background(im.resize(valid))), im.hog_weight_table(spark))
    for compact, layout in ((False, im.hog_layout), (True, im.hog_compact)):
        found = li.image_features(imgs, compact)
        found.explain()
        assert "Generate" not in capsys.readouterr().out
        got, want = ({r.image_id: r.features for r in rows.collect()} for rows in (found, layout(blocks)))
        assert got.keys() == want.keys() == {1, 2, 3}
        for image_id, features in want.items():
            np.testing.assert_allclose(got[image_id], features, atol=1e-12)
