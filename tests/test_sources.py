import os
import struct

import numpy as np
import pytest

from sylvan.operators import images as im
from sylvan.sources import csv_files
from sylvan.sources import images as src
from tests import image_reference as ref


def test_read_csv_infers_types_and_nulls(spark, tmp_path):
    # A small CSV made up for the test: an empty field, NA text and a NaN.
    path = tmp_path / "cars.csv"
    path.write_text("name,year,km_driven,fuel,price.usd\n"
                    "a,2015,100,Petrol,1.5\n"
                    "b,,200,NA,NaN\n"
                    "c,2017,,Diesel,3\n")
    df = csv_files.read_csv(spark, str(path))
    types = dict(df.dtypes)
    assert types == {"name": "string", "year": "int", "km_driven": "int", "fuel": "string",
                     "price.usd": "double"}
    rows = {r.name: r for r in df.collect()}
    assert rows["b"].year is None and rows["b"].fuel == "NA" and rows["c"].km_driven is None
    explicit = csv_files.read_csv(spark, str(path), "name string, year int, km_driven long, fuel string, p double")
    assert explicit.count() == 3
    pdf = csv_files.export_columns(df, ["name", "year"], 2)
    assert list(pdf.columns) == ["name", "year"] and len(pdf) == 2


def _write_bmp(path, pixels: np.ndarray) -> None:
    """24-bit BMP: bottom-up rows of BGR bytes padded to 4 bytes."""
    h, w, _ = pixels.shape
    row = w * 3
    pad = (4 - row % 4) % 4
    body = b"".join(pixels[y].astype(np.uint8).tobytes() + b"\0" * pad for y in range(h - 1, -1, -1))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    with open(path, "wb") as f:
        f.write(header + info + body)


def test_image_directory_source_labels_and_resizes(spark, tmp_path):
    # Images made up for the test, saved as lossless BMP files in class folders.
    rng = np.random.default_rng(5)
    made = {}
    for label, (h, w) in {"Healthy": (70, 90), "Early_Blight": (64, 64), "Late Blight": (40, 100)}.items():
        folder = tmp_path / "Training" / label
        folder.mkdir(parents=True)
        px = rng.integers(0, 256, (h, w, 3))
        _write_bmp(folder / f"{label}_1.bmp", px)
        made[label] = px
    (tmp_path / "Training" / "Healthy" / "Thumbs.db").write_bytes(b"not an image")
    images = src.read_image_dir(spark, str(tmp_path / "Training"))
    cat = {r.label: r for r in src.catalog(images).collect() if r.valid}
    assert set(cat) == set(made)
    assert src.catalog(images).filter("NOT valid").count() == 1
    pixels = im.resize(src.labelled_valid_images(images).select("image_id", "image")).toPandas()
    for label, px in made.items():
        got = pixels[pixels.image_id == cat[label].image_id].sort_values(["y", "x"])
        np.testing.assert_array_equal(got[["b", "g", "r"]].to_numpy().reshape(64, 64, 3),
                                      ref.resize(px.astype(float)))
