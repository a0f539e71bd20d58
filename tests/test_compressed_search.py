import numpy as np
import pytest
from sylvan.plans.leaf_images import similar_leaf_images
from sylvan.sources.tables import read_table
from sylvan.sources.workspace import new_run_dir


def test_uploads_find_different_scans_in_order(spark, sf0001):
    folder = new_run_dir(spark, "test")
    for table, n in (("leaf_scans", 60), ("leaf_images", 14)):
        read_table(spark, sf0001, table).orderBy("image_id").limit(n).write.parquet(f"{folder}/{table}.parquet")
    rows = similar_leaf_images(spark, folder).toPandas()
    assert (rows.groupby("image_id")["rank"].apply(list).map(lambda r: sorted(r) == [1, 2, 3, 4, 5])).all()
    assert rows.duplicated(["image_id", "neighbour_id"]).sum() == 0
    assert rows.sort_values(["image_id", "rank"]).groupby("image_id").distance.apply(lambda d: d.is_monotonic_increasing).all()
