import pytest
from pyspark.sql import functions as F

from sylvan.functions.hashing import row_hash
from sylvan.operators import splits


def test_row_hash_matches_md5_prefix(spark):
    import hashlib
    got = spark.range(5).select("id", row_hash("id").alias("h")).collect()
    for r in got:
        assert r.h == int(hashlib.md5(f"42:{r.id}".encode()).hexdigest()[:8], 16)


@pytest.mark.parametrize("n", [0, 1, 7, 10, 1234])
def test_exact_split_has_ceiling_test_rows_whatever_the_partitioning(spark, n):
    df = spark.range(n).withColumnRenamed("id", "rid")
    a = splits.exact_split(df, "rid")
    b = splits.exact_split(df.repartition(13), "rid")
    assert a.filter(F.col("split") == "test").count() == (3 * n + 9) // 10
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_folds_balanced_within_label_and_small_classes(spark):
    df = spark.range(203).select(F.col("id").alias("rid"),
                                 F.when(F.col("id") < 6, "rare").otherwise("common").alias("label"))
    df = splits.with_hash(df, "rid")
    f = splits.assign_folds(df, "rid", 10, label_col="label")
    sizes = f.groupBy("label", "fold").count().collect()
    by_label = {}
    for r in sizes:
        by_label.setdefault(r.label, []).append(r["count"])
    assert max(by_label["common"]) - min(by_label["common"]) <= 1
    assert len(by_label["rare"]) == 6
    plain = splits.assign_folds(df, "rid", 10)
    counts = [r["count"] for r in plain.groupBy("fold").count().collect()]
    assert max(counts) - min(counts) <= 1 and sum(counts) == 203


def test_weighted_split_keeps_versions_together(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "listing_id long, v int")
    s = {(r.listing_id, r.split) for r in splits.weighted_split(df, "listing_id").collect()}
    assert len({lid for lid, _ in s}) == len(s)
