import pytest
from pyspark.sql import functions as F

from sylvan.operators import listings as lst
from sylvan.plans import listings as pl
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", [
    (pl.listing_current, pl.CURRENT_SQL),
    (pl.listing_preview, pl.PREVIEW_SQL),
    (pl.listing_null_counts, pl.NULL_COUNTS_SQL),
    (pl.listing_profile, pl.PROFILE_SQL),
    (pl.listing_complete_rows, pl.COMPLETE_ROWS_SQL),
    (pl.repeated_listing_rows, pl.REPEATED_ROWS_SQL),
    (pl.listing_upsert, pl.UPSERT_SQL),
])
def test_listing_queries_match_reference_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def test_current_tie_break_prefers_price_then_source(spark):
    rows = [
        (1, 100, "a", "2024-01-01 00:00:00"),
        (1, None, "z", "2024-01-01 00:00:00"),
        (1, 50, "b", "2024-01-01 00:00:00"),
        (2, 10, "a", "2023-01-01 00:00:00"),
        (2, 10, "a", "2024-01-01 00:00:00"),
        (3, None, "a", "2024-01-01 00:00:00"),
        (3, None, "b", "2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "listing_id long, selling_price long, source_file string, t string") \
        .withColumn("loaded_at", F.to_timestamp("t")).drop("t")
    got = {r.listing_id: (r.selling_price, r.source_file) for r in lst.current_listings(df).collect()}
    assert got == {1: (100, "a"), 2: (10, "a"), 3: (None, "b")}


def _updates(spark, rows):
    return spark.createDataFrame(
        rows, "update_id long, listing_id long, op string, selling_price long, km_driven long, c string") \
        .withColumn("changed_at", F.to_timestamp("c")).drop("c")


def _base(spark):
    return spark.createDataFrame(
        [(1, 100, 1000, "f1", "2024-01-01 00:00:00"), (2, 200, 2000, "f1", "2024-01-01 00:00:00"),
         (3, 300, 3000, "f2", "2024-01-01 00:00:00")],
        "listing_id long, selling_price long, km_driven long, source_file string, t string") \
        .withColumn("loaded_at", F.to_timestamp("t")).drop("t")


def test_upsert_applies_in_event_order_whatever_the_arrival(spark):
    ups = _updates(spark, [
        (12, 1, "update", 150, None, "2024-02-02 00:00:00"),
        (11, 1, "update", 120, 1100, "2024-02-01 00:00:00"),
        (11, 1, "update", 120, 1100, "2024-02-01 00:00:00"),   # arrives twice
        (13, 1, "update", None, 1300, "2024-02-02 00:00:00"),  # same changed_at, higher id
        (21, 2, "update", 250, None, "2024-02-01 00:00:00"),
        (22, 2, "delete", None, None, "2024-02-03 00:00:00"),
        (23, 2, "update", 260, None, "2024-02-04 00:00:00"),
        (99, 9, "update", 1, 1, "2024-02-01 00:00:00"),        # unknown listing
    ])
    out = {r.listing_id: (r.selling_price, r.km_driven, str(r.last_changed_at))
           for r in lst.upsert_listings(_base(spark), ups).collect()}
    assert out == {1: (150, 1300, "2024-02-02 00:00:00"), 3: (300, 3000, "None")}


def test_upsert_is_idempotent(spark):
    ups = _updates(spark, [(11, 1, "update", 120, None, "2024-02-01 00:00:00"),
                           (22, 2, "delete", None, None, "2024-02-03 00:00:00")])
    once = lst.upsert_listings(_base(spark), ups)
    twice = lst.upsert_listings(once.drop("last_changed_at"), ups)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_null_counts_keep_names_and_order(spark):
    df = spark.createDataFrame([(None, "NA", 0), (1, "", None)], "a int, `b.c` string, d int")
    r = lst.null_counts(df)
    assert r.columns == ["a", "b.c", "d"]
    assert tuple(r.first()) == (1, 0, 1)


def test_profile_counts_columns_apart(spark, capsys):
    rows = spark.createDataFrame([(1, "a", 0.5), (1, None, -0.0), (2, " a", 0.0), (None, None, None)], "n int, `t.x` string, d double")
    profile = lst.column_profile(rows)
    profile.explain()
    assert "Expand" not in capsys.readouterr().out
    assert [tuple(r) for r in profile.orderBy("position").collect()] == [
        (1, "n", "int", True, 1, 2), (2, "t.x", "string", True, 2, 2), (3, "d", "double", True, 1, 2)]
    assert [(r.null_count, r.distinct_count) for r in lst.column_profile(rows.limit(0)).collect()] == [(0, 0)] * 3
