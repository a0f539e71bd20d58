import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.plans import car_prices
from sylvan.sources.tables import read_table, stream_directory
from sylvan.sources.workspace import new_run_dir
from sylvan.streaming.prices import codes_from_sums, latest_model, latest_sums, price_model_stream


def test_streamed_model_equals_a_full_fit_after_restarts(spark, sf001):
    folder = new_run_dir(spark, "test")
    listings = read_table(spark, sf001, "car_listings")
    # One fuel leads at first and is overtaken later, so its code changes for the rows that came before.
    early = F.when(F.col("fuel") == "Petrol", 0).otherwise(F.pmod(F.xxhash64("listing_id", "loaded_at"), F.lit(3)))
    parts = listings.withColumn("part", early).persist()
    stream = None
    for part in (2, 0, 1):
        some = parts.where(F.col("part") == part).drop("part")
        some.unionByName(parts.where("part = 2").drop("part").limit(50)).coalesce(2).write.mode("append").parquet(f"{folder}/in")
        stream = price_model_stream(stream_directory(spark, f"{folder}/in", listings.schema, 1), f"{folder}/table", f"{folder}/checkpoint")
        stream.awaitTermination()
    got = {r.term: r.value for r in latest_model(spark, f"{folder}/table").collect()}
    want = {r.term: r.value for r in car_prices.price_elastic_net(spark, sf001).collect()}
    assert got.keys() == want.keys()
    np.testing.assert_allclose([got[t] for t in want], list(want.values()), rtol=1e-6)
    codes = codes_from_sums(latest_sums(spark, f"{folder}/table"))
    assert {tuple(r) for r in codes.collect()} == {tuple(r) for r in car_prices.category_frequency_index(spark, sf001).collect()}
    first = spark.read.parquet(f"{folder}/table/model/batch_id=0").collect()
    assert dict(first) != pytest.approx(want)
