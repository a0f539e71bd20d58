import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from sylvan.operators.metrics import ClassificationScoreEvaluator
from sylvan.operators.stages import BackgroundRemover
from sylvan.plans import car_prices
from sylvan.plans.listings import merged_listings
from sylvan.sources.tables import read_table
from sylvan.sources.workspace import new_run_dir


def test_saved_price_pipeline_predicts_the_same_in_a_new_session(spark, sf001):
    rows = car_prices.model_rows(read_table(spark, sf001, "car_listings")).persist()
    folder = new_run_dir(spark, "test")
    estimator = car_prices.price_pipeline()
    estimator.save(f"{folder}/estimator")
    fitted = Pipeline.load(f"{folder}/estimator").fit(rows)
    fitted.save(f"{folder}/fitted")

    direct = car_prices.build_pipeline(read_table(spark, sf001, "car_listings"))
    assert fitted.stages[1].model.coefficients == pytest.approx(direct.model.coefficients, rel=1e-9)
    mine = {r.listing_id: r.prediction for r in fitted.transform(rows).select("listing_id", "prediction").collect()}

    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    loaded = PipelineModel.read().session(other).load(f"{folder}/fitted")
    odd = rows.limit(1).withColumn("fuel", F.lit("never seen")).union(rows.limit(1).withColumn("year", F.lit(None).cast("int")))
    assert {r.listing_id: r.prediction for r in loaded.transform(rows).select("listing_id", "prediction").collect()} == mine
    priced = [r.prediction for r in loaded.transform(odd).collect()]
    assert sorted(p is None for p in priced) == [False, True]


def test_stock_valuation_adds_up(spark, sf001):
    valued = {r.dealer_id: r for r in car_prices.dealer_stock_valuation(spark, sf001).collect()}
    pipeline = car_prices.build_pipeline(read_table(spark, sf001, "car_listings"))
    stock = merged_listings(spark, sf001).toPandas()
    codes = pipeline.codes.toPandas()
    expected = pipeline.model.intercept + 0 * stock.year.astype(float)
    for name, weight in zip(car_prices.FEATURES, pipeline.model.coefficients):
        column = name.removesuffix("_index")
        if column == name:
            values = stock[name].astype(float)
        else:
            known = codes[codes.column_name == column].set_index("value").code
            values = stock[column].map(known).fillna(len(known))
        expected += weight * values
    stock["expected"] = expected.where(stock.selling_price.notna())
    stock["asking"] = stock.selling_price.where(expected.notna())
    groups = stock.dropna(subset="dealer_id").groupby("dealer_id")
    assert len(valued) == len(groups)
    for dealer, group in groups:
        row, priced = valued[int(dealer)], int(group.expected.notna().sum())
        assert (row.listings, row.priced) == (len(group), priced)
        if priced:
            assert row.asking_total == int(group.asking.sum()) and row.expected_total == pytest.approx(group.expected.sum(), rel=1e-9)
        else:
            assert row.asking_total is None and row.expected_total is None


def test_other_stages_survive_saving(spark):
    folder = new_run_dir(spark, "test")
    ClassificationScoreEvaluator("kappa", predicted="guess").save(f"{folder}/evaluator")
    rows = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("b", "b")], "actual string, guess string")
    loaded = ClassificationScoreEvaluator.load(f"{folder}/evaluator")
    assert loaded.evaluate(rows) == pytest.approx(0.5) and loaded.isLargerBetter()
    BackgroundRemover().save(f"{folder}/remover")
    pixels = spark.createDataFrame([(1, 0, x, 20 * x, 200 - 20 * x, 20) for x in range(8)], "image_id long, y int, x int, b int, g int, r int")
    kept = BackgroundRemover.load(f"{folder}/remover").transform(pixels)
    assert 0 < kept.where("kept").count() < 8
