import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from sylvan.operators import encoding, regression
from sylvan.plans import car_csv, car_prices


def _frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(10, 3, n)
    x2 = rng.normal(-5, 1, n) + 0.3 * x1
    x3 = np.full(n, 2.0)                 # constant feature
    y = 4.0 + 2.5 * x1 - 7.0 * x2 + rng.normal(0, 2, n)
    rows = [(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x1, x2, x3, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")


@pytest.mark.parametrize("reg,alpha", [(0.3, 0.8), (2.0, 0.5), (0.0, 0.0)])
def test_elastic_net_matches_spark_solver(spark, reg, alpha):
    df = _frame(spark)
    ours = regression.fit_elastic_net(df, ["x1", "x2", "x3"], "y", reg, alpha)
    vec = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="f").transform(df)
    lr = LinearRegression(featuresCol="f", labelCol="y", regParam=reg, elasticNetParam=alpha,
                          maxIter=1000, tol=1e-12).fit(vec)
    assert ours.intercept == pytest.approx(lr.intercept, rel=1e-6, abs=1e-6)
    np.testing.assert_allclose(ours.coefficients, lr.coefficients.toArray(), rtol=1e-6, atol=1e-8)
    assert ours.coefficients[2] == 0.0


def test_one_feature_closed_form_and_zeroing_penalty(spark):
    df = _frame(spark)
    m = regression.compute_moments(df, ["x1"], "y")[None]
    sx, sy = math.sqrt(m.cov[0, 0]), math.sqrt(m.cov[1, 1])
    for reg in (0.3, 50.0):
        c = m.cov[0, 1] / sx
        w = np.sign(c) * max(abs(c) - reg * 0.8, 0) / (1 + reg * 0.2 / sy)
        got = regression.solve_elastic_net(m, reg, 0.8)
        assert got.coefficients[0] == pytest.approx(w / sx, rel=1e-10, abs=1e-12)
    big = regression.solve_elastic_net(m, 1e6, 0.8)
    assert big.coefficients[0] == 0.0 and big.intercept == pytest.approx(m.mean[1])


def test_combined_fold_moments_equal_direct_moments(spark):
    df = _frame(spark).withColumn("g", (F.monotonically_increasing_id() % 3).cast("int"))
    parts = regression.compute_moments(df, ["x1", "x2"], "y", "g")
    merged = regression.combine(list(parts.values()))
    direct = regression.compute_moments(df, ["x1", "x2"], "y")[None]
    assert merged.n == direct.n
    np.testing.assert_allclose(merged.cov, direct.cov, rtol=1e-9)


def test_tied_frequencies_order_by_text(spark):
    df = spark.createDataFrame([(v,) for v in "b b a a c c c z".split()], "c string")
    codes = {r.value: r.code for r in encoding.fit_frequency_codes(df, ["c"]).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2, "z": 3}


def test_unseen_values_get_the_keep_code(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    codes = encoding.fit_frequency_codes(df, ["c"])
    new = spark.createDataFrame([("a",), ("zz",), (None,)], "c string")
    out = {r.c: (r.c_index, r.unseen) for r in encoding.apply_codes(new, codes, ["c"], unseen="keep").collect()}
    assert out == {"a": (0.0, False), "zz": (2.0, True), None: (2.0, True)}


def test_price_model_errors_and_trend(spark, sf001):
    err = {r.split: r for r in car_prices.car_price_errors(spark, sf001).collect()}
    assert set(err) == {"train", "test"}
    for r in err.values():
        assert r.rmse == pytest.approx(math.sqrt(r.mse)) and r.mae <= r.rmse
    trend = car_prices.price_prediction_trend(spark, sf001).first()
    assert trend.n == err["test"].n and trend.slope is not None


def test_cross_validation_folds_cover_train_rows(spark, sf001):
    cv = car_prices.price_cross_validation(spark, sf001).orderBy("fold").collect()
    assert [r.fold for r in cv] == list(range(10))
    n_train = car_prices.car_price_errors(spark, sf001).filter("split = 'train'").first().n
    assert sum(r.n_held for r in cv) == n_train
    assert all(r.n_fit + r.n_held == n_train for r in cv)
    assert max(r.n_held for r in cv) - min(r.n_held for r in cv) <= 1


def test_csv_reingest_adds_no_rows(spark, sf0001, tmp_path):
    parsed = car_csv.parse_car_lines(car_csv.read_lines(spark, sf0001))
    out = str(tmp_path / "ingest")
    car_csv.write_ingest(parsed, out)
    first = (car_csv.read_ingested(spark, out).count(), car_csv.read_ingested(spark, out, "quarantine").count())
    car_csv.write_ingest(car_csv.parse_car_lines(car_csv.read_lines(spark, sf0001)), out)
    second = (car_csv.read_ingested(spark, out).count(), car_csv.read_ingested(spark, out, "quarantine").count())
    assert first == second
    lines = car_csv.read_lines(spark, sf0001)
    data_lines = lines.filter((F.col("line_no") > 1) & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert sum(first) == data_lines


def test_csv_edge_lines(spark):
    # Lines made up for the test: quoting, a doubled quote, an unclosed quote,
    # a byte-order mark, a carriage return and bad numbers.
    rows = [("f", 1, "\ufeffname,year,selling_price,km_driven,fuel,seller_type,transmission,owner"),
            ("f", 2, '"A, ""B""",2015,100,5,Petrol,Dealer,Manual,First Owner\r'),
            ("f", 3, ",,,,,,,"),
            ("f", 4, '"open,2015,100,5,Petrol,Dealer,Manual,First Owner'),
            ("f", 5, "X,2015.0,100,5,Petrol,Dealer,Manual,First Owner"),
            ("f", 6, "X,2015,99999999999999999999,5,NA,Dealer,Manual,First Owner"),
            ("f", 7, ""),
            ("f", 8, "X,2015,100,5,NA,Dealer,Manual"),
            ("f", 9, "X,-3,100,5,NA,Dealer,Manual,First Owner")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = car_csv.parse_car_lines(lines)
    valid = {r.line_no: r for r in parsed.valid.collect()}
    bad = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert set(valid) == {2, 3, 9} and set(bad) == {4, 5, 6, 8}
    assert valid[2].name == 'A, "B"' and valid[2].owner == "First Owner" and valid[2].year == 2015
    assert valid[3].name is None and valid[3].year is None
    assert valid[9].year == -3 and valid[9].fuel == "NA"
    inferred = {r.column_name: r.inferred_type for r in car_csv.infer_line_schema(lines).collect()}
    assert inferred["year"] == "double" and inferred["fuel"] == "string" and inferred["km_driven"] == "int"
    assert inferred["selling_price"] == "double" or inferred["selling_price"] == "bigint"


def test_backtest_fits_each_month_on_the_months_before(spark, sf001):
    p = car_prices.build_pipeline(car_prices._listings(spark, sf001))
    months = {r.month: r for r in car_prices.price_backtest(spark, sf001).collect()}
    rows = [(r.loaded_at.date().replace(day=1), list(r.features), r.selling_price) for r in p.rows.collect()]
    at = sorted(months)[len(months) // 2]
    train = spark.createDataFrame([(*x, float(y)) for m, x, y in rows if m < at], [*car_prices.FEATURES, "selling_price"])
    model = regression.fit_elastic_net(train, car_prices.FEATURES, "selling_price", car_prices.REG_PARAM, car_prices.ELASTIC_NET_PARAM)
    errors = [abs(y - model.intercept - sum(a * b for a, b in zip(model.coefficients, x))) for m, x, y in rows if m == at]
    assert (months[at].n_train, months[at].n_test) == (train.count(), len(errors))
    assert months[at].mae == pytest.approx(sum(errors) / len(errors), rel=1e-6)
