"""Used-car price model: how well do age, mileage and four categories predict price?

The job mirrors a classic tabular workflow: profile the listings, code the
categories by frequency, assemble six numeric features, split 70/30 by a hash
of the listing id, fit an elastic net on the train side and report errors.

Model rows are the distinct listing rows whose seven model columns are all
present.  Category codes are fitted once on all model rows and used as plain
numbers, with no one-hot step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.dates import utc_day
from sylvan.operators import encoding, listings as lst, regression, splits, stages
from sylvan.plans.listings import merged_listings
from sylvan.sources.tables import read_table
from sylvan.sources.workspace import new_run_dir

CATEGORIES = ["fuel", "seller_type", "transmission", "owner"]
FEATURES = ["year", "km_driven", "fuel_index", "seller_type_index", "transmission_index", "owner_index"]
TARGET = "selling_price"
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
FOLDS = 10


def model_rows(listings: DataFrame) -> DataFrame:
    """Distinct listing rows with all seven model columns present, and their split."""
    rows = lst.complete_rows(listings.select(*lst.LISTING_KEY, *lst.MODEL_COLUMNS))
    return splits.weighted_split(rows.dropDuplicates(lst.LISTING_KEY), "listing_id")


def fit_codes(rows: DataFrame) -> DataFrame:
    return encoding.fit_frequency_codes(rows, CATEGORIES)


def coded_rows(rows: DataFrame, codes: DataFrame, unseen: str = "error") -> DataFrame:
    """Rows with the four codes and the six-wide ``features`` array."""
    coded = encoding.apply_codes(rows, codes, CATEGORIES, unseen=unseen)
    return coded.withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURES]))


@dataclass
class PricePipeline:
    rows: DataFrame        # model rows with codes, features, h and split
    codes: DataFrame
    model: regression.LinearModel

    def predictions(self, df: DataFrame | None = None) -> DataFrame:
        df = self.rows if df is None else df
        return df.withColumn("prediction", self.model.prediction([F.col(c) for c in FEATURES]))


def build_pipeline(listings: DataFrame, persist: bool = True) -> PricePipeline:
    rows = model_rows(listings)
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    codes = fit_codes(rows)
    if persist:
        codes = codes.persist(StorageLevel.MEMORY_AND_DISK)
    coded = coded_rows(rows, codes)
    if persist:
        coded = coded.persist(StorageLevel.MEMORY_AND_DISK)
    model = regression.fit_elastic_net(coded.filter(F.col("split") == "train"), FEATURES, TARGET,
                                       REG_PARAM, ELASTIC_NET_PARAM)
    return PricePipeline(coded, codes, model)


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "car_listings")


def category_frequency_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code the four categories from 0 by descending frequency over all model rows."""
    return fit_codes(model_rows(_listings(spark, base_dir)))


def listing_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train or test for every distinct listing row, by the listing-id hash."""
    rows = lst.distinct_listings(_listings(spark, base_dir).select(*lst.LISTING_KEY))
    return splits.weighted_split(rows, "listing_id").select("listing_id", "loaded_at", "h", "split")


def listing_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-wide feature vector, target and split per model row."""
    rows = model_rows(_listings(spark, base_dir))
    coded = coded_rows(rows, fit_codes(rows))
    return coded.select("listing_id", "loaded_at", "features", "selling_price", "split")


def price_dataset_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and feature width overall (split null) and per split."""
    v = listing_feature_vectors(spark, base_dir)
    shape = (v.rollup("split").agg(F.count(F.lit(1)).alias("rows"),
                                   F.min(F.size("features")).cast("int").alias("min_width"),
                                   F.max(F.size("features")).cast("int").alias("max_width")))
    wanted = v.sparkSession.createDataFrame([("train",), ("test",), (None,)], "split string")
    return (wanted.join(shape, wanted["split"].eqNullSafe(shape["split"]), "left")
            .select(wanted["split"], F.coalesce(shape["rows"], F.lit(0)).alias("rows"),
                    "min_width", "max_width"))


def coefficient_table(spark: SparkSession, model: regression.LinearModel) -> DataFrame:
    terms = [("intercept", model.intercept)] + list(zip(FEATURES, model.coefficients))
    return spark.createDataFrame(terms, "term string, value double")


def price_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and six coefficients of the elastic net fitted on train rows."""
    return coefficient_table(spark, build_pipeline(_listings(spark, base_dir)).model)


def price_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted selling price for every test row."""
    p = build_pipeline(_listings(spark, base_dir))
    return (p.predictions().filter(F.col("split") == "test")
            .select("listing_id", "loaded_at", "selling_price", "prediction"))


def _trend(pred: DataFrame) -> DataFrame:
    return regression.trend_line(pred.filter(F.col("split") == "test"), "prediction", TARGET)


def price_prediction_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of actual on predicted price over the test rows."""
    return _trend(build_pipeline(_listings(spark, base_dir)).predictions())


def price_errors_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test errors per fuel value as stored."""
    pred = build_pipeline(_listings(spark, base_dir)).predictions()
    e = F.col(TARGET).cast("double") - F.col("prediction")
    return pred.groupBy("split", "fuel").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("mean_error"))


def _errors(pred: DataFrame) -> DataFrame:
    return pred.groupBy("split").agg(*regression.error_aggregates(TARGET, "prediction"))


def price_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-fold cross-validation of the elastic net over the train rows.

    Fold moments come from one grouped aggregate; each fold's model is solved
    from the other nine folds' merged moments, and all held-out errors are
    scored in one more pass with a per-fold prediction expression.
    """
    p = build_pipeline(_listings(spark, base_dir))
    train = p.rows.filter(F.col("split") == "train")
    folded = splits.exact_rank(train, ["h", "listing_id", "loaded_at"]).withColumn(
        "fold", ((F.col("rank") - 1) % FOLDS).cast("int"))
    folded = folded.persist(StorageLevel.MEMORY_AND_DISK)
    per_fold = regression.compute_moments(folded, FEATURES, TARGET, "fold")
    models, counts = {}, {}
    total = sum(m.n for m in per_fold.values())
    for f in range(FOLDS):
        rest = regression.combine([m for g, m in per_fold.items() if g != f])
        models[f] = regression.solve_elastic_net(rest, REG_PARAM, ELASTIC_NET_PARAM) if rest.n else None
        counts[f] = (total - per_fold[f].n) if f in per_fold else total
    pred_expr = None
    for f, m in models.items():
        if m is None:
            continue
        e = m.prediction([F.col(c) for c in FEATURES])
        pred_expr = F.when(F.col("fold") == f, e) if pred_expr is None else pred_expr.when(F.col("fold") == f, e)
    scored = folded.withColumn("prediction", pred_expr if pred_expr is not None else F.lit(None).cast("double"))
    errs = scored.groupBy("fold").agg(*regression.error_aggregates(TARGET, "prediction"))
    folds = spark.createDataFrame([(f, counts[f]) for f in range(FOLDS)], "fold int, n_fit bigint")
    return (folds.join(errs, "fold", "left")
            .select("fold", "n_fit", F.coalesce(F.col("n"), F.lit(0)).alias("n_held"), "mae", "rmse", "mse"))


def price_backtest(spark: SparkSession, base_dir: str, min_train: int = 100) -> DataFrame:
    """Errors on each month's listings of a model fitted on all listings loaded before that month.

    One grouped aggregate gives every month's moments; a month's model is solved from the merged moments of
    the months before it.  Months with fewer than ``min_train`` earlier rows are left out.
    """
    rows = model_rows(_listings(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    month = F.trunc(utc_day("loaded_at"), "month")
    coded = coded_rows(rows, fit_codes(rows)).withColumn("month", month)
    moments = regression.compute_moments(coded, FEATURES, TARGET, "month")
    models = []
    for at in sorted(moments):
        before = regression.combine([m for earlier, m in moments.items() if earlier < at])
        if before.n >= min_train:
            model = regression.solve_elastic_net(before, REG_PARAM, ELASTIC_NET_PARAM)
            models.append((at, before.n, model.intercept, [float(c) for c in model.coefficients]))
    # One row for each month, so it can go to every task.
    fitted = F.broadcast(spark.createDataFrame(models, "month date, n_train bigint, intercept double, weights array<double>"))
    product = sum((F.col(c).cast("double") * F.get("weights", F.lit(i)) for i, c in enumerate(FEATURES)), F.col("intercept"))
    scored = coded.join(fitted, "month").withColumn("prediction", product)
    return (scored.groupBy("month", "n_train").agg(*regression.error_aggregates(TARGET, "prediction"))
            .select("month", "n_train", F.col("n").alias("n_test"), "mae", "rmse", "mse"))


def price_pipeline() -> Pipeline:
    """The price model as one Spark ML pipeline: fit it on :func:`model_rows`, then save and load it as a whole.

    Categories are coded on all rows, the elastic net is fitted on the train split.
    """
    return Pipeline(stages=[stages.FrequencyCoder(inputCols=CATEGORIES, unseen="keep"),
                            stages.ElasticNet(inputCols=FEATURES, labelCol=TARGET, regParam=REG_PARAM,
                                              elasticNetParam=ELASTIC_NET_PARAM, fitWhere="split = 'train'")])


def value_stock(stock: DataFrame, fitted: PipelineModel) -> DataFrame:
    """What each dealer asks for its listings in ``stock``, against what the fitted price model expects.

    Totals cover the listings that have both a price and an expected price; they are null if there are none.
    Listings without a dealer are left out.  The largest dealer's rows are added up before the shuffle.
    """
    valued = fitted.transform(stock.where("dealer_id is not null").select("dealer_id", TARGET, "year", "km_driven", *CATEGORIES))
    priced = F.col(TARGET).isNotNull() & F.col("prediction").isNotNull()
    return valued.groupBy("dealer_id").agg(
        F.count("*").alias("listings"), F.count_if(priced).alias("priced"),
        F.sum(F.when(priced, F.col(TARGET))).alias("asking_total"), F.sum(F.when(priced, F.col("prediction"))).alias("expected_total"))


def dealer_stock_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value every dealer's current stock with the saved price model."""
    saved = new_run_dir(spark, "price_pipeline")
    price_pipeline().fit(model_rows(_listings(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)).save(saved)
    return value_stock(merged_listings(spark, base_dir), PipelineModel.load(saved))


@dataclass
class PriceModelReport:
    null_counts: DataFrame
    profile: DataFrame
    codes: DataFrame
    coefficients: DataFrame
    test_predictions: DataFrame
    trend: DataFrame
    errors: DataFrame


def price_model_report(spark: SparkSession, base_dir: str) -> PriceModelReport:
    listings = _listings(spark, base_dir)
    p = build_pipeline(listings)
    pred = p.predictions().persist(StorageLevel.MEMORY_AND_DISK)
    return PriceModelReport(
        null_counts=lst.null_counts(listings),
        profile=lst.column_profile(listings),
        codes=p.codes,
        coefficients=coefficient_table(spark, p.model),
        test_predictions=pred.filter(F.col("split") == "test").select(
            "listing_id", "loaded_at", "selling_price", "prediction"),
        trend=_trend(pred),
        errors=_errors(pred),
    )


def write_report(report: PriceModelReport, out_dir: str) -> None:
    for name in ("null_counts", "profile", "codes", "coefficients", "test_predictions", "trend", "errors"):
        getattr(report, name).write.mode("errorifexists").parquet(f"{out_dir}/{name}")


def car_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the price model, write every step's table, return train and test errors."""
    report = price_model_report(spark, base_dir)
    out = new_run_dir(spark, "car_price_model")
    write_report(report, out)
    return spark.read.parquet(f"{out}/errors")


def car_price_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test errors of the price model, without writing the step tables."""
    return _errors(build_pipeline(_listings(spark, base_dir)).predictions())


_MODEL_ROWS_SQL = """
  SELECT DISTINCT listing_id, loaded_at, year, km_driven, fuel, seller_type, transmission, owner,
         selling_price,
         ('0x' || substr(md5('42:' || listing_id), 1, 8))::BIGINT AS h
  FROM car_listings
  WHERE year IS NOT NULL AND km_driven IS NOT NULL AND fuel IS NOT NULL AND seller_type IS NOT NULL
    AND transmission IS NOT NULL AND owner IS NOT NULL AND selling_price IS NOT NULL"""

CATEGORY_CODES_SQL = f"""
WITH m AS ({_MODEL_ROWS_SQL}),
s AS (SELECT 'fuel' AS column_name, fuel AS value FROM m UNION ALL
      SELECT 'seller_type', seller_type FROM m UNION ALL
      SELECT 'transmission', transmission FROM m UNION ALL
      SELECT 'owner', owner FROM m),
c AS (SELECT column_name, value, count(*)::BIGINT AS row_count FROM s GROUP BY ALL)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1)::INTEGER AS code,
       row_count
FROM c"""

LISTING_SPLIT_SQL = """
SELECT listing_id, loaded_at, h, CASE WHEN h % 10000 < 3000 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT listing_id, loaded_at,
             ('0x' || substr(md5('42:' || listing_id), 1, 8))::BIGINT AS h FROM car_listings)"""

FEATURE_VECTORS_SQL = f"""
WITH m AS ({_MODEL_ROWS_SQL}),
codes AS ({CATEGORY_CODES_SQL})
SELECT m.listing_id, m.loaded_at,
       [m.year::DOUBLE, m.km_driven::DOUBLE, f.code::DOUBLE, s.code::DOUBLE, t.code::DOUBLE,
        o.code::DOUBLE] AS features,
       m.selling_price, CASE WHEN m.h % 10000 < 3000 THEN 'test' ELSE 'train' END AS split
FROM m
JOIN codes f ON f.column_name = 'fuel' AND f.value = m.fuel
JOIN codes s ON s.column_name = 'seller_type' AND s.value = m.seller_type
JOIN codes t ON t.column_name = 'transmission' AND t.value = m.transmission
JOIN codes o ON o.column_name = 'owner' AND o.value = m.owner"""

DATASET_SHAPE_SQL = f"""
WITH v AS ({FEATURE_VECTORS_SQL}),
g AS (SELECT split, count(*)::BIGINT AS rows, min(len(features))::INTEGER AS min_width,
             max(len(features))::INTEGER AS max_width FROM v GROUP BY ROLLUP (split)),
w AS (SELECT * FROM (VALUES ('train'), ('test'), (NULL)) t(split))
SELECT w.split, coalesce(g.rows, 0)::BIGINT AS rows, g.min_width, g.max_width
FROM w LEFT JOIN g ON w.split IS NOT DISTINCT FROM g.split"""
