"""Tune and compare the five classifier families on leaf-image HOG features.

Feature rows come from the leaf feature pipeline (decode, validate, resize,
remove background, HOG), labels are coded in sorted order once for all
splits, the split is the exact 30 percent hash split and the folds are the
ten stratified folds of the train images.  Each family is scored by ten-fold
cross-validation (one fit per fold, reused for all three metrics) and by one
fit on all train images scored on the test images.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import classifiers as clf
from sylvan.operators import encoding, metrics, networks as nn, splits, tuning
from sylvan.plans import leaf_images as li
from sylvan.plans import vectors as vec
from sylvan.sources import images as src
from sylvan.sources.tables import read_table
from sylvan.sources.workspace import new_run_dir

FAMILIES = ["svm", "knn", "forest", "dense", "conv1d"]
# Final settings per family.
SVM_C, SVM_GAMMA = 10.0, 0.001
KNN_K = 1
FOREST_TREES, FOREST_DEPTH, FOREST_FEATURES = 500, 8, "sqrt"
DENSE_UNITS, CONV_UNITS = (64, 32), (32, 32)
NET_EPOCHS, NET_BATCH = 3, 100


def leaf_vectors(spark: SparkSession, base_dir: str, table: str = "leaf_images") -> DataFrame:
    """``(id, label, features, h, split, label_name)`` for every valid, labelled image of a collection.

    Images without a label take part in the split only.  The rows are written and read back, as many fits read them.
    """
    images = src.distinct_images(read_table(spark, base_dir, table).select("image_id", "image"))
    feats = li.image_features(images)
    labels = src.labelled_valid_images(images).select("image_id", "label")
    codes = encoding.fit_sorted_codes(labels, "label").select(F.col("label").alias("label_name"), "code")
    split = splits.exact_split(labels, "image_id").select("image_id", "h", "split")
    v = (feats.join(split, "image_id").join(codes, feats["label"] == codes["label_name"])
         .select(F.col("image_id").alias("id"), F.col("code").alias("label"), "features", "h", "split", "label_name"))
    out = new_run_dir(spark, "leaf_vectors")
    v.write.parquet(out)
    return spark.read.parquet(out)


def kernel_rows(rows: DataFrame) -> DataFrame:
    """Rows with the random Fourier features that the SVM works on."""
    return vec.kernel_rows(rows, SVM_GAMMA)


def svm_spec(classes: int) -> nn.NetSpec:
    """The final SVM settings."""
    return nn.NetSpec("svm", 0, 0, classes, vec.RBF_DIM, vec.SVM_EPOCHS, vec.SVM_BATCH, vec.SEED, vec.NET_LR, cost=SVM_C)


def network_spec(kind: str, units: tuple[int, int], classes: int, width: int) -> nn.NetSpec:
    """The final settings of a dense or convolutional network."""
    return nn.NetSpec(kind, *units, classes, width, NET_EPOCHS, NET_BATCH, vec.SEED, vec.NET_LR)


def photo_classifier(v: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the SVM on all rows of ``v``, train and test alike.

    Returns a function from rows ``(id, features)`` to ``(id, predicted)``, where ``predicted`` is a label's name.
    """
    names = v.select("label", "label_name").distinct()
    spec = svm_spec(vec.n_classes(v))
    params = nn.fit_many(kernel_rows(v), [nn.TrainJob(spec)])[0].params

    def classify(rows: DataFrame) -> DataFrame:
        found = nn.predict_many(kernel_rows(rows), {(0, None): (spec, params)})
        return found.join(F.broadcast(names), F.col("predicted") == F.col("label")).select("id", F.col("label_name").alias("predicted"))

    return classify


def compare_families(v: DataFrame, forest_folds: DataFrame | None = None) -> dict:
    """Held-out predictions and fold scores of every family at its final settings.

    ``forest_folds`` (id, fold, predicted) saves the forest's fold fits where a grid search has made them already.
    """
    folded = vec.folded_train(v, stratified=True).persist(StorageLevel.MEMORY_AND_DISK)
    test = vec.test_rows(v)
    truth_cv = folded.select("id", "fold", F.col("label").alias("actual"))
    truth_test = test.select("id", F.col("label").alias("actual"))
    classes = vec.n_classes(v)
    folds = sorted(r["fold"] for r in folded.select("fold").distinct().collect())
    n_train, width = folded.count(), vec.width_of(v)

    def network(spec: nn.NetSpec, mapped: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Callable:
        return lambda: _network_family(mapped(folded), mapped(test), spec, folds)

    def neighbours():
        # exact neighbours, fold rows excluded from their own fold's candidates
        return vec.knn_fold_predictions(folded, [KNN_K]).select("id", "fold", "predicted"), vec.knn_classify(v, KNN_K).select("id", "predicted")

    def forest_task(f):
        def run():
            rows = folded if f is None else folded.filter(F.col("fold") != f)
            model = clf.fit_forest(rows, FOREST_TREES, FOREST_DEPTH, FOREST_FEATURES, vec.SEED)
            target = test if f is None else folded.filter(F.col("fold") == f)
            p = clf.predict_forest(model, target)
            return p.persist() if f is None else p.withColumn("fold", F.lit(f)).persist()
        return run

    def forests():
        preds = tuning.run_parallel([forest_task(f) for f in (folds if forest_folds is None else [])] + [forest_task(None)])
        return (reduce(DataFrame.unionByName, preds[:-1]) if forest_folds is None else forest_folds), preds[-1]

    # A network is trained by one task, so the families are fitted side by side: none waits for another's slowest task.
    fits = {"conv1d": network(network_spec("conv1d", CONV_UNITS, classes, width)), "forest": forests,
            "dense": network(network_spec("dense", DENSE_UNITS, classes, width)),
            "svm": network(svm_spec(classes), kernel_rows), "knn": neighbours}
    out = dict(zip(fits, tuning.run_parallel(list(fits.values()))))

    results = {}
    for fam, (cv_pred, test_pred) in out.items():
        cv_scores = metrics.classification_scores(cv_pred.select("id", "predicted").join(truth_cv, "id"), ["fold"])
        results[fam] = {"cv_scores": cv_scores,
                        "test_predictions": test_pred.join(truth_test, "id").select("id", "actual", "predicted")}
    return {"results": results, "n_train": n_train, "n_test": test.count()}


def _network_family(fold_rows: DataFrame, test: DataFrame, spec: nn.NetSpec, folds: list):
    """Predictions for each held-out fold, and for the test rows by a model of all train rows."""
    def final():
        state = nn.fit_many(fold_rows.drop("fold"), [nn.TrainJob(spec)])[0]
        return nn.predict_many(test, {(0, None): (spec, state.params)})

    cv, tested = tuning.run_parallel([lambda: nn.cross_validate_many(fold_rows, [nn.TrainJob(spec, holdout=f) for f in folds], "fold"), final])
    return cv.join(fold_rows.select("id", "fold"), "id").select("id", "fold", "predicted"), tested.select("id", "predicted")


def test_predictions(v: DataFrame) -> DataFrame:
    """``family, id, predicted`` for the test rows of ``v``, each family fitted once on all train rows."""
    train, test = vec.train_rows(v), vec.test_rows(v)
    classes, width = vec.n_classes(v), vec.width_of(v)

    def network(spec: nn.NetSpec, mapped: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Callable:
        return lambda: nn.predict_many(mapped(test), {(0, None): (spec, nn.fit_many(mapped(train), [nn.TrainJob(spec)])[0].params)})

    # Side by side, as each network is trained by one task.
    fits = {"conv1d": network(network_spec("conv1d", CONV_UNITS, classes, width)),
            "forest": lambda: clf.predict_forest(clf.fit_forest(train, FOREST_TREES, FOREST_DEPTH, FOREST_FEATURES, vec.SEED), test),
            "dense": network(network_spec("dense", DENSE_UNITS, classes, width)),
            "svm": network(svm_spec(classes), kernel_rows),
            "knn": lambda: vec.knn_classify(v, KNN_K)}
    found = zip(fits, tuning.run_parallel(list(fits.values())))
    return reduce(DataFrame.unionByName, [p.select(F.lit(family).alias("family"), "id", "predicted") for family, p in found])


def leaf_test_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual and predicted label of every held-out photograph, by collection and classifier family.

    Both collections are worked on at the same time.  The predictions are written and read back, so asking for them twice fits and searches once.
    """
    out = new_run_dir(spark, "leaf_test_predictions")

    def predict(table: str) -> DataFrame:
        v = leaf_vectors(spark, base_dir, table)
        names = v.select("label", F.col("label_name").alias("name")).distinct()
        rows = test_predictions(v).join(v.select("id", F.col("label_name").alias("actual")), "id")
        (rows.join(F.broadcast(names), F.col("predicted") == names["label"])
         .select(F.lit(table).alias("collection"), "family", F.col("id").alias("image_id"), "actual", F.col("name").alias("predicted"))
         .write.parquet(f"{out}/{table}"))
        return spark.read.parquet(f"{out}/{table}")

    return reduce(DataFrame.unionByName, tuning.run_parallel([lambda t=t: predict(t) for t in ("leaf_images", "leaf_scans")]))


def leaf_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of :func:`leaf_test_predictions` by actual and predicted label, zero cells included."""
    keys = ["collection", "family"]
    return metrics.confusion_matrix(metrics.pair_counts(leaf_test_predictions(spark, base_dir), keys), keys)


def comparison_table(spark: SparkSession, comparison: dict) -> DataFrame:
    """One row per family: train and test sizes, mean fold scores and test scores."""
    cv = test = None
    for fam in FAMILIES:
        r = comparison["results"][fam]
        c = r["cv_scores"].select(F.lit(fam).alias("family"), "accuracy", "macro_f1", "kappa")
        t = r["test_predictions"].select(F.lit(fam).alias("family"), "actual", "predicted")
        cv = c if cv is None else cv.unionByName(c)
        test = t if test is None else test.unionByName(t)
    cv_means = cv.groupBy("family").agg(F.avg("accuracy").alias("cv_accuracy"),
                                        F.avg("macro_f1").alias("cv_macro_f1"), F.avg("kappa").alias("cv_kappa"))
    test_scores = metrics.classification_scores(test, ["family"]).select(
        "family", F.col("accuracy").alias("test_accuracy"), F.col("macro_f1").alias("test_macro_f1"),
        F.col("kappa").alias("test_kappa"))
    fams = spark.createDataFrame([(f,) for f in FAMILIES], "family string")
    return (fams.join(cv_means, "family", "left").join(test_scores, "family", "left")
            .select("family", F.lit(comparison["n_train"]).cast("long").alias("n_train"),
                    F.lit(comparison["n_test"]).cast("long").alias("n_test"),
                    "cv_accuracy", "cv_macro_f1", "cv_kappa", "test_accuracy", "test_macro_f1", "test_kappa"))


def tune_families(v: DataFrame, grid: DataFrame) -> dict[str, vec.GridResult]:
    """Grid searches of all five families."""
    return {"knn": vec.knn_grid(v, grid), "svm": vec.svm_grid(v, grid), "forest": vec.forest_grid(v, grid),
            "dense": vec.network_grid(v, grid, "dense"), "conv1d": vec.network_grid(v, grid, "conv1d")}


def tuning_summary(tuned: dict[str, vec.GridResult]) -> DataFrame:
    """The summaries of all families in one table, with a ``family`` column."""
    return reduce(DataFrame.unionByName, [r.summary.select(F.lit(family).alias("family"), "*") for family, r in tuned.items()])


def _tuned_forest_folds(tuned: vec.GridResult, cands: list[dict]) -> DataFrame | None:
    """The grid's fold predictions at the forest's final settings; None if they are not in the grid."""
    final = [c["candidate_id"] for c in cands if c["values"] == {
        "n_estimators": FOREST_TREES, "max_depth": FOREST_DEPTH, "max_features": FOREST_FEATURES}]
    return tuned.fold_predictions.where(F.col("candidate_id") == final[0]).drop("candidate_id") if final else None


def leaf_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole tuning sweep over leaf HOG features; writes and returns the summary."""
    v = leaf_vectors(spark, base_dir)
    out = new_run_dir(spark, "leaf_grid_search")
    tuning_summary(tune_families(v, read_table(spark, base_dir, "model_grid"))).write.parquet(out)
    return spark.read.parquet(out)


def leaf_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, refit and compare the five families; writes every step's table.

    Written next to the comparison: the tuning summaries, the test
    predictions (image_id, actual, predicted) and their confusion matrix per
    family.
    """
    v = leaf_vectors(spark, base_dir)
    out = new_run_dir(spark, "leaf_model_comparison")
    grid = read_table(spark, base_dir, "model_grid")
    tuned = tune_families(v, grid)
    tuning_summary(tuned).write.parquet(f"{out}/tuning_summary")
    comparison = compare_families(v, _tuned_forest_folds(tuned["forest"], tuning.candidates(grid, "forest")))
    preds = None
    for fam in FAMILIES:
        p = comparison["results"][fam]["test_predictions"].select(F.lit(fam).alias("family"), "*")
        preds = p if preds is None else preds.unionByName(p)
    preds = preds.withColumnRenamed("id", "image_id").persist()
    preds.write.parquet(f"{out}/test_predictions")
    counts = metrics.pair_counts(preds, ["family"])
    metrics.confusion_matrix(counts, ["family"]).write.parquet(f"{out}/confusion_matrix")
    comparison_table(spark, comparison).write.parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def leaf_family_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comparison table alone, without the tuning sweep."""
    return comparison_table(spark, compare_families(leaf_vectors(spark, base_dir)))
