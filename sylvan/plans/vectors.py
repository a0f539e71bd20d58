"""Classifier jobs over labelled feature vectors.

Input: ``(id, label, features array<double>, h, split)`` with integer class
labels, ``h`` the id hash and ``split`` train or test.  Each job fits on the
train rows and predicts or scores the test rows; tuning jobs cross-validate
over ten folds of the train rows (stratified by label for SVM, neighbour and
forest models; plain for the networks, as scikit-learn-style network
wrappers do).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import classifiers as clf
from sylvan.operators import compressed_search, metrics, networks as nn, neighbors, splits, tuning
from sylvan.sources.workspace import new_run_dir

FOLDS = 10
SVM_C = 10.0
RBF_GAMMA = 0.5
RBF_DIM = 1024
SEED = 42
# Adam step size for the networks.  Keras defaults to 0.001, which barely moves
# a network in the 3 epochs of the standard settings; 0.01 trains it.
NET_LR = 0.01


def train_rows(v: DataFrame) -> DataFrame:
    return v.filter(F.col("split") == "train")


def test_rows(v: DataFrame) -> DataFrame:
    return v.filter(F.col("split") == "test")


def n_classes(v: DataFrame) -> int:
    return int(v.agg(F.max("label")).first()[0]) + 1


def width_of(v: DataFrame) -> int:
    return int(v.agg(F.max(F.size("features"))).first()[0])


def _with_actual(pred: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.select("id", F.col("label").alias("actual")).join(pred, "id")


def linear_svm_classify(v: DataFrame, C: float = SVM_C) -> DataFrame:
    """Multiclass linear SVM (one-vs-rest) fitted on train rows; predictions for test rows."""
    model = clf.fit_linear_svm(train_rows(v), C)
    return _with_actual(clf.predict(model, test_rows(v)), test_rows(v)).select("id", "actual", "predicted")


def rbf_svm_classify(v: DataFrame, C: float = SVM_C, gamma: float = RBF_GAMMA) -> DataFrame:
    """Gaussian-kernel SVM through random Fourier features."""
    model = clf.fit_rbf_svm(train_rows(v), C, gamma, RBF_DIM, SEED)
    return _with_actual(model.transform_rows(test_rows(v)), test_rows(v)).select("id", "actual", "predicted")


def rbf_feature_map(v: DataFrame, gamma: float = RBF_GAMMA, dim: int = RBF_DIM) -> DataFrame:
    """Random Fourier features ``z`` of every row."""
    return clf.rbf_features(v.select("id", "features"), gamma, dim, SEED).select("id", "z")


def forest_classify(v: DataFrame, trees: int = 500, depth: int = 8, features: str = "sqrt") -> DataFrame:
    """Random forest fitted on train rows; the majority vote of its trees for test rows."""
    model = clf.fit_forest(train_rows(v), trees, depth, features, SEED)
    return _with_actual(clf.predict_forest(model, test_rows(v)), test_rows(v)).select("id", "actual", "predicted")


def dense_network_classify(v: DataFrame, hidden=(64, 32)) -> DataFrame:
    """Fully connected network with a softmax output; most probable class and its probability."""
    model = clf.fit_perceptron(train_rows(v), hidden, n_classes(v), SEED)
    pred = clf.predict(model, test_rows(v), with_probability=True)
    return _with_actual(pred, test_rows(v)).select("id", "actual", "predicted", "probability")


def feature_sequences(v: DataFrame) -> DataFrame:
    """Each vector as a sequence of one-element steps; fails if lengths differ."""
    first = v.select(F.size("features")).first()
    expected = first[0] if first else 0
    checked = F.when(F.size("features") == expected, F.size("features")).otherwise(
        F.raise_error(F.concat(F.lit("feature vector of id "), F.col("id").cast("string"),
                               F.lit(" has length "), F.size("features").cast("string"),
                               F.lit(f", expected {expected}"))))
    return v.select("id", F.transform("features", lambda x: F.array(x)).alias("sequence"),
                    checked.cast("int").alias("length"))


def conv1d_spec(width: int, classes: int, unit=32, unit2=32, epochs=3, batch=100, lr=NET_LR) -> nn.NetSpec:
    return nn.NetSpec("conv1d", unit, unit2, classes, width, epochs, batch, SEED, lr)


def dense_spec(width: int, classes: int, unit=64, unit2=32, epochs=3, batch=100, lr=NET_LR) -> nn.NetSpec:
    return nn.NetSpec("dense", unit, unit2, classes, width, epochs, batch, SEED, lr)


def network_classify(v: DataFrame, spec: nn.NetSpec) -> DataFrame:
    state = nn.fit_many(train_rows(v), [nn.TrainJob(spec)])[0]
    pred = nn.predict_many(test_rows(v), {(0, None): (spec, state.params)})
    return _with_actual(pred.drop("key"), test_rows(v))


def conv1d_network_classify(v: DataFrame, lr: float = NET_LR) -> DataFrame:
    """Two width-5 ReLU convolutions (32 filters each), flatten, softmax; 3 epochs, batches of 100."""
    spec = conv1d_spec(width_of(v), n_classes(v), lr=lr)
    return network_classify(v, spec).select("id", "actual", "predicted")


# ------------------------------------------------------------------ neighbours

def _queries(rows: DataFrame, with_fold: bool = False) -> DataFrame:
    cols = [F.col("id").alias("qid"), "features"] + ([F.col("fold").alias("exclude")] if with_fold else [])
    return rows.select(*cols)


def _index_rows(rows: DataFrame, with_fold: bool = False) -> DataFrame:
    return rows.select("id", "features", *([F.col("fold").alias("exclude")] if with_fold else []))


def nearest_training_vectors(v: DataFrame, k: int = 4) -> DataFrame:
    """The k nearest train rows of every test row, exact, as a distance join."""
    nb = neighbors.nearest(_index_rows(train_rows(v)), _queries(test_rows(v)), k)
    cls = train_rows(v).select(F.col("id").alias("nid"), F.col("label").alias("neighbour_class"))
    return nb.join(cls, "nid").select(F.col("qid").alias("id"), "rank", F.col("nid").alias("neighbour_id"),
                                      "neighbour_class", "distance")


def approx_nearest_vectors(v: DataFrame, k: int = 4, part_width: int = 2, shortlist: int = 32) -> DataFrame:
    """About the k nearest train rows: all are scanned as short codes, ``shortlist`` of them are compared exactly."""
    train = train_rows(v).select("id", "features").persist(StorageLevel.MEMORY_AND_DISK)
    nb = compressed_search.build_index(train, part_width).nearest(_queries(test_rows(v)), train, k, shortlist)
    return nb.select(F.col("qid").alias("id"), "rank", F.col("nid").alias("neighbour_id"), "distance")


def knn_classify(v: DataFrame, k: int = 1) -> DataFrame:
    """Vote of the k nearest train rows (ties to the smallest class)."""
    tr = train_rows(v)
    nb = neighbors.nearest(_index_rows(tr), _queries(test_rows(v)), k)
    pred = neighbors.vote(nb, tr.select("id", "label"), k)
    first = nb.filter(F.col("rank") == 1).select("qid", F.col("nid").alias("neighbour_id"))
    return (test_rows(v).select(F.col("id").alias("qid"), F.col("label").alias("actual"))
            .join(pred, "qid").join(first, "qid")
            .select(F.col("qid").alias("id"), "actual", "predicted", "neighbour_id"))


def folded_train(v: DataFrame, stratified: bool = True) -> DataFrame:
    """Train rows with ``fold`` = (rank by (h, id) within label, or overall) mod 10."""
    return splits.assign_folds(train_rows(v), "id", FOLDS, label_col="label" if stratified else None)


def knn_fold_predictions(folded: DataFrame, ks: list[int]) -> DataFrame:
    """Held-out predictions of each fold for every k, from one top-max(k) search.

    Each train row is a query against the train rows of the other nine folds.
    """
    kmax = max(ks)
    nb = neighbors.nearest(_index_rows(folded, True), _queries(folded, True), kmax).cache()
    labels = folded.select("id", "label")
    preds = None
    for k in sorted(set(ks)):
        p = neighbors.vote(nb, labels, k).withColumn("k", F.lit(k))
        preds = p if preds is None else preds.unionByName(p)
    return (preds.join(folded.select(F.col("id").alias("qid"), "fold", F.col("label").alias("actual")), "qid")
            .select("k", "fold", F.col("qid").alias("id"), "actual", "predicted"))


def _fold_table(folded: DataFrame) -> DataFrame:
    spark = folded.sparkSession
    sizes = folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n"))
    all_folds = spark.createDataFrame([(f,) for f in range(FOLDS)], "fold int")
    return all_folds.join(sizes, "fold", "left").select("fold", F.coalesce("n", F.lit(0)).alias("n"))


def knn_cross_validation(v: DataFrame, k: int = 1) -> DataFrame:
    """Ten-fold stratified cross-validation of k-NN: per-fold scores and their means."""
    folded = folded_train(v).persist(StorageLevel.MEMORY_AND_DISK)
    preds = knn_fold_predictions(folded, [k])
    s = metrics.classification_scores(preds, ["fold"]).drop("n")
    per_fold = _fold_table(folded).join(s, "fold", "left")
    means = per_fold.agg(F.lit(None).cast("int").alias("fold"), F.sum("n").alias("n"),
                         F.avg("accuracy").alias("accuracy"), F.avg("macro_f1").alias("macro_f1"),
                         F.avg("kappa").alias("kappa"))
    return per_fold.select("fold", "n", "accuracy", "macro_f1", "kappa").unionByName(means)


def _cands_df(spark, cands: list[dict]) -> DataFrame:
    return spark.createDataFrame([(c["candidate_id"], c["params"]) for c in cands], "candidate_id int, params string")


def _spread(cands: list[dict], scores: DataFrame) -> DataFrame:
    """Copy fold scores from each distinct candidate to the candidates equivalent to it."""
    spark = scores.sparkSession
    eq = spark.createDataFrame([(c["candidate_id"], c["equivalent_to"]) for c in cands],
                               "candidate_id int, source int")
    return eq.join(scores.withColumnRenamed("candidate_id", "source"), "source").drop("source")


def kernel_rows(rows: DataFrame, gamma: float | None) -> DataFrame:
    """``rows`` with random Fourier features of a Gaussian kernel in place of ``features``; unchanged without ``gamma``."""
    if gamma is None:
        return rows
    return clf.rbf_features(rows, gamma, RBF_DIM, SEED).drop("features").withColumnRenamed("z", "features")


@dataclass(frozen=True)
class FittedNetwork:
    """A trained network or SVM; ``gamma`` is set if it works on kernel features."""

    spec: nn.NetSpec
    params: list[np.ndarray]
    gamma: float | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """``id, predicted`` for every row of ``rows(id, features)``."""
        return nn.predict_many(kernel_rows(rows, self.gamma), {(0, None): (self.spec, self.params)}).select("id", "predicted")

    def save(self, path: str) -> None:
        rows = [(place, list(p.shape), p.ravel().tolist(), json.dumps(asdict(self.spec)), self.gamma) for place, p in enumerate(self.params)]
        schema = "place int, shape array<int>, weights array<double>, spec string, gamma double"
        SparkSession.active().createDataFrame(rows, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedNetwork:
        rows = spark.read.parquet(path).orderBy("place").collect()
        return cls(nn.NetSpec(**json.loads(rows[0].spec)), [np.array(r.weights).reshape(r.shape) for r in rows], rows[0].gamma)


@dataclass
class GridResult:
    """Scores of a grid's candidates, the best of them, and a function that fits it on all train rows."""

    summary: DataFrame
    best: dict
    refit: Callable[[], object]
    fold_predictions: DataFrame | None = None


def _best(summary: DataFrame, cands: list[dict]) -> dict:
    r = summary.orderBy(F.col("mean_accuracy").desc_nulls_last(), "candidate_id").first()
    return next(c for c in cands if c["candidate_id"] == r["candidate_id"])


def _refitted(result: GridResult, v: DataFrame, job: str, out: str | None) -> DataFrame:
    """Refit the best candidate on all train rows, save it to ``out`` or a new run folder, and return the summary."""
    result.refit().save(out or f"{new_run_dir(v.sparkSession, job)}/best_model")
    return result.summary


def knn_grid(v: DataFrame, grid: DataFrame) -> GridResult:
    cands = tuning.candidates(grid, "knn")
    folded = folded_train(v).persist(StorageLevel.MEMORY_AND_DISK)
    ks = sorted({int(c["values"]["n_neighbors"]) for c in cands})
    preds = knn_fold_predictions(folded, ks)
    by_k = metrics.classification_scores(preds, ["k", "fold"])
    spark = v.sparkSession
    ck = spark.createDataFrame([(c["candidate_id"], int(c["values"]["n_neighbors"])) for c in cands],
                               "candidate_id int, k int")
    scores = ck.join(by_k, "k").drop("k")
    summary = tuning.summarise(scores, _cands_df(spark, cands)).persist()
    best = _best(summary, cands)
    return GridResult(summary, best, lambda: int(best["values"]["n_neighbors"]))


def knn_grid_search(v: DataFrame, grid: DataFrame) -> DataFrame:
    return knn_grid(v, grid).summary


def knn_best_candidate(v: DataFrame, grid: DataFrame) -> DataFrame:
    """Best k-NN candidate by mean CV accuracy, refitted on all train rows and scored on test."""
    res = knn_grid(v, grid)
    k = res.refit()
    pred = knn_classify(v, k)
    s = metrics.classification_scores(pred).collect()
    spark = v.sparkSession
    mean_acc = res.summary.filter(F.col("candidate_id") == res.best["candidate_id"]).first()["mean_accuracy"]
    row = s[0] if s else None
    return spark.createDataFrame(
        [(res.best["candidate_id"], res.best["params"], mean_acc, row["n"] if row else 0,
          row["accuracy"] if row else None, row["macro_f1"] if row else None, row["kappa"] if row else None)],
        "candidate_id int, params string, mean_accuracy double, n_test bigint, test_accuracy double, "
        "test_macro_f1 double, test_kappa double")


# ------------------------------------------------------------ Spark ML grids

SVM_EPOCHS = 60
SVM_BATCH = 32


def svm_grid(v: DataFrame, grid: DataFrame) -> GridResult:
    """Cross-validate all SVM candidates at once.

    Linear candidates use the raw features and RBF candidates random Fourier
    features of their ``gamma``; every (candidate, fold) soft-margin SVM is a
    job of the shared-epoch trainer, so the whole grid costs one Spark job per
    epoch instead of one per solver iteration and fit.
    """
    spark = v.sparkSession
    cands = tuning.candidates(grid, "svm")
    classes = n_classes(v)
    folded = folded_train(v, stratified=True).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["fold"]: r["n"] for r in folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    distinct = [c for c in cands if c["equivalent_to"] == c["candidate_id"]]

    def gamma_of(c: dict) -> float | None:
        return None if c["values"]["kernel"] == "linear" else float(c["values"]["gamma"])

    groups: dict[float | None, list] = {}
    for c in distinct:
        groups.setdefault(gamma_of(c), []).append(c)

    all_preds = None
    for gamma, members in groups.items():
        rows = kernel_rows(folded, gamma).persist(StorageLevel.MEMORY_AND_DISK)
        width = width_of(rows)
        jobs, keys = [], []
        for c in members:
            for f in sorted(sizes):
                spec = nn.NetSpec("svm", 0, 0, classes, width, SVM_EPOCHS, SVM_BATCH, SEED, NET_LR,
                                  cost=float(c["values"]["C"]))
                jobs.append(nn.TrainJob(spec, holdout=f))
                keys.append((c["candidate_id"], f))
        pred = _held_out(rows, jobs, keys)
        all_preds = pred if all_preds is None else all_preds.unionByName(pred)
    preds = all_preds.join(folded.select("id", "fold", F.col("label").alias("actual")), "id")
    scores = metrics.classification_scores(preds, ["candidate_id", "fold"])
    summary = tuning.summarise(_spread(cands, scores), _cands_df(spark, cands)).persist()
    summary.count()
    best = _best(summary, cands)

    def refit():
        rows = kernel_rows(train_rows(v), gamma_of(best))
        spec = nn.NetSpec("svm", 0, 0, classes, width_of(rows), SVM_EPOCHS, SVM_BATCH, SEED, NET_LR,
                          cost=float(best["values"]["C"]))
        return FittedNetwork(spec, nn.fit_many(rows, [nn.TrainJob(spec)])[0].params, gamma_of(best))

    return GridResult(summary, best, refit)


def _held_out(rows: DataFrame, jobs: list, keys: list) -> DataFrame:
    """Held-out predictions ``(candidate_id, id, predicted)`` of (candidate, fold) jobs."""
    spark = rows.sparkSession
    pred = nn.cross_validate_many(rows, jobs, "fold")
    key_tbl = spark.createDataFrame([(i, cid) for i, (cid, _) in enumerate(keys)], "job int, candidate_id int")
    return pred.join(F.broadcast(key_tbl), "job").select("candidate_id", "id", "predicted")


def forest_grid(v: DataFrame, grid: DataFrame, workers: int = 8) -> GridResult:
    """Cross-validate all forest candidates with one fit for each feature rule and fold.

    That fit has the grid's most trees and greatest depth.  A candidate with fewer trees asks the first of them,
    one with less depth stops there.  ``fold_predictions`` holds what every candidate said of the held-out rows.
    """
    spark = v.sparkSession
    cands = tuning.candidates(grid, "forest")
    folded = folded_train(v, stratified=True).persist(StorageLevel.MEMORY_AND_DISK)
    folds = sorted(r["fold"] for r in folded.select("fold").distinct().collect())

    def setting(c: dict) -> tuple[int, int]:
        return int(c["values"]["n_estimators"]), int(c["values"]["max_depth"])

    def rule(c: dict) -> str:
        return "sqrt" if c["values"]["max_features"] == "auto" else str(c["values"]["max_features"])

    settings, rules = sorted({setting(c) for c in cands}), sorted({rule(c) for c in cands})
    most, deepest = (max(x) for x in zip(*settings))

    def fit(r: str, f: int):
        return lambda: clf.voting_forest(clf.fit_forest(folded.where(F.col("fold") != f), most, deepest, r, SEED))

    tasks = [(i, f) for i in range(len(rules)) for f in folds]
    forests = dict(zip(tasks, tuning.run_parallel([fit(rules[i], f) for i, f in tasks], workers)))
    places = spark.createDataFrame([(c["candidate_id"], rules.index(rule(c)), settings.index(setting(c))) for c in cands],
                                   "candidate_id int, key int, setting int")
    votes = f"{new_run_dir(spark, 'forest_grid')}/votes"
    clf.predict_votes(forests, settings, folded, "fold").write.parquet(votes)
    preds = (spark.read.parquet(votes).join(folded.select("id", "fold", F.col("label").alias("actual")), "id")
             .join(F.broadcast(places), ["key", "setting"]))
    scores = metrics.classification_scores(preds, ["candidate_id", "fold"])
    summary = tuning.summarise(scores, _cands_df(spark, cands)).persist()
    best = _best(summary, cands)
    return GridResult(summary, best, lambda: clf.fit_forest(train_rows(v), *setting(best), rule(best), SEED),
                      preds.select("candidate_id", "id", "fold", "predicted"))


def svm_grid_search(v: DataFrame, grid: DataFrame, out: str | None = None) -> DataFrame:
    return _refitted(svm_grid(v, grid), v, "svm_grid_search", out)


def forest_grid_search(v: DataFrame, grid: DataFrame, out: str | None = None) -> DataFrame:
    return _refitted(forest_grid(v, grid), v, "forest_grid_search", out)


# ------------------------------------------------------------ network grids

def network_grid(v: DataFrame, grid: DataFrame, family: str, lr: float = NET_LR) -> GridResult:
    """All candidates and folds of a network family trained together, epoch by epoch."""
    spark = v.sparkSession
    cands = tuning.candidates(grid, family)
    folded = folded_train(v, stratified=False).persist(StorageLevel.MEMORY_AND_DISK)
    width, classes = width_of(v), n_classes(v)
    make = conv1d_spec if family == "conv1d" else dense_spec

    def spec_of(c):
        vals = c["values"]
        return make(width, classes, int(vals["unit"]), int(vals["unit2"]), int(vals["epochs"]),
                    int(vals["batch_size"]), lr)

    present = sorted(r["fold"] for r in folded.select("fold").distinct().collect())
    jobs, keys = [], []
    for c in cands:
        for f in present:
            jobs.append(nn.TrainJob(spec_of(c), holdout=f))
            keys.append((c["candidate_id"], f))
    pred = _held_out(folded, jobs, keys)
    preds = pred.join(folded.select("id", "fold", F.col("label").alias("actual")), "id")
    scores = metrics.classification_scores(preds, ["candidate_id", "fold"])
    summary = tuning.summarise(scores, _cands_df(spark, cands)).persist()
    summary.count()
    best = _best(summary, cands)
    spec = spec_of(best)
    return GridResult(summary, best, lambda: FittedNetwork(spec, nn.fit_many(train_rows(v), [nn.TrainJob(spec)])[0].params))


def dense_grid_search(v: DataFrame, grid: DataFrame, out: str | None = None) -> DataFrame:
    return _refitted(network_grid(v, grid, "dense"), v, "dense_grid_search", out)


def conv1d_grid_search(v: DataFrame, grid: DataFrame, out: str | None = None) -> DataFrame:
    return _refitted(network_grid(v, grid, "conv1d"), v, "conv1d_grid_search", out)
