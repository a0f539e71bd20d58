"""Classifiers over ``features`` arrays with integer class labels.

Linear SVM, random forest and multilayer perceptron are Spark ML estimators;
a Gaussian-kernel SVM is a linear SVM on random Fourier features.  Inputs are
``(id, label, features array<double>)``; predictions come back as
``(id, predicted)`` so they can be scored with ``operators.metrics``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import (LinearSVC, MultilayerPerceptronClassifier, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.functions.schema import with_fields
from sylvan.operators.kernel_features import KernelFrequencies
from sylvan.session import ship_package
from sylvan.sources.workspace import new_run_dir


def _ml(df: DataFrame) -> DataFrame:
    cols = [array_to_vector("features").alias("fv")]
    if "label" in df.columns:
        cols.append(F.col("label").cast("double").alias("y"))
    return df.select("id", *cols)


# Training rows per partition when laying out data for a fit.
FIT_ROWS_PER_PARTITION = 50_000
# Values per partition when laying out data for a forest: it sorts each feature apart, so wide rows need more tasks.
FOREST_VALUES_PER_PARTITION = 8_000_000


def _ml_fit(df: DataFrame, rows_per_partition: int = FIT_ROWS_PER_PARTITION) -> DataFrame:
    """Training rows in a fixed layout: hash-partitioned by id and sorted by id.

    Spark's bootstrap sampling and summation order follow the partitions, so
    a fixed layout makes a seeded fit give the same model on every run.
    """
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    return _ml(df).repartition(parts, "id").sortWithinPartitions("id")


def fit_linear_svm(train: DataFrame, C: float = 10.0, max_iter: int = 100):
    """One-vs-rest linear SVMs with the soft-margin weight ``C``.

    ``1/2 |w|^2 + C sum hinge`` equals Spark's ``(1/n) sum hinge + reg/2 |w|^2``
    with ``reg = 1 / (C n)``.
    """
    n = train.count()
    svc = LinearSVC(featuresCol="fv", labelCol="y", regParam=1.0 / (C * max(n, 1)),
                    standardization=False, maxIter=max_iter, tol=1e-6)
    classes = int(train.agg(F.max("label")).first()[0] or 0) + 1
    ovr = OneVsRest(classifier=svc, featuresCol="fv", labelCol="y", parallelism=min(max(classes, 1), 8))
    return ovr.fit(_ml_fit(train))


def fit_forest(train: DataFrame, trees: int = 500, depth: int = 8, features: str = "sqrt",
               seed: int = 42):
    """Random forest of Gini trees; ``auto`` is taken as ``sqrt`` for classification."""
    strategy = "sqrt" if features == "auto" else features
    # With its node of every tree kept, a row isn't sent down all trees again for each group of nodes.
    rf = RandomForestClassifier(featuresCol="fv", labelCol="y", numTrees=trees, maxDepth=depth,
                                featureSubsetStrategy=strategy, impurity="gini", seed=seed,
                                maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=-1)
    width = train.select(F.max(F.size("features"))).first()[0] or 1
    return rf.fit(_ml_fit(train, min(FIT_ROWS_PER_PARTITION, max(1, FOREST_VALUES_PER_PARTITION // width))))


class VotingForest:
    """A fitted forest's nodes as arrays, one row for each tree.

    Spark adds up the class shares of the leaves; here each tree has one vote.  Every node knows the class
    it would predict, so one fit also answers for fewer trees and for less depth.
    """

    def __init__(self, nodes: pd.DataFrame):
        size = (int(nodes["tree"].max()) + 1, int(nodes["node"].max()) + 1)
        at = nodes["tree"].to_numpy(), nodes["node"].to_numpy()

        def table(column: str, kind: type) -> np.ndarray:
            out = np.zeros(size, kind)
            out[at] = nodes[column].to_numpy()
            return out

        self.feature, self.threshold = table("feature", int), table("threshold", float)
        self.children = np.stack([table("left", int), table("right", int)])
        self.predicted = table("predicted", int)

    def predict(self, x: np.ndarray, settings: list[tuple[int, int]]) -> list[np.ndarray]:
        """The majority class of each row for every ``(trees, depth)``; of equal votes the smallest class."""
        trees, place, out = np.arange(len(self.feature)), np.zeros((len(x), len(self.feature)), int), {}
        classes = int(self.predicted.max()) + 1
        for depth in range(max(d for _, d in settings) + 1):
            for setting in (s for s in settings if s[1] == depth):
                said = self.predicted[trees, place][:, :setting[0]]
                out[setting] = np.stack([(said == c).sum(1) for c in range(classes)], axis=1).argmax(1)
            feature = self.feature[trees, place]
            right = np.take_along_axis(x, np.maximum(feature, 0), axis=1) > self.threshold[trees, place]
            place = np.where(feature < 0, place, self.children[right.astype(int), trees, place])
        return [out[s] for s in settings]


def voting_forest(model) -> VotingForest:
    """Read the nodes of a fitted Spark forest, by way of its saved form."""
    spark = SparkSession.active()
    path = f"{new_run_dir(spark, 'forest')}/model"
    model.save(path)
    node, split = F.col("nodeData"), F.col("nodeData.split")
    return VotingForest(spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("node"), node["prediction"].cast("int").alias("predicted"),
        node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        F.when(node["leftChild"] < 0, -1).otherwise(split["featureIndex"]).alias("feature"),
        F.coalesce(F.get(split["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold")).toPandas())


def predict_votes(forests: dict, settings: list[tuple[int, int]], rows: DataFrame, route_col: str | None = None) -> DataFrame:
    """``(key, setting, id, predicted)`` for every row, forest and ``(trees, depth)`` setting.

    ``forests`` maps ``(key, route)`` to a forest, which scores the rows whose ``route_col`` has that value.
    ``setting`` is the place in ``settings``.
    """
    ship_package(rows.sparkSession)
    bc = rows.sparkSession.sparkContext.broadcast(forests)

    def score(batches):
        for pdf in batches:
            for start in range(0, len(pdf), 1000):
                part = pdf.iloc[start:start + 1000]
                for (key, route), forest in bc.value.items():
                    own = part if route_col is None else part[part[route_col] == route]
                    if len(own):
                        found = forest.predict(np.stack(own["features"].to_list()).astype(float), settings)
                        for i, predicted in enumerate(found):
                            yield pd.DataFrame({"key": key, "setting": i, "id": own["id"], "predicted": predicted})

    return rows.select("id", "features", *([route_col] if route_col else [])).mapInPandas(
        score, "key int, setting int, id long, predicted int")


def predict_forest(model, rows: DataFrame) -> DataFrame:
    """``(id, predicted)`` by the majority vote of a fitted Spark forest's trees."""
    forest = voting_forest(model)
    return predict_votes({(0, None): forest}, [(len(forest.feature), model.getMaxDepth())], rows).select("id", "predicted")


def fit_perceptron(train: DataFrame, hidden: tuple[int, ...] = (64, 32), classes: int = 3,
                   seed: int = 42, max_iter: int = 100):
    """Spark's multilayer perceptron: sigmoid hidden layers, softmax output, L-BFGS."""
    width = train.select(F.max(F.size("features"))).first()[0]
    mlp = MultilayerPerceptronClassifier(featuresCol="fv", labelCol="y", layers=[width, *hidden, classes],
                                         seed=seed, maxIter=max_iter)
    return mlp.fit(_ml_fit(train))


def predict(model, rows: DataFrame, with_probability: bool = False) -> DataFrame:
    """``(id, predicted)`` (and the winning class probability) for every row."""
    out = model.transform(_ml(rows))
    cols = [F.col("id"), F.col("prediction").cast("int").alias("predicted")]
    if with_probability:
        cols.append(F.array_max(vector_to_array("probability")).alias("probability"))
    return out.select(*cols)


# Rows that a task maps to kernel features at once.
KERNEL_ROWS = 500


def _with_cosines(batches: Iterable[pd.DataFrame], frequencies: KernelFrequencies, out: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), KERNEL_ROWS):
            part = pdf.iloc[start:start + KERNEL_ROWS]
            yield part.assign(**{out: list(frequencies.cosines(np.stack(part["features"].to_list()).astype(float)))})


def rbf_features(df: DataFrame, gamma: float, dim: int = 1024, seed: int = 42,
                 out: str = "z") -> DataFrame:
    """Append ``z``, whose dot products approximate ``exp(-gamma |x - x'|^2)``.

    The features depend only on the seed and the row, so every partition maps a row the same way.
    """
    ship_package(df.sparkSession)
    frequencies = KernelFrequencies(gamma, dim, seed)

    schema = with_fields(df.schema, (out, T.ArrayType(T.DoubleType())))
    return df.mapInPandas(lambda batches: _with_cosines(batches, frequencies, out), schema)


def fit_rbf_svm(train: DataFrame, C: float = 10.0, gamma: float = 0.5, dim: int = 1024,
                seed: int = 42, max_iter: int = 100):
    """Gaussian-kernel SVM approximated by a linear SVM on random Fourier features."""
    z = rbf_features(train, gamma, dim, seed).select("id", "label", F.col("z").alias("features"))
    return RbfSvmModel(fit_linear_svm(z, C, max_iter), gamma, dim, seed)


class RbfSvmModel:
    def __init__(self, linear, gamma: float, dim: int, seed: int):
        self.linear, self.gamma, self.dim, self.seed = linear, gamma, dim, seed

    def transform_rows(self, rows: DataFrame) -> DataFrame:
        z = rbf_features(rows, self.gamma, self.dim, self.seed).select("id", F.col("z").alias("features"))
        return predict(self.linear, z)
