import numpy as np
from pyspark.ml.classification import RandomForestClassifier

from sylvan.operators import classifiers as clf


def test_rows_keep_their_place_in_every_tree(spark):
    x = np.random.default_rng(3).standard_normal((400, 9))
    rows = spark.createDataFrame([(i, int(v[0] > 0) + int(v[1] > 0), v.tolist()) for i, v in enumerate(x)], "id long, label int, features array<double>")
    model = clf.fit_forest(rows, 15, 6)
    assert model.getCacheNodeIds()
    plain = RandomForestClassifier(featuresCol="fv", labelCol="y", numTrees=15, maxDepth=6, featureSubsetStrategy="sqrt", seed=42, maxMemoryInMB=1024)
    assert [t.toDebugString.split("\n")[1:] for t in model.trees] == [t.toDebugString.split("\n")[1:] for t in plain.fit(clf._ml_fit(rows)).trees]


def test_wide_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    rows = spark.range(60).selectExpr("id", "cast(id % 2 as int) label", "transform(sequence(1, 20), i -> double(i * id % 7)) features")
    parts, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, data: parts.append(data.rdd.getNumPartitions()) or fit(self, data))
    clf.fit_forest(rows, 2, 2)
    monkeypatch.setattr(clf, "FOREST_VALUES_PER_PARTITION", 400)
    clf.fit_forest(rows, 2, 2)
    assert parts == [1, 3]
