from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from sylvan.operators import classifiers as clf
from sylvan.plans import vectors as vec
from sylvan.sources.workspace import new_run_dir

GRID = "family string, param string, value string, value_type string, position int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 3, 240)
    x = rng.normal(0, 0.3, (240, 12)) + np.eye(3)[labels].repeat(4, axis=1)
    rows = [(i, int(y), v.tolist(), i * 7919 % 10007, "test" if i % 4 == 0 else "train") for i, (y, v) in enumerate(zip(labels, x))]
    return spark.createDataFrame(rows, "id long, label int, features array<double>, h long, split string").persist()


@pytest.mark.parametrize("family,values", [
    ("svm", {"C": ["1", "10"], "gamma": ["0.1"], "kernel": ["linear", "rbf"]}),
    ("dense", {"batch_size": ["20"], "epochs": ["5", "15"], "unit": ["16"], "unit2": ["8"]}),
    ("conv1d", {"batch_size": ["20"], "epochs": ["3", "15"], "unit": ["8"], "unit2": ["4"]}),
    ("forest", {"n_estimators": ["5", "20"], "max_features": ["sqrt"], "max_depth": ["4"]}),
])
def test_best_candidate_is_refitted_and_saved(spark, vectors, family, values):
    kinds = {"C": "int", "gamma": "float", "kernel": "text", "max_features": "text"}
    grid = spark.createDataFrame([(family, p, v, kinds.get(p, "int"), i) for p, vs in values.items() for i, v in enumerate(vs)], GRID)
    out = f"{new_run_dir(spark, 'test')}/best"
    summary = getattr(vec, f"{family}_grid_search")(vectors, grid, out)
    assert summary.count() == int(np.prod([len(v) for v in values.values()]))
    test = vec.test_rows(vectors)
    if family == "forest":
        found = clf.predict_forest(RandomForestClassificationModel.load(out), test)
    else:
        found = vec.FittedNetwork.load(spark, out).predict(test)
    right = found.join(test, "id").agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0]
    assert found.count() == test.count() and right > 0.85
