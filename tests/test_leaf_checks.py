"""Near-identical groups, grouped splits, doubtful labels and drift, against plain versions on small data."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sylvan.operators import splits
from sylvan.operators.drift import kernel_drift


def _groups(n: int, links) -> list[int]:
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_groups_of_one_split_like_single_rows(spark):
    rows = spark.range(101).withColumn("n", F.lit(1))
    one, other = splits.exact_split(rows, "id"), splits.grouped_split(rows, "id", "n")
    assert sorted(map(tuple, one.select("id", "split").collect())) == sorted(map(tuple, other.select("id", "split").collect()))


def test_drift_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(0, 1, (60, 30))
    months = {datetime.date(2024, m, 1): rng.normal(0.3 * m, 1, (n, 30)) for m, n in ((1, 40), (2, 2), (3, 1), (4, 25))}

    def likeness(a, b):
        return np.exp(-0.01 * ((a[:, None] - b[None]) ** 2).sum(2))

    def within(a):
        return (likeness(a, a).sum() - len(a)) / (len(a) * (len(a) - 1))

    rows = spark.createDataFrame([(m, v.tolist()) for m, x in months.items() for v in x], "period date, features array<double>")
    reference = spark.createDataFrame([(v.tolist(),) for v in base], "features array<double>")
    for r in kernel_drift(rows, reference, 0.01).collect():
        x = months[r.period]
        assert r.n_rows == len(x)
        if len(x) == 1:
            assert r.drift is None
        else:
            exact = within(x) + within(base) - 2 * likeness(x, base).mean()
            assert abs(r.drift - exact) <= max(0.01, 0.1 * abs(exact))
    assert [r.drift for r in kernel_drift(rows, reference.limit(1), 0.01).collect()] == [None] * 4
