"""How far groups of feature vectors have moved from a reference set.

The measure is the squared maximum mean discrepancy under a Gaussian kernel: the
mean likeness within each set minus that between the two.  With random kernel
features, sums of features replace all pairs, so one pass over the rows is enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.kernel_features import KernelFrequencies
from sylvan.session import ship_package


def kernel_drift(rows: DataFrame, reference: DataFrame, gamma: float, dim: int = 8192, seed: int = 42) -> DataFrame:
    """``(period, n_rows, drift)`` for each period of ``rows(period, features)`` against ``reference(features)``.

    ``period`` is a date.  The drift is near 0 where both sets look alike, and null where either has fewer than two rows.
    """
    ship_package(rows.sparkSession)
    frequencies = KernelFrequencies(gamma, dim, seed)

    def add_up(batches):
        sums: dict = {}
        for pdf in batches:
            for period, part in pdf.groupby("period", dropna=False):
                for start in range(0, len(part), 200):
                    z = frequencies.pairs(np.stack(part["features"].iloc[start:start + 200].to_list())).sum(0)
                    key = None if pd.isna(period) else period
                    sums[key] = sums.get(key, 0) + z
        if sums:
            yield pd.DataFrame({"period": list(sums), "sums": list(sums.values())})

    def feature_sums(vectors: DataFrame) -> DataFrame:
        parts = vectors.select("period", "features").mapInPandas(add_up, "period date, sums array<double>")
        return parts.select("period", F.posexplode("sums").alias("place", "part")).groupBy("period", "place").agg(F.sum("part").alias("total"))

    base = feature_sums(reference.withColumn("period", F.lit(None).cast("date"))).select("place", F.col("total").alias("base"))
    likeness = feature_sums(rows).join(F.broadcast(base), "place").groupBy("period").agg(
        F.sum(F.col("total") * F.col("total")).alias("own"), F.sum(F.col("base") * F.col("base")).alias("other"),
        F.sum(F.col("total") * F.col("base")).alias("between"))
    n, m = F.col("n_rows"), F.lit(reference.count())
    drift = (F.col("own") - n) / (n * (n - 1)) + (F.col("other") - m) / (m * (m - 1)) - 2 * F.col("between") / (n * m)
    return (rows.groupBy("period").agg(F.count(F.lit(1)).alias("n_rows")).join(likeness, "period", "left")
            .select("period", "n_rows", F.when((n > 1) & (m > 1), drift).alias("drift")))
