"""Is one classifier really better than another?  Bootstrap intervals for score differences.

Drawing n rows with replacement only matters through how often each combination of
labels is drawn.  So one aggregate counts the combinations, and every draw is a
multinomial sample over these few cells: exactly the bootstrap over the rows, at a
cost that doesn't depend on how many there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.session import ship_package

METRICS = ("accuracy", "macro_f1", "kappa")
DRAWS_AT_ONCE = 250


def cell_scores(counts: np.ndarray, actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Accuracy, macro F1 and kappa for each row of ``counts``; not-a-number where undefined.

    Column j of ``counts`` says how often ``actual[j]`` was predicted as ``predicted[j]``.  Labels that a row lacks don't take part.
    """
    labels = np.unique(np.concatenate([actual, predicted]))
    truth, guess = (x[:, None] == labels for x in (actual, predicted))
    support, guessed, hits = (counts @ m.astype(np.float64) for m in (truth, guess, truth & guess))
    n = counts.sum(axis=1).astype(np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        there = support + guessed > 0
        f1 = np.where(there, 2 * hits / np.where(there, support + guessed, 1), 0).sum(axis=1) / there.sum(axis=1)
        right, chance = hits.sum(axis=1) / n, (support * guessed).sum(axis=1) / n ** 2
        return np.stack([right, f1, np.where(chance == 1, np.nan, (right - chance) / (1 - chance))], axis=1)


def compare_cells(cells: pd.DataFrame, draws: int, seed: int) -> pd.DataFrame:
    """Scores of both sides and 95 percent limits of their difference, from ``actual_a, predicted_a, actual_b, predicted_b, n``."""
    cells = cells.sort_values(["actual_a", "predicted_a", "actual_b", "predicted_b"])
    n = cells["n"].to_numpy(np.int64)
    sides = [(cells[f"actual_{s}"].to_numpy(), cells[f"predicted_{s}"].to_numpy()) for s in "ab"]
    rng, apart = np.random.default_rng(seed), []
    for at in range(0, draws, DRAWS_AT_ONCE):
        drawn = rng.multinomial(n.sum(), n / n.sum(), size=min(DRAWS_AT_ONCE, draws - at))
        apart.append(cell_scores(drawn, *sides[0]) - cell_scores(drawn, *sides[1]))
    apart, (a, b) = np.concatenate(apart), (cell_scores(n[None], *side)[0] for side in sides)
    rows = []
    for k, metric in enumerate(METRICS):
        known = apart[~np.isnan(apart[:, k]), k]
        low, high = np.percentile(known, [2.5, 97.5]) if len(known) and not np.isnan(a[k] + b[k]) else (np.nan, np.nan)
        rows.append((metric, n.sum(), a[k], b[k], low, high))
    return pd.DataFrame(rows, columns=["metric", "n", "score_a", "score_b", "low", "high"])


def score_differences(pairs: DataFrame, keys: list[str], draws: int = 4000, seed: int = 42) -> DataFrame:
    """Compare two predictions for the same things, for each group of ``keys``.

    ``pairs`` has ``actual_a, predicted_a, actual_b, predicted_b``, none null.  Returns, for every metric, ``n, score_a, score_b`` and
    the limits ``low, high`` that hold 95 percent of the bootstrapped differences a - b.  Undefined values are null.  The
    draws depend only on ``seed``, the keys and the counts, not on the partitioning.
    """
    ship_package(pairs.sparkSession)
    labels = ["actual_a", "predicted_a", "actual_b", "predicted_b"]
    cells = pairs.groupBy(*keys, *labels).agg(F.count("*").alias("n"))
    schema = ", ".join([f"`{c}` {pairs.schema[c].dataType.simpleString()}" for c in keys]
                       + ["metric string, n bigint, score_a double, score_b double, low double, high double"])

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = compare_cells(group, draws, zlib.crc32(repr((seed, *map(str, key))).encode()))
        for at, (name, value) in enumerate(zip(keys, key, strict=True)):
            found.insert(at, name, value)
        return found

    compared = cells.groupBy(*keys).applyInPandas(compare, schema)
    return compared.select(*keys, "metric", "n", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("score_a", "score_b", "low", "high")])
