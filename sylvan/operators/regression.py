"""Elastic-net linear regression from sufficient statistics.

Fitting reads the data once: one aggregate returns the row count, the means
and the population co-moments of the features and the target (per group when
folds are wanted).  The driver then solves the penalised problem on that small
matrix by coordinate descent until it stops moving, so the result is the exact
minimiser rather than an iteration-capped approximation.

With penalty ``reg`` (lambda) and mixing ``alpha``, population standard
deviations ``s_j`` and ``s_y`` and ``w_j = s_j * b_j``, the fit minimises::

    (1/2n) sum (y - a - x.b)^2 + reg*alpha*sum|w_j| + reg*(1-alpha)/(2*s_y) * sum w_j^2

which is the objective Spark's ``LinearRegression`` optimises with
standardisation on.  The intercept is not penalised; a constant feature gets
coefficient 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: int
    mean: np.ndarray      # (p + 1,) features then target
    cov: np.ndarray       # (p + 1, p + 1) population covariance


@dataclass
class LinearModel:
    intercept: float | None
    coefficients: list[float | None]
    n: int

    def prediction(self, features: list[Column]) -> Column:
        """Prediction as a Spark expression (no UDF)."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        expr = F.lit(float(self.intercept))
        for b, x in zip(self.coefficients, features):
            expr = expr + F.lit(float(b)) * x.cast("double")
        return expr


def moment_aggregates(cols: list[str]) -> list[Column]:
    """count, averages and population covariances of ``cols`` (last one is the target)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(cols[j]).cast("double")).alias(f"_c{i}_{j}"))
    return aggs


def _row_to_moments(row, k: int) -> Moments:
    n = int(row["_n"])
    mean = np.array([row[f"_m{i}"] or 0.0 for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"_c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    return Moments(n, mean, cov)


def compute_moments(df: DataFrame, features: list[str], target: str,
                    group_col: str | None = None) -> dict:
    """Moments of ``features + [target]``, overall or per ``group_col`` value.

    One pass with partial aggregation; only one small row per group reaches the driver.
    """
    cols = features + [target]
    aggs = moment_aggregates(cols)
    if group_col is None:
        return {None: _row_to_moments(df.agg(*aggs).collect()[0], len(cols))}
    rows = df.groupBy(group_col).agg(*aggs).collect()
    return {r[group_col]: _row_to_moments(r, len(cols)) for r in rows}


def combine(parts: list[Moments]) -> Moments:
    """Merge moments of disjoint row sets (parallel-axis rule)."""
    parts = [p for p in parts if p.n > 0]
    if not parts:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    cov = sum(p.n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts) / n
    return Moments(n, mean, cov)


def solve_elastic_net(m: Moments, reg: float = 0.3, alpha: float = 0.8,
                      tol: float = 1e-14, max_sweeps: int = 1_000_000) -> LinearModel:
    """Exact elastic-net minimiser from moments, by cyclic coordinate descent."""
    if m.n == 0:
        p = max(len(m.mean) - 1, 0)
        return LinearModel(None, [None] * p, 0)
    p = len(m.mean) - 1
    sd = np.sqrt(np.clip(np.diag(m.cov), 0.0, None))
    sd_y = sd[p]
    b = np.zeros(p)
    if sd_y > 0:
        active = [j for j in range(p) if sd[j] > 0]
        if active:
            s = sd[active]
            gram = m.cov[np.ix_(active, active)] / np.outer(s, s)
            c = m.cov[active, p] / s
            l1 = reg * alpha
            denom = np.diag(gram) + reg * (1 - alpha) / sd_y
            w = np.zeros(len(active))
            for _ in range(max_sweeps):
                delta = 0.0
                for j in range(len(active)):
                    r = c[j] - gram[j] @ w + gram[j, j] * w[j]
                    new = np.sign(r) * max(abs(r) - l1, 0.0) / denom[j]
                    delta = max(delta, abs(new - w[j]))
                    w[j] = new
                if delta <= tol * max(1.0, np.max(np.abs(w))):
                    break
            else:
                raise ArithmeticError(f"the elastic net did not converge in {max_sweeps} sweeps")
            b[active] = w / s
    intercept = float(m.mean[p] - b @ m.mean[:p])
    return LinearModel(intercept, [float(v) for v in b], m.n)


def fit_elastic_net(df: DataFrame, features: list[str], target: str,
                    reg: float = 0.3, alpha: float = 0.8) -> LinearModel:
    return solve_elastic_net(compute_moments(df, features, target)[None], reg, alpha)


def error_aggregates(actual: str, prediction: str) -> list[Column]:
    """n, mae, rmse and mse of ``actual - prediction``."""
    e = F.col(actual).cast("double") - F.col(prediction)
    return [F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e * e).alias("mse")]


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: n, slope and intercept.

    ``regr_slope`` and ``regr_intercept`` return null with fewer than two rows
    or a constant ``x``.
    """
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
                  F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"))
