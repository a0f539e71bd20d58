"""Classification metrics computed from the confusion table.

Everything starts from one grouped count of ``(keys..., actual, predicted)``,
which Spark aggregates partially on the map side, so the raw prediction rows
are scanned once whatever the number of metrics.  The label set of a group is
the union of its actual and predicted labels.

* accuracy = correct / n
* macro F1 = plain mean over the label set of 2 TP / (actual count + predicted count)
* Cohen's kappa = (p0 - pe) / (1 - pe) with pe = sum(actual_k * predicted_k) / n^2,
  null when pe = 1
"""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(df: DataFrame, keys: list[str], actual: str = "actual",
                predicted: str = "predicted") -> DataFrame:
    """``n`` per group and (actual, predicted) pair; rows with a null label are dropped."""
    return (df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
            .groupBy(*keys, F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def per_class(counts: DataFrame, keys: list[str]) -> DataFrame:
    """support, predicted_count and tp for every label in each group's label set."""
    sides = F.explode(F.array(
        F.struct(F.col("actual").alias("label"), F.col("n").alias("support"), F.lit(0).cast("long").alias("pred"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("tp")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).cast("long").alias("support"), F.col("n").alias("pred"),
                 F.lit(0).cast("long").alias("tp"))))
    return (counts.select(*keys, sides.alias("s")).select(*keys, "s.*")
            .groupBy(*keys, "label")
            .agg(F.sum("support").alias("support"), F.sum("pred").alias("predicted_count"),
                 F.sum("tp").alias("tp")))


def per_class_scores(counts: DataFrame, keys: list[str]) -> DataFrame:
    c = per_class(counts, keys)
    return c.select(*keys, "label", "support", "predicted_count", "tp",
                    F.try_divide(F.col("tp"), F.col("predicted_count")).alias("precision"),
                    F.try_divide(F.col("tp"), F.col("support")).alias("recall"),
                    (2 * F.col("tp") / (F.col("support") + F.col("predicted_count"))).alias("f1"))


def scores(counts: DataFrame, keys: list[str]) -> DataFrame:
    """n, correct, labels, accuracy, macro_f1, p0, pe and kappa per group."""
    c = per_class(counts, keys)
    g = c.groupBy(*keys).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.count(F.lit(1)).cast("int").alias("labels"),
        F.avg(2 * F.col("tp") / (F.col("support") + F.col("predicted_count"))).alias("macro_f1"),
        F.sum(F.col("support").cast("double") * F.col("predicted_count")).alias("_agree"))
    p0 = F.col("correct") / F.col("n")
    pe = F.col("_agree") / (F.col("n").cast("double") * F.col("n"))
    return (g.withColumn("accuracy", p0).withColumn("p0", p0).withColumn("pe", pe)
            .withColumn("kappa", F.when(F.col("pe") != 1.0,
                                        (F.col("p0") - F.col("pe")) / (1.0 - F.col("pe"))))
            .drop("_agree"))


def confusion_matrix(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Every ordered label pair of each group's label set with its count, zeros included.

    The grid is the label set joined with itself on the group keys; its size is
    the number of classes squared per group, independent of the row count.
    """
    labels = per_class(counts, keys).select(*keys, "label")
    a = labels.withColumnRenamed("label", "actual")
    p = labels.withColumnRenamed("label", "predicted")
    grid = a.join(p, keys) if keys else a.crossJoin(p)
    return (grid.join(counts, [*keys, "actual", "predicted"], "left")
            .select(*keys, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def classification_scores(df: DataFrame, keys: list[str] | None = None, actual: str = "actual",
                          predicted: str = "predicted") -> DataFrame:
    """accuracy, macro_f1 and kappa (with n) per group of a predictions table."""
    keys = keys or []
    s = scores(pair_counts(df, keys, actual, predicted), keys)
    return s.select(*keys, "n", "accuracy", "macro_f1", "kappa")


class ClassificationScoreEvaluator(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """Spark ML evaluator: one of accuracy, macro_f1 or kappa of a predictions table.

    ``evaluate(df)`` returns a float computed by the same single aggregate as
    ``classification_scores``, not-a-number where the score is undefined;
    ``evaluate_all`` returns all three at once, so one fit can be scored for
    every metric.  It works in Spark's ``CrossValidator`` and can be saved.
    """

    metric = Param(Params._dummy(), "metric", "accuracy, macro_f1 or kappa", TypeConverters.toString)
    actual = Param(Params._dummy(), "actual", "column of true labels", TypeConverters.toString)
    predicted = Param(Params._dummy(), "predicted", "column of predicted labels", TypeConverters.toString)

    def __init__(self, metric: str = "accuracy", actual: str = "actual", predicted: str = "predicted"):
        super().__init__()
        if metric not in ("accuracy", "macro_f1", "kappa"):
            raise ValueError(f"unknown metric {metric}")
        self._set(metric=metric, actual=actual, predicted=predicted)

    def evaluate_all(self, df: DataFrame) -> dict:
        rows = classification_scores(df, [], self.getOrDefault(self.actual), self.getOrDefault(self.predicted)).collect()
        if not rows:
            return {"n": 0, "accuracy": None, "macro_f1": None, "kappa": None}
        return rows[0].asDict()

    def _evaluate(self, dataset: DataFrame) -> float:
        score = self.evaluate_all(dataset)[self.getOrDefault(self.metric)]
        return float("nan") if score is None else score

    def isLargerBetter(self) -> bool:
        return True
