"""Scores of deployed leaf classifiers against expert confirmations.

Scored rows: for each model version and image the latest score wins (ties to
the greater diagnosis id); rows still lacking a confirmed or a predicted label
are then left out.  Repeated diagnosis rows are copies and collapse in the
same step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.functions.dates import utc_day
from sylvan.operators import bootstrap, metrics
from sylvan.sources.tables import read_table

MODEL_KEYS = ["model_name", "model_version"]


def latest_scores(diagnoses: DataFrame) -> DataFrame:
    """Latest diagnosis per model version and image (copies count once)."""
    w = Window.partitionBy(*MODEL_KEYS, "image_id").orderBy(
        F.col("scored_at").desc(), F.col("diagnosis_id").desc())
    return (diagnoses.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn"))


def scored_rows(diagnoses: DataFrame) -> DataFrame:
    """Latest confirmed diagnoses as ``(model_name, model_version, image_id, actual, predicted, scored_at)``."""
    latest = latest_scores(diagnoses.select(*MODEL_KEYS, "image_id", "diagnosis_id", "scored_at",
                                            "confirmed_label", "predicted_label"))
    return (latest.filter(F.col("confirmed_label").isNotNull() & F.col("predicted_label").isNotNull())
            .select(*MODEL_KEYS, "image_id", "scored_at",
                    F.col("confirmed_label").alias("actual"), F.col("predicted_label").alias("predicted")))


def _counts(spark: SparkSession, base_dir: str, keys=MODEL_KEYS) -> DataFrame:
    rows = scored_rows(read_table(spark, base_dir, "leaf_diagnoses"))
    return metrics.pair_counts(rows, keys)


def diagnosis_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed diagnoses per model version by actual and predicted label, zeros included."""
    return metrics.confusion_matrix(_counts(spark, base_dir), MODEL_KEYS)


def diagnosis_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    s = metrics.scores(_counts(spark, base_dir), MODEL_KEYS)
    return s.select(*MODEL_KEYS, "n", "correct", "accuracy")


def diagnosis_macro_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    s = metrics.scores(_counts(spark, base_dir), MODEL_KEYS)
    return s.select(*MODEL_KEYS, "n", "labels", "macro_f1")


def diagnosis_kappa(spark: SparkSession, base_dir: str) -> DataFrame:
    s = metrics.scores(_counts(spark, base_dir), MODEL_KEYS)
    return s.select(*MODEL_KEYS, "n", "p0", "pe", "kappa")


def diagnosis_scores_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    s = metrics.scores(_counts(spark, base_dir), MODEL_KEYS)
    return s.select(*MODEL_KEYS, "n", "accuracy", "macro_f1", "kappa")


def per_class_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.per_class_scores(_counts(spark, base_dir), MODEL_KEYS)


def daily_scores(rows: DataFrame) -> DataFrame:
    """accuracy, macro F1 and kappa per model version and UTC day of ``scored_at``."""
    keys = MODEL_KEYS + ["day"]
    day = rows.withColumn("day", utc_day("scored_at"))
    s = metrics.scores(metrics.pair_counts(day, keys), keys)
    return s.select(*keys, "n", "accuracy", "macro_f1", "kappa")


def version_pairs(rows: DataFrame) -> DataFrame:
    """Every two model versions that scored the same image, side by side, the first by name and version on side a.

    An image has one scored row for each version, so it gives as many rows as there are pairs of versions.
    """
    a, b = (rows.select("image_id", F.struct("model_name", "model_version").alias(f"model_{s}"), F.col("actual").alias(f"actual_{s}"),
                        F.col("predicted").alias(f"predicted_{s}")) for s in "ab")
    return (a.join(b, "image_id").where("model_a < model_b")
            .select(*[F.col(f"model_{s}.{c}").alias(f"{c.removeprefix('model_')}_{s}") for s in "ab" for c in MODEL_KEYS],
                    "actual_a", "predicted_a", "actual_b", "predicted_b"))


def diagnosis_model_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every two model versions on the images that both judged, with intervals for the difference."""
    rows = scored_rows(read_table(spark, base_dir, "leaf_diagnoses"))
    return bootstrap.score_differences(version_pairs(rows), ["name_a", "version_a", "name_b", "version_b"])


SCORED_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, model_version, image_id
                                 ORDER BY scored_at DESC, diagnosis_id DESC) AS rn
    FROM leaf_diagnoses) WHERE rn = 1),
s AS (SELECT model_name, model_version, confirmed_label AS actual, predicted_label AS predicted
      FROM latest WHERE confirmed_label IS NOT NULL AND predicted_label IS NOT NULL),
labels AS (SELECT DISTINCT model_name, model_version, actual AS label FROM s
           UNION SELECT DISTINCT model_name, model_version, predicted FROM s),
pc AS (
  SELECT l.model_name, l.model_version, l.label,
         (SELECT count(*) FROM s WHERE s.model_name = l.model_name AND s.model_version = l.model_version
                                   AND s.actual = l.label) AS support,
         (SELECT count(*) FROM s WHERE s.model_name = l.model_name AND s.model_version = l.model_version
                                   AND s.predicted = l.label) AS predicted_count,
         (SELECT count(*) FROM s WHERE s.model_name = l.model_name AND s.model_version = l.model_version
                                   AND s.actual = l.label AND s.predicted = l.label) AS tp
  FROM labels l),
g AS (
  SELECT model_name, model_version, sum(support)::BIGINT AS n, sum(tp)::BIGINT AS correct,
         count(*)::INTEGER AS labels, avg(2.0 * tp / (support + predicted_count)) AS macro_f1,
         sum(tp) / sum(support) AS p0,
         sum(support * predicted_count)::DOUBLE / (sum(support)::DOUBLE * sum(support)) AS pe
  FROM pc GROUP BY ALL)"""

CONFUSION_SQL = SCORED_SQL + """
SELECT a.model_name, a.model_version, a.label AS actual, p.label AS predicted,
       (SELECT count(*) FROM s WHERE s.model_name = a.model_name AND s.model_version = a.model_version
                                 AND s.actual = a.label AND s.predicted = p.label)::BIGINT AS n
FROM labels a JOIN labels p USING (model_name, model_version)"""

ACCURACY_SQL = SCORED_SQL + "\nSELECT model_name, model_version, n, correct, correct / n AS accuracy FROM g"
MACRO_F1_SQL = SCORED_SQL + "\nSELECT model_name, model_version, n, labels, macro_f1 FROM g"
KAPPA_SQL = SCORED_SQL + """
SELECT model_name, model_version, n, p0, pe, CASE WHEN pe <> 1 THEN (p0 - pe) / (1 - pe) END AS kappa FROM g"""
SCORES_SQL = SCORED_SQL + """
SELECT model_name, model_version, n, p0 AS accuracy, macro_f1,
       CASE WHEN pe <> 1 THEN (p0 - pe) / (1 - pe) END AS kappa FROM g"""
PER_CLASS_SQL = SCORED_SQL + """
SELECT model_name, model_version, label, support::BIGINT AS support,
       predicted_count::BIGINT AS predicted_count, tp::BIGINT AS tp,
       CASE WHEN predicted_count > 0 THEN tp / predicted_count END AS precision,
       CASE WHEN support > 0 THEN tp / support END AS recall,
       2.0 * tp / (support + predicted_count) AS f1
FROM pc"""
