"""Daily accuracy, macro F1 and kappa of deployed models as diagnoses stream in.

State: the latest diagnosis per (model version, image), kept by a streaming
aggregate (``max`` of ``(scored_at, diagnosis_id, ...)``), so a re-score
replaces an earlier one whenever it arrives and repeated rows change nothing.
Each micro-batch logs the changed latest rows, then recomputes the daily
metrics of just the days those rows moved into or out of, and logs them; the
metrics table is the latest logged row per (model version, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sylvan.functions.dates import utc_day
from sylvan.operators import metrics
from sylvan.streaming.batches import read_batches, write_batch

KEYS = ["model_name", "model_version"]
LATEST_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("model_version", T.StringType()),
    T.StructField("image_id", T.LongType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("diagnosis_id", T.LongType()), T.StructField("actual", T.StringType()),
    T.StructField("predicted", T.StringType()), T.StructField("batch_id", T.LongType())])
METRIC_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("model_version", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("macro_f1", T.DoubleType()),
    T.StructField("kappa", T.DoubleType()), T.StructField("batch_id", T.LongType())])


def _latest(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEYS, "image_id").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def metrics_stream(diagnoses: DataFrame, table_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    latest = diagnoses.groupBy(*KEYS, "image_id").agg(
        F.max(F.struct("scored_at", "diagnosis_id", F.col("confirmed_label").alias("actual"),
                       F.col("predicted_label").alias("predicted"))).alias("s"))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*KEYS, "image_id", "s.scored_at", "s.diagnosis_id", "s.actual", "s.predicted",
                               F.lit(batch_id).cast("long").alias("batch_id")).persist()
        log_dir = f"{table_dir}/scored"
        before = read_batches(spark, log_dir, LATEST_SCHEMA).filter(F.col("batch_id") < batch_id)
        old = _latest(before.join(changed.select(*KEYS, "image_id"), [*KEYS, "image_id"], "left_semi"))
        write_batch(changed.drop("batch_id"), log_dir, batch_id)
        days = (changed.select(*KEYS, utc_day("scored_at").alias("day"))
                .unionByName(old.select(*KEYS, utc_day("scored_at").alias("day"))).distinct())
        upto = read_batches(spark, log_dir, LATEST_SCHEMA).filter(F.col("batch_id") <= batch_id)
        rows = (_latest(upto).withColumn("day", utc_day("scored_at"))
                .join(days, [*KEYS, "day"], "left_semi"))
        scored = metrics.classification_scores(rows, KEYS + ["day"])
        out = (days.join(scored, [*KEYS, "day"], "left")
               .select(*KEYS, "day", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "accuracy", "macro_f1", "kappa"))
        write_batch(out, f"{table_dir}/daily", batch_id)
        changed.unpersist()

    writer = (latest.writeStream.outputMode("update").foreachBatch(update)
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    log = read_batches(spark, f"{table_dir}/daily", METRIC_SCHEMA)
    w = Window.partitionBy(*KEYS, "day").orderBy(F.col("batch_id").desc())
    latest = log.withColumn("_rn", F.row_number().over(w)).filter((F.col("_rn") == 1) & (F.col("n") > 0))
    return latest.select(*KEYS, "day", "n", "accuracy", "macro_f1", "kappa")
