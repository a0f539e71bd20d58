"""Streaming ingest of listing drops and of the listing change feed.

* ``dedupe_stream`` writes each distinct listing row once.  The de-duplication
  state holds only the key ``(listing_id, loaded_at)`` - rows sharing it are
  copies - and the Parquet file sink commits each batch exactly once, so a
  restart from the checkpoint neither loses nor repeats rows.  Nothing is
  dropped for lateness: there is no watermark.

* ``upsert_stream`` folds the change feed into per-listing effects with a
  streaming aggregate (the same idempotent aggregates as the batch merge, so
  arrival order, late updates and repeated updates do not matter).  Each
  micro-batch upserts the changed listings into a log keyed by batch; the
  listings table is the starting snapshot overlaid with the latest logged
  version of every listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sylvan.operators import listings as lst
from sylvan.streaming.batches import read_batches, write_batch


def dedupe_stream(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    writer = (stream.dropDuplicates(lst.LISTING_KEY).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _effect_schema() -> T.StructType:
    upd = T.StructType([T.StructField("changed_at", T.TimestampType()), T.StructField("update_id", T.LongType()),
                        T.StructField("v", T.LongType())])
    return T.StructType([T.StructField("listing_id", T.LongType()), T.StructField("deleted", T.BooleanType()),
                         T.StructField("last_changed_at", T.TimestampType()),
                         T.StructField("_selling_price", upd), T.StructField("_km_driven", upd)])


def upsert_stream(updates: DataFrame, current: DataFrame, table_dir: str, checkpoint: str,
                  trigger_once: bool = True) -> StreamingQuery:
    """Apply a stream of listing updates to ``current`` (one row per listing).

    The streaming aggregate emits, for every listing touched by a batch, its
    cumulative effect; the batch function joins those few listings to the
    snapshot and logs their new rows (or their deletion).
    """
    effects = lst.update_effects(updates)
    cols = current.columns

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*[f.name for f in _effect_schema().fields])
        rows = (current.join(changed, "listing_id")
                .select(*[F.coalesce(F.col(f"_{c}.v"), F.col(c)).alias(c) if c in lst.UPDATABLE else F.col(c)
                          for c in cols], "last_changed_at", "deleted"))
        write_batch(rows, f"{table_dir}/log", batch_id)

    writer = (effects.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_upserted(spark: SparkSession, current: DataFrame, table_dir: str) -> DataFrame:
    """The listings table: snapshot rows overlaid by their latest logged version."""
    schema = T.StructType(list(current.schema.fields) + [
        T.StructField("last_changed_at", T.TimestampType()), T.StructField("deleted", T.BooleanType()),
        T.StructField("batch_id", T.LongType())])
    log = read_batches(spark, f"{table_dir}/log", schema)
    base = current.select("*", F.lit(None).cast("timestamp").alias("last_changed_at"),
                          F.lit(False).alias("deleted"), F.lit(-1).cast("long").alias("batch_id"))
    both = base.unionByName(log.select(*base.columns))
    w = Window.partitionBy("listing_id").orderBy(F.col("batch_id").desc())
    latest = both.withColumn("_rn", F.row_number().over(w)).filter((F.col("_rn") == 1) & ~F.col("deleted"))
    return latest.select(*current.columns, "last_changed_at")
