"""Profile drops of a table as they arrive, without going back to earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sylvan.operators.drop_profile import profile_drops, summarise_drops
from sylvan.streaming.batches import read_batches, write_batch

SUMMARY = "drop string, column_name string, n_rows long, null_count long, sketch binary, batch_id long"


def summary_stream(rows: DataFrame, drop: str, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Add the summaries of all new rows to ``table_dir``; a replayed batch changes nothing."""
    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(summarise_drops(batch, drop), table_dir, batch_id)

    return (rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """The profile of all drops summarised so far; see :func:`sylvan.operators.drop_profile.profile_drops`."""
    return profile_drops(read_batches(spark, table_dir, SUMMARY))
