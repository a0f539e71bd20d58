"""Mix sources to target weights by weighted fair queueing.

Each source sends its shuffled documents one after another.  A document's virtual
finish time is the number of its source's tokens up to its end, divided by the
source's target.  Sorting all documents by that time interleaves the sources in
proportion to their targets at every point, and since the targets add up to the
budget, the budget is spent at time 1: the mix is truncated there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.llm.rows import SPACE, row_key, stored, unused_name
from sylvan.sources.workspace import new_run_dir

#: Shuffled documents of a source are added up in so many slots, so that no task holds a whole source.
SLOT_BITS = 12


def word_count(text: Column | str) -> Column:
    """Number of white-space separated words, 0 for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    blank = sum(F.rlike(F.substring(text, at, 1), F.lit(SPACE)).cast("long") for at in (1, -1))
    return F.when(text == "", F.lit(0).cast("long")).otherwise(F.size(F.split(text, SPACE + "+")) - blank)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, repeats: int) -> DataFrame:
    """Share a budget among ``sizes(source, source_size)``: adds ``target``.

    Sources in code-point order, null last, weigh ``weights``, repeating.  The budget is ``budget`` times all sizes.
    No target exceeds ``repeats`` times its source's size; what is over is shared by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    most = F.col("source_size") * float(repeats)
    # Sources fill up in the order of most / weight: each is full if an even share of what is left would exceed it.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = (sizes.withColumn("weight", weight).withColumn("most", most)
              .withColumn("level", (F.sum("source_size").over(everyone) * budget - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("full", F.col("level") * F.col("weight") >= F.col("most")))
    # From the first that isn't full on, an even share of what is left is the level of all.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)
    return shares.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, repeats: int = 2, seed: int = 42) -> DataFrame:
    """Decide how much of each row of ``docs(doc_id, text, source)`` the mix takes.

    Returns one row per input row: ``row_key, doc_id, size`` (words), ``source_size, target, taken`` (words taken,
    repeats counted) and ``finish``, the virtual time at which the row's first copy ends.  A source may be sent up
    to ``repeats`` times over; a document being sent when the budget is spent is taken in part.  The order depends only
    on ids, texts and ``seed``, so reruns agree.  Null texts have size 0; a null source is a source of its own.
    """
    folder = new_run_dir(docs.sparkSession, "mix")
    place = F.xxhash64("row_key", F.lit(seed))
    rows = stored(docs.select(row_key().alias("row_key"), F.struct("source").alias("queue"), word_count("text").alias("size"))
                  .withColumn("place", place).withColumn("slot", F.shiftright("place", 64 - SLOT_BITS)), folder, "sizes")
    slots = stored(rows.groupBy("queue", "slot").agg(F.sum("size").alias("slot_size")), folder, "slots")
    sizes = slots.groupBy("queue").agg(F.sum("slot_size").alias("source_size")).select(F.col("queue.source").alias("source"), "source_size")
    targets = source_targets(sizes, weights, budget, repeats).select(F.struct("source").alias("queue"), "source_size", "target")
    earlier = Window.partitionBy("queue").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = stored(slots.withColumn("sent", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0))).join(targets, "queue")
                   .select("queue", "slot", "sent", "source_size", "target"), folder, "queues")
    within = Window.partitionBy("queue", "slot").orderBy("place", "row_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("sent") + F.sum("size").over(within)
    queued = rows.join(slots, ["queue", "slot"]).withColumn("end", end)
    limit = F.floor("target")
    copies = [F.greatest(F.lit(0), F.least(F.col("size"), limit - (F.col("end") - F.col("size") + F.col("source_size") * k))) for k in range(repeats)]
    finish = F.when(F.col("target") > 0, F.col("end") / F.col("target")).otherwise(0.0)
    return queued.select("row_key", F.col("row_key.id").alias("doc_id"), "size", "source_size", "target",
                         sum(copies[1:], copies[0]).cast("long").alias("taken"), finish.alias("finish"))


def mixed_documents(docs: DataFrame, **settings: object) -> DataFrame:
    """The rows of ``docs`` that the mix takes, in its order, with ``taken`` and ``finish`` added.

    ``settings`` go to :func:`mix_sources`.  Columns of the same names are replaced.
    """
    key = unused_name(docs, "row_key")
    mix = mix_sources(docs, **settings).where("taken > 0").select(F.col("row_key").alias(key), "taken", "finish")
    mix = mix.dropDuplicates([key])  # rows alike in id and text stand for one another
    kept = [c for c in docs.columns if c.lower() not in ("taken", "finish")]
    return docs.withColumn(key, row_key()).select(key, *kept).join(mix, key).select(*kept, "taken", "finish").orderBy("finish")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Say for every document how many of its words a mix of one and a half times the corpus takes, in the mix's order."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).drop("row_key").orderBy("finish")
