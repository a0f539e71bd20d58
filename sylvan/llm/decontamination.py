"""Find short test items inside long documents, by MinHash containment.

How many of an item's word shingles a document holds is its containment.  Items
are partitioned by size.  From each item only its smallest shingle hashes are
kept, just so many that an item contained to the threshold must have one of them
in the document; larger items keep more.  Documents look up only shingle hashes
that are small enough to be among these: each partition has its highest hash and
its smallest item, and a document too short for that item leaves the partition out.  An item shorter than a shingle is one shingle of its own
length, which is looked up among the document's word runs of that length.  What is
found is verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.rows import SPACE, drop_rows, row_key, stored
from sylvan.sources.workspace import new_run_dir


def words(text: Column | str) -> Column:
    """Lower-case words; a null or blank text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE + "+"), "")


def _shingles(parts: str, size: int | Column) -> Column:
    """Each run of ``size`` elements of the array column ``parts``, hashed if they are hashes, else joined as text.

    Fewer elements make one run.  ``parts`` must be a column of its own, not an expression: it is read at every run.
    """
    starts = F.slice(parts, 1, F.greatest(F.size(parts) - (size - 1), F.least(F.size(parts), F.lit(1))))
    if parts == "word_hashes":
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(parts, i + k) for k in range(1, size)]))
    return F.transform(starts, lambda x, i: F.array_join(F.slice(parts, i + 1, size), " "))


def hashed_words(rows: DataFrame) -> DataFrame:
    """Add the array ``word_hashes`` to ``rows(words)``."""
    return rows.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))


def hash_limit(partitions: list[Row], threshold: float) -> Column:
    """The highest ``hash`` that a document of ``doc_size`` shingles can share with an item of ``partitions(hash, size)``."""
    none = F.lit(-(1 << 63))
    return F.greatest(none, none, *[F.when(F.col("doc_size") >= p["size"] * threshold, F.lit(p["hash"])) for p in partitions])


def find_test_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return ``row_key, doc_id, item_id, containment`` for every item found in a row of ``docs(doc_id, text)``.

    ``items`` has ``item_id, text``.  Containment is the share of the item's distinct shingles that the document
    holds, at least ``threshold``.  An item of fewer words than a shingle is one shingle, found wherever a document
    has these words in a row.  Null and blank texts hold nothing and are never found.
    Rows alike in id and text are reported once, an item id with several texts for its best one.
    """
    folder = new_run_dir(docs.sparkSession, "test_items")
    shingled = (hashed_words(items.select("item_id", words("text").alias("words")).where(F.size("words") > 0))
                .select("item_id", F.least(F.size("words"), F.lit(shingle_words)).alias("run"),
                        F.array_distinct(_shingles("words", shingle_words)).alias("shingles"),
                        F.array_sort(F.array_distinct(_shingles("word_hashes", shingle_words))).alias("hashes")))
    size = F.size("hashes")
    partition = F.floor(F.log2(size)).alias("size_class")
    # Of n shingles, a contained item misses (1 - threshold) n at most; one more than that can't all be missing.
    sketch = F.slice("hashes", 1, F.floor(size * (1 - threshold) + 1e-9).cast("int") + 1)
    shingled = stored(shingled.select(F.struct("item_id", F.xxhash64("shingles").alias("text")).alias("item"), "item_id", "run", partition,
                                      size.alias("size"), "shingles", sketch.alias("sketch")), folder, "items")
    index = stored(shingled.select("item", "run", "size_class", "size", F.explode("sketch").alias("hash")).distinct(), folder, "sketches")
    partitions = index.groupBy("run", "size_class").agg(F.max("hash").alias("hash"), F.min("size").alias("size")).collect()
    highest = {shingle_words: -(1 << 63)}
    for p in partitions:
        highest[p["run"]] = max(p["hash"], highest.get(p["run"], p["hash"]))

    def small_hashes(run: int) -> Column:
        hashes = F.filter(f"hashes_{run}", lambda h: h <= highest[run])
        return hashes if run == shingle_words else F.array_distinct(hashes)

    looked_up = (hashed_words(docs.select(row_key().alias("row_key"), words("text").alias("words")))
                 .select("row_key", *[_shingles("word_hashes", run).alias(f"hashes_{run}") for run in highest])
                 .select("row_key", F.size(f"hashes_{shingle_words}").alias("doc_size"), F.explode(F.concat(*map(small_hashes, highest))).alias("hash"))
                 .where(F.col("hash") <= hash_limit(partitions, threshold)))
    found = (looked_up.join(index, "hash").where(F.col("doc_size") >= F.col("size") * threshold)
             .select("row_key", "item", "run").distinct())
    found = stored(found, folder, "candidates")

    key = row_key()
    held = F.size(F.array_intersect("held", "shingles")) / F.col("size")
    return (docs.select(key.alias("row_key"), "text").join(found, "row_key")
            .select("row_key", "item", "run", words("text").alias("words"))
            .select("row_key", "item", _shingles("words", F.col("run")).alias("held"))
            .join(shingled.select("item", "item_id", "size", "shingles"), "item")
            .select("row_key", "item_id", held.alias("containment")).where(F.col("containment") >= threshold - 1e-9)
            .groupBy("row_key", "item_id").agg(F.max("containment").alias("containment"))
            .select("row_key", F.col("row_key.id").alias("doc_id"), "item_id", "containment"))


def drop_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which no test item is found."""
    return drop_rows(docs, find_test_items(docs, items, shingle_words, threshold).select("row_key").distinct())


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """List every benchmark item that a document holds, with the share of its shingles found there."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet").select("item_id", "text")
    return find_test_items(docs, items).drop("row_key")
