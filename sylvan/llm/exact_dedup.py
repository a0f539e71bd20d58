"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest.
A new batch is reduced to its distinct digests, compared with the index by a
sort-merge anti-join, and what is new is appended.  The index side of that join
needs no shuffle and no sort of the old rows across buckets, so the cost of a
batch doesn't include moving the index.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.rows import SPACE, first_row, keep_rows, row_key, stored
from sylvan.sources.workspace import new_run_dir

#: White space that normalising changes: runs of two or more, and single characters other than a blank.
_UNEVEN_SPACE = rf"[\x09-\x0D]{SPACE}*|\x20{SPACE}+"


@dataclass(frozen=True)
class DigestIndex:
    """A digest table at ``location``; ``table`` is its name in this session's catalogue."""

    spark: SparkSession
    location: str
    table: str
    buckets: int


def open_index(spark: SparkSession, location: str, buckets: int = 32) -> DigestIndex:
    """Open the index at ``location``, or start an empty one there.

    ``buckets`` sets the layout when the index is started and must stay the same later;
    aim at some hundred MB of digests in each.
    """
    table = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(f"create table {table} (digest binary, keep_key struct<id: bigint, text: bigint>) using parquet "
              f"clustered by (digest) sorted by (digest) into {buckets} buckets location '{location}'")
    return DigestIndex(spark, location, table, buckets)


def text_digest(text: Column | str) -> Column:
    """SHA-256 (hex) of a text in which each run of white space counts as one blank; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs(doc_id, text)`` whether it stays, and add the new texts to ``index``.

    Returns one row per input row: ``row_key, doc_id, digest`` (binary), ``keep_key`` (the row that stays
    for this text; its ``id`` may come from an earlier batch), ``group_size`` (rows of this batch with
    the text) and ``kept``.  Of equal texts the smallest doc_id stays, a null id only if there is no
    other.  Rows alike in id and text share one decision.  An empty batch returns no rows.
    """
    folder = new_run_dir(docs.sparkSession, "exact_dedup")
    rows = stored(docs.select(row_key().alias("row_key"), F.unhex(text_digest("text")).alias("digest")), folder, "digests")
    groups = stored(rows.groupBy("digest").agg(first_row("row_key").alias("first_key"), F.count("*").alias("group_size")),
                    folder, "groups")
    known = index.spark.table(index.table)
    new = groups.join(known.hint("merge"), "digest", "left_anti")
    (new.select("digest", F.col("first_key").alias("keep_key")).repartition(index.buckets, "digest")
     .sortWithinPartitions("digest").write.insertInto(index.table))
    index.spark.catalog.refreshTable(index.table)
    decided = stored(groups.join(index.spark.table(index.table).hint("merge"), "digest"), folder, "decided")
    is_first = F.col("row_key") == F.col("first_key")
    return (rows.join(decided, "digest")
            .select("row_key", F.col("row_key.id").alias("doc_id"), "digest", "keep_key", "group_size",
                    (is_first & (F.col("first_key") == F.col("keep_key"))).alias("kept")))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with all their columns."""
    return keep_rows(docs, deduplicate(docs, index).where("kept").select("row_key").distinct())


def text_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report for every document which document of the same text stays, starting a fresh index."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    index = open_index(spark, f"{new_run_dir(spark, 'digest_index')}/index")
    return deduplicate(docs, index).select(
        "doc_id", F.col("keep_key.id").alias("keep_id"), "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


#: The same report for one batch and an empty index.
TEXT_COPIES_SQL = r"""
with hashed as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents)
select doc_id, min(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = min(doc_id) over w as kept, text_sha256
from hashed window w as (partition by text_sha256)
"""
