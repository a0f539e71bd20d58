"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Each text becomes a 64-bit fingerprint: a bit is set if more than half of its
word shingles' hashes have it set.  Fingerprints are compared exactly, tile by
tile, with numpy exclusive-or and bit counts; tile pairs whose population
counts differ by more than the radius are skipped.

So that the number of tiles doesn't grow with the square of the corpus, the
fingerprints are first dealt into cells: cut into radius + 1 bands, two
fingerprints within the radius agree in at least one whole band, so comparing
within (band, value) cells loses no link.  Crowded cells are split into slabs,
and every pair of slabs is its own unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.components import connected_components
from sylvan.llm.rows import encoded_texts, first_row, keep_rows, row_key, stored
from sylvan.session import ship_package
from sylvan.sources.workspace import new_run_dir

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 18
LANES = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, from bit 0 to 63."""
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)  # a byte lane holds sums up to 255
    for k in range(8 if len(hashes) else 0):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & LANES, blocks)
        counts[:, k] = sums.view(np.uint8).reshape(-1, 8).sum(0)
    return counts.reshape(64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text; 0 if it has no words."""
    words = text.lower().split()
    size = min(shingle_words, len(words))
    if not size:
        return 0
    joined, n, counts = b" ".join(words), len(words) - size + 1, np.zeros(64, np.int64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    del words
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        to = min(n, at + SHINGLES_AT_ONCE)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1:to + size - 1].tolist(), strict=True)
        counts += bit_counts(np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, to - at))
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``row_key, fingerprint`` (a long holding the 64 bits) for every row of ``docs(doc_id, text)``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in encoded_texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["row_key", "fingerprint"])

    return (docs.select(row_key().alias("row_key"), "text")
            .mapInArrow(run, "row_key struct<id: bigint, text: bigint>, fingerprint bigint"))


def joined_in_unit(prints: np.ndarray, radius: int, tile_rows: int) -> np.ndarray:
    """For fingerprints sorted by population count: the index of one member of each one's group.

    Groups are connected by differences of at most ``radius`` bits.
    """
    group, ones, n = np.arange(len(prints)), np.bitwise_count(prints).astype(int), len(prints)
    for a in range(0, n, tile_rows):
        left = prints[a:a + tile_rows]
        for b in range(a, n, tile_rows):
            if ones[b] - ones[a + len(left) - 1] > radius:
                break
            near = np.bitwise_count(left[:, None] ^ prints[None, b:b + tile_rows]) <= radius
            for i in np.flatnonzero(near.sum(1) > (a == b)):
                met = np.unique(np.append(group[b:b + tile_rows][near[i]], group[a + i]))
                if len(met) > 1:
                    group[np.isin(group, met[1:])] = met[0]
    return group


def near_links(prints: DataFrame, radius: int, folder: str, tile_rows: int = 512, slab_rows: int = 8192) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``prints(fingerprint)`` within ``radius`` bits.

    A group of n fingerprints in one unit of work gives n - 1 links, not all its pairs.
    """
    ship_package(prints.sparkSession)
    bands, cells, at = radius + 1, [], 0
    for k in range(bands):
        width = (64 - at) // (bands - k)
        value = F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        cells.append(F.struct(F.lit(k).alias("band"), value.alias("value")))
        at += width
    dealt = prints.select("fingerprint", F.explode(F.array(*cells)).alias("cell"))
    crowded = stored(dealt.groupBy("cell").count().where(F.col("count") > slab_rows)
                     .select("cell", F.ceil(F.col("count") / slab_rows).cast("int").alias("slabs")), folder, "crowded")
    slabs = F.coalesce("slabs", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slabs).cast("int")
    pair = F.transform(F.sequence(F.lit(0), slabs - 1),
                       lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    units = (dealt.join(crowded, "cell", "left").select("fingerprint", "cell", F.explode(pair).alias("pair"))
             .select(F.xxhash64("cell", "pair").alias("unit"), F.bit_count("fingerprint").alias("ones"), "fingerprint")
             .repartition("unit").sortWithinPartitions("unit", "ones"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False)])
            rows = np.concatenate([rest, rows], axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0  # the last unit may go on
            rest = rows[:, cut:]
            yield compare(rows[:, :cut])
        yield compare(rest)

    def compare(rows: np.ndarray) -> pa.RecordBatch:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        edges = np.flatnonzero(np.diff(rows[0])) + 1
        for unit in np.split(rows[1], edges):
            if len(unit) > 1:
                group = joined_in_unit(unit.view(np.uint64), radius, tile_rows)
                moved = np.flatnonzero(group != np.arange(len(unit)))
                a.append(unit[moved])
                b.append(unit[group[moved]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return units.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose fingerprints are linked.

    Returns one row per input row: ``row_key, doc_id, fingerprint`` and ``first_key``, the row of the
    group with the smallest doc_id (a null id only if there is no other).  Texts that are null or have no
    words get fingerprint 0 and are linked like any other.  A text of fewer words than a shingle
    counts as one shingle.  An empty table gives no rows.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    rows = stored(fingerprints(docs, shingle_words), folder, "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(first_row("row_key").alias("first_key")), folder, "distinct")
    roots = connected_components(near_links(prints.select("fingerprint"), radius, folder), f"{folder}/components")
    grouped = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root")))
    grouped = stored(grouped, folder, "grouped")
    firsts = stored(grouped.groupBy("root").agg(first_row("first_key").alias("first_key")), folder, "firsts")
    named = stored(grouped.select("fingerprint", "root").join(firsts, "root").drop("root"), folder, "named")
    return rows.join(named, "fingerprint").select("row_key", F.col("row_key.id").alias("doc_id"), "fingerprint", "first_key")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, the one with the smallest doc_id."""
    groups = near_duplicates(docs, shingle_words, radius)
    return keep_rows(docs, groups.where("row_key = first_key").select("row_key").distinct())


def near_text_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and name its near-duplicate group by the smallest doc_id in it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                                        F.col("first_key.id").alias("component_id"))
