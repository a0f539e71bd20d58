"""Operators over the used-car listing table: versions, repeats, profiles, merges.

Listings arrive as daily drops; a listing may come again with a later
``loaded_at``.  Rows that agree on ``(listing_id, loaded_at)`` are exact copies
of each other, so de-duplication keys on that pair and never shuffles whole
rows (with their long descriptions) just to compare them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LISTING_KEY = ["listing_id", "loaded_at"]
MODEL_COLUMNS = ["year", "km_driven", "fuel", "seller_type", "transmission", "owner", "selling_price"]
UPDATABLE = ["selling_price", "km_driven"]


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Each distinct listing row once (copies share listing_id and loaded_at)."""
    return listings.dropDuplicates(LISTING_KEY)


def current_listings(listings: DataFrame) -> DataFrame:
    """Latest loaded version of every listing.

    Ties on the latest ``loaded_at`` go to the greater selling price (nulls
    last), then the greater source file.  ``row_number() = 1`` lets Spark insert
    a partial group limit before the shuffle, so at most one row per listing and
    input partition crosses the network.
    """
    order = Window.partitionBy("listing_id").orderBy(
        F.col("loaded_at").desc(), F.col("selling_price").desc_nulls_last(),
        F.col("source_file").desc())
    return (listings.withColumn("_rn", F.row_number().over(order))
            .filter(F.col("_rn") == 1).drop("_rn"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row: for every column, the number of rows where it is null."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def column_profile(df: DataFrame) -> DataFrame:
    """Schema report joined to null and distinct counts, one row per column.

    Each column is counted on its own, so a task holds the distinct values of one column at a time.
    """
    counts = []
    for i, f in enumerate(df.schema.fields):
        values = df.select(F.col(f"`{f.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        counts.append(values.agg(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count")))
    return reduce(DataFrame.unionByName, counts)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows by the given order; a top-k, not a full sort."""
    return df.orderBy(*(order_by or LISTING_KEY)).limit(n)


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` (the price model's seven by default)."""
    cols = columns or MODEL_COLUMNS
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def repeated_rows(listings: DataFrame) -> DataFrame:
    """Listing rows that arrived more than once, with the number of copies."""
    return (listings.groupBy(*LISTING_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.first("source_file").alias("source_file"))
            .filter(F.col("copies") > 1)
            .select("listing_id", "loaded_at", "copies", "source_file"))


def update_effects(updates: DataFrame) -> DataFrame:
    """Fold a listing change feed into one effect row per listing.

    Updates apply in ``(changed_at, update_id)`` order; a non-null field
    overwrites, a delete removes the listing for good.  That fold equals a set of
    order-free aggregates: the last non-null value of each field is the max of
    ``struct(changed_at, update_id, value)``, deletion is ``bool_or``.  The
    aggregates are idempotent, so a repeated update or a late one needs no
    special handling, and batches can be merged in any order.
    """
    is_update = F.col("op") == "update"
    aggs = [F.bool_or(F.col("op") == "delete").alias("deleted"),
            F.max("changed_at").alias("last_changed_at")]
    for c in UPDATABLE:
        aggs.append(F.max(F.when(is_update & F.col(c).isNotNull(),
                                 F.struct("changed_at", "update_id", F.col(c).alias("v")))).alias(f"_{c}"))
    return updates.groupBy("listing_id").agg(*aggs)


def apply_effects(current: DataFrame, effects: DataFrame) -> DataFrame:
    """Apply per-listing effects to the current listings.

    Deleted listings disappear, effects for unknown listings are ignored, and
    every surviving listing gains ``last_changed_at`` (null when untouched).
    """
    j = current.join(effects, "listing_id", "left")
    j = j.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    out = []
    for c in current.columns:
        if c in UPDATABLE:
            out.append(F.coalesce(F.col(f"_{c}.v"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out, F.col("last_changed_at"))


def upsert_listings(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Current listings with the whole change feed applied."""
    return apply_effects(current_listings(listings), update_effects(updates))
