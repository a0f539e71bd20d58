"""Jobs over the listing table and its change feed.

``listing_upsert`` writes the merged table and reads it back; running it
again with the same updates gives the same rows, because the update fold is
built from idempotent aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylvan.operators import listings as lst
from sylvan.sources.tables import read_table
from sylvan.sources.workspace import new_run_dir


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "car_listings")


def listing_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest loaded version of each listing, exact repeats dropped."""
    return lst.current_listings(_listings(spark, base_dir))


def listing_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten listing rows by listing id, then loaded_at."""
    return lst.preview(_listings(spark, base_dir), 10)


def listing_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count of every listing column, in one row named like the input."""
    return lst.null_counts(_listings(spark, base_dir))


def listing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, type, nullability, null count and distinct count of every column."""
    return lst.column_profile(_listings(spark, base_dir))


def listing_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows with all seven price-model columns present."""
    rows = lst.complete_rows(_listings(spark, base_dir))
    return rows.select("listing_id", "loaded_at", *lst.MODEL_COLUMNS)


def repeated_listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows that arrived more than once, with the copy count."""
    return lst.repeated_rows(_listings(spark, base_dir))


def merged_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current listings with the change feed applied (not written)."""
    return lst.upsert_listings(_listings(spark, base_dir), read_table(spark, base_dir, "listing_updates"))


def listing_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed into the current listings and write the merged table."""
    out = new_run_dir(spark, "listing_upsert")
    merged_listings(spark, base_dir).write.parquet(out)
    return spark.read.parquet(out)


CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id
            ORDER BY loaded_at DESC, selling_price DESC NULLS LAST, source_file DESC) AS rn
  FROM car_listings) WHERE rn = 1"""

PREVIEW_SQL = "SELECT * FROM car_listings ORDER BY listing_id, loaded_at LIMIT 10"

NULL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE listing_id IS NULL) AS listing_id,
       count(*) FILTER (WHERE name IS NULL) AS name,
       count(*) FILTER (WHERE year IS NULL) AS year,
       count(*) FILTER (WHERE selling_price IS NULL) AS selling_price,
       count(*) FILTER (WHERE km_driven IS NULL) AS km_driven,
       count(*) FILTER (WHERE fuel IS NULL) AS fuel,
       count(*) FILTER (WHERE seller_type IS NULL) AS seller_type,
       count(*) FILTER (WHERE transmission IS NULL) AS transmission,
       count(*) FILTER (WHERE owner IS NULL) AS owner,
       count(*) FILTER (WHERE dealer_id IS NULL) AS dealer_id,
       count(*) FILTER (WHERE city IS NULL) AS city,
       count(*) FILTER (WHERE description IS NULL) AS description,
       count(*) FILTER (WHERE listed_at IS NULL) AS listed_at,
       count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
       count(*) FILTER (WHERE source_file IS NULL) AS source_file
FROM car_listings"""

# Spark reads every Parquet column as nullable; the type names are Spark's.
PROFILE_SQL = """
WITH cols AS (
  SELECT * FROM (VALUES
    (1, 'listing_id', 'bigint'), (2, 'name', 'string'), (3, 'year', 'int'),
    (4, 'selling_price', 'bigint'), (5, 'km_driven', 'bigint'), (6, 'fuel', 'string'),
    (7, 'seller_type', 'string'), (8, 'transmission', 'string'), (9, 'owner', 'string'),
    (10, 'dealer_id', 'bigint'), (11, 'city', 'string'), (12, 'description', 'string'),
    (13, 'listed_at', 'timestamp'), (14, 'loaded_at', 'timestamp'), (15, 'source_file', 'string'))
  t(position, column_name, data_type)),
s AS (
  UNPIVOT (SELECT
    {'n': count(*) FILTER (WHERE listing_id IS NULL), 'd': count(DISTINCT listing_id)} AS listing_id,
    {'n': count(*) FILTER (WHERE name IS NULL), 'd': count(DISTINCT name)} AS name,
    {'n': count(*) FILTER (WHERE year IS NULL), 'd': count(DISTINCT year)} AS year,
    {'n': count(*) FILTER (WHERE selling_price IS NULL), 'd': count(DISTINCT selling_price)} AS selling_price,
    {'n': count(*) FILTER (WHERE km_driven IS NULL), 'd': count(DISTINCT km_driven)} AS km_driven,
    {'n': count(*) FILTER (WHERE fuel IS NULL), 'd': count(DISTINCT fuel)} AS fuel,
    {'n': count(*) FILTER (WHERE seller_type IS NULL), 'd': count(DISTINCT seller_type)} AS seller_type,
    {'n': count(*) FILTER (WHERE transmission IS NULL), 'd': count(DISTINCT transmission)} AS transmission,
    {'n': count(*) FILTER (WHERE owner IS NULL), 'd': count(DISTINCT owner)} AS owner,
    {'n': count(*) FILTER (WHERE dealer_id IS NULL), 'd': count(DISTINCT dealer_id)} AS dealer_id,
    {'n': count(*) FILTER (WHERE city IS NULL), 'd': count(DISTINCT city)} AS city,
    {'n': count(*) FILTER (WHERE description IS NULL), 'd': count(DISTINCT description)} AS description,
    {'n': count(*) FILTER (WHERE listed_at IS NULL), 'd': count(DISTINCT listed_at)} AS listed_at,
    {'n': count(*) FILTER (WHERE loaded_at IS NULL), 'd': count(DISTINCT loaded_at)} AS loaded_at,
    {'n': count(*) FILTER (WHERE source_file IS NULL), 'd': count(DISTINCT source_file)} AS source_file
  FROM car_listings) ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT cols.position::INTEGER AS position, cols.column_name, cols.data_type, true AS nullable,
       s.v.n::BIGINT AS null_count, s.v.d::BIGINT AS distinct_count
FROM cols JOIN s USING (column_name)"""

COMPLETE_ROWS_SQL = """
SELECT listing_id, loaded_at, year, km_driven, fuel, seller_type, transmission, owner, selling_price
FROM car_listings
WHERE year IS NOT NULL AND km_driven IS NOT NULL AND fuel IS NOT NULL AND seller_type IS NOT NULL
  AND transmission IS NOT NULL AND owner IS NOT NULL AND selling_price IS NOT NULL"""

REPEATED_ROWS_SQL = """
SELECT listing_id, loaded_at, count(*)::BIGINT AS copies, any_value(source_file) AS source_file
FROM car_listings GROUP BY ALL HAVING count(*) > 1"""

UPSERT_SQL = """
WITH cur AS (""" + CURRENT_SQL + """),
u AS (SELECT DISTINCT * FROM listing_updates),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at, update_id) AS seq FROM u),
eff AS (
  SELECT listing_id,
         bool_or(op = 'delete') AS deleted,
         max(changed_at) AS last_changed_at,
         arg_max(selling_price, seq) FILTER (WHERE op = 'update' AND selling_price IS NOT NULL) AS p,
         arg_max(km_driven, seq) FILTER (WHERE op = 'update' AND km_driven IS NOT NULL) AS k
  FROM ordered GROUP BY listing_id)
SELECT cur.listing_id, cur.name, cur.year, coalesce(eff.p, cur.selling_price) AS selling_price,
       coalesce(eff.k, cur.km_driven) AS km_driven, cur.fuel, cur.seller_type, cur.transmission,
       cur.owner, cur.dealer_id, cur.city, cur.description, cur.listed_at, cur.loaded_at,
       cur.source_file, eff.last_changed_at
FROM cur LEFT JOIN eff USING (listing_id)
WHERE NOT coalesce(eff.deleted, false)"""
