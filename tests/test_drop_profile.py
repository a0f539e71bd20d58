"""Drop profiles against exact counts, in any order of arrival."""

import os
import tempfile

from pyspark.sql import functions as F

from sylvan.plans import streams
from sylvan.sources.tables import read_table, stream_directory
from sylvan.streaming import profiles


def _close(found: int, exact: int) -> bool:
    return abs(found - exact) <= max(1, 0.02 * exact)


def test_counts_follow_the_listings(spark, sf001):
    found = {(r.source_file, r.column_name): r for r in streams.listing_drop_profile(spark, sf001).collect()}
    rows = read_table(spark, sf001, "car_listings").toPandas().sort_values("source_file", kind="stable")
    drops = rows["source_file"].drop_duplicates().tolist()
    assert len(found) == len(drops) * len(rows.columns)
    for name in rows.columns:
        first = rows.dropna(subset=[name]).drop_duplicates(name)["source_file"].value_counts()
        to_date = 0
        for drop, part in rows.groupby("source_file")[name]:
            row, to_date = found[drop, name], to_date + int(first.get(drop, 0))
            assert (row.n_rows, row.null_count) == (len(part), part.isna().sum())
            assert _close(row.distinct_count, part.nunique()) and _close(row.distinct_to_date, to_date)


def test_late_drops_and_restarts_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up rows: drop "b" comes before "a", then in a second part; one value is an empty string.
    waves = [[("b", "x", 1), ("b", "", 2)], [("a", "x", None), ("a", "x", None)], [("b", "y", 2)]]
    schema = "file string, word string, number int"
    for wave in waves:
        spark.createDataFrame(wave, schema).coalesce(1).write.mode("append").parquet(f"{root}/rows")
        source = stream_directory(spark, f"{root}/rows", spark.read.parquet(f"{root}/rows").schema)
        profiles.summary_stream(source, "file", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    assert len([f for f in os.listdir(f"{root}/table") if f.startswith("batch_id=")]) == 3
    found = profiles.read_profile(spark, f"{root}/table").where(F.col("column_name") != "file").orderBy("drop", "column_name")
    assert [tuple(r) for r in found.collect()] == [
        ("a", "number", 2, 2, 0, 0), ("a", "word", 2, 0, 1, 1), ("b", "number", 3, 0, 2, 2), ("b", "word", 3, 0, 3, 3)]
