"""Tables that are folders of part files, odd CSV lines, and time zones."""

import pytest
from pyspark.sql import functions as F

from sylvan.plans import car_csv, leaf_images, streams
from sylvan.plans.diagnoses import daily_scores
from sylvan.sources.tables import read_table
from sylvan.sources.workspace import new_run_dir
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def parts(spark, sf0001):
    """The streamed tables, each written as three part files."""
    folder = new_run_dir(spark, "test")
    for name in ("car_listings", "listing_updates", "leaf_images", "leaf_diagnoses"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [streams.listing_stream_dedupe, streams.listing_stream_upsert, streams.image_stream_catalog,
                                 streams.image_stream_features, streams.diagnosis_stream_metrics])
def test_streams_read_folder_tables(spark, sf0001, parts, job):
    got = rows_of_spark(job(spark, parts))
    assert got and got == rows_of_spark(job(spark, sf0001))


def parsed(spark, *lines, file="2024-01-05"):
    rows = [(file, i + 2, line) for i, line in enumerate(lines)]
    return car_csv.parse_car_lines(spark.createDataFrame([(file, 1, ",".join(car_csv.HEADER)), *rows], "file_name string, line_no int, line string"))


def test_long_and_quoted_fields(spark):
    long = 'x""y,' * 20_000
    found = parsed(spark, f'"{long}",2014,1,2,a,b,c,d', 'Alto "VXI" 2014,2014,1,2,a,b,c,d', '"A" "B,C",2014,1,2,a,b,c,d', ",".join("f" * 5000), 'open " quote,2014,1,2,a,b,c,d')
    assert [r.name for r in found.valid.orderBy("line_no").collect()] == [long.replace('""', '"'), 'Alto "VXI" 2014', '"A" "B,C"']
    assert [r.reason for r in found.quarantine.orderBy("line_no").collect()] == ["expected 8 fields, found 5000", "malformed quoting"]


def test_file_names_stay_text_and_tables_may_be_empty(spark):
    folder = new_run_dir(spark, "test")
    car_csv.write_ingest(parsed(spark, "too,few"), folder)
    assert car_csv.read_ingested(spark, folder).count() == 0
    assert [r.file_name for r in car_csv.read_ingested(spark, folder, "quarantine").collect()] == ["2024-01-05"]


def test_days_are_utc(spark):
    rows = spark.createDataFrame([("m", "1", "a", "a")], "model_name string, model_version string, actual string, predicted string")
    rows = rows.withColumn("scored_at", F.timestamp_seconds(F.lit(86400 * 10 + 60)))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(daily_scores(rows).first().day) == "1970-01-11"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_half_of_all_images_alike(spark):
    folder = new_run_dir(spark, "test")
    image = "struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>"
    rows = [(i, (f"file:/Training/Healthy/{i}.jpg", 2, 2, 3, 16, bytes(12) if i % 2 else i.to_bytes(12, "big"))) for i in range(1, 201)]
    spark.createDataFrame(rows, f"image_id long, image {image}").write.parquet(f"{folder}/leaf_images.parquet")
    found = leaf_images.duplicate_images(spark, folder).collect()
    assert sorted(r.image_id for r in found) == list(range(1, 201, 2))
    assert {(r.group_id, r.copies, r.label) for r in found} == {(1, 100, "Healthy")}
