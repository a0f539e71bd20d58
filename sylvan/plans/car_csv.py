"""Ingest incoming car-price CSV files delivered as lines, and price them.

Valid rows go to a typed table and every other non-blank, non-header line to
a quarantine table with a reason, so valid plus quarantined lines always add up
to the input.  Both tables are partitioned by file and written with dynamic
partition overwrite: ingesting the same files again replaces their partitions
and adds no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.plans import car_prices as cp
from sylvan.sources import csv_lines as csv
from sylvan.sources.tables import table_path
from sylvan.sources.workspace import new_run_dir

HEADER = ["name", "year", "selling_price", "km_driven", "fuel", "seller_type", "transmission", "owner"]
INTEGER_COLUMNS = {"year": "int", "selling_price": "bigint", "km_driven": "bigint"}
LINES_PER_FILE = 1_000_000
N_FIELDS = len(HEADER)


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CSV-line table, read with its explicit schema."""
    return spark.read.schema(csv.LINE_SCHEMA).parquet(table_path(base_dir, "car_csv_lines"))


@dataclass
class ParsedLines:
    valid: DataFrame        # file_name, line_no, typed columns
    quarantine: DataFrame   # file_name, line_no, line, reason


def parse_car_lines(lines: DataFrame) -> ParsedLines:
    """Split data lines into typed valid rows and quarantined lines with a reason."""
    p = csv.prepared_lines(lines).filter(~F.col("is_header"))
    value = {c: F.col("fields")[i] for i, c in enumerate(HEADER)}
    checks = []
    for c, t in INTEGER_COLUMNS.items():
        v = value[c]
        bad = (v != "") & (~csv.is_integer_text(v) | F.expr(f"try_cast(_v_{c} AS {t})").isNull())
        checks.append((bad, c))
    for c, v in value.items():
        p = p.withColumn(f"_v_{c}", v)
    reason = (F.when(~F.col("well_formed"), F.lit("malformed quoting"))
              .when(F.size("fields") != N_FIELDS,
                    F.concat(F.lit("expected 8 fields, found "), F.size("fields").cast("string"))))
    for bad, c in checks:
        reason = reason.when(bad, F.lit(f"bad {c}"))
    p = p.withColumn("reason", reason)
    out = [F.col("file_name"), F.col("line_no")]
    for c in HEADER:
        if c in INTEGER_COLUMNS:
            out.append(F.when(F.col(f"_v_{c}") == "", F.lit(None).cast(INTEGER_COLUMNS[c]))
                       .otherwise(F.expr(f"try_cast(_v_{c} AS {INTEGER_COLUMNS[c]})")).alias(c))
        else:
            out.append(F.when(F.col(f"_v_{c}") == "", F.lit(None).cast("string"))
                       .otherwise(F.col(f"_v_{c}")).alias(c))
    valid = p.filter(F.col("reason").isNull()).select(*out)
    quarantine = p.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return ParsedLines(valid, quarantine)


def write_ingest(parsed: ParsedLines, table_dir: str) -> None:
    """Write valid rows and quarantine under ``table_dir``; re-runs replace, never add."""
    for name, df in (("valid", parsed.valid), ("quarantine", parsed.quarantine)):
        # A file's lines go to a few tasks, so its partition gets few files and a huge file isn't one task.
        (df.repartition("file_name", F.floor(F.col("line_no") / LINES_PER_FILE)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(f"{table_dir}/{name}"))


def read_ingested(spark: SparkSession, table_dir: str, name: str = "valid") -> DataFrame:
    """Read one of the two tables with its schema: file names stay text, and a table may be empty."""
    typed = ", ".join(f"{c} {INTEGER_COLUMNS.get(c, 'string')}" for c in HEADER)
    schema = f"line_no int, {typed if name == 'valid' else 'line string, reason string'}, file_name string"
    columns = HEADER if name == "valid" else ["line", "reason"]
    return spark.read.schema(schema).parquet(f"{table_dir}/{name}").select("file_name", "line_no", *columns)


def car_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the CSV lines, write valid and quarantined tables, return the valid rows."""
    out = new_run_dir(spark, "car_csv_ingest")
    write_ingest(parse_car_lines(read_lines(spark, base_dir)), out)
    return read_ingested(spark, out)


def infer_line_schema(lines: DataFrame) -> DataFrame:
    """Infer int, bigint, double or string per header column from all data lines.

    Only well-formed lines with exactly as many fields as the header take
    part.  One grouped aggregate over exploded ``(position, value)`` pairs
    counts, per column, the values that are not integers, integers beyond 32
    bits and values that are not numbers.
    """
    p = csv.prepared_lines(lines)
    header = (p.filter(F.col("is_header") & F.col("well_formed"))
              .agg(F.min(F.struct("file_name", "fields")).alias("h")).select("h.fields"))
    data = p.filter(~F.col("is_header") & F.col("well_formed") & (F.size("fields") == N_FIELDS))
    vals = data.select(F.posexplode("fields").alias("pos", "v")).filter(F.col("v") != "")
    is_int = csv.is_integer_text(F.col("v"))
    stats = vals.groupBy("pos").agg(
        F.count(F.lit(1)).alias("non_empty_values"),
        F.count_if(~is_int).alias("not_int"),
        F.count_if(is_int & F.expr("try_cast(v AS int)").isNull()).alias("wide"),
        F.count_if(is_int & F.expr("try_cast(v AS bigint)").isNull()).alias("huge"),
        F.count_if(~csv.is_number_text(F.col("v"))).alias("not_number"))
    cols = header.select(F.posexplode("fields").alias("pos", "column_name"))
    j = cols.join(stats, "pos", "left")
    n = F.coalesce(F.col("non_empty_values"), F.lit(0))
    inferred = (F.when(n == 0, "string")
                .when((F.col("not_int") == 0) & (F.col("wide") == 0), "int")
                .when((F.col("not_int") == 0) & (F.col("huge") == 0), "bigint")
                .when(F.col("not_number") == 0, "double")
                .otherwise("string"))
    return j.select((F.col("pos") + 1).cast("int").alias("position"), "column_name",
                    inferred.alias("inferred_type"), n.cast("bigint").alias("non_empty_values"))


def csv_schema_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred type of each CSV header column over all data lines."""
    return infer_line_schema(read_lines(spark, base_dir))


def score_new_listings(pipeline: cp.PricePipeline, valid: DataFrame) -> DataFrame:
    """Price parsed CSV rows with a fitted model; unseen categories get the 'keep' code."""
    coded = cp.coded_rows(valid, pipeline.codes, unseen="keep")
    return (pipeline.predictions(coded)
            .select("file_name", "line_no", "selling_price", "prediction", "unseen"))


def new_listing_price_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price newly arrived CSV listings with the model fitted on car_listings and write them."""
    pipeline = cp.build_pipeline(cp._listings(spark, base_dir))
    valid = parse_car_lines(read_lines(spark, base_dir)).valid
    out = new_run_dir(spark, "new_listing_price_scoring")
    score_new_listings(pipeline, valid).write.parquet(out)
    return spark.read.parquet(out)
