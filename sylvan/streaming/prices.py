"""Keep the price model current while listings stream in.

The state is a small table of exact sums: for each combination of the four
categories and the split, the number of listings and the sums and products of
year, mileage and price.  That is all a refit needs, even when the order of
the category codes changes, so no earlier listing is read again.  Each batch
writes the sums so far and the model solved from them; a batch that is
replayed after a stop finds its own output and changes nothing.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sylvan.operators import encoding, listings as lst, regression, splits
from sylvan.plans import car_prices as cp
from sylvan.streaming.batches import read_batches, write_batch

NUMBERS = ["year", "km_driven", cp.TARGET]
CELL = ["split", *cp.CATEGORIES]
EXACT = "decimal(38,0)"
_PAIRS = list(combinations_with_replacement(NUMBERS, 2))
_SUMS = ["n", *NUMBERS, *[f"{a}__{b}" for a, b in _PAIRS]]
STATE = ", ".join([f"{c} string" for c in CELL] + [f"{c} {EXACT}" for c in _SUMS])


def listing_sums(rows: DataFrame) -> DataFrame:
    """Exact sums of model rows for each category combination and split."""
    def total(*columns: str) -> Column:
        product = F.lit(1).cast("decimal(1,0)")
        for c in columns:
            product = product * F.col(c).cast("decimal(18,0)")
        return F.sum(product).cast(EXACT)

    return rows.groupBy(*CELL).agg(total().alias("n"), *[total(c).alias(c) for c in NUMBERS], *[total(a, b).alias(f"{a}__{b}") for a, b in _PAIRS])


def add_sums(*tables: DataFrame) -> DataFrame:
    every = tables[0]
    for more in tables[1:]:
        every = every.unionByName(more)
    return every.groupBy(*CELL).agg(*[F.sum(c).cast(EXACT).alias(c) for c in _SUMS])


def codes_from_sums(sums: DataFrame) -> DataFrame:
    """The category codes of all listings counted so far; see :func:`sylvan.operators.encoding.fit_frequency_codes`."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cp.CATEGORIES]))
    counts = sums.select("n", values.alias("v")).groupBy("v.column_name", "v.value").agg(F.sum("n").cast("bigint").alias("row_count"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("row_count"), "value"))
    return counts.select("column_name", "value", (rank - 1).cast("int").alias("code"), "row_count")


def solve_from_sums(sums: DataFrame) -> regression.LinearModel:
    """The price model over all listings counted so far."""
    coded = encoding.apply_codes(sums.where("split = 'train'"), codes_from_sums(sums), cp.CATEGORIES)
    columns = [*cp.FEATURES, cp.TARGET]

    def product(*names: str) -> Column:
        """Sum over a cell's listings: codes are the same for all of them, numbers have their own sums."""
        numbers = sorted((c for c in names if c in NUMBERS), key=NUMBERS.index)
        value = F.col("__".join(numbers) or "n")
        for c in names:
            if c not in NUMBERS:
                value = (value * F.col(c).cast("decimal(10,0)")).cast(EXACT)
        return F.sum(value).cast(EXACT)

    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row = coded.agg(product().alias("n"), *[product(c).alias(f"s{i}") for i, c in enumerate(columns)],
                    *[product(columns[i], columns[j]).alias(f"p{i}_{j}") for i, j in pairs]).first()
    n = int(row["n"] or 0)
    width = len(columns)
    if not n:
        return regression.solve_elastic_net(regression.Moments(0, np.zeros(width), np.zeros((width, width))))
    total, covariance = [int(row[f"s{i}"]) for i in range(width)], np.zeros((width, width))
    for i, j in pairs:  # whole numbers of any size, so nothing cancels
        covariance[i, j] = covariance[j, i] = (n * int(row[f"p{i}_{j}"]) - total[i] * total[j]) / (n * n)
    return regression.solve_elastic_net(regression.Moments(n, np.array([s / n for s in total]), covariance), cp.REG_PARAM, cp.ELASTIC_NET_PARAM)


def price_model_stream(listings: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Fit the price model on a stream of listings until all that is there has been read.

    Listings that come again as identical copies count once, however late; the stream's state keeps their keys.
    ``table_dir`` gets ``sums`` and ``model``, one folder for each batch.
    """
    rows = lst.complete_rows(listings.select(*lst.LISTING_KEY, *lst.MODEL_COLUMNS)).dropDuplicates(lst.LISTING_KEY)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = listing_sums(splits.weighted_split(batch, "listing_id"))
        write_batch(add_sums(latest_sums(spark, table_dir, batch_id), new), f"{table_dir}/sums", batch_id)
        model = solve_from_sums(latest_sums(spark, table_dir, batch_id + 1))
        write_batch(cp.coefficient_table(spark, model), f"{table_dir}/model", batch_id)

    return (rows.writeStream.outputMode("append").foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _latest(spark: SparkSession, table: str, schema: str, before: int) -> DataFrame:
    batches = read_batches(spark, table, f"{schema}, batch_id long").where(F.col("batch_id") < before)
    last = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == (-1 if last is None else last)).drop("batch_id")


def latest_sums(spark: SparkSession, table_dir: str, before: int = 1 << 62) -> DataFrame:
    """The sums as the last batch before number ``before`` left them."""
    return _latest(spark, f"{table_dir}/sums", STATE, before)


def latest_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """``term, value`` of the model that the last batch published."""
    return _latest(spark, f"{table_dir}/model", "term string, value double", 1 << 62)
