"""Stored monthly summaries of raw tables, from which longer periods are estimated.

Distinct loads cannot be added up over months, since a load covers a whole
year of gas days.  Each month therefore keeps a sketch of the load times seen,
a few kilobytes whatever the size of the table, and sketches of several months
or several batches merge into that of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaslake.functions.days import instant_month
from gaslake.streaming.keyed import latest_version, upsert_version, version_name

SUMMARY = "feed string, month date, n_rows long, loads binary"
KEYS = ["feed", "month"]
# 2 ** 14 registers give estimates within about one percent.
SKETCH_BITS = 14


def month_summaries(raw: DataFrame, feed: str) -> DataFrame:
    """Rows and a sketch of distinct load times per UTC month of gas day; merged on the map side."""
    return raw.groupBy(instant_month("gas_day").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(F.unix_micros("created_dt"), SKETCH_BITS).alias("loads"),
    ).select(F.lit(feed).alias("feed"), "month", "n_rows", "loads")


def add_to_summaries(spark: SparkSession, new_rows: DataFrame, feed: str, table: str, batch: int) -> None:
    """Merge newly appended raw rows into the stored summaries.

    Only the new rows and the summaries of their months are read.  ``batch``
    numbers the calls; a batch that was stored before changes nothing, so a
    failed job can be run again.
    """
    new = month_summaries(new_rows, feed)
    before = latest_version(spark, table, below=version_name(batch))
    if before is not None:
        stored = spark.read.schema(SUMMARY).parquet(before)
        new = new.unionByName(stored.join(new.select(*KEYS), KEYS, "left_semi"))
    merged = new.groupBy(*KEYS).agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("loads").alias("loads"))
    upsert_version(spark, merged, table, KEYS, batch)


def loads_rollup(summaries: DataFrame) -> DataFrame:
    """Rows and estimated distinct loads per feed, quarter and year, from the monthly summaries alone."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("start_day")) for p in ("quarter", "year")])).alias("p")
    return summaries.select("feed", periods, "n_rows", "loads").groupBy("feed", "p.period", "p.start_day").agg(
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("loads")), F.lit(0)).alias("approx_loads"))
