"""Publishing the daily mart, and updating it from new rows only.

Every change is written beside the live mart before readers are switched to it
(see ``storage``), so a failure at any step leaves the old mart live.  The mart
has one row per calendar date; an update computes and writes only the dates
that new rows touch, from the raw rows around those dates.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaslake.functions.days import MARKET_ZONE, UTC, calendar_date
from gaslake.operators.market_marts import market_mart, misplaced_loads, sound_prices
from gaslake.operators.mart import build_daily_mart
from gaslake.plans import storage
from gaslake.tables import MART_MEASURES, MART_ROWS, SCHEMAS

MART_SCHEMA = SCHEMAS[MART_ROWS]
MART_COLUMNS = MART_SCHEMA.fieldNames()
MARKET_MART_SCHEMA = T.StructType([T.StructField("market_id", T.LongType()), *MART_SCHEMA.fields])
BUILT_SCHEMA = T.StructType([f for f in MART_SCHEMA.fields if f.name != "ts"])


def publish_daily_mart(
    spark: SparkSession, prices: DataFrame, volumes: DataFrame, root: str,
    keep: str = "first", how: str = "inner", day_tz: str = UTC,
) -> DataFrame:
    """Build the mart as ``build_daily_mart`` does, publish it, and return the live mart."""
    storage.publish_mart(spark, build_daily_mart(prices, volumes, keep, how, day_tz), root)
    return storage.read_current_mart(spark, root, MART_SCHEMA)


def publish_market_mart(
    spark: SparkSession, prices: DataFrame, volumes: DataFrame, root: str, misplaced_table: str,
    limit: float = 10.0, keep: str = "last", how: str = "left", day_tz: str = MARKET_ZONE,
) -> DataFrame:
    """Build and publish the mart of all markets, and return the live one.

    Loads whose prices lost their decimal point are first recorded in
    ``misplaced_table``, one load of that table per call, and then left out.
    """
    call = uuid.uuid4().hex
    found = misplaced_loads(prices, limit, day_tz)
    storage.append_load(spark, found, misplaced_table, call)
    recorded = storage.read_loads(spark, storage.load_path(misplaced_table, call), found.schema)
    mart = market_mart(sound_prices(prices, recorded), volumes, keep, how, day_tz)
    storage.publish_mart(spark, mart, root, order=("market_id", "gas_day"))
    return storage.read_current_mart(spark, root, MARKET_MART_SCHEMA)


def write_mart_table(mart: DataFrame, table: str) -> None:
    """Make ``mart`` the live version of a mart table."""
    storage.publish_version(mart.sparkSession, mart, table)


def read_mart_table(spark: SparkSession, table: str, schema: T.StructType = MART_SCHEMA) -> DataFrame:
    return storage.read_current_mart(spark, table, schema)


def upsert_mart(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge versioned mart rows into a mart table by date.

    The batch row of a date replaces the current one when its ``ts`` is
    greater or equal; a date only in the batch is added.
    """
    order = ["ts", "ref_price_tl_tcm", "ref_price_eur_tcm", "ref_price_usd_tcm", "trade_volume"]
    newest = batch.groupBy("gas_day").agg(F.max(F.struct(*order)).alias("_b")).select(
        "gas_day", *[F.col(f"_b.{m}").alias(m) for m in MART_MEASURES], F.col("_b.ts").alias("ts"))
    current = read_mart_table(spark, table).select("gas_day", F.col("ts").alias("_current_ts"))
    wins = F.col("_current_ts").isNull() | (F.col("ts") >= F.col("_current_ts"))
    storage.publish_update(spark, newest.join(current, "gas_day", "left").where(wins).select(*MART_COLUMNS), table)


def touched_dates(new_prices: DataFrame, new_volumes: DataFrame) -> DataFrame:
    """UTC dates whose mart row may change because of newly appended raw rows."""
    return (
        new_prices.select(calendar_date("gas_day").alias("gas_day"))
        .union(new_volumes.select(calendar_date("gas_day").alias("gas_day")))
        .distinct()
    )


def refresh_mart_incrementally(
    spark: SparkSession,
    prices: DataFrame,
    volumes: DataFrame,
    new_prices: DataFrame,
    new_volumes: DataFrame,
    table: str,
) -> None:
    """Bring a first-version mart table up to date after rows were appended.

    ``prices`` and ``volumes`` are the raw tables including the new rows.
    Only raw rows of touched dates enter the build, and Parquet skips those
    far from them, and only those dates are written; others keep their row.
    The result equals a full rebuild, since appended rows never take a date
    out of the mart, and applying the same new rows again changes nothing.
    """
    dates = touched_dates(new_prices, new_volumes)
    first, last = dates.agg(F.min("gas_day"), F.max("gas_day")).first()
    if first is None:
        return
    # A day more on either side covers any zone the session reads dates in.
    around = F.col("gas_day").between(
        F.lit(first - timedelta(days=2)).cast("timestamp"), F.lit(last + timedelta(days=3)).cast("timestamp"))

    def on_touched(raw: DataFrame) -> DataFrame:
        raw = raw.where(around)
        return raw.join(dates, calendar_date(raw["gas_day"]) == dates["gas_day"], "left_semi")

    rebuilt = build_daily_mart(on_touched(prices), on_touched(volumes))
    storage.publish_update(spark, rebuilt.withColumn("ts", F.lit(storage.build_time()).cast("timestamp")), table)
