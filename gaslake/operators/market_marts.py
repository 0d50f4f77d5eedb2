"""The daily mart of all markets, without loads whose prices lost their decimal point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaslake.functions.days import MARKET_ZONE, calendar_date
from gaslake.functions.decimals import to_mart_decimal
from gaslake.operators.mart import dated_versions, latest_instant_per_day
from gaslake.operators.markets import MARKET
from gaslake.operators.positions import running_sums, sliced
from gaslake.tables import MART_MEASURES, MART_PRICES

PRICE = "ref_price_tl_tcm"


def load_of_row() -> Column:
    """What identifies the load of a price row; a row without a load time is a load by itself."""
    return F.struct("market_id", "created_dt", F.when(F.col("created_dt").isNull(), F.col("id")).alias("row_id"))


def day_levels(prices: DataFrame, day_tz: str = MARKET_ZONE) -> DataFrame:
    """Median positive lira price of all rows of each local date, as (day, level).

    Of two middle prices the lower one counts.  The last gas day can hold a
    large part of all rows, so the middle is found by running counts along
    the prices, which spread over tasks however the days are filled.
    """
    priced = prices.where(F.col(PRICE) > 0).where(~F.isnan(PRICE)).select(
        calendar_date("gas_day", day_tz).alias("day"), F.col(PRICE).alias("level"))
    counted = priced.groupBy("day", "level").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("day"), F.col("level")]
    placed = running_sums(sliced(counted, order, "day_levels"), order, {"below": F.col("n")}, ["day"])
    middle = counted.groupBy("day").agg(F.floor((F.sum("n") + 1) / 2).alias("middle"))
    return placed.join(middle, "day").where(
        (F.col("below") < F.col("middle")) & (F.col("middle") <= F.col("below") + F.col("n"))).select("day", "level")


def misplaced_loads(prices: DataFrame, limit: float = 10.0, day_tz: str = MARKET_ZONE) -> DataFrame:
    """Loads whose prices lie ``limit`` times above the usual level of their days.

    Returns market_id, created_dt, row_id (set for a row without a load time)
    and median_ratio, the median of the load's positive prices over the levels
    of their dates.  A load holds about a year of days.
    """
    levels = day_levels(prices, day_tz)
    ratios = prices.where(F.col(PRICE) > 0).where(~F.isnan(PRICE)).select(
        load_of_row().alias("load"), F.col(PRICE).alias("price"), calendar_date("gas_day", day_tz).alias("day")).join(
        levels, "day").select("load", (F.col("price") / F.col("level")).alias("ratio"))
    return ratios.groupBy("load").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ratio)").alias("median_ratio")).where(
        F.col("median_ratio") >= limit).select("load.*", "median_ratio")


def sound_prices(prices: DataFrame, misplaced: DataFrame) -> DataFrame:
    """The price rows of all loads but the misplaced ones."""
    bad = misplaced.select(F.struct("market_id", "created_dt", "row_id").alias("_load"))
    return prices.withColumn("_load", load_of_row()).join(bad, "_load", "left_anti").select(*prices.columns)


def market_prices(prices: DataFrame, keep: str = "last", day_tz: str = MARKET_ZONE) -> DataFrame:
    """The price side of the markets' mart: a row per market_id and gas_day."""
    days = latest_instant_per_day(dated_versions(prices, MART_PRICES, keep, day_tz, MARKET), MARKET)
    return days.select(*MARKET, F.col("day").alias("gas_day"), *[to_mart_decimal(m).alias(m) for m in MART_PRICES])


def market_mart(
    prices: DataFrame, volumes: DataFrame, keep: str = "last", how: str = "left", day_tz: str = MARKET_ZONE,
) -> DataFrame:
    """One row per market and local date: three prices and the volume, as in the daily mart."""
    days = latest_instant_per_day(dated_versions(volumes, ["trade_volume"], keep, day_tz, MARKET), MARKET)
    traded = days.select(*MARKET, F.col("day").alias("gas_day"), to_mart_decimal("trade_volume").alias("trade_volume"))
    return market_prices(prices, keep, day_tz).join(traded, [*MARKET, "gas_day"], how).select(*MARKET, "gas_day", *MART_MEASURES)
