"""Many markets at once: each market's daily mart, set against all markets of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaslake.functions.days import UTC
from gaslake.operators.mart import dated_versions, latest_instant_per_day

MARKET = ("market_id",)


def market_days(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Lira price and volume per market and UTC date: first-loaded versions, dates that both feeds have.

    A market that was polled again and again costs one row per instant and
    input partition, as in the daily mart.  NaN becomes null.
    """
    sides = [
        latest_instant_per_day(dated_versions(raw, [measure], "first", UTC, MARKET), MARKET).select(
            *MARKET, F.col("day").alias("gas_day"), F.nanvl(F.col(measure), F.lit(None).cast("double")).alias(measure))
        for raw, measure in ((prices, "ref_price_tl_tcm"), (volumes, "trade_volume"))
    ]
    return sides[0].join(sides[1], [*MARKET, "gas_day"])


def market_comparison(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Each market's price against the day's median price, and its share of the day's volume.

    ``n_markets`` counts the markets with a price that day.  Deviation and
    share are null where the value is missing or the median or sum is zero.
    A day's group holds one row per market.
    """
    of_day = Window.partitionBy("gas_day")
    price, volume = F.col("ref_price_tl_tcm"), F.col("trade_volume")
    compared = market_days(prices, volumes).select(
        "*", F.count(price).over(of_day).alias("n_markets"), F.median(price).over(of_day).alias("median_tl"),
        F.sum(volume).over(of_day).alias("_volume"))
    return compared.select(
        *MARKET, "gas_day", price, volume, "n_markets", "median_tl",
        ((F.try_divide(price, F.col("median_tl")) - 1) * 100).alias("deviation_pct"),
        F.try_divide(volume, F.col("_volume")).alias("volume_share"))
