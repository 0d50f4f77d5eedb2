"""What the daily prices of many markets tell: shifts of level, unusual days, and who moves first.

Raw loads are first reduced to one row per market and date, so a market's
group here is as long as the calendar, however often it was polled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaslake.frames import where_once
from gaslake.operators.markets import MARKET

# Makes the median deviation of normally distributed values equal to their standard deviation.
NORMAL_SPREAD = 1.4826


def cut_into_levels(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that squared differences from each part's mean, plus a penalty per part, are least.

    Returns the first position of every part.  Every part's start is weighed
    for every position, except starts that can never be best again: those
    which, even without a further penalty, cost more than the best cut so far.
    """
    values = values - values.mean()  # keeps the running sums small
    sums = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values * values)))
    best = np.zeros(len(values) + 1)
    last_cut = np.zeros(len(values) + 1, np.int64)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + np.maximum(inside, 0.0)
        chosen = int(np.argmin(cost))
        best[end], last_cut[end] = cost[chosen] + penalty, starts[chosen]
        # A little slack, so that rounding never removes a start that is as good.
        starts = np.append(starts[cost <= best[end] + 1e-9], end)
    cuts, end = [], len(values)
    while end > 0:
        end = int(last_cut[end])
        cuts.append(end)
    return cuts[::-1]


def price_regimes(prices: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Stretches over which each market's price held a level, and the change between them.

    ``prices`` has a row per market_id and gas_day; only positive
    ref_price_tl_tcm count.  The cut is the best possible one on the
    logarithm of the price, so scaling a market's prices moves no date.
    """
    points = prices.select(*MARKET, "gas_day", F.col("ref_price_tl_tcm").cast("double").alias("price")).where("price > 0")

    def regimes(market: pd.DataFrame) -> pd.DataFrame:
        market = market.sort_values("gas_day", ignore_index=True)
        logs = np.log(market["price"].to_numpy())
        starts = cut_into_levels(logs, penalty)
        ends = [*starts[1:], len(logs)]
        level = np.exp([logs[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "market_id": market["market_id"].iloc[0], "start_day": market["gas_day"].iloc[starts].to_numpy(),
            "end_day": market["gas_day"].iloc[[b - 1 for b in ends]].to_numpy(), "n_days": np.diff([*starts, len(logs)]),
            "level": level, "change_pct": [None, *((level[1:] / level[:-1] - 1) * 100)]})

    return points.groupBy(*MARKET).applyInPandas(
        regimes, "market_id long, start_day date, end_day date, n_days long, level double, change_pct double")


def _median(values: Column) -> Column:
    """The middle of a sorted array, or the mean of the middle two."""
    n = F.size(values)
    low, high = F.floor((n + 1) / 2).cast("int"), (F.floor(n / 2) + 1).cast("int")
    return (F.element_at(values, low) + F.element_at(values, high)) / 2


def market_outliers(days: DataFrame, around: int = 15, limit: float = 3.0) -> DataFrame:
    """Days whose price or volume lies far from what the market had in the days around.

    ``days`` has a row per market_id and gas_day with ref_price_tl_tcm and
    trade_volume.  A value is compared with the median of the market's values
    up to ``around`` days before and after it; it is unusual if it lies more
    than ``limit`` times their spread away.
    """
    measures = ("ref_price_tl_tcm", "trade_volume")
    values = days.select(*MARKET, "gas_day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("v")).select(
        *MARKET, "gas_day", "v.*").where("value is not null")
    near = Window.partitionBy(*MARKET, "measure").orderBy(F.unix_date("gas_day")).rangeBetween(-around, around)
    found = values.withColumn("_near", F.sort_array(F.collect_list("value").over(near)))
    found = found.withColumn("median", _median(F.col("_near")))
    away = F.sort_array(F.transform("_near", lambda v: F.abs(v - F.col("median"))))
    found = found.withColumn("_away", away).withColumn("spread", NORMAL_SPREAD * _median(F.col("_away")))
    # A plain filter would sort the neighbours again for each of their differences.
    return where_once(found, F.abs(F.col("value") - F.col("median")) > limit * F.col("spread")).select(
        *MARKET, "gas_day", "measure", "value", "median", "spread")


def market_lead_lag(prices: DataFrame, max_lag: int = 30, min_pairs: int = 30) -> DataFrame:
    """How closely each market's price changes follow or precede those of all markets.

    ``prices`` has a row per market_id and gas_day; only positive
    ref_price_tl_tcm count.  A change is the logarithm of a price over that of
    the day before.  For each lag, the market's change on a day is paired with
    the median change of all markets that many days later, so a market whose
    ``best`` lag is positive moves first.
    """
    logs = prices.where("ref_price_tl_tcm > 0").select(
        *MARKET, "gas_day", F.ln(F.col("ref_price_tl_tcm").cast("double")).alias("log"))
    along = Window.partitionBy(*MARKET).orderBy("gas_day")
    changes = logs.select(
        *MARKET, "gas_day", F.when(
            F.lag("gas_day").over(along) == F.date_sub("gas_day", 1), F.col("log") - F.lag("log").over(along)).alias("change"))
    moved = changes.where("change is not null")
    overall = moved.groupBy(F.col("gas_day").alias("later")).agg(F.median("change").alias("overall"))
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    # The overall changes are one row per calendar day, which is what makes them fit for a broadcast.
    pairs = moved.select(*MARKET, "gas_day", "change", lags).withColumn("later", F.expr("date_add(gas_day, lag)")).join(
        F.broadcast(overall), "later")
    varies = (F.min("change") < F.max("change")) & (F.min("overall") < F.max("overall"))
    found = pairs.groupBy(*MARKET, "lag").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.when((F.count(F.lit(1)) >= min_pairs) & varies, F.corr("change", "overall")).alias("correlation"))
    every = changes.select(*MARKET).distinct().select(*MARKET, lags)
    lagged = every.join(found, [*MARKET, "lag"], "left")
    of_market = Window.partitionBy(*MARKET).orderBy(F.desc_nulls_last("correlation"), "lag")
    return lagged.select(
        *MARKET, "lag", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "correlation",
        ((F.row_number().over(of_market) == 1) & F.col("correlation").isNotNull()).alias("best"))
