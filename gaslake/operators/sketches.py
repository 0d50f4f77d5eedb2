"""Approximate summaries for sizing and monitoring large raw tables.

These use Spark's mergeable sketches (quantile summaries and
HyperLogLog++), which aggregate on the map side and stay small however
many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.functions.days import instant_month


def approx_price_quantiles(prices: DataFrame, price_col: str = "ref_price_tl_tcm", accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per month over all loads.

    With ``accuracy`` A, each returned value is a value of the group whose
    rank is within n / A of the exact rank.
    """
    return (
        prices.where(F.col(price_col).isNotNull())
        .groupBy(instant_month("gas_day").alias("month"))
        .agg(
            F.count(price_col).alias("n"),
            F.percentile_approx(price_col, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_loads(raw: DataFrame, feed: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct loads and instants per month of gas day."""
    return raw.groupBy(instant_month("gas_day").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("created_dt", rsd).alias("approx_loads"),
        F.approx_count_distinct("gas_day", rsd).alias("approx_instants"),
    ).select(F.lit(feed).alias("feed"), "month", "n_rows", "approx_loads", "approx_instants")


def hot_instants(raw: DataFrame, feed: str, phi: float = 0.01) -> DataFrame:
    """Instants holding at least ``phi`` of a table's rows, with their counts.

    The per-instant count is a map-side combined aggregate, so its shuffle
    carries one partial count per instant and input partition; the counts
    are exact, which is within any error bound asked of a heavy-hitter sketch.
    """
    counts = raw.groupBy("gas_day").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.select(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(phi) * total).select(
        F.lit(feed).alias("feed"), "gas_day", "approx_rows"
    )
