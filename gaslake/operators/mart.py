"""The daily mart: one row per calendar date joining both feeds.

Each raw feed is reduced to one version per gas-day instant
(``versions.pick_version``), the instant is labelled with its calendar date
in ``day_tz``, and the feeds are joined on that date.  One date can carry
two instants (midnight UTC in old loads, midnight +03:00 in newer ones);
the latest instant of each side wins, so the join is one-to-one.  Both
reductions run before the join, so the join inputs are at most one row per
date and side, whatever the size of the raw history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaslake.functions.days import UTC, calendar_date
from gaslake.functions.decimals import to_mart_decimal
from gaslake.operators.versions import KEY, pick_version
from gaslake.tables import MART_MEASURES, MART_PRICES

JOIN_TYPES = ("inner", "left")


def dated_versions(
    raw: DataFrame, measures: list[str], keep: str, day_tz: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Kept version per instant (of each value of ``by``) with its calendar date as ``day``."""
    return pick_version(raw, keep, [*by, KEY]).select(
        *by,
        calendar_date("gas_day", day_tz).alias("day"),
        F.col("gas_day").alias("instant"),
        *measures,
    )


def latest_instant_per_day(dated: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per date (and value of ``by``): the version of the date's latest instant."""
    w = Window.partitionBy(*by, "day").orderBy(F.col("instant").desc())
    return dated.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def build_daily_mart(
    prices: DataFrame,
    volumes: DataFrame,
    keep: str = "first",
    how: str = "inner",
    day_tz: str = UTC,
) -> DataFrame:
    """One row per date: three prices and the volume at DECIMAL(38,10).

    ``keep='first'`` keeps the first-loaded version of every instant, even a
    null one; ``'last'`` lets corrections win.  ``how='inner'`` keeps dates
    present in both feeds; ``'left'`` keeps every price date.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    p = latest_instant_per_day(dated_versions(prices, MART_PRICES, keep, day_tz)).drop("instant")
    v = latest_instant_per_day(dated_versions(volumes, ["trade_volume"], keep, day_tz)).drop("instant")
    joined = p.join(v, "day", how)
    return joined.select(
        F.col("day").alias("gas_day"), *[to_mart_decimal(m).alias(m) for m in MART_MEASURES]
    )


def join_on_day(prices: DataFrame, volumes: DataFrame, day_tz: str = UTC) -> DataFrame:
    """Every pair of first price and first volume versions sharing a date.

    No compaction: a date with two instants on a side gives a row per pair.
    """
    p = dated_versions(prices, MART_PRICES, "first", day_tz).withColumnRenamed("instant", "price_instant")
    v = dated_versions(volumes, ["trade_volume"], "first", day_tz).withColumnRenamed(
        "instant", "volume_instant"
    )
    return p.join(v, "day", "inner").select(
        F.col("day").alias("gas_day"), "price_instant", "volume_instant", *MART_MEASURES
    )


def compact_mart(mart_rows: DataFrame) -> DataFrame:
    """Newest version per date of an unmerged mart.

    The row with the greatest ``ts`` wins; rows of one build that disagree
    are settled by the greatest TL, EUR and USD price, then volume, so the
    result is deterministic and compacting it again changes nothing.  This
    is one partial aggregate, so repeated versions of a date are merged on
    the map side.
    """
    order = ["ts", "ref_price_tl_tcm", "ref_price_eur_tcm", "ref_price_usd_tcm", "trade_volume"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return mart_rows.groupBy("gas_day").agg(best).select(
        "gas_day", *[F.col(f"_best.{m}").alias(m) for m in MART_MEASURES], F.col("_best.ts").alias("ts")
    )


def mart_history(mart_rows: DataFrame) -> DataFrame:
    """Every state a mart date has had, with the time it was valid.

    The builds of a date are its versions; consecutive versions with the same
    four measures form one state, and a value that comes back later starts a
    new one.  ``valid_to`` is the start of the next state, null for the
    current one.  The mart as it stood at a time t is the rows with
    valid_from <= t and valid_to null or later than t.  Copies of a row merge
    on the map side; what is ordered is one row per date and build.
    """
    order = ["ref_price_tl_tcm", "ref_price_eur_tcm", "ref_price_usd_tcm", "trade_volume"]
    versions = mart_rows.groupBy("gas_day", "ts").agg(F.max(F.struct(*order)).alias("_state"))
    along = Window.partitionBy("gas_day").orderBy("ts")
    starts = (~F.col("_state").eqNullSafe(F.lag("_state").over(along))).cast("int")
    numbered = versions.withColumn("_starts", starts).withColumn("_no", F.sum("_starts").over(along))
    states = numbered.groupBy("gas_day", "_no").agg(
        F.first("_state").alias("_state"), F.min("ts").alias("valid_from"), F.count(F.lit(1)).alias("n_versions"))
    following = F.lead("valid_from").over(Window.partitionBy("gas_day").orderBy("valid_from"))
    return states.select(
        "gas_day", *[F.col(f"_state.{m}").alias(m) for m in MART_MEASURES],
        "valid_from", following.alias("valid_to"), "n_versions")
