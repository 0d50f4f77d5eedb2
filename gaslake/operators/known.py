"""What the mart said at a given time, and where its values came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaslake.functions.days import UTC, calendar_date
from gaslake.functions.decimals import to_mart_decimal
from gaslake.functions.records import PRICES, VOLUMES
from gaslake.operators import records
from gaslake.operators.mart import latest_instant_per_day
from gaslake.operators.versions import KEY
from gaslake.tables import MART_MEASURES

# The order in which versions of one build are settled, as in ``compact_mart``.
SETTLED_BY = ["ref_price_tl_tcm", "ref_price_eur_tcm", "ref_price_usd_tcm", "trade_volume"]


def price_as_known(runs: DataFrame, mart_rows: DataFrame, lookback_days: int = 360) -> DataFrame:
    """The mart rows that held when each run ended, for the days it requested.

    ``restated`` tells whether the day's current row differs.  Runs and
    versions of a day are put in one order of time, in which every run takes
    the version just before it: one shuffle by day and one sort serve all runs,
    and a day's group holds its builds and the runs that asked for it.
    """
    asked = runs.where(F.col("ended_at").isNotNull()).select(
        "run_id", F.col("ended_at").alias("at"), F.date_sub(calendar_date("data_interval_start"), lookback_days).alias("first"),
        calendar_date("data_interval_end").alias("last")).where("first <= last")
    asked = asked.select("run_id", "at", F.explode(F.sequence("first", "last")).alias("gas_day"))
    # Copies and ties within a build are settled on the map side.
    builds = mart_rows.groupBy("gas_day", "ts").agg(F.max(F.struct(*SETTLED_BY)).alias("values")).select(
        "gas_day", F.col("ts").alias("at"), F.struct("ts", "values").alias("version"))
    together = builds.unionByName(asked, allowMissingColumns=True)
    of_day = Window.partitionBy("gas_day")
    # At the same instant the build comes before the run, whose id is not null.
    so_far = of_day.orderBy("at", F.col("run_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    known = together.select(
        "run_id", "gas_day", F.last("version", ignorenulls=True).over(so_far).alias("v"),
        F.max("version").over(of_day).alias("current"))
    return known.where(F.col("run_id").isNotNull() & F.col("v").isNotNull()).select(
        "run_id", "gas_day", *[F.col(f"v.values.{m}").alias(m) for m in MART_MEASURES], F.col("v.ts").alias("ts"),
        (~F.col("v.values").eqNullSafe(F.col("current.values"))).alias("restated"))


def mart_provenance(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Every mart day with the responses and runs that delivered its price and volume.

    The mart is the daily mart of all accepted responses: the first item of
    each gas-day instant counts, then the date's latest instant.  Beside it
    stand the price and response of the most recent accepted answer for the
    date, whichever instant it named.
    """
    def first_items(model, measure: str, side: str) -> DataFrame:
        items = records.accepted_items(responses, model)
        order = F.struct("received_at", "response_id", "pos")
        # The first item per instant is a minimum, so polling a day again and again costs one row per partition.
        kept = items.groupBy(KEY).agg(F.min_by(F.struct("response_id", "run_id", measure), order).alias("i")).select(
            calendar_date(KEY, UTC).alias("day"), F.col(KEY).alias("instant"),
            to_mart_decimal(F.col(f"i.{measure}")).cast("double").alias(measure),
            F.col("i.response_id").alias(f"{side}_response_id"), F.col("i.run_id").alias(f"{side}_run_id"))
        return latest_instant_per_day(kept).drop("instant")

    prices, volumes = first_items(PRICES, "ref_price_tl_tcm", "price"), first_items(VOLUMES, "trade_volume", "volume")
    newest = records.accepted_items(responses, PRICES).groupBy(calendar_date(KEY, UTC).alias("day")).agg(
        F.max(F.struct("received_at", "response_id", "pos", "ref_price_tl_tcm")).alias("n")).select(
        "day", F.col("n.ref_price_tl_tcm").alias("latest_tl"), F.col("n.response_id").alias("latest_response_id"))
    found = prices.join(volumes, "day").join(newest, "day", "left")
    for side in ("price", "volume"):
        keys = runs.select(F.col("run_id").alias(f"{side}_run_id"), F.col("dag_run_key").alias(f"{side}_run_key"))
        found = found.join(keys, f"{side}_run_id", "left")
    return found.select(
        F.col("day").alias("gas_day"), "ref_price_tl_tcm", "trade_volume", "price_response_id", "volume_response_id",
        "price_run_id", "volume_run_id", "price_run_key", "volume_run_key", "latest_tl", "latest_response_id")
