"""Which gas days were requested, which arrived, and what to request again.

A run or a request covers hundreds of days.  Instead of listing every day of
every window, each window adds one at its first day and takes one away after
its last; running totals over the calendar then give the windows open on each
day.  What is ordered has a row per calendar day, however many windows there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaslake.functions.days import calendar_date, parse_iso_instant
from gaslake.functions.records import MODELS, day_instant, measure_value
from gaslake.operators import records


def open_windows(windows: DataFrame, counts: Mapping[str, Column], by: tuple[str, ...] = ()) -> DataFrame:
    """Windows open on each day, from the first to the last day of any (per value of ``by``).

    ``windows`` has the dates ``first_day`` and ``last_day``, both included.
    Returns ``by``, gas_day and a column per entry of ``counts``, which adds
    up the given column over the open windows.  Windows that end before they
    begin, or lack an end, are ignored.
    """
    valid = windows.where(F.col("first_day") <= F.col("last_day"))
    edges = F.array(
        F.struct(F.col("first_day").alias("gas_day"), *[c.cast("long").alias(n) for n, c in counts.items()]),
        F.struct(F.date_add("last_day", 1).alias("gas_day"), *[(-c.cast("long")).alias(n) for n, c in counts.items()]))
    changes = valid.select(*by, F.explode(edges).alias("e")).groupBy(*by, "e.gas_day").agg(
        *[F.sum(f"e.{n}").alias(n) for n in counts])
    along = Window.partitionBy(*by).orderBy("gas_day")
    stretches = changes.select(
        *by, "gas_day", F.date_sub(F.lead("gas_day").over(along), 1).alias("_until"),
        *[F.sum(n).over(along).alias(n) for n in counts])
    # After the last window's end nothing is open, so that edge has no days.
    return stretches.where(F.col("_until").isNotNull()).select(
        *by, F.explode(F.sequence("gas_day", "_until")).alias("gas_day"), *counts)


def run_window_overlap(runs: DataFrame, lookback_days: int = 360) -> DataFrame:
    """How many runs requested each gas day, and how many of those succeeded.

    A run that started requested the UTC dates from ``lookback_days`` before
    its interval to the interval's end.  Days between the first and the last
    requested one that no run asked for have a count of zero.
    """
    started = runs.where(F.col("started_at").isNotNull())
    windows = started.select(
        F.date_sub(calendar_date("data_interval_start"), lookback_days).alias("first_day"),
        calendar_date("data_interval_end").alias("last_day"),
        F.coalesce(F.col("state") == "success", F.lit(False)).cast("long").alias("succeeded"))
    return open_windows(windows, {"n_runs": F.lit(1), "n_succeeded": F.col("succeeded")})


REASONS = ("no_value", "not_sent", "rejected", "never_asked")


def _sent_days(responses: DataFrame) -> DataFrame:
    """Per feed and UTC date that accepted responses hold: whether a measure has a value."""
    items = records.exploded_items(records.checked_responses(responses), F.col("reason").isNull())

    def of_feed(value) -> Column:
        return F.coalesce(*[F.when(F.col("feed") == feed, value(model)) for feed, model in MODELS.items()])

    valued = of_feed(lambda model: F.greatest(*[
        measure_value(F.col("_item"), key).isNotNull() for key in model.measures] * (1 if len(model.measures) > 1 else 2)))
    return items.groupBy("feed", calendar_date(of_feed(lambda model: day_instant(F.col("_item"), model))).alias("gas_day")).agg(
        F.max(valued).alias("valued"))


def refetch_plan(responses: DataFrame) -> DataFrame:
    """Stretches of days that never arrived with a value, and why, ready to be requested again.

    A feed's days run from the first to the last date it was asked for.  A day
    is settled once an accepted response brought a value for it.  Otherwise an
    accepted response has the day without a value (no_value), or was asked for
    it but left it out (not_sent), or only rejected responses were asked
    (rejected), or none was (never_asked).  Neighbouring unsettled days form
    one row with the number of days per reason.
    """
    request = F.try_parse_json(F.col("request_body"))

    def bound(key: str) -> Column:
        return calendar_date(parse_iso_instant(F.try_variant_get(request, f"$.{key}", "string")))

    asked = records.checked_responses(responses).select(
        "response_id", "feed", bound("startDate").alias("first_day"), bound("endDate").alias("last_day"),
        F.col("reason").isNull().alias("accepted")).dropDuplicates(["response_id"])
    days = open_windows(asked, {"accepted": F.col("accepted"), "asked": F.lit(1)}, ("feed",))
    known = days.join(_sent_days(responses), ["feed", "gas_day"], "left").where(~F.coalesce("valued", F.lit(False)))
    reason = (F.when(F.col("valued").isNotNull(), REASONS[0]).when(F.col("accepted") > 0, REASONS[1])
              .when(F.col("asked") > 0, REASONS[2]).otherwise(REASONS[3]))
    # Days that follow each other keep their distance to their number in order.
    order = Window.partitionBy("feed").orderBy("gas_day")
    stretch = F.date_sub("gas_day", F.row_number().over(order))
    return known.select("feed", "gas_day", reason.alias("why"), stretch.alias("_stretch")).groupBy("feed", "_stretch").agg(
        F.min("gas_day").alias("start_date"), F.max("gas_day").alias("end_date"), F.count(F.lit(1)).alias("n_days"),
        *[F.count_if(F.col("why") == r).alias(f"n_{r}") for r in REASONS]).drop("_stretch")
