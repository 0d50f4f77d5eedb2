"""Load windows of scheduler runs, and what the runs covered.

A run covers an interval; the load requests that interval from the API,
starting ``lookback_days`` early when it backfills.  These operators turn
runs into request windows and date slices, and find dates no successful run
covered.  The number of generated dates follows the calendar span of the
runs, not the size of any raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaslake.functions.days import calendar_date, iso_utc_seconds, month_start
from gaslake.operators.ordered import nearest_marks


def is_empty(table: DataFrame) -> Column:
    """A scalar column: true when ``table`` has no row.

    The subquery reads at most one row (the limit is pushed into the scan),
    so the answer never requires reading the whole table.
    """
    return table.select(F.lit(1).alias("one")).limit(1).select((F.count("one") == 0)).scalar()


def table_is_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name`` and ``is_empty``."""
    rows = None
    for name, df in tables.items():
        row = df.select(F.lit(1).alias("one")).limit(1).agg(
            (F.count("one") == 0).alias("is_empty")
        ).select(F.lit(name).alias("table_name"), "is_empty")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def load_window(
    runs: DataFrame,
    feed_tables: dict[str, DataFrame],
    lookback_days: int = 360,
    force_backfill: bool = True,
) -> DataFrame:
    """Request window per run and feed, as ISO 8601 text without fractions.

    A feed backfills when ``force_backfill`` is set or its raw table is
    empty; the window then starts ``lookback_days`` days before the interval.
    """
    feeds = F.array(*[
        F.struct(F.lit(feed).alias("feed"), (F.lit(force_backfill) | is_empty(df)).alias("backfill"))
        for feed, df in feed_tables.items()
    ])
    per_feed = runs.select("run_id", "data_interval_start", "data_interval_end",
                           F.explode(feeds).alias("f"))
    start = F.when(
        F.col("f.backfill"),
        F.col("data_interval_start") - F.make_dt_interval(F.lit(lookback_days)),
    ).otherwise(F.col("data_interval_start"))
    return per_feed.select(
        "run_id",
        F.col("f.feed").alias("feed"),
        F.col("f.backfill").alias("backfill"),
        iso_utc_seconds(start).alias("start_date"),
        iso_utc_seconds(F.col("data_interval_end")).alias("end_date"),
    )


def load_window_slices(runs: DataFrame, lookback_days: int = 360, slice_days: int = 31) -> DataFrame:
    """Cut each run's backfill window into consecutive, non-overlapping date slices."""
    bounded = runs.where(F.col("data_interval_start").isNotNull() & F.col("data_interval_end").isNotNull())
    first = F.date_sub(calendar_date("data_interval_start"), lookback_days)
    last = calendar_date("data_interval_end")
    windows = bounded.select("run_id", first.alias("first"), last.alias("last")).where(
        F.col("last") >= F.col("first")
    )
    starts = F.sequence(F.col("first"), F.col("last"), F.make_interval(days=F.lit(slice_days)))
    sliced = windows.select("run_id", "last", F.posexplode(starts).alias("pos", "first_day"))
    return sliced.select(
        "run_id",
        (F.col("pos") + 1).cast("int").alias("slice_no"),
        "first_day",
        F.least(F.date_add("first_day", slice_days - 1), F.col("last")).alias("last_day"),
    )


def run_interval_gaps(runs: DataFrame) -> DataFrame:
    """UTC dates between the first and last covered date that no successful run covered.

    A run covers its start date up to, not including, its end date, and at
    least its start date.
    """
    ok = runs.where(
        (F.col("state") == "success")
        & F.col("data_interval_start").isNotNull()
        & F.col("data_interval_end").isNotNull()
    )
    lo = calendar_date("data_interval_start")
    hi = F.greatest(lo, F.date_sub(calendar_date("data_interval_end"), 1))
    covered = ok.select(F.explode(F.sequence(lo, hi)).alias("gas_day")).distinct()
    span = covered.agg(F.min("gas_day").alias("lo"), F.max("gas_day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("gas_day"))
    marked = calendar.join(covered.withColumn("hit", F.col("gas_day")), "gas_day", "left")
    near = nearest_marks(marked, "gas_day", "hit")
    return near.where(F.col("hit").isNull()).select(
        "gas_day", F.col("mark_before").alias("prev_covered"), F.col("mark_after").alias("next_covered")
    )


def run_outcomes_by_month(runs: DataFrame) -> DataFrame:
    """Runs per month of their interval start: outcomes and mean duration."""
    state = F.col("state")
    failed = state.isin("failed", "upstream_failed")
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / 1_000_000.0
    return runs.groupBy(month_start(calendar_date("data_interval_start")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(state == "success", 1)).alias("n_success"),
        F.count(F.when(failed, 1)).alias("n_failed"),
        F.count(F.when(state.isNull() | ~(failed | (state == "success")), 1)).alias("n_open"),
        F.avg(duration).alias("avg_duration_s"),
    )
