"""Data-quality views of the raw feeds and the published mart.

Every view here is a grouped aggregate (map-side combined before the
shuffle) or a join of such aggregates, so an over-polled gas day costs one
partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaslake.functions.days import calendar_date, instant_month
from gaslake.operators.mart import compact_mart
from gaslake.operators.versions import first_version
from gaslake.tables import MART_MEASURES

FEEDS = ("prices", "volumes")


def any_of(conditions: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def any_null(measures: Sequence[str]) -> Column:
    return any_of([F.col(m).isNull() for m in measures])


def null_measure_report(raw: DataFrame, feed: str, measures: Sequence[str]) -> DataFrame:
    """Null measures per month of gas day, overall and among first versions."""
    def counts(df: DataFrame, stem: str) -> DataFrame:
        return df.groupBy(instant_month("gas_day").alias("month")).agg(
            F.count(F.lit(1)).alias(f"n_{stem}"),
            F.count(F.when(any_null(measures), 1)).alias(f"n_{stem}_null"),
        )

    all_rows = counts(raw, "rows").withColumnRenamed("n_rows_null", "n_null")
    firsts = counts(first_version(raw), "first")
    return all_rows.join(firsts, "month", "left").select(
        F.lit(feed).alias("feed"),
        "month",
        "n_rows",
        "n_null",
        F.coalesce("n_first", F.lit(0)).cast("bigint").alias("n_first"),
        F.coalesce("n_first_null", F.lit(0)).cast("bigint").alias("n_first_null"),
    )


def unmatched_days(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """UTC dates present in exactly one feed, with that side's row count."""
    p = prices.groupBy(calendar_date("gas_day").alias("gas_day")).agg(F.count(F.lit(1)).alias("np"))
    v = volumes.groupBy(calendar_date("gas_day").alias("gas_day")).agg(F.count(F.lit(1)).alias("nv"))
    both = p.join(v, "gas_day", "full_outer").where(F.col("np").isNull() | F.col("nv").isNull())
    return both.select(
        "gas_day",
        F.when(F.col("nv").isNull(), F.lit("prices_only")).otherwise(F.lit("volumes_only")).alias("side"),
        F.coalesce("np", "nv").alias("n_rows"),
    )


def multi_instant_days(raw: DataFrame, feed: str) -> DataFrame:
    """Dates carrying two or more gas-day instants: the cause of join fan-out."""
    return (
        raw.groupBy(calendar_date("gas_day").alias("day"))
        .agg(
            F.count_distinct("gas_day").alias("n_instants"),
            F.min("gas_day").alias("first_instant"),
            F.max("gas_day").alias("last_instant"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_instants") >= 2)
        .select(F.lit(feed).alias("feed"), F.col("day").alias("gas_day"), "n_instants",
                "first_instant", "last_instant", "n_rows")
    )


def feed_coverage_gaps(raw: DataFrame, feed: str) -> DataFrame:
    """Dates strictly between a feed's first and last date with no row.

    The candidate dates come from ``sequence`` over the feed's date span, so
    their number follows the calendar, not the row count.
    """
    present = raw.select(calendar_date("gas_day").alias("gas_day")).distinct()
    span = present.agg(F.min("gas_day").alias("lo"), F.max("gas_day").alias("hi"))
    candidates = span.where(F.col("hi") > F.date_add("lo", 1)).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("gas_day")
    )
    return candidates.join(present, "gas_day", "left_anti").select(F.lit(feed).alias("feed"), "gas_day")


def day_version_counts(raw: DataFrame, feed: str, value_col: str) -> DataFrame:
    """Rows, instants, loads and distinct values per calendar date."""
    per_day = raw.groupBy(calendar_date("gas_day").alias("gas_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("gas_day").alias("n_instants"),
        F.count_distinct("created_dt").alias("n_loads"),
        F.count_distinct(value_col).alias("n_values"),
    )
    total = per_day.select(F.sum("n_rows")).scalar()
    return per_day.select(
        F.lit(feed).alias("feed"), "gas_day", "n_rows", "n_instants", "n_loads", "n_values",
        (F.col("n_rows") / total).alias("share"),
    )


def load_batch_summary(raw: DataFrame, feed: str, measures: Sequence[str]) -> DataFrame:
    """One row per load (rows sharing ``created_dt``): size, span and nulls."""
    return raw.groupBy("created_dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("gas_day").alias("first_instant"),
        F.max("gas_day").alias("last_instant"),
        F.count_distinct(calendar_date("gas_day")).alias("n_days"),
        F.count(F.when(any_null(measures), 1)).alias("n_null"),
    ).select(F.lit(feed).alias("feed"), "created_dt", "n_rows", "first_instant", "last_instant",
             "n_days", "n_null")


def first_load_lag(raw: DataFrame, feed: str) -> DataFrame:
    """How late each instant first arrived, and how often it was loaded."""
    per_instant = raw.groupBy("gas_day").agg(
        F.count(F.lit(1)).alias("n_loads"), F.min("created_dt").alias("first_loaded")
    )
    lag = (F.unix_micros("first_loaded") - F.unix_micros("gas_day")).cast("double") / 3_600_000_000.0
    return per_instant.select(F.lit(feed).alias("feed"), "gas_day", "n_loads", "first_loaded",
                              lag.alias("lag_hours"))


def _name_list(names_and_conditions: Sequence[tuple[str, Column]]) -> Column:
    """Comma-separated names whose condition holds, in the given order."""
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in names_and_conditions])


def mart_zero_measures(mart_rows: DataFrame) -> DataFrame:
    """Current mart days with a zero measure; in this mart zero stands for missing."""
    current = compact_mart(mart_rows)
    zero = [(m, F.col(m) == 0) for m in MART_MEASURES]
    return current.where(any_of([c for _, c in zero])).select(
        "gas_day", "ts", _name_list(zero).alias("zero_columns")
    )


def mart_duplicate_check(mart_rows: DataFrame) -> DataFrame:
    """Dates whose newest build wrote two or more rows, copies or conflicting."""
    per_build = mart_rows.groupBy("gas_day", "ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*[F.col(m) for m in MART_MEASURES]).alias("n_distinct"),
    )
    newest = per_build.groupBy("gas_day").agg(
        F.max_by(F.struct("ts", "n_rows", "n_distinct"), F.col("ts")).alias("_b"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return newest.where(F.col("_b.n_rows") >= 2).select(
        "gas_day",
        F.col("_b.ts").alias("ts"),
        F.col("_b.n_rows").alias("n_rows"),
        F.col("_b.n_distinct").alias("n_distinct"),
        F.when(F.col("_b.n_distinct") == 1, F.lit("exact_copies")).otherwise(F.lit("conflicting")).alias("kind"),
        "n_versions",
    )


def mart_diff(mart_rows: DataFrame) -> DataFrame:
    """What the newest build changed against the build before it."""
    new_ts = mart_rows.select(F.max("ts")).scalar()
    old_ts = mart_rows.where(F.col("ts") < new_ts).select(F.max("ts")).scalar()
    new = compact_mart(mart_rows.where(F.col("ts") == new_ts)).alias("n")
    old = compact_mart(mart_rows.where(F.col("ts") == old_ts)).alias("o")
    joined = new.join(old, F.col("n.gas_day") == F.col("o.gas_day"), "full_outer")
    same = F.lit(True)
    for m in MART_MEASURES:
        same = same & F.col(f"n.{m}").eqNullSafe(F.col(f"o.{m}"))
    change = (
        F.when(F.col("o.gas_day").isNull(), F.lit("added"))
        .when(F.col("n.gas_day").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(
        F.coalesce("n.gas_day", "o.gas_day").alias("gas_day"),
        change.alias("change"),
        F.col("o.ref_price_tl_tcm").alias("old_tl"),
        F.col("n.ref_price_tl_tcm").alias("new_tl"),
        F.col("o.trade_volume").alias("old_volume"),
        F.col("n.trade_volume").alias("new_volume"),
    ).where(F.col("change").isNotNull())


def mart_reconcile(published: DataFrame, built: DataFrame) -> DataFrame:
    """Dates where the published mart and a fresh build disagree."""
    p, b = published.alias("p"), built.alias("b")
    joined = b.join(p, F.col("b.gas_day") == F.col("p.gas_day"), "full_outer")
    diffs = [(m, ~F.col(f"b.{m}").eqNullSafe(F.col(f"p.{m}"))) for m in MART_MEASURES]
    status = (
        F.when(F.col("p.gas_day").isNull(), F.lit("missing_in_mart"))
        .when(F.col("b.gas_day").isNull(), F.lit("extra_in_mart"))
        .when(any_of([c for _, c in diffs]), F.lit("values_differ"))
    )
    return joined.select(
        F.coalesce("b.gas_day", "p.gas_day").alias("gas_day"),
        status.alias("status"),
        F.when(status == "values_differ", _name_list(diffs)).alias("diff_columns"),
    ).where(F.col("status").isNotNull())
