"""Neighbours in date order without a single global window.

A window ordered over a whole table runs in one task.  These helpers cut
the date axis into calendar months: each month is ordered in its own task,
and the few rows that need a neighbour from another month get it from a
one-row-per-month summary.  Only that summary (twelve rows a year) is
ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaslake.functions.days import month_start

SEGMENT = "_segment"


def with_previous(df: DataFrame, order_col: str, cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<order_col>`` and ``prev_<c>``: the values of the previous row in date order.

    ``order_col`` is a date column with at most one row per date.
    """
    seg = df.withColumn(SEGMENT, month_start(order_col))
    in_month = Window.partitionBy(SEGMENT).orderBy(order_col)
    carried = [order_col, *cols]
    local = seg.select(
        "*", F.row_number().over(in_month).alias("_pos"),
        *[F.lag(c).over(in_month).alias(f"_lag_{c}") for c in carried],
    )
    last = seg.groupBy(SEGMENT).agg(F.max_by(F.struct(*carried), F.col(order_col)).alias("_last"))
    summary = last.select(SEGMENT, F.lag("_last").over(Window.orderBy(SEGMENT)).alias("_carry"))
    joined = local.join(summary, SEGMENT)
    prev = [
        F.when(F.col("_pos") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        for c in carried
    ]
    return joined.select(*df.columns, *prev)


def nearest_marks(df: DataFrame, order_col: str, mark_col: str) -> DataFrame:
    """Add ``mark_before`` and ``mark_after``: the nearest non-null ``mark_col`` strictly before and after."""
    seg = df.withColumn(SEGMENT, month_start(order_col))
    before = Window.partitionBy(SEGMENT).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(SEGMENT).orderBy(order_col).rowsBetween(1, Window.unboundedFollowing)
    local = seg.select(
        "*",
        F.last(mark_col, ignorenulls=True).over(before).alias("_in_before"),
        F.first(mark_col, ignorenulls=True).over(after).alias("_in_after"),
    )
    per_month = seg.groupBy(SEGMENT).agg(F.max(mark_col).alias("_hi"), F.min(mark_col).alias("_lo"))
    months = Window.orderBy(SEGMENT)
    summary = per_month.select(
        SEGMENT,
        F.max("_hi").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_before"),
        F.min("_lo").over(months.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_after"),
    )
    joined = local.join(summary, SEGMENT)
    return joined.select(
        *df.columns,
        F.coalesce("_in_before", "_carry_before").alias("mark_before"),
        F.coalesce("_in_after", "_carry_after").alias("mark_after"),
    )


def trailing(df: DataFrame, order_col: str, days: int, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregates over the rows dated from ``days - 1`` days before each row's date through that date.

    Each row is copied to the ``days`` dates whose windows contain it and
    the copies are grouped by target date, so the work spreads over all
    tasks; only dates present in ``df`` are returned.  ``aggregates`` are
    written against the copied rows' columns.
    """
    copies = df.select("*", F.explode(F.sequence(F.col(order_col), F.date_add(order_col, days - 1))).alias("_target"))
    grouped = copies.groupBy("_target").agg(*aggregates)
    return df.select(order_col).join(grouped, F.col(order_col) == F.col("_target")).drop("_target")
