"""Positions and running totals along a total order, without one task seeing it all.

Rows are range-partitioned by the whole order, so a value that a third of the
rows share is cut like any other.  The partitions are written once, since
Spark may draw other boundaries each time it evaluates a range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaslake.session import new_work_path

SLICE = "_slice"


def sliced(df: DataFrame, order: list[Column], name: str = "slices") -> DataFrame:
    """The rows with ``_slice``: slices follow ``order``, and each is small enough for a task.

    ``order`` should have no ties among more rows than a task can hold.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *order).withColumn(SLICE, F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def running_sums(rows: DataFrame, order: list[Column], sums: dict[str, Column], by: list[str] | None = None) -> DataFrame:
    """Add, per name in ``sums``, the sum over all earlier rows in ``order`` (0 for the first).

    ``rows`` come from ``sliced`` with an order that begins with ``by``;
    with ``by``, sums start anew for each of its values.
    """
    by = by or []
    values = rows.select("*", *[c.alias(f"_{n}") for n, c in sums.items()])
    before = Window.partitionBy(*by, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice (and value): a few thousand rows at any size of the table, or one per value.
    totals = values.groupBy(*by, SLICE).agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in sums])
    earlier = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(b).alias(f"_by_{b}") for b in by], F.col(SLICE).alias("_in"),
        *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums])
    inside = values.select("*", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_inside_{n}") for n in sums])
    on = [inside[SLICE] == offsets["_in"]] + [inside[b].eqNullSafe(offsets[f"_by_{b}"]) for b in by]
    return inside.join(offsets, on).select(
        *rows.columns, *[(F.col(f"_before_{n}") + F.col(f"_inside_{n}")).alias(n) for n in sums])


def with_neighbours(rows: DataFrame, by: list[str], key: Column, value: Column) -> DataFrame:
    """Add ``previous`` and ``next``: ``value`` of the rows before and after, per value of ``by``.

    ``key`` sorts the rows of a group as the order did that ``sliced`` them.
    Neighbours are found within a slice; at its ends they come from the
    group's nearest other slice, through a summary of one row per slice.
    """
    inside = Window.partitionBy(*by, SLICE).orderBy(key)
    local = rows.select("*", F.lag(value).over(inside).alias("_lag"), F.lead(value).over(inside).alias("_lead"))
    ends = rows.groupBy(*by, SLICE).agg(F.min_by(value, key).alias("_first"), F.max_by(value, key).alias("_last"))
    slices = Window.partitionBy(*by).orderBy(SLICE)
    ends = ends.select(*by, SLICE, F.lag("_last").over(slices).alias("_before"), F.lead("_first").over(slices).alias("_after"))
    return local.join(ends, [*by, SLICE]).select(
        *rows.columns, F.coalesce("_lag", "_before").alias("previous"), F.coalesce("_lead", "_after").alias("next"))
