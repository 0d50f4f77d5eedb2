"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.session import new_work_path


def component_labels(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest id reachable from every id of ``links`` (a, b), as (id, component).

    Every round points each id's neighbours at its smallest neighbour, first
    the larger ones and then the smaller ones, until all links lead from an
    id to the smallest of its component.  Long chains halve with each round,
    so a few rounds are enough.  Each round is written to the shared folder,
    which keeps plans short and survives lost executors; links never reach
    the driver.  Repeated links, and links of an id to itself, are harmless.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        path = new_work_path(spark, name)
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.join(least, "a").where("b > a and b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
