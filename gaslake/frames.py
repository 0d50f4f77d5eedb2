"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_once(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, with the condition evaluated once per row.

    A plain ``where`` on a column derived from an expensive expression (a
    parsed body, a split file) is pushed below the projection with that
    expression inlined, so it runs again for each use.  Filtering on
    the output of an outer generator cannot be pushed down, so the
    projection computes every derived column once.
    """
    keep = F.explode_outer(F.when(condition, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", keep).where(F.col("_keep").isNotNull()).drop("_keep")
