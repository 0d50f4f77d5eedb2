"""Joining rows to the group of copies that they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with more than one in this many of all rows is large, so there are fewer large groups than this.
LARGE = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str, total: int) -> DataFrame:
    """Every row with the columns of its group.

    ``groups`` has one row per ``key`` and the number of its rows in ``size``;
    ``total`` is the sum of these.  The few large groups are broadcast, so
    their rows stay where they are; only the others are shuffled.  Keys are
    never null.
    """
    is_large = F.col(size) * LARGE > total
    large = groups.where(is_large)
    others = rows.join(F.broadcast(large.select(*key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(others.join(groups.where(~is_large), key))
