"""Cut a corpus into shards along a Hilbert curve over its metadata.

Source, language and size are quantised and span a grid.  A Hilbert curve
visits all cells of the grid so that cells close on the curve are close in
every dimension.  Documents sorted by their place on the curve are cut into
runs of near equal bytes, so each shard covers a small range of every
dimension, and readers that filter on any of them skip most shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaslake.llm.copies import join_groups
from gaslake.operators.positions import running_sums, sliced
from gaslake.session import new_work_path

# Quantile cells per dimension: 2 ** BITS.
BITS = 4


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every column of ``axes`` (dimensions, points), each below 2 ** bits."""
    axes = axes.astype(np.int64).copy()
    dims, one = len(axes), np.int64(1)
    # Undo the turns of the sub-cubes from the coarsest to the finest, then read the Gray code.
    for bit in range(bits - 1, 0, -1):
        low = (one << bit) - 1
        for d in range(dims):
            up = axes[d] >> bit & 1 == 1
            swap = (axes[0] ^ axes[d]) & low
            axes[0] ^= np.where(up, low, swap)
            axes[d] ^= np.where(up, 0, swap)
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (one << bit) - 1, 0)
    axes ^= flips
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            index = index << 1 | (axes[d] >> bit & 1)
    return index


def text_cuts(rows: DataFrame, names: list[str], cells: int) -> dict[str, list[str]]:
    """Per column of texts, the values at which a new one of ``cells`` quantiles begins.

    Values are compared as a whole and counted before they are sorted, so
    long common beginnings and frequent values are like any others.  Null
    sorts as an empty text.
    """
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), F.coalesce(n, F.lit("")).alias("value")) for n in names])).alias("v")).groupBy(
        "v.name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("name"), F.col("value")]
    placed = running_sums(sliced(values, order, "values"), order, {"before": F.col("n")}, ["name"])
    total = rows.count()
    # At most one row per column and quantile reaches the driver.
    begins = placed.groupBy("name", F.floor(F.col("before") * cells / total).alias("cell")).agg(F.min("value").alias("begin"))
    cuts = {n: [] for n in names}
    for row in begins.where("cell > 0").collect():
        cuts[row["name"]].append(row["begin"])
    return cuts


def curve_places(rows: DataFrame, texts: list[str], numbers: list[str], bits: int = BITS) -> DataFrame:
    """Add ``place``, the position of each row on the curve over its quantised columns."""
    cells = 2 ** bits
    # The boundaries: at most ``cells`` - 1 per column.
    cuts = text_cuts(rows, texts, cells)
    found = rows.agg(*[F.percentile_approx(n, [i / cells for i in range(1, cells)], 1000).alias(n) for n in numbers]).first()
    cuts |= {n: sorted({cut + 1 for cut in found[n] or []}) for n in numbers}

    def cell(name: str) -> Column:
        value = F.coalesce(name, F.lit("")) if name in texts else F.col(name)
        return sum([(value >= F.lit(cut)).cast("int") for cut in cuts[name]], F.lit(0))

    @F.pandas_udf("long")
    def place(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in parts:
            yield pd.Series(hilbert_index(np.stack([c.to_numpy() for c in columns]), bits))

    return rows.withColumn("place", place(*[cell(n) for n in texts + numbers]))


def assign_shards(docs: DataFrame, shards: int = 16, together: float = 0.05) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    Needs doc_id, text, source and lang; other columns are ignored.  Returns
    doc_id, size (UTF-8 bytes of the text plus 1, 1 for null), text_crc32,
    shard (from 0 on) and slot, the document's place in its shard, without
    gaps.  Copies of a text follow each other.  They share a shard if all of
    them are at most ``together`` of a shard's bytes; a larger group is cut
    where a shard is full, since shards could not be of equal size otherwise.
    Null sources and languages sort first.  An empty table gives an empty
    result; repeated rows are separate documents.
    """
    spark = docs.sparkSession
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    # Texts are read once; all that follows works on this narrow table.
    path = new_work_path(spark, "shard-rows")
    docs.select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.xxhash64(raw, F.octet_length(raw)).alias("copy_of"), "source", "lang").write.parquet(path)
    rows = spark.read.parquet(path)
    sums = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).first()
    total = sums["bytes"] or 1
    # Copies take the metadata of the first of them, so that they share a place.
    groups = rows.groupBy("copy_of").agg(
        F.min_by(F.struct("source", "lang"), "doc_id").alias("first"), F.sum("size").alias("group_size"),
        F.count(F.lit(1)).alias("copies"))
    rows = join_groups(rows.drop("source", "lang"), groups, ["copy_of"], "copies", sums["n"]).select(
        "doc_id", "size", "text_crc32", "copy_of", "group_size", "first.source", "first.lang")
    placed = curve_places(rows, ["source", "lang"], ["size"]).drop("source", "lang")
    order = [F.col("place"), F.col("copy_of"), F.col("doc_id")]
    placed = running_sums(sliced(placed, order, "shards"), order, {"bytes_before": F.col("size"), "rows_before": F.lit(1)})
    cut = placed.withColumn("shard", F.floor(F.col("bytes_before") * shards / total).cast("int"))
    # Only a group of copies on a boundary has two shards, so there are fewer such groups than shards.
    divided = (
        cut.where(F.col("group_size") <= together * total / shards).groupBy("copy_of")
        .agg(F.min("shard").alias("whole"), F.max("shard").alias("last")).where("whole < last").drop("last"))
    cut = cut.join(F.broadcast(divided), "copy_of", "left").withColumn("shard", F.coalesce("whole", "shard"))
    begins = cut.groupBy("shard").agg(F.min("rows_before").alias("begin"))
    return cut.join(F.broadcast(begins), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("begin")).cast("long").alias("slot"))
