"""Bounded samples of labelled documents, for classifiers that are trained in the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_label: int, max_chars: int = 20_000,
    values: tuple | None = (0, 1), whole: bool = False
) -> DataFrame:
    """Up to ``per_label`` texts of each label value, as (text, label).

    The rows are the first in the order of a hash of doc_id, so a sample does
    not depend on how the tables are partitioned.  Only texts of at most
    ``max_chars`` characters are drawn, which bounds the sample's bytes.  A
    label that has only longer texts is drawn from those, cut to their first
    ``max_chars`` characters unless ``whole`` is set.  Rows without a label or
    a text are never drawn.  Without ``values`` every label counts.
    """
    wanted = F.col(label).isNotNull() if values is None else F.col(label).isin(*values)
    fits = F.length("text") <= max_chars
    lengths = docs.where(F.col("text").isNotNull()).groupBy("doc_id").agg(F.bool_or(fits).alias("short"))
    known = labels.where(wanted).select("doc_id", F.col(label).alias("label")).join(lengths, "doc_id")
    # Of each label either the short texts or, if it has none, the others.
    sizes = known.groupBy("label").agg(F.bool_or("short").alias("short"), *[
        F.approx_count_distinct(F.when(F.col("short") == kind, F.col("doc_id"))).alias(name)
        for name, kind in (("short_ids", True), ("long_ids", False))]).select(
        "label", "short", F.when(F.col("short"), F.col("short_ids")).otherwise(F.col("long_ids")).alias("ids"))
    # Hashes are spread evenly, so this part of them holds about twice the wanted ids, and few rows are ranked.
    part = F.xxhash64("doc_id") / float(1 << 64) + 0.5
    likely = known.join(F.broadcast(sizes), ["label", "short"]).where(part * F.col("ids") <= 2 * per_label + 50)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = likely.withColumn("rank", rank).where(F.col("rank") <= per_label).select("doc_id", "label", "short")
    # At most per_label ids of each label: small enough to broadcast at any corpus size.
    drawn = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(fits | ~F.col("short"))
    text = F.col("text") if whole else F.substring("text", 1, max_chars)
    return drawn.orderBy(F.xxhash64("doc_id"), "doc_id").select(text.alias("text"), "label")
