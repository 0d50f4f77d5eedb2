"""Telling documents apart where a doc_id is repeated or missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identity() -> Column:
    """A document's id together with a hash of its text.

    Unlike a plain column, the pair also joins where doc_id is null.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def identified(docs: DataFrame) -> DataFrame:
    """The documents with their ``identity`` in the place of doc_id."""
    return docs.withColumn("doc_id", identity())
