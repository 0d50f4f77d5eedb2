"""Loading landed responses into the raw tables.

One ingest validates every landed response of a feed, appends the rows of
accepted responses to the raw table as one atomic load, and appends the
rejected responses with their reason to a rejects table.  Each response is
its own batch: a response with one bad item contributes no row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaslake.functions.records import PRICE_FEED, VOLUME_FEED, FeedModel
from gaslake.operators import records
from gaslake.plans import storage
from gaslake.tables import RAW_PRICES, RAW_VOLUMES, SCHEMAS

REJECTS_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("pos", T.IntegerType()),
])


RAW_TABLE_OF = {PRICE_FEED: RAW_PRICES, VOLUME_FEED: RAW_VOLUMES}


def raw_schema(model: FeedModel) -> T.StructType:
    return SCHEMAS[RAW_TABLE_OF[model.feed]]


def ingest_feed(
    spark: SparkSession,
    responses: DataFrame,
    model: FeedModel,
    raw_table: str,
    rejects_table: str,
    load_id: str | None = None,
) -> DataFrame:
    """Append accepted rows of one feed to ``raw_table``; return the rows appended.

    The returned rows are read back from the written load, so their ids are
    the stored ones.  Re-running with the same ``load_id`` appends nothing.
    """
    load_id = load_id or uuid.uuid4().hex
    schema = raw_schema(model)
    storage.ensure_table(spark, raw_table, schema)
    # The rows appended and the rejects recorded come from the same deterministic check.
    checked = records.checked_responses(responses.where(F.col("feed") == model.feed))
    items = records.with_audit_columns(records.accepted_items_of(checked, model))
    storage.append_load(spark, items.select(*schema.fieldNames()), raw_table, load_id)
    # Either append skips a load that is there, so a load that stopped between the two is completed by a retry.
    storage.append_load(spark, records.rejected_of(checked), rejects_table, load_id)
    return storage.read_loads(spark, storage.load_path(raw_table, load_id), schema)
