"""Streaming jobs over the landing table.

Each job streams ``feed_responses`` from a tables folder into fresh tables
under the session's working folder and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaslake.plans import storage
from gaslake.plans.publish import BUILT_SCHEMA, read_mart_table
from gaslake.session import new_work_path
from gaslake.streaming import responses as streams
from gaslake.streaming import silences
from gaslake.streaming.keyed import read_latest
from gaslake.tables import FEED_RESPONSES, RAW_PRICES, RAW_VOLUMES, SCHEMAS, read_table, table_path

LATEST_PRICE_SCHEMA = T.StructType([
    T.StructField("gas_day", T.DateType()),
    T.StructField("ref_price_eur_tcm", T.DoubleType()),
    T.StructField("ref_price_tl_tcm", T.DoubleType()),
    T.StructField("ref_price_usd_tcm", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
])
LOAD_STATS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("day", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in ("n_responses", "n_accepted", "n_rejected", "n_items")],
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("pos", T.IntegerType()),
])


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.read_landing(spark, table_path(tables_dir, FEED_RESPONSES))


def incremental_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed responses into raw tables; return the accepted item rows."""
    items = new_work_path(spark, "stream_items")
    streams.ingest_stream(
        _landing(spark, tables_dir), items, new_work_path(spark, RAW_PRICES), new_work_path(spark, RAW_VOLUMES),
        new_work_path(spark, "stream_rejects"), new_work_path(spark, "checkpoint"),
    )
    return storage.read_loads(spark, items, streams.ITEMS_SCHEMA)


def stream_response_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = new_work_path(spark, "unique_responses")
    streams.dedup_to_table(_landing(spark, tables_dir), table, new_work_path(spark, "checkpoint"))
    return spark.read.schema(SCHEMAS[FEED_RESPONSES]).parquet(table)


def stream_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = new_work_path(spark, "stream_quarantine")
    streams.quarantine_to_table(_landing(spark, tables_dir), table, new_work_path(spark, "checkpoint"))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(table)


def stream_latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = new_work_path(spark, "latest_price")
    streams.latest_price_stream(_landing(spark, tables_dir), table, new_work_path(spark, "checkpoint"))
    return read_latest(spark, table, LATEST_PRICE_SCHEMA)


def stream_load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = new_work_path(spark, "load_stats")
    streams.load_stats_stream(_landing(spark, tables_dir), table, new_work_path(spark, "checkpoint"))
    return read_latest(spark, table, LOAD_STATS_SCHEMA)


def stream_mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream responses into the raw tables and keep a mart table current."""
    mart = new_work_path(spark, "mart")
    streams.mart_upsert_stream(
        _landing(spark, tables_dir),
        read_table(spark, tables_dir, RAW_PRICES), read_table(spark, tables_dir, RAW_VOLUMES),
        new_work_path(spark, "stream_items"), new_work_path(spark, RAW_PRICES), new_work_path(spark, RAW_VOLUMES),
        new_work_path(spark, "stream_rejects"), mart, new_work_path(spark, "checkpoint"),
    )
    return read_mart_table(spark, mart, BUILT_SCHEMA)


def feed_silence_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the landed responses and list every silence of a feed longer than 25 hours."""
    table = new_work_path(spark, "feed_stretches")
    silences.watch_feeds(_landing(spark, tables_dir), table, new_work_path(spark, "checkpoint"))
    return silences.silence_alarms(spark, table)
