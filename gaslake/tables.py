"""Declared schemas of the raw, landing and mart tables, and their readers.

Every table is read with its declared schema, so nothing is inferred and a
missing column fails at once instead of surfacing as nulls downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_PRICES = "gas_reference_prices"
RAW_VOLUMES = "gas_trade_volume"
LOAD_RUNS = "load_runs"
FEED_RESPONSES = "feed_responses"
DELIMITED_EXPORTS = "delimited_exports"
MART_ROWS = "mart_rows"
MARKET_PRICES = "market_reference_prices"
MARKET_VOLUMES = "market_trade_volume"

MART_DECIMAL = T.DecimalType(38, 10)

SCHEMAS: dict[str, T.StructType] = {
    RAW_PRICES: T.StructType([
        T.StructField("gas_day", T.TimestampType()),
        T.StructField("ref_price_eur_tcm", T.DoubleType()),
        T.StructField("ref_price_tl_tcm", T.DoubleType()),
        T.StructField("ref_price_usd_tcm", T.DoubleType()),
        T.StructField("ref_price_usd_mmbtu", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("created_dt", T.TimestampType()),
    ]),
    RAW_VOLUMES: T.StructType([
        T.StructField("gas_day", T.TimestampType()),
        T.StructField("trade_volume", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("created_dt", T.TimestampType()),
    ]),
    LOAD_RUNS: T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("dag_run_key", T.StringType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("data_interval_start", T.TimestampType()),
        T.StructField("data_interval_end", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
    ]),
    FEED_RESPONSES: T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("request_body", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    DELIMITED_EXPORTS: T.StructType([
        T.StructField("export_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]),
    MART_ROWS: T.StructType([
        T.StructField("gas_day", T.DateType()),
        T.StructField("ref_price_eur_tcm", MART_DECIMAL),
        T.StructField("ref_price_tl_tcm", MART_DECIMAL),
        T.StructField("ref_price_usd_tcm", MART_DECIMAL),
        T.StructField("trade_volume", MART_DECIMAL),
        T.StructField("ts", T.TimestampType()),
    ]),
    MARKET_PRICES: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("market_id", T.LongType()),
        T.StructField("gas_day", T.TimestampType()),
        T.StructField("ref_price_eur_tcm", T.DoubleType()),
        T.StructField("ref_price_tl_tcm", T.DoubleType()),
        T.StructField("ref_price_usd_tcm", T.DoubleType()),
        T.StructField("created_dt", T.TimestampType()),
    ]),
    MARKET_VOLUMES: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("market_id", T.LongType()),
        T.StructField("gas_day", T.TimestampType()),
        T.StructField("trade_volume", T.DoubleType()),
        T.StructField("created_dt", T.TimestampType()),
    ]),
}

# Measures of each raw feed, in the order reports list them.
PRICE_MEASURES = ["ref_price_eur_tcm", "ref_price_tl_tcm", "ref_price_usd_tcm", "ref_price_usd_mmbtu"]
VOLUME_MEASURES = ["trade_volume"]
# Measures carried into the mart (the MMBtu price stays in the raw table).
MART_PRICES = ["ref_price_eur_tcm", "ref_price_tl_tcm", "ref_price_usd_tcm"]
MART_MEASURES = MART_PRICES + ["trade_volume"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Register tables of a folder as temporary views, for ad-hoc ``spark.sql``.

    Each view reads its table with the declared schema, so SQL over the views
    gets the same pruning and pushdown as the DataFrame jobs.
    """
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names
