"""From the API to raw rows: request, land, validate and append in one job."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaslake.functions.records import MODELS, VOLUMES
from gaslake.operators import records
from gaslake.operators.runs import load_window
from gaslake.plans import storage
from gaslake.plans.ingest import REJECTS_SCHEMA, raw_schema
from gaslake.sources.rest import ApiClient, fetch_slices
from gaslake.tables import FEED_RESPONSES, PRICE_MEASURES, SCHEMAS

# (requests, client, ticket) -> a row of RESPONSE_SCHEMA per answer
Fetch = Callable[[DataFrame, ApiClient, str], DataFrame]


def window_requests(runs: DataFrame, feed_tables: dict[str, DataFrame]) -> DataFrame:
    """One request per feed for the backfill window of every run whose interval has both bounds."""
    bounded = runs.where(F.col("data_interval_start").isNotNull() & F.col("data_interval_end").isNotNull())
    return load_window(bounded, feed_tables).select(
        "run_id", F.lit(1).alias("slice_no"), "feed", "start_date", "end_date")


def land_responses(spark: SparkSession, answers: DataFrame, landing_table: str) -> DataFrame:
    """Append fetched answers, failed ones too, to the landing table under new ids; return them as stored.

    Ids continue after the greatest one landed so far, so one job lands at a time.
    """
    schema = SCHEMAS[FEED_RESPONSES]
    storage.ensure_table(spark, landing_table, schema)
    last = storage.read_loads(spark, landing_table, schema).agg(F.max("response_id")).first()[0] or 0
    load_id = uuid.uuid4().hex
    numbered = answers.withColumn("response_id", F.monotonically_increasing_id() + F.lit(last + 1))
    storage.append_load(spark, numbered.select(*schema.fieldNames()), landing_table, load_id)
    return storage.read_loads(spark, storage.load_path(landing_table, load_id), schema)


def fetch_and_load(
    spark: SparkSession,
    requests: DataFrame,
    client: ApiClient,
    username: str,
    password: str,
    landing_table: str,
    raw_tables: dict[str, str],
    rejects_table: str,
    fetch: Fetch = fetch_slices,
) -> DataFrame:
    """Request every window, land the answers and append the accepted ones to their feed's raw table.

    ``raw_tables`` names a table per feed.  Answers are validated as they were
    landed, each on its own; rejected ones are recorded with a reason.
    Returns the rows appended, with the run, feed and window they came from.
    """
    ticket = client.login(username, password)
    landed = land_responses(spark, fetch(requests, client, ticket), landing_table)
    checked = records.checked_responses(landed)
    windows = landed.select(
        "response_id", F.get_json_object("request_body", "$.startDate").alias("start_date"),
        F.get_json_object("request_body", "$.endDate").alias("end_date"))
    loaded = None
    for feed, model in MODELS.items():
        schema = raw_schema(model)
        storage.ensure_table(spark, raw_tables[feed], schema)
        rows = records.with_audit_columns(records.accepted_items_of(checked, model))
        load_id = storage.append_new_responses(
            spark, rows.select("response_id", "run_id", *schema.fieldNames()), raw_tables[feed])
        stored = storage.read_origins(spark, raw_tables[feed], schema.fields).where(
            F.col(storage.LOAD_COLUMN) == F.lit(load_id)).withColumn("feed", F.lit(feed))
        loaded = stored if loaded is None else loaded.unionByName(stored, allowMissingColumns=True)
    storage.ensure_table(spark, rejects_table, REJECTS_SCHEMA)
    rejected = records.rejected_of(checked).join(landed.select("response_id", "run_id"), "response_id")
    storage.append_new_responses(spark, rejected, rejects_table)
    return loaded.join(windows, "response_id").select(
        "run_id", "feed", "start_date", "end_date", "gas_day", *PRICE_MEASURES, *VOLUMES.columns, "id", "created_dt")
