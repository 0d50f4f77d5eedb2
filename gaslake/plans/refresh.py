"""The daily refresh: load both feeds per run, then rebuild and publish the mart.

Runs are taken in ``run_id`` order.  Within a run each feed loads on its
own: it succeeds when the run has at least one response of the feed and
every one of them passes validation, and only then are its rows appended.
After a run in which both feeds loaded, the mart is rebuilt over the raw
tables as they stood then.

The whole history of runs is evaluated as one plan rather than a loop:
which loads succeed is a grouped aggregate over the landed responses, the
new rows of all successful loads are appended in one job as one load, and
the published mart is the one built after the last run in which both feeds
loaded, from the rows of that run and earlier ones.  Rows keep the id of
their response, so a rerun appends nothing and a late response of an
earlier run is still loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaslake.functions.days import UTC
from gaslake.functions.records import PRICES, VOLUMES, FeedModel
from gaslake.operators import records
from gaslake.operators.mart import build_daily_mart
from gaslake.plans import storage
from gaslake.plans.ingest import REJECTS_SCHEMA, raw_schema
from gaslake.plans.publish import BUILT_SCHEMA, MART_SCHEMA
from gaslake.session import new_work_path

def load_outcomes(checked: DataFrame) -> DataFrame:
    """Per run and feed: whether the load succeeds (every response accepted)."""
    return checked.groupBy("run_id", "feed").agg(
        F.bool_and(F.col("reason").isNull()).alias("ok"),
        F.count_distinct("response_id").alias("n_responses"),
    )


def _feed_rows(checked: DataFrame, ok_loads: DataFrame, model: FeedModel) -> DataFrame:
    # Items are narrow rows, so bodies are not shuffled by run.
    items = records.accepted_items_of(checked, model)
    ok = ok_loads.where(F.col("feed") == model.feed).select("run_id")
    audited = records.with_audit_columns(items.join(ok, "run_id", "left_semi"))
    return audited.select("response_id", "run_id", *raw_schema(model).fieldNames())


def _as_of(spark: SparkSession, base: DataFrame, table: str, model: FeedModel, last_run: int) -> DataFrame:
    """Raw rows as they stood after run ``last_run``: the base rows, earlier loads and that run's."""
    schema = raw_schema(model)
    loads = storage.read_origins(spark, table, schema.fields)
    keep = F.col("run_id").isNull() | (F.col("run_id") <= last_run)
    return base.select(*schema.fieldNames()).unionByName(loads.where(keep).select(*schema.fieldNames()))


def daily_refresh(
    spark: SparkSession,
    responses: DataFrame,
    base_prices: DataFrame,
    base_volumes: DataFrame,
    prices_table: str,
    volumes_table: str,
    rejects_table: str,
    mart_root: str,
    keep: str = "first",
    how: str = "inner",
    day_tz: str = UTC,
) -> DataFrame:
    """Load every run's responses, publish the mart of the last complete run.

    A raw table is ``base_*`` (rows present before this pipeline appended
    anything) plus the loads in ``*_table``.  ``keep``, ``how`` and ``day_tz``
    shape the mart as in ``build_daily_mart``.

    Returns the live mart (gas_day and the four measures); it has no row if
    no run ever loaded both feeds and no mart was published before.
    """
    # Each landing is checked once; the narrow verdicts are written so that outcomes,
    # rejects and the choice of the last complete run read them instead of the bodies.
    checked = records.checked_responses(responses)
    verdict_table = new_work_path(spark, "response_verdicts")
    narrow = checked.select("response_id", "run_id", "feed", "reason", "bad_pos")
    narrow.write.parquet(verdict_table)
    verdicts = spark.read.schema(narrow.schema).parquet(verdict_table)
    ok_loads = load_outcomes(verdicts).where("ok").select("run_id", "feed")
    for model, table in ((PRICES, prices_table), (VOLUMES, volumes_table)):
        storage.ensure_table(spark, table, raw_schema(model))
        storage.append_new_responses(spark, _feed_rows(checked, ok_loads, model), table)
    rejected = records.rejected_of(verdicts).join(
        verdicts.select("response_id", "run_id").distinct(), "response_id")
    storage.ensure_table(spark, rejects_table, REJECTS_SCHEMA)
    storage.append_new_responses(spark, rejected, rejects_table)
    complete = ok_loads.groupBy("run_id").agg(F.count_distinct("feed").alias("n")).where("n = 2")
    last = complete.agg(F.max("run_id")).first()[0]
    if last is not None:
        prices = _as_of(spark, base_prices, prices_table, PRICES, last)
        volumes = _as_of(spark, base_volumes, volumes_table, VOLUMES, last)
        storage.publish_mart(spark, build_daily_mart(prices, volumes, keep, how, day_tz), mart_root)
    current = storage.read_current_mart(spark, mart_root, MART_SCHEMA)
    return current.select(*BUILT_SCHEMA.fieldNames())
