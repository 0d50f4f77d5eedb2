"""Sliced backfill: load a long window as consecutive, non-overlapping date slices.

Each run's backfill window is cut into slices (``operators.runs``), and every
accepted landed item of the run is assigned to the slice holding its UTC date
by arithmetic on the date.  All new items are appended in one job as one load
that stores each row's response, run and slice.  A backfill that is run again
adds only responses that are not in the table yet: a stopped one resumes, and
late responses of a slice are still loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaslake.functions.days import calendar_date
from gaslake.functions.records import FeedModel
from gaslake.operators import records
from gaslake.operators.runs import load_window_slices
from gaslake.plans import storage
from gaslake.plans.ingest import raw_schema

SLICE_FIELD = T.StructField("slice_no", T.IntegerType())


def sliced_backfill(
    spark: SparkSession,
    runs: DataFrame,
    responses: DataFrame,
    model: FeedModel,
    table: str,
    lookback_days: int = 360,
    slice_days: int = 31,
) -> DataFrame:
    """Load each slice of every run's window; return one status row per slice.

    Columns: run_id, feed, slice_no, first_day, last_day, n_rows (rows of
    the slice in the table) and loaded (whether this call added any).  A day
    sent as local midnight of a window's first day has the UTC date before
    it and belongs to the first slice.  Accepted rows outside their run's
    window, or of a run without one, are not loaded; they are reported as a
    row without slice_no per run.
    """
    slices = load_window_slices(runs, lookback_days, slice_days)
    windows = slices.groupBy("run_id").agg(
        F.min("first_day").alias("window_first"), F.max("last_day").alias("window_last"))
    items = records.with_audit_columns(records.accepted_items(responses, model))
    day = F.greatest(calendar_date("gas_day"), F.when(
        F.datediff("window_first", calendar_date("gas_day")) == 1, F.col("window_first")))
    inside = (day >= F.col("window_first")) & (day <= F.col("window_last"))
    number = F.floor(F.datediff(day, F.col("window_first")) / slice_days) + 1
    placed = items.join(windows, "run_id", "left").withColumn("slice_no", F.when(inside, number).cast("int"))
    schema = raw_schema(model)
    storage.ensure_table(spark, table, schema)
    added = storage.append_new_responses(spark, placed.where("slice_no is not null").select(
        "response_id", "run_id", "slice_no", *schema.fieldNames()), table)
    stored = storage.read_origins(spark, table, [SLICE_FIELD]).groupBy("run_id", "slice_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(F.col(storage.LOAD_COLUMN) == F.lit(added or "")).alias("loaded"))
    status = slices.join(stored, ["run_id", "slice_no"], "left").select(
        "run_id", F.lit(model.feed).alias("feed"), "slice_no", "first_day", "last_day",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("loaded", F.lit(False)).alias("loaded"))
    none = F.lit(None)
    outside = placed.where("slice_no is null").groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "run_id", F.lit(model.feed).alias("feed"), none.cast("int").alias("slice_no"),
        none.cast("date").alias("first_day"), none.cast("date").alias("last_day"), "n_rows", F.lit(False).alias("loaded"))
    return status.unionByName(outside)
