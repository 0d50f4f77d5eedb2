"""Streaming loads of landed API responses.

Every job reads the landing table as a stream with its declared schema,
keeps its progress in a checkpoint folder, and is run with
``trigger(availableNow=True)``: it processes whatever has landed since the
last run and stops, and a stopped run resumes where it left off.

Repeated landings are removed with ``dropDuplicates`` on ``response_id``
and no watermark, so a copy is recognised however late it arrives; the
seen ids live in the checkpointed state store, spread over the shuffle
partitions.  Sinks are either Spark's file sink (exactly once through its
commit log) or ``foreachBatch`` writers whose output is keyed by the batch
id, so a replayed micro-batch finds its load already written and adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gaslake.frames import where_once
from gaslake.functions.days import calendar_date
from gaslake.functions.records import PRICES, VOLUMES, day_instant, measure_value
from gaslake.operators import records
from gaslake.plans import storage
from gaslake.plans.ingest import REJECTS_SCHEMA, raw_schema
from gaslake.operators.mart import build_daily_mart
from gaslake.plans.publish import refresh_mart_incrementally, write_mart_table
from gaslake.streaming.keyed import upsert_version
from gaslake.tables import FEED_RESPONSES, SCHEMAS

ITEMS_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("gas_day", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("ref_price_eur_tcm", "ref_price_tl_tcm", "ref_price_usd_tcm", "ref_price_usd_mmbtu", "trade_volume")],
    T.StructField("created_dt", T.TimestampType()),
])
ITEM_COLUMNS = ["response_id", "feed", "gas_day", "ref_price_eur_tcm", "ref_price_tl_tcm",
                "ref_price_usd_tcm", "ref_price_usd_mmbtu", "trade_volume", "created_dt"]


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landing table as a stream, be it one file or a folder of part files.

    A stream reads folders, so a single file is read from its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[FEED_RESPONSES])
    fs, location = storage.filesystem(spark, path)
    if fs.exists(location) and fs.getFileStatus(location).isFile():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def unique_responses(stream: DataFrame) -> DataFrame:
    """Each response_id once across the life of the stream (no watermark)."""
    return stream.dropDuplicates(["response_id"])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_to_table(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Write each distinct response once to a Parquet table."""
    query = (
        unique_responses(stream).writeStream.format("parquet").option("path", table)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(query)


def quarantine_to_table(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Write every rejected response once, with its reason and failing item."""
    checked = records.checked_responses(unique_responses(stream))
    rejects = where_once(checked, F.col("reason").isNotNull()).select(
        "response_id", "feed", "reason", F.col("bad_pos").alias("pos")
    )
    query = (
        rejects.writeStream.format("parquet").option("path", table)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(query)


def _batch_items(batch: DataFrame) -> DataFrame:
    """Accepted items of a micro-batch of unique responses, in one row shape."""
    frames = []
    for model in (PRICES, VOLUMES):
        items = records.accepted_items(batch, model).withColumn("feed", F.lit(model.feed))
        for col in ITEM_COLUMNS:
            if col not in items.columns and col != "created_dt":
                items = items.withColumn(col, F.lit(None).cast("double"))
        frames.append(items.withColumn("created_dt", F.col("received_at")).select(*ITEM_COLUMNS))
    return frames[0].unionByName(frames[1])


def ingest_stream(
    stream: DataFrame,
    items_table: str,
    prices_table: str,
    volumes_table: str,
    rejects_table: str,
    checkpoint: str,
    after_batch=None,
) -> None:
    """Append accepted rows of each feed to its raw table, batch by batch.

    Each micro-batch is one load, named by its batch id, in every table it
    writes: the item log (rows with their response and feed), the two raw
    tables and the rejects table.  ``after_batch(spark, new_prices,
    new_volumes)`` runs after a batch's loads are in place.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load = f"batch-{batch_id:012d}"
        # Several tables are written from one micro-batch: keep its rows instead of re-running the batch.
        batch = batch.persist()
        try:
            _write_batch(spark, batch, load)
        finally:
            batch.unpersist()

    def _write_batch(spark: SparkSession, batch: DataFrame, load: str) -> None:
        items = batch.transform(_batch_items)
        storage.append_load(spark, items, items_table, load)
        written = storage.read_loads(spark, storage.load_path(items_table, load), items.schema)
        new_rows = {}
        for model, table in ((PRICES, prices_table), (VOLUMES, volumes_table)):
            schema = raw_schema(model)
            rows = written.where(F.col("feed") == model.feed).withColumn("id", records.new_row_id())
            storage.append_load(spark, rows.select(*schema.fieldNames()), table, load)
            new_rows[model.feed] = storage.read_loads(spark, storage.load_path(table, load), schema)
        storage.append_load(spark, records.rejected_responses(batch), rejects_table, load)
        if after_batch is not None:
            after_batch(spark, new_rows[PRICES.feed], new_rows[VOLUMES.feed])

    for table, schema in ((prices_table, raw_schema(PRICES)), (volumes_table, raw_schema(VOLUMES)),
                          (rejects_table, REJECTS_SCHEMA)):
        storage.ensure_table(stream.sparkSession, table, schema)
    query = (
        unique_responses(stream).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(query)


def mart_upsert_stream(
    stream: DataFrame,
    base_prices: DataFrame,
    base_volumes: DataFrame,
    items_table: str,
    prices_table: str,
    volumes_table: str,
    rejects_table: str,
    mart_table: str,
    checkpoint: str,
) -> None:
    """Ingest as ``ingest_stream`` and update the mart dates each batch touches.

    A raw table is ``base_*`` plus the loads the stream appended.  The mart
    table is built in full from the raw tables if it has no live version; after that
    every batch computes only the dates it touched.
    """
    spark = stream.sparkSession

    def raw(base: DataFrame, table: str, model) -> DataFrame:
        schema = raw_schema(model)
        loaded = storage.read_loads(spark, table, schema) if storage.path_exists(spark, table) else None
        rows = base.select(*schema.fieldNames())
        return rows if loaded is None else rows.unionByName(loaded)

    # A first build that did not finish has no live version and is done again.
    if not storage.current_folders(spark, mart_table):
        write_mart_table(build_daily_mart(raw(base_prices, prices_table, PRICES),
                                          raw(base_volumes, volumes_table, VOLUMES)), mart_table)

    def refresh(spark: SparkSession, new_prices: DataFrame, new_volumes: DataFrame) -> None:
        prices = raw(base_prices, prices_table, PRICES)
        volumes = raw(base_volumes, volumes_table, VOLUMES)
        refresh_mart_incrementally(spark, prices, volumes, new_prices, new_volumes, mart_table)

    ingest_stream(stream, items_table, prices_table, volumes_table, rejects_table, checkpoint, after_batch=refresh)


def latest_price_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the most recently received accepted price per UTC gas day.

    The winner per date is a streaming ``max`` over (received_at,
    response_id, position), so repeated landings and arrival order do not
    matter; its state holds one row per calendar date.  Each batch's
    changed dates are upserted into a keyed table (``streaming.keyed``).
    """
    checked = records.checked_responses(stream.where(F.col("feed") == PRICES.feed))
    items = records.exploded_items(checked, F.col("reason").isNull())
    priced = items.select(
        calendar_date(day_instant(F.col("_item"), PRICES)).alias("gas_day"),
        F.struct(
            "received_at", "response_id", "pos",
            *[measure_value(F.col("_item"), k).alias(c) for k, c in PRICES.measures.items() if c != "ref_price_usd_mmbtu"],
        ).alias("v"),
    )
    latest = priced.groupBy("gas_day").agg(F.max("v").alias("v")).select(
        "gas_day", "v.ref_price_eur_tcm", "v.ref_price_tl_tcm", "v.ref_price_usd_tcm", "v.received_at", "v.response_id"
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upsert_version(batch.sparkSession, batch, table, ["gas_day"], batch_id)
        batch.unpersist()

    query = (
        latest.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(query)


def load_stats_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Running counts per feed and arrival day, each response counted once.

    Counts are a streaming aggregate in update mode; each batch's changed
    (feed, day) rows replace the stored ones in a keyed table.
    """
    checked = records.checked_responses(unique_responses(stream))
    accepted = F.col("reason").isNull()
    stats = checked.groupBy("feed", calendar_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(accepted, 1)).alias("n_accepted"),
        F.count(F.when(~accepted, 1)).alias("n_rejected"),
        F.coalesce(F.sum(F.when(accepted, F.size("_items"))), F.lit(0)).cast("bigint").alias("n_items"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upsert_version(batch.sparkSession, batch, table, ["feed", "day"], batch_id)
        batch.unpersist()

    query = (
        stats.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(query)
