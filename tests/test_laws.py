"""Laws over the sample tables: reloads, input order, stream against batch, reduced history."""

from pyspark.sql import functions as F

from gaslake.functions.records import PRICES, VOLUMES
from gaslake.operators import records
from gaslake.operators.mart import build_daily_mart
from gaslake.operators.versions import raw_change_points
from gaslake.plans import storage
from gaslake.streaming import responses as streams
from gaslake.tables import FEED_RESPONSES, PRICE_MEASURES, RAW_PRICES, RAW_VOLUMES, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reloading_the_same_loads_leaves_the_mart_unchanged(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    prices, volumes = read_table(spark, d, RAW_PRICES), read_table(spark, d, RAW_VOLUMES)

    def reloaded(raw):
        again = raw.withColumn("id", F.concat(F.lit("again-"), "id")).withColumn(
            "created_dt", F.col("created_dt") + F.expr("INTERVAL 400 DAYS"))
        # A reload with no load time sorts after every timed load already, so it never wins.
        return raw.unionByName(again.where(F.col("created_dt").isNotNull()))

    assert rows(build_daily_mart(reloaded(prices), reloaded(volumes))) == rows(build_daily_mart(prices, volumes))


def test_input_order_and_partitioning_do_not_matter(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    prices, volumes = read_table(spark, d, RAW_PRICES), read_table(spark, d, RAW_VOLUMES)
    shuffled = build_daily_mart(prices.repartition(7).orderBy(F.rand(3)), volumes.repartition(3, "id"))
    assert rows(shuffled) == rows(build_daily_mart(prices, volumes))


def test_reduced_history_builds_the_same_mart(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    prices, volumes = read_table(spark, d, RAW_PRICES), read_table(spark, d, RAW_VOLUMES)
    reduced = raw_change_points(prices, PRICE_MEASURES)
    assert reduced.count() < prices.count()
    assert reduced.join(prices, "id", "left_anti").count() == 0
    assert rows(build_daily_mart(reduced, volumes)) == rows(build_daily_mart(prices, volumes))


def test_stream_and_batch_ingest_agree(spark, data_dir, scratch_dir):
    d = f"{data_dir}/sf0.01"
    paths = [f"{scratch_dir}/{n}" for n in ("items", "p", "v", "r")]
    streams.ingest_stream(streams.read_landing(spark, f"{d}/{FEED_RESPONSES}.parquet"), *paths, f"{scratch_dir}/ck")
    responses = read_table(spark, d, FEED_RESPONSES)
    for model, path in ((PRICES, paths[1]), (VOLUMES, paths[2])):
        cols = ["gas_day", *model.columns, "created_dt"]
        schema = read_table(spark, d, RAW_PRICES if model is PRICES else RAW_VOLUMES).schema
        streamed = storage.read_loads(spark, path, schema).select(*cols)
        assert rows(streamed) == rows(records.raw_rows(responses, model).select(*cols))


def test_stream_latest_price_and_load_stats_agree_with_batch(spark, data_dir, scratch_dir):
    from gaslake.functions.days import calendar_date
    from gaslake.jobs.streams import LATEST_PRICE_SCHEMA, LOAD_STATS_SCHEMA
    from gaslake.streaming.keyed import read_latest

    d = f"{data_dir}/sf0.01"
    landing = streams.read_landing(spark, f"{d}/{FEED_RESPONSES}.parquet")
    streams.latest_price_stream(landing, f"{scratch_dir}/latest", f"{scratch_dir}/ck1")
    streams.load_stats_stream(streams.read_landing(spark, f"{d}/{FEED_RESPONSES}.parquet"),
                              f"{scratch_dir}/stats", f"{scratch_dir}/ck2")
    responses = read_table(spark, d, FEED_RESPONSES)
    items = records.accepted_items(responses, PRICES)
    winner = F.max(F.struct("received_at", "response_id", "pos", "ref_price_eur_tcm", "ref_price_tl_tcm",
                            "ref_price_usd_tcm")).alias("w")
    batch_latest = items.groupBy(calendar_date("gas_day").alias("gas_day")).agg(winner).select(
        "gas_day", "w.ref_price_eur_tcm", "w.ref_price_tl_tcm", "w.ref_price_usd_tcm", "w.received_at", "w.response_id")
    assert rows(read_latest(spark, f"{scratch_dir}/latest", LATEST_PRICE_SCHEMA)) == rows(batch_latest)
    verdicts = records.validate_records(responses).join(
        records.dedup_responses(responses).select("response_id", "received_at"), "response_id")
    batch_stats = verdicts.groupBy("feed", calendar_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_responses"), F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("n_items"))), F.lit(0)).cast("bigint").alias("n_items"))
    assert rows(read_latest(spark, f"{scratch_dir}/stats", LOAD_STATS_SCHEMA)) == rows(batch_stats)
