"""Streams over a landing folder that fills in two rounds, with a restart between them."""

import datetime as dt
import os

import pytest

from gaslake.functions.records import PRICES, VOLUMES
from gaslake.jobs.streams import (
    LATEST_PRICE_SCHEMA, LOAD_STATS_SCHEMA, incremental_ingest_stream, stream_latest_price, stream_load_stats,
    stream_record_quarantine, stream_response_dedup,
)
from gaslake.operators import records
from gaslake.plans import storage
from gaslake.plans.publish import BUILT_SCHEMA, read_mart_table
from gaslake.operators.mart import build_daily_mart
from gaslake.streaming import responses as streams
from gaslake.streaming.keyed import read_latest
from gaslake.tables import FEED_RESPONSES, RAW_PRICES, RAW_VOLUMES, SCHEMAS
from tests.test_pipelines import landed, price_body, volume_body

T0 = dt.datetime(2025, 2, 6, 9, 0)

ROUND_ONE = [
    (1, 1, PRICES.feed, 200, price_body(["2025-02-01", "2025-02-02"], tl=100.0), T0),
    (2, 1, VOLUMES.feed, 200, volume_body(["2025-02-01", "2025-02-02"]), T0),
    (3, 1, VOLUMES.feed, 401, '{"errors": [{"errorMessage": "x"}]}', T0),
]
ROUND_TWO = [
    ROUND_ONE[0],  # a late copy of a response already processed
    (4, 2, PRICES.feed, 200, price_body(["2025-02-02", "2025-02-03"], tl=120.0), T0 + dt.timedelta(days=1)),
    (5, 2, VOLUMES.feed, 200, volume_body(["2025-02-03"], v=20.0), T0 + dt.timedelta(days=1)),
    (6, 2, PRICES.feed, 200, '{"items": [{"date": 5, "grfEur": 1, "grfTl": 1, "grfUsd": 1, "grfUsdMmBtu": 1}]}',
     T0 + dt.timedelta(days=1)),
]


def land(spark, folder, name, rows):
    landed(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def stream_of(spark, folder):
    return spark.readStream.schema(SCHEMAS[FEED_RESPONSES]).option("recursiveFileLookup", True).parquet(folder)


def all_landed(spark):
    return landed(spark, ROUND_ONE + ROUND_TWO)


def test_ingest_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    landing, ck = f"{scratch_dir}/landing", f"{scratch_dir}/ck"
    paths = [f"{scratch_dir}/{n}" for n in ("items", "p", "v", "r")]
    land(spark, landing, "a", ROUND_ONE)
    streams.ingest_stream(stream_of(spark, landing), *paths, ck)
    land(spark, landing, "b", ROUND_TWO)
    streams.ingest_stream(stream_of(spark, landing), *paths, ck)
    streams.ingest_stream(stream_of(spark, landing), *paths, ck)
    items = storage.read_loads(spark, paths[0], streams.ITEMS_SCHEMA)
    assert sorted((r.response_id, r.feed) for r in items.select("response_id", "feed").collect()) == [
        (1, PRICES.feed), (1, PRICES.feed), (2, VOLUMES.feed), (2, VOLUMES.feed),
        (4, PRICES.feed), (4, PRICES.feed), (5, VOLUMES.feed)]
    batch = records.raw_rows(all_landed(spark), PRICES).select("gas_day", "ref_price_tl_tcm", "created_dt")
    stored = storage.read_loads(spark, paths[1], SCHEMAS[RAW_PRICES]).select("gas_day", "ref_price_tl_tcm", "created_dt")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, batch.collect()))
    rejects = spark.read.parquet(paths[3]).select("response_id", "reason").collect()
    assert sorted(map(tuple, rejects)) == [(3, "http_status"), (6, "bad_day")]


def test_dedup_quarantine_latest_price_and_stats_streams(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    land(spark, landing, "a", ROUND_ONE)
    outs = {n: (f"{scratch_dir}/{n}", f"{scratch_dir}/ck-{n}") for n in ("dedup", "quarantine", "latest", "stats")}
    for second_round in (False, True):
        if second_round:
            land(spark, landing, "b", ROUND_TWO)
        streams.dedup_to_table(stream_of(spark, landing), *outs["dedup"])
        streams.quarantine_to_table(stream_of(spark, landing), *outs["quarantine"])
        streams.latest_price_stream(stream_of(spark, landing), *outs["latest"])
        streams.load_stats_stream(stream_of(spark, landing), *outs["stats"])
    assert sorted(r.response_id for r in spark.read.parquet(outs["dedup"][0]).collect()) == [1, 2, 3, 4, 5, 6]
    q = spark.read.parquet(outs["quarantine"][0]).collect()
    assert sorted((r.response_id, r.reason, r.pos) for r in q) == [(3, "http_status", None), (6, "bad_day", 0)]
    latest = {r.gas_day: (r.ref_price_tl_tcm, r.response_id) for r in read_latest(spark, outs["latest"][0], LATEST_PRICE_SCHEMA).collect()}
    assert latest == {dt.date(2025, 2, 1): (100.0, 1), dt.date(2025, 2, 2): (120.0, 4), dt.date(2025, 2, 3): (120.0, 4)}
    stats = {(r.feed, r.day): (r.n_responses, r.n_accepted, r.n_rejected, r.n_items)
             for r in read_latest(spark, outs["stats"][0], LOAD_STATS_SCHEMA).collect()}
    assert stats == {
        (PRICES.feed, dt.date(2025, 2, 6)): (1, 1, 0, 2), (VOLUMES.feed, dt.date(2025, 2, 6)): (2, 1, 1, 2),
        (PRICES.feed, dt.date(2025, 2, 7)): (2, 1, 1, 2), (VOLUMES.feed, dt.date(2025, 2, 7)): (1, 1, 0, 1),
    }


def test_mart_upsert_stream_equals_batch_mart(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    paths = [f"{scratch_dir}/{n}" for n in ("items", "p", "v", "r", "mart")]
    empty_p = spark.createDataFrame([], SCHEMAS[RAW_PRICES])
    empty_v = spark.createDataFrame([], SCHEMAS[RAW_VOLUMES])
    land(spark, landing, "a", ROUND_ONE)
    streams.mart_upsert_stream(stream_of(spark, landing), empty_p, empty_v, *paths, f"{scratch_dir}/ck")
    land(spark, landing, "b", ROUND_TWO)
    streams.mart_upsert_stream(stream_of(spark, landing), empty_p, empty_v, *paths, f"{scratch_dir}/ck")
    prices = storage.read_loads(spark, paths[1], SCHEMAS[RAW_PRICES])
    volumes = storage.read_loads(spark, paths[2], SCHEMAS[RAW_VOLUMES])
    cols = BUILT_SCHEMA.fieldNames()
    got = sorted(map(tuple, read_mart_table(spark, paths[4], BUILT_SCHEMA).select(*cols).collect()))
    assert got == sorted(map(tuple, build_daily_mart(prices, volumes).select(*cols).collect()))
    assert [r[0] for r in got] == [dt.date(2025, 2, 1), dt.date(2025, 2, 2), dt.date(2025, 2, 3)]
    # 2025-02-02 keeps its first load (100), not the later one (120).
    assert got[1][2] == 100


@pytest.mark.parametrize("files", [1, 3])
def test_jobs_read_the_landing_table_as_a_file_or_a_folder(spark, scratch_dir, files):
    path = f"{scratch_dir}/{FEED_RESPONSES}.parquet"
    if files == 1:
        all_landed(spark).toPandas().astype({"http_status": "int32"}).to_parquet(path, coerce_timestamps="us")
    else:
        all_landed(spark).repartition(files).write.parquet(path)
    assert sorted(r.response_id for r in stream_response_dedup(spark, scratch_dir).collect()) == [1, 2, 3, 4, 5, 6]
    assert incremental_ingest_stream(spark, scratch_dir).count() == 7
    assert stream_record_quarantine(spark, scratch_dir).count() == 2
    assert stream_latest_price(spark, scratch_dir).count() == 3
    assert stream_load_stats(spark, scratch_dir).count() == 4


def test_first_mart_build_that_stopped_is_done_again(spark, scratch_dir):
    landing, paths = f"{scratch_dir}/landing", [f"{scratch_dir}/{n}" for n in ("items", "p", "v", "r", "mart")]
    land(spark, landing, "a", ROUND_ONE)
    os.makedirs(f"{paths[4]}/v-unfinished")
    base = spark.createDataFrame([(T0, 1.0, 1.0, 1.0, 1.0, "x", T0)], SCHEMAS[RAW_PRICES])
    volumes = spark.createDataFrame([(T0, 1.0, "y", T0)], SCHEMAS[RAW_VOLUMES])
    streams.mart_upsert_stream(stream_of(spark, landing), base, volumes, *paths, f"{scratch_dir}/ck")
    assert read_mart_table(spark, paths[4], BUILT_SCHEMA).count() == 3
