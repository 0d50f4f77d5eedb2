"""Loads, publishing and refreshes on small made-up tables."""

import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from gaslake.functions.records import PRICES, VOLUMES
from gaslake.operators.mart import build_daily_mart, compact_mart
from gaslake.jobs.versions import daily_mart_latest
from gaslake.plans import storage
from gaslake.plans.ingest import ingest_feed
from gaslake.plans.publish import (
    BUILT_SCHEMA, MART_SCHEMA, publish_daily_mart, read_mart_table, refresh_mart_incrementally, upsert_mart, write_mart_table,
)
from gaslake.plans.refresh import daily_refresh
from gaslake.tables import FEED_RESPONSES, RAW_PRICES, RAW_VOLUMES, SCHEMAS, read_table
from tests.test_golden import prices_df, volumes_df

RECEIVED = dt.datetime(2025, 2, 6, 9, 0)


def price_body(days, tl=100.0):
    return json.dumps({"items": [
        {"date": d, "grfEur": 1.0, "grfTl": tl, "grfUsd": 2.0, "grfUsdMmBtu": 0.1} for d in days]})


def volume_body(days, v=10.0):
    return json.dumps({"items": [{"gasDay": d, "tradeVolume": v} for d in days]})


def landed(spark, rows):
    """rows: (response_id, run_id, feed, status, body, received_at)."""
    data = [(rid, run, feed, "{}", status, at, body) for rid, run, feed, status, body, at in rows]
    return spark.createDataFrame(data, SCHEMAS[FEED_RESPONSES])


def sorted_rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_is_atomic_per_load_and_idempotent(spark, scratch_dir):
    responses = landed(spark, [
        (1, 1, PRICES.feed, 200, price_body(["2025-02-01", "2025-02-02"]), RECEIVED),
        (2, 1, PRICES.feed, 200, '{"items": [{"date": "2025-02-03", "grfEur": "1,5", "grfTl": 1, "grfUsd": 1, "grfUsdMmBtu": 1}]}', RECEIVED),
        (2, 1, PRICES.feed, 200, '{"items": [{"date": "2025-02-03", "grfEur": "1,5", "grfTl": 1, "grfUsd": 1, "grfUsdMmBtu": 1}]}', RECEIVED),
    ])
    table, rejects = f"{scratch_dir}/prices", f"{scratch_dir}/rejects"
    first = ingest_feed(spark, responses, PRICES, table, rejects, load_id="l1")
    assert first.count() == 2 and first.select("id").distinct().count() == 2
    again = ingest_feed(spark, responses, PRICES, table, rejects, load_id="l1")
    assert again.count() == 2
    stored = storage.read_loads(spark, table, SCHEMAS[RAW_PRICES])
    assert stored.count() == 2
    assert [tuple(r) for r in spark.read.parquet(rejects).select("response_id", "reason").collect()] == [(2, "bad_number")]
    empty = landed(spark, [(3, 2, PRICES.feed, 200, '{"items": []}', RECEIVED)])
    assert ingest_feed(spark, empty, PRICES, table, rejects, load_id="l2").count() == 0
    assert storage.read_loads(spark, table, SCHEMAS[RAW_PRICES]).count() == 2


def test_failed_build_keeps_the_published_mart(spark, scratch_dir):
    root = f"{scratch_dir}/mart"
    good = build_daily_mart(prices_df(spark), volumes_df(spark))
    storage.publish_mart(spark, good, root, ts=dt.datetime(2025, 2, 5, 9))
    before = storage.read_current_mart(spark, root, MART_SCHEMA)
    assert before.count() == 4 and before.select("ts").distinct().count() == 1
    broken = good.withColumn("ref_price_tl_tcm", F.when(F.raise_error("build failed").isNull(), F.col("ref_price_tl_tcm")))
    with pytest.raises(Exception):
        storage.publish_mart(spark, broken, root)
    after = storage.read_current_mart(spark, root, MART_SCHEMA)
    assert sorted_rows(after, *MART_SCHEMA.fieldNames()) == sorted_rows(before, *MART_SCHEMA.fieldNames())
    storage.publish_mart(spark, good.where(F.col("gas_day") > dt.date(2025, 1, 31)), root, ts=dt.datetime(2025, 2, 6, 9))
    assert storage.read_current_mart(spark, root, MART_SCHEMA).count() == 2


def test_incremental_refresh_equals_full_rebuild(spark, scratch_dir):
    old_prices, old_volumes = prices_df(spark), volumes_df(spark)
    table = f"{scratch_dir}/mart"
    write_mart_table(build_daily_mart(old_prices, old_volumes), table)
    # Made-up new loads: a new day, a revision of an old day and a volume for a price-only day.
    new_prices = prices_df(spark, [
        ("2025-02-05T00:00:00Z", 1, 2, 3, 4, "n1", "2025-02-06T09:00:00Z"),
        ("2025-01-30T00:00:00Z", 9, 9, 9, 9, "n2", "2025-02-06T09:00:00Z"),
    ])
    new_volumes = volumes_df(spark, [
        ("2025-02-02T00:00:00Z", 42, "m1", "2025-02-06T09:00:00Z"),
        ("2025-02-05T00:00:00Z", 7, "m2", "2025-02-06T09:00:00Z"),
    ])
    prices, volumes = old_prices.unionByName(new_prices), old_volumes.unionByName(new_volumes)
    full = build_daily_mart(prices, volumes)
    for _ in range(2):
        refresh_mart_incrementally(spark, prices, volumes, new_prices, new_volumes, table)
        got = read_mart_table(spark, table, BUILT_SCHEMA)
        assert sorted_rows(got, *BUILT_SCHEMA.fieldNames()) == sorted_rows(full, *BUILT_SCHEMA.fieldNames())
    assert got.count() == 6


def test_updates_write_only_their_dates(spark, scratch_dir):
    table, days = f"{scratch_dir}/mart", [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(100)]

    def rows(days, value, ts):
        # Made-up mart rows with the same value in every measure.
        return spark.createDataFrame([(d, *[decimal.Decimal(value)] * 4, ts) for d in days], MART_SCHEMA)

    storage.publish_version(spark, rows(days, 0, dt.datetime(2025, 6, 1)), table)
    want = dict.fromkeys(days, 0)
    for n in range(1, 6):
        touched = days[n:n + 2] + [dt.date(2026, 1, n)]
        storage.publish_update(spark, rows(touched, n, dt.datetime(2025, 6, 1 + n)), table, most_updates=3)
        want.update(dict.fromkeys(touched, n))
        got = read_mart_table(spark, table)
        assert {r.gas_day: r.trade_volume for r in got.collect()} == want and got.count() == len(want)
        folders = storage.current_folders(spark, table)
        # The fourth update is the one that writes the whole mart again.
        assert len(folders) == (1 + n if n < 4 else n - 3)
        if n != 4:
            assert spark.read.parquet(folders[-1]).count() == 3


def test_upsert_matches_compacting_everything(spark, scratch_dir):
    base = build_daily_mart(prices_df(spark), volumes_df(spark))
    v1 = base.withColumn("ts", F.lit(dt.datetime(2025, 2, 1)).cast("timestamp"))
    v2 = base.where(F.col("gas_day") >= dt.date(2025, 2, 1)).withColumn("trade_volume", F.lit(5).cast("decimal(38,10)")) \
        .withColumn("ts", F.lit(dt.datetime(2025, 2, 2)).cast("timestamp"))
    table = f"{scratch_dir}/mart"
    write_mart_table(v1, table)
    upsert_mart(spark, v2, table)
    upsert_mart(spark, v2, table)
    expected = compact_mart(v1.unionByName(v2))
    assert sorted_rows(read_mart_table(spark, table), *MART_SCHEMA.fieldNames()) == \
        sorted_rows(expected, *MART_SCHEMA.fieldNames())


def test_daily_refresh_publishes_the_last_complete_run(spark, scratch_dir):
    responses = landed(spark, [
        (1, 1, PRICES.feed, 200, price_body(["2025-02-01", "2025-02-02"]), RECEIVED),
        (2, 1, VOLUMES.feed, 200, volume_body(["2025-02-01", "2025-02-02"]), RECEIVED),
        # Run 2: prices fail, so its volumes load but the mart is not rebuilt.
        (3, 2, PRICES.feed, 500, None, RECEIVED + dt.timedelta(days=1)),
        (4, 2, VOLUMES.feed, 200, volume_body(["2025-02-03"]), RECEIVED + dt.timedelta(days=1)),
        (4, 2, VOLUMES.feed, 200, volume_body(["2025-02-03"]), RECEIVED + dt.timedelta(days=1)),
    ])
    empty_p = spark.createDataFrame([], SCHEMAS[RAW_PRICES])
    empty_v = spark.createDataFrame([], SCHEMAS[RAW_VOLUMES])
    paths = [f"{scratch_dir}/{n}" for n in ("p", "v", "r", "m")]
    mart = daily_refresh(spark, responses, empty_p, empty_v, *paths)
    assert sorted(r.gas_day for r in mart.collect()) == [dt.date(2025, 2, 1), dt.date(2025, 2, 2)]
    assert storage.read_loads(spark, paths[1], SCHEMAS[RAW_VOLUMES]).count() == 3
    daily_refresh(spark, responses, empty_p, empty_v, *paths)
    assert storage.read_loads(spark, paths[0], SCHEMAS[RAW_PRICES]).count() == 2
    assert storage.read_loads(spark, paths[1], SCHEMAS[RAW_VOLUMES]).count() == 3


def test_daily_refresh_with_nothing_landed(spark, scratch_dir):
    empty = spark.createDataFrame([], SCHEMAS[FEED_RESPONSES])
    empty_p = spark.createDataFrame([], SCHEMAS[RAW_PRICES])
    empty_v = spark.createDataFrame([], SCHEMAS[RAW_VOLUMES])
    mart = daily_refresh(spark, empty, empty_p, empty_v, *[f"{scratch_dir}/{n}" for n in ("p", "v", "r", "m")])
    assert mart.count() == 0 and mart.columns == BUILT_SCHEMA.fieldNames()


def test_daily_refresh_loads_late_responses_in_one_folder_per_load(spark, scratch_dir):
    def days(*rows):
        return landed(spark, [
            r for i, d in enumerate(rows) for r in (
                (10 + i, 1, PRICES.feed, 200, price_body([d]), RECEIVED),
                (20 + i, 1, VOLUMES.feed, 200, volume_body([d]), RECEIVED),
                (30 + i, 50 + i, PRICES.feed, 500, None, RECEIVED))])

    empty_p = spark.createDataFrame([], SCHEMAS[RAW_PRICES])
    empty_v = spark.createDataFrame([], SCHEMAS[RAW_VOLUMES])
    paths = [f"{scratch_dir}/{n}" for n in ("p", "v", "r", "m")]
    first, both = days("2025-02-01"), days("2025-02-01", "2025-02-02")
    for responses, dates, loads in ((first, 1, 1), (both, 2, 2), (both, 2, 2)):
        assert daily_refresh(spark, responses, empty_p, empty_v, *paths).count() == dates
        for path in paths[:3]:
            assert sum(name.startswith("load_id=") for name in os.listdir(path)) == loads


def test_rejects_survive_a_load_that_stopped_half_way(spark, scratch_dir, monkeypatch):
    responses = landed(spark, [(1, 1, PRICES.feed, 500, None, RECEIVED),
                               (2, 1, PRICES.feed, 200, price_body(["2025-02-01"]), RECEIVED)])
    table, rejects, append = f"{scratch_dir}/prices", f"{scratch_dir}/rejects", storage.append_load

    def stops_at_rejects(spark, rows, path, load_id=None):
        if path == rejects:
            raise InterruptedError
        return append(spark, rows, path, load_id)

    monkeypatch.setattr(storage, "append_load", stops_at_rejects)
    with pytest.raises(InterruptedError):
        ingest_feed(spark, responses, PRICES, table, rejects, load_id="l1")
    monkeypatch.setattr(storage, "append_load", append)
    assert ingest_feed(spark, responses, PRICES, table, rejects, load_id="l1").count() == 1
    assert [r.response_id for r in spark.read.parquet(rejects).collect()] == [1]


def test_failed_update_keeps_the_live_mart(spark, scratch_dir):
    prices, volumes, table = prices_df(spark), volumes_df(spark), f"{scratch_dir}/mart"
    write_mart_table(build_daily_mart(prices, volumes), table)
    before = sorted_rows(read_mart_table(spark, table, BUILT_SCHEMA), *BUILT_SCHEMA.fieldNames())
    broken = prices.withColumn("ref_price_tl_tcm", F.when(F.raise_error("lost").isNull(), F.col("ref_price_tl_tcm")))
    with pytest.raises(Exception, match="lost"):
        refresh_mart_incrementally(spark, broken, volumes, prices, volumes, table)
    assert sorted_rows(read_mart_table(spark, table, BUILT_SCHEMA), *BUILT_SCHEMA.fieldNames()) == before


def test_published_mart_takes_the_build_options(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.01"
    prices, volumes = read_table(spark, tables, RAW_PRICES), read_table(spark, tables, RAW_VOLUMES)
    live = publish_daily_mart(spark, prices, volumes, f"{scratch_dir}/mart", keep="last", how="left")
    columns = BUILT_SCHEMA.fieldNames()
    assert sorted(map(str, live.select(*columns).collect())) == sorted(
        map(str, daily_mart_latest(spark, tables).select(*columns).collect()))
