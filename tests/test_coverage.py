"""Where mart values came from, what never arrived, which feeds fell silent, and how many loads there were."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaslake.functions.records import PRICES, VOLUMES
from gaslake.jobs import loads, runs, streams
from gaslake.operators import records
from gaslake.operators.coverage import refetch_plan
from gaslake.operators.known import mart_provenance
from gaslake.plans.rollups import SUMMARY, add_to_summaries, loads_rollup
from gaslake.streaming.keyed import read_latest
from gaslake.streaming.silences import silence_alarms, watch_feeds
from gaslake.tables import FEED_RESPONSES, LOAD_RUNS, RAW_PRICES, RAW_VOLUMES, SCHEMAS, read_table
from tests.test_pipelines import landed, price_body, volume_body

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 2, 6, 9, 0)
SCALES = ["sf0.01", "sf0.1", "odd"]


def accepted_items(spark, responses, model):
    """Accepted items as plain rows, in the order in which they arrived."""
    rows = records.accepted_items(responses, model).withColumn("micros", F.unix_micros("gas_day")).collect()
    return sorted(rows, key=lambda r: (r["received_at"], r["response_id"], r["pos"]))


def date_of(micros):
    return dt.date(1970, 1, 1) + dt.timedelta(micros // 86_400_000_000)


@pytest.mark.parametrize("scale", SCALES)
def test_provenance_against_a_plain_build(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    responses, keys = read_table(spark, tables, FEED_RESPONSES), {
        r["run_id"]: r["dag_run_key"] for r in read_table(spark, tables, LOAD_RUNS).collect()}
    sides = []
    for model in (PRICES, VOLUMES):
        first, newest = {}, {}
        for r in accepted_items(spark, responses, model):
            first.setdefault(r["micros"], r)
            newest[date_of(r["micros"])] = r
        sides.append(({date_of(m): first[m] for m in sorted(first)}, newest))
    (prices, newest), (volumes, _) = sides
    expected = {
        day: (p["ref_price_tl_tcm"], volumes[day]["trade_volume"], p["response_id"], volumes[day]["response_id"], p["run_id"],
              volumes[day]["run_id"], keys.get(p["run_id"]), keys.get(volumes[day]["run_id"]),
              newest[day]["ref_price_tl_tcm"], newest[day]["response_id"])
        for day, p in prices.items() if day in volumes}
    found = {r["gas_day"]: tuple(r)[1:] for r in runs.mart_provenance(spark, tables).collect()}
    assert found.keys() == expected.keys() and (expected or scale != "sf0.1")
    for day, row in expected.items():
        assert found[day] == pytest.approx(row, nan_ok=True) if None not in row else found[day] == row


def test_provenance_shows_the_correction(spark):
    rows = [(1, 7, PRICES.feed, 200, price_body(["2025-02-01"], tl=100.0), T0),
            (2, 7, VOLUMES.feed, 200, volume_body(["2025-02-01"], v=5.0), T0),
            (3, 8, PRICES.feed, 200, price_body(["2025-02-01"], tl=120.0), T0 + dt.timedelta(days=1))]
    key = spark.createDataFrame([(7, "manual__x", "manual", None, None, None, None, "success")], SCHEMAS[LOAD_RUNS])
    assert [tuple(r) for r in mart_provenance(landed(spark, rows + rows), key).collect()] == [
        (dt.date(2025, 2, 1), 100.0, 5.0, 1, 2, 7, 7, "manual__x", "manual__x", 120.0, 3)]


@pytest.mark.parametrize("scale", SCALES)
def test_refetch_plan_against_a_day_by_day_check(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    responses = read_table(spark, tables, FEED_RESPONSES)
    asked = defaultdict(lambda: defaultdict(set))
    verdicts = {r["response_id"]: r["accepted"] for r in records.validate_records(responses).collect()}
    for r in records.dedup_responses(responses).select("response_id", "feed", "request_body").collect():
        window = json.loads(r["request_body"])
        first, last = (dt.datetime.fromisoformat(window[k]).astimezone(UTC).date() for k in ("startDate", "endDate"))
        for k in range((last - first).days + 1):
            asked[r["feed"]][first + dt.timedelta(k)].add(verdicts[r["response_id"]])
    expected = set()
    for model in (PRICES, VOLUMES):
        valued = defaultdict(bool)
        for r in accepted_items(spark, responses, model):
            valued[date_of(r["micros"])] |= any(r[c] is not None for c in model.columns)
        days, stretch = asked[model.feed], []
        day = min(days, default=None)
        while day is not None and day <= max(days) + dt.timedelta(1):
            if day > max(days) or valued.get(day):
                if stretch:
                    why = [w for _, w in stretch]
                    expected.add((model.feed, stretch[0][0], stretch[-1][0], len(why), *[why.count(k) for k in range(4)]))
                stretch = []
            else:
                stretch.append((day, 0 if day in valued else 1 if True in days.get(day, ()) else 2 if day in days else 3))
            day += dt.timedelta(1)
    rows = runs.refetch_plan(spark, tables).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_refetch_reasons(spark):
    def answer(response_id, first, last, status, body, feed=VOLUMES.feed):
        window = json.dumps({"startDate": f"2025-02-{first:02}T00:00:00+00:00", "endDate": f"2025-02-{last:02}T00:00:00+00:00"})
        return response_id, 1, feed, window, status, T0, body

    rows = [answer(1, 1, 3, 200, volume_body(["2025-02-01"], v=1.0)),
            answer(2, 4, 4, 500, None),
            answer(3, 7, 8, 200, json.dumps({"items": [{"gasDay": "2025-02-07", "tradeVolume": None},
                                                       {"gasDay": "2025-02-08", "tradeVolume": 2}]})),
            (4, 1, VOLUMES.feed, "not a window", 200, T0, '{"items": []}')]
    found = refetch_plan(spark.createDataFrame(rows * 2, SCHEMAS[FEED_RESPONSES])).collect()
    assert [tuple(r) for r in found] == [
        (VOLUMES.feed, dt.date(2025, 2, 2), dt.date(2025, 2, 7), 6, 1, 2, 1, 2)]


def plain_silences(spark, responses, hours=25):
    ok = {r["response_id"] for r in records.validate_records(responses).where("accepted").collect()}
    times, latest = defaultdict(set), None
    for r in responses.select("response_id", "feed", "received_at").collect():
        latest = max(latest or r["received_at"], r["received_at"])
        if r["response_id"] in ok:
            times[r["feed"]].add(r["received_at"])
    limit, found = dt.timedelta(hours=hours), []
    for feed, at in times.items():
        at = sorted(at)
        found += [(feed, a, a + limit, b) for a, b in zip(at, at[1:]) if b - a > limit]
        found += [(feed, at[-1], at[-1] + limit, None)] if latest > at[-1] + limit else []
    return sorted(found, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_silences_against_sorted_times(spark, data_dir, scale):
    responses = read_table(spark, f"{data_dir}/{scale}", FEED_RESPONSES)
    found = streams.feed_silence_alarm(spark, f"{data_dir}/{scale}")
    assert sorted(map(tuple, found.collect()), key=str) == plain_silences(spark, responses)


def test_alarms_stand_while_a_feed_is_silent_and_end_with_late_answers(spark, scratch_dir):
    def price(response_id, hours):
        return response_id, 1, PRICES.feed, 200, price_body(["2025-02-01"]), T0 + dt.timedelta(hours=hours)

    error = (9, 1, VOLUMES.feed, 500, None, T0 + dt.timedelta(hours=60))
    rounds = [[price(1, 0), error], [price(2, 100)], [price(3, 20), price(4, 44)], [price(4, 44), price(5, 69), price(6, 90)]]
    spark.createDataFrame([], SCHEMAS[FEED_RESPONSES]).write.parquet(f"{scratch_dir}/landing/part0")
    seen = []
    for number, rows in enumerate(rounds, 1):
        # The stream stops after each round and resumes from its checkpoint.
        landed(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/landing/part{number}")
        stream = spark.readStream.schema(SCHEMAS[FEED_RESPONSES]).option("recursiveFileLookup", True).parquet(f"{scratch_dir}/landing")
        watch_feeds(stream, f"{scratch_dir}/stretches", f"{scratch_dir}/checkpoint",
                    on_alarms=lambda alarms, batch: seen.append(alarms.count()))
        hours = [tuple((t - T0).total_seconds() / 3600 if t else None for t in tuple(r)[1:])
                 for r in silence_alarms(spark, f"{scratch_dir}/stretches").collect()]
        assert hours == [[(0, 25, None)], [(0, 25, 100)], [(44, 69, 100)], []][number - 1]
    assert seen[0] == 1 and seen[-1] == 0


@pytest.mark.parametrize("scale", SCALES)
def test_rollup_estimates_lie_within_five_percent(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    found = {(r["feed"], r["period"], r["start_day"]): (r["n_rows"], r["approx_loads"]) for r in loads.loads_rollup(spark, tables).collect()}
    exact = {}
    for feed, name in (("prices", RAW_PRICES), ("volumes", RAW_VOLUMES)):
        for period in ("quarter", "year"):
            groups = read_table(spark, tables, name).groupBy(F.trunc(F.to_date("gas_day"), period).alias("day")).agg(
                F.count(F.lit(1)), F.count_distinct("created_dt"))
            exact |= {(feed, period, day): (rows, n) for day, rows, n in groups.collect()}
    assert found.keys() == exact.keys()
    for key, (rows, n) in exact.items():
        assert found[key][0] == rows and abs(found[key][1] - n) <= max(2, 0.05 * n)


def test_rollup_in_batches_and_repeated(spark, data_dir, scratch_dir):
    raw = read_table(spark, f"{data_dir}/sf0.01", RAW_PRICES).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(3)))
    for table, parts in (("whole", [raw]), ("parts", [raw.where(F.col("part") == k) for k in range(3)])):
        for batch, rows in enumerate(parts):
            for _ in range(2):  # a batch that runs again adds nothing
                add_to_summaries(spark, rows, "prices", f"{scratch_dir}/{table}", batch)
    whole, parts = (read_latest(spark, f"{scratch_dir}/{t}", spark.createDataFrame([], SUMMARY).schema) for t in ("whole", "parts"))
    assert parts.count() == parts.select("feed", "month").distinct().count() == whole.count()
    a, b = ({tuple(r)[:3]: tuple(r)[3:] for r in loads_rollup(t).collect()} for t in (whole, parts))
    assert a.keys() == b.keys()
    assert all(a[k][0] == b[k][0] and abs(a[k][1] - b[k][1]) <= max(2, 0.05 * a[k][1]) for k in a)


def test_rollup_without_load_times(spark, scratch_dir):
    rows = [(dt.datetime(2025, 5, 1), 1.0, "a", None), (dt.datetime(2025, 7, 1), 1.0, "b", None)]
    add_to_summaries(spark, spark.createDataFrame(rows, SCHEMAS[RAW_VOLUMES]), "volumes", scratch_dir, 0)
    found = loads_rollup(read_latest(spark, scratch_dir, SUMMARY))
    assert sorted((r["period"], r["start_day"].month, r["n_rows"], r["approx_loads"]) for r in found.collect()) == [
        ("quarter", 4, 1, 0), ("quarter", 7, 1, 0), ("year", 1, 2, 0)]
