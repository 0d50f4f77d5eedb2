"""The REST fetcher with a fake transport, and the resumable sliced backfill."""

import datetime as dt
import json
import urllib.parse

import pytest

from gaslake.functions.records import MODELS, VOLUMES
from gaslake.operators.runs import load_window_slices
from gaslake.plans import storage
from gaslake.plans.backfill import sliced_backfill
from gaslake.plans.fetch import fetch_and_load, window_requests
from gaslake.sources.rest import ApiClient, fetch_slices, request_slices
from gaslake.tables import FEED_RESPONSES, LOAD_RUNS, RAW_VOLUMES, SCHEMAS
from tests.test_pipelines import landed, volume_body

BASE = "https://api.example.test"


def fake_api(method, url, headers, body, timeout):
    """Made-up API: a fixed ticket, and each feed request echoed back as one item."""
    if url.endswith("/login"):
        form = urllib.parse.parse_qs(body.decode())
        return (201, "TGT-1") if form.get("password") == ["pw"] else (401, "no")
    if headers.get("TGT") != "TGT-1":
        return 401, '{"errors": [{"errorMessage": "no ticket"}]}'
    window = json.loads(body)
    return 200, json.dumps({"items": [{"gasDay": window["startDate"], "tradeVolume": 1.0}], "url": url})


def runs(spark, rows):
    data = [(rid, f"scheduled__{s}", "scheduled", s, e, None, None, "success") for rid, s, e in rows]
    return spark.createDataFrame(data, SCHEMAS[LOAD_RUNS])


def test_login_and_fetch_every_slice(spark):
    client = ApiClient(BASE, f"{BASE}/login", transport=fake_api)
    ticket = client.login("me", "pw")
    assert ticket == "TGT-1"
    r = runs(spark, [(1, dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 2, 9))])
    requests = request_slices(load_window_slices(r, lookback_days=40, slice_days=31), ["total-trade-volume"])
    got = fetch_slices(requests, client, ticket, parallelism=2).orderBy("slice_no").collect()
    assert [g.slice_no for g in got] == [1, 2] and all(g.http_status == 200 for g in got)
    bodies = [json.loads(g.request_body) for g in got]
    assert bodies[0] == {"startDate": "2025-01-20T00:00:00+00:00", "endDate": "2025-02-20T00:00:00+00:00"}
    assert bodies[1] == {"startDate": "2025-02-20T00:00:00+00:00", "endDate": "2025-03-03T00:00:00+00:00"}
    assert json.loads(got[0].body)["url"].endswith("/total-trade-volume")


class FailingApi:
    """Made-up API whose answers to each request begin with failures; then it tells each slice its own days."""

    def __init__(self, *failures):
        self.failures, self.seen = failures, {}

    def __call__(self, method, url, headers, body, timeout):
        number = self.seen[url, body] = self.seen.get((url, body), 0) + 1
        if number <= len(self.failures):
            if self.failures[number - 1] is None:
                raise ConnectionResetError("made-up reset")
            return self.failures[number - 1], "down"
        return fake_api(method, url, headers, body, timeout)


def test_failed_requests_are_sent_again_and_slices_get_their_own_answers(spark):
    client = ApiClient(BASE, f"{BASE}/login", transport=FailingApi(503, None), pause=0.0)
    r = runs(spark, [(1, dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 2, 9))])
    requests = request_slices(load_window_slices(r, lookback_days=90, slice_days=31), list(MODELS))
    got = fetch_slices(requests, client, client.login("me", "pw"), parallelism=3).collect()
    assert len(got) == 6 and {g.http_status for g in got} == {200}
    for g in got:
        answer = json.loads(g.body)
        assert answer["items"][0]["gasDay"] == json.loads(g.request_body)["startDate"]
        assert answer["url"].endswith(g.feed)
    assert len({json.loads(g.body)["items"][0]["gasDay"] for g in got}) == 3


def test_the_last_answer_counts_and_lasting_errors_are_not_repeated():
    for failures, attempts, status, sent in (((500, 504, 503), 3, 503, 3), ((404, 404), 3, 404, 1), ((500,), 1, 500, 1)):
        api = FailingApi(*failures)
        client = ApiClient(BASE, f"{BASE}/login", transport=api, attempts=attempts, pause=0.0)
        assert client.fetch(VOLUMES.feed, "TGT-1", "a", "b")[1] == status
        assert list(api.seen.values()) == [sent]
    client = ApiClient(BASE, f"{BASE}/login", transport=FailingApi(None, None), attempts=2, pause=0.0)
    with pytest.raises(ConnectionResetError):
        client.fetch(VOLUMES.feed, "TGT-1", "a", "b")


def test_fetch_lands_validates_and_loads(spark, scratch_dir):
    def api(method, url, headers, body, timeout):
        """Made-up API: volumes answer with one day, prices with an error."""
        return fake_api(method, url, headers, body, timeout) if "price" not in url else (500, "down")

    r = runs(spark, [(1, dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 2, 9)), (2, None, None)])
    empty = spark.createDataFrame([], SCHEMAS[RAW_VOLUMES])
    requests = window_requests(r, {feed: empty for feed in MODELS})
    tables = {feed: f"{scratch_dir}/{feed}" for feed in MODELS}
    client = ApiClient(BASE, f"{BASE}/login", transport=api, attempts=1)
    for call in (1, 2):
        rows = fetch_and_load(spark, requests, client, "me", "pw", f"{scratch_dir}/landing", tables,
                              f"{scratch_dir}/rejects").collect()
        assert [(x.run_id, x.feed, x.start_date, x.trade_volume, x.ref_price_tl_tcm) for x in rows] == [
            (1, VOLUMES.feed, "2024-03-06T09:00:00+00:00", 1.0, None)]
        landing = storage.read_loads(spark, f"{scratch_dir}/landing", SCHEMAS[FEED_RESPONSES])
        assert landing.select("response_id").distinct().count() == landing.count() == 2 * call
        rejects = spark.read.parquet(f"{scratch_dir}/rejects").collect()
        assert [x.reason for x in rejects] == ["http_status"] * call


def test_login_refused(spark):
    client = ApiClient(BASE, f"{BASE}/login", transport=fake_api)
    try:
        client.login("me", "wrong")
    except PermissionError:
        return
    raise AssertionError("login should be refused")


def test_sliced_backfill_resumes(spark, scratch_dir):
    r = runs(spark, [(1, dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 2, 9))])
    days = ["2025-01-20", "2025-02-19", "2025-02-20", "2025-03-02", "2024-12-01"]
    responses = landed(spark, [(10, 1, VOLUMES.feed, 200, volume_body(days), dt.datetime(2025, 3, 2, 9))])
    table = f"{scratch_dir}/volumes"
    first = {s.slice_no: (s.n_rows, s.loaded) for s in
             sliced_backfill(spark, r, responses, VOLUMES, table, lookback_days=40, slice_days=31).collect()}
    # 2024-12-01 lies outside the window: it is reported, not loaded.
    assert first == {1: (2, True), 2: (2, True), None: (1, False)}
    second = {s.slice_no: (s.n_rows, s.loaded) for s in
              sliced_backfill(spark, r, responses, VOLUMES, table, lookback_days=40, slice_days=31).collect()}
    assert second == {1: (2, False), 2: (2, False), None: (1, False)}
    assert storage.read_loads(spark, table, SCHEMAS[RAW_VOLUMES]).count() == 4


def test_sliced_backfill_takes_local_midnights_and_late_responses(spark, scratch_dir):
    r = runs(spark, [(1, dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 2, 9))])
    table, at = f"{scratch_dir}/volumes", dt.datetime(2025, 3, 2, 9)
    local = landed(spark, [(10, 1, VOLUMES.feed, 200, volume_body(["2025-01-20T00:00:00+03:00"]), at)])
    late = landed(spark, [(11, 1, VOLUMES.feed, 200, volume_body(["2025-01-21"]), at)])
    for responses, rows in ((local, 1), (local.unionByName(late), 2), (late, 2)):
        status = sliced_backfill(spark, r, responses, VOLUMES, table, lookback_days=40, slice_days=31).collect()
        assert sorted((s.slice_no, s.n_rows) for s in status) == [(1, rows), (2, 0)]


def test_sliced_backfill_with_nothing_to_load(spark, scratch_dir):
    r = runs(spark, [(1, dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 2, 9))])
    responses = landed(spark, [(10, 1, VOLUMES.feed, 500, None, dt.datetime(2025, 3, 2, 9))])
    status = sliced_backfill(spark, r, responses, VOLUMES, f"{scratch_dir}/volumes", lookback_days=40).collect()
    assert sorted((s.slice_no, s.n_rows, s.loaded) for s in status) == [(1, 0, False), (2, 0, False)]


def test_feed_api_data_source(spark):
    from gaslake.sources.rest import FeedApiSource

    spark.dataSource.register(FeedApiSource)
    requests = [{"run_id": 1, "slice_no": n, "feed": "total-trade-volume",
                 "start_date": f"2025-0{n}-01T00:00:00+00:00", "end_date": f"2025-0{n + 1}-01T00:00:00+00:00"}
                for n in (1, 2, 3)]
    df = (spark.read.format("gas_feed_api")
          .option("base_url", BASE).option("login_url", f"{BASE}/login")
          .option("username", "me").option("password", "pw")
          .option("transport", "tests.test_sources:fake_api")
          .option("requests", json.dumps(requests)).load())
    got = sorted((r.slice_no, r.http_status, json.loads(r.body)["items"][0]["gasDay"]) for r in df.collect())
    assert got == [(1, 200, "2025-01-01T00:00:00+00:00"), (2, 200, "2025-02-01T00:00:00+00:00"),
                   (3, 200, "2025-03-01T00:00:00+00:00")]
