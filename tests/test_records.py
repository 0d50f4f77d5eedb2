"""Validation of landed responses, item by item, on made-up API bodies."""

import datetime as dt
import json

import pytest

from gaslake.functions.records import VOLUMES
from gaslake.operators import records
from gaslake.tables import FEED_RESPONSES, SCHEMAS

VOLUME = "total-trade-volume"
PRICE = "daily-reference-price"
RECEIVED = dt.datetime(2025, 3, 2, 9, 0, 0)

# Made-up volume items and the verdict the record model gives each.
ITEM_CASES = [
    ('{"gasDay": "2025-03-01", "tradeVolume": 1.5}', None, 1.5),
    ('{"gasDay": "2025-03-01", "tradeVolume": null}', None, None),
    ('{"gasDay": "2025-03-01", "tradeVolume": "12.5"}', None, 12.5),
    ('{"gasDay": "2025-03-01", "tradeVolume": 2, "extra": 1}', None, 2.0),
    ('{"gasDay": "2025-03-01"}', "missing_key", None),
    ('{"gasDay": "2025-03-01", "tradeVolume": "1,5"}', "bad_number", None),
    ('{"gasDay": "2025-03-01", "tradeVolume": "1.234,5"}', "bad_number", None),
    ('{"gasDay": null, "tradeVolume": 1}', "bad_day", 1.0),
    ('{"gasDay": 20250301, "tradeVolume": 1}', "bad_day", 1.0),
    ('{"gasDay": "nope", "tradeVolume": 1}', "bad_day", 1.0),
    ('{"gasDay": "2025-03-01T00:00:00+03:00", "tradeVolume": true}', "bad_number", None),
]


def responses(spark, rows):
    data = [(rid, 1, feed, '{"startDate": "2025-03-01T09:00:00+00:00", "endDate": "2025-03-02T09:00:00+00:00"}',
             status, RECEIVED, body) for rid, feed, status, body in rows]
    return spark.createDataFrame(data, SCHEMAS[FEED_RESPONSES])


@pytest.mark.parametrize("item,reason,value", ITEM_CASES)
def test_item_verdicts(spark, item, reason, value):
    df = responses(spark, [(1, VOLUME, 200, '{"items": [' + item + "]}")])
    verdict = records.validate_records(df).collect()[0]
    assert verdict.reason == reason and verdict.accepted == (reason is None) and verdict.n_items == 1
    typed = records.typed_records(df, records_model("volumes")).collect()[0]
    assert typed.trade_volume == value


def records_model(name):
    from gaslake.functions.records import PRICES, VOLUMES
    return {"prices": PRICES, "volumes": VOLUMES}[name]


def test_response_level_reasons_and_error_text(spark):
    # Made-up error body; the message is Turkish text with non-ASCII letters.
    error = json.dumps({"errors": [{"errorCode": "HTTP.401", "errorMessage": "Oturum süresi doldu"}]}, ensure_ascii=False)
    df = responses(spark, [
        (1, VOLUME, 401, error), (2, VOLUME, 200, None), (3, VOLUME, 200, '{"items": [1, 2'),
        (4, VOLUME, 200, '{"page": {}}'), (5, VOLUME, 200, '{"items": []}'), (5, VOLUME, 200, '{"items": []}'),
    ])
    verdicts = {r.response_id: (r.accepted, r.reason, r.n_items) for r in records.validate_records(df).collect()}
    assert verdicts == {1: (False, "http_status", None), 2: (False, "no_body", None), 3: (False, "not_json", None),
                        4: (False, "no_items", None), 5: (True, None, 0)}
    q = {r.response_id: (r.reason, r.error_message) for r in records.response_quarantine(df).collect()}
    assert q[1] == ("http_status", "Oturum süresi doldu") and q[4] == ("no_items", None) and 5 not in q
    exploded = records.json_items_explode(df).collect()
    assert sorted((r.response_id, r.error) for r in exploded) == [(1, "no_items"), (2, "no_items"), (3, "no_items"), (4, "no_items")]


def test_one_bad_item_rejects_the_whole_response(spark):
    body = json.dumps({"items": [
        {"date": "2025-03-01", "grfEur": 1, "grfTl": "2.5", "grfUsd": None, "grfUsdMmBtu": 4},
        {"date": "2025-03-02", "grfEur": 1, "grfTl": "1,5", "grfUsd": 3, "grfUsdMmBtu": 4},
    ]})
    good = json.dumps({"items": [
        {"date": "2025-03-01T00:00:00+03:00", "grfEur": 1, "grfTl": "2.5", "grfUsd": None, "grfUsdMmBtu": 4}]})
    df = responses(spark, [(1, PRICE, 200, body), (2, PRICE, 200, good), (2, PRICE, 200, good)])
    rejected = records.rejected_responses(df).collect()
    assert [(r.response_id, r.reason, r.pos) for r in rejected] == [(1, "bad_number", 1)]
    rows = records.raw_rows(df, records_model("prices")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.gas_day == dt.datetime(2025, 2, 28, 21, 0) and r.ref_price_tl_tcm == 2.5 and r.ref_price_usd_tcm is None
    assert r.created_dt == RECEIVED and r.id
    quarantined = records.record_quarantine(df).collect()
    assert [(q.response_id, q.pos, q.reason) for q in quarantined] == [(1, 1, "bad_number")]
    assert json.loads(quarantined[0].item)["grfTl"] == "1,5"


def test_a_body_is_exactly_one_json_value(spark):
    # Bodies corrupted for this test.
    good = '{"items": [{"gasDay": "2025-02-01", "tradeVolume": 1}]}'
    repeated = '{"items": [{"gasDay": "2025-02-01", "tradeVolume": 1, "tradeVolume": 7}]}'
    bodies = [good, f"  {good}\n", repeated, f"{good} trailing", f"{good} {good}", f"{good},{good}", f"{good}] [", "",
              "{", "null", good[:-1]]
    rows = [(i, 1, VOLUMES.feed, "{}", 200, None, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, SCHEMAS[FEED_RESPONSES])
    reasons = {r.response_id: r.reason for r in records.validate_records(responses).collect()}
    assert reasons == {0: None, 1: None, 2: None, 9: "no_items", **dict.fromkeys([3, 4, 5, 6, 7, 8, 10], "not_json")}
    loaded = {r.response_id: r.trade_volume for r in records.accepted_items(responses, VOLUMES).collect()}
    assert loaded == {0: 1.0, 1: 1.0, 2: 7.0}
