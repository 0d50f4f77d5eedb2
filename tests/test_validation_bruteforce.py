"""Response verdicts against a plain-Python reading of the record model, on the sample tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from gaslake.functions.records import PRICES, VOLUMES
from gaslake.operators import records

MODELS = {
    "daily-reference-price": ("date", ["grfEur", "grfTl", "grfUsd", "grfUsdMmBtu"]),
    "total-trade-volume": ("gasDay", ["tradeVolume"]),
}
NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")


def iso_ok(text):
    if not ISO.match(text):
        return False
    try:
        dt.date.fromisoformat(text[:10])
        if len(text) > 10:
            t = text[11:].replace("Z", "+00:00")
            hh, mm = int(t[0:2]), int(t[3:5])
            ss = int(t[6:8]) if len(t) >= 8 and t[5] == ":" else 0
            return hh < 24 and mm < 60 and ss < 60
        return True
    except ValueError:
        return False


def item_reason(item, feed):
    day_key, measures = MODELS[feed]
    if not isinstance(item, dict) or any(k not in item for k in [day_key, *measures]):
        return "missing_key"
    day = item[day_key]
    if not isinstance(day, str) or not iso_ok(day):
        return "bad_day"
    for k in measures:
        v = item[k]
        if v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)):
            continue
        if isinstance(v, str) and NUMERIC.match(v):
            continue
        return "bad_number"
    return None


def items_of(row):
    try:
        doc = json.loads(row["body"]) if row["body"] is not None else None
    except ValueError:
        return None
    items = doc.get("items") if isinstance(doc, dict) else None
    return items if isinstance(items, list) else None


def verdict(row):
    items = items_of(row)
    n = len(items) if items is not None else None
    if row["http_status"] != 200:
        return "http_status", n
    if row["body"] is None:
        return "no_body", n
    try:
        json.loads(row["body"])
    except ValueError:
        return "not_json", n
    if items is None:
        return "no_items", n
    for item in items:
        reason = item_reason(item, row["feed"])
        if reason:
            return reason, n
    return None, n


def number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return float(v) if isinstance(v, str) and NUMERIC.match(v) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_verdicts_match_plain_python(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/feed_responses.parquet"
    rows = pq.read_table(path).to_pylist()
    expected = {}
    for row in rows:
        reason, n = verdict(row)
        expected[row["response_id"]] = (reason is None, reason, n)
    got = {r.response_id: (r.accepted, r.reason, r.n_items)
           for r in records.validate_records(spark.read.parquet(path)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_accepted_rows_match_plain_python(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/feed_responses.parquet"
    seen, expected = set(), []
    for row in pq.read_table(path).to_pylist():
        if row["response_id"] in seen:
            continue
        seen.add(row["response_id"])
        reason, _ = verdict(row)
        if reason is not None:
            continue
        day_key, measures = MODELS[row["feed"]]
        for pos, item in enumerate(items_of(row)):
            expected.append((row["response_id"], pos, *[number(item[k]) for k in measures]))
    got = []
    df = spark.read.parquet(path)
    for model in (PRICES, VOLUMES):
        cols = model.columns
        got += [(r.response_id, r.pos, *[r[c] for c in cols]) for r in records.accepted_items(df, model).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def canonical(value):
    """JSON value with every number as a float: 161 and 161.0 are the same JSON number."""
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [canonical(v) for v in value]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    return value


def canonical_text(value) -> str:
    return json.dumps(canonical(value), sort_keys=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_items_and_error_texts_match_plain_python(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/feed_responses.parquet"
    landed = pq.read_table(path).to_pylist()
    want_items, want_errors = [], {}
    for row in landed:
        items = items_of(row)
        if items is None:
            want_items.append((row["response_id"], None, None, "no_items"))
        else:
            want_items += [(row["response_id"], pos, canonical_text(item), None) for pos, item in enumerate(items)]
        reason, _ = verdict(row)
        if reason in ("http_status", "no_body", "not_json", "no_items"):
            try:
                doc = json.loads(row["body"]) if row["body"] is not None else None
                errors = doc.get("errors") if isinstance(doc, dict) else None
                message = errors[0].get("errorMessage") if isinstance(errors, list) and errors else None
            except ValueError:
                message = None
            want_errors[row["response_id"]] = (reason, message if isinstance(message, str) else None)
    df = spark.read.parquet(path)
    got_items = [(r.response_id, r.pos, None if r.item is None else canonical_text(json.loads(r.item)), r.error)
                 for r in records.json_items_explode(df).collect()]
    assert sorted(got_items, key=repr) == sorted(want_items, key=repr)
    got_errors = {r.response_id: (r.reason, r.error_message) for r in records.response_quarantine(df).collect()}
    assert got_errors == want_errors
