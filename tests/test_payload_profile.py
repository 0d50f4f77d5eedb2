"""The payload profile against plain Python over the same bodies."""

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gaslake.jobs import runs
from gaslake.operators.payloads import payload_profile
from tests.helpers import assert_same_rows
from tests.test_pipelines import landed

TYPES = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}


def expected(responses):
    """Rows of the profile by json.loads, which also keeps the last value of a repeated key."""
    found, totals, seen = defaultdict(lambda: [0, set(), []]), defaultdict(int), set()
    for r in responses:
        try:
            body = json.loads(r["body"] or "")
        except ValueError:
            continue
        if r["response_id"] in seen or not isinstance(body, dict) or not isinstance(body.get("items"), list):
            continue
        seen.add(r["response_id"])
        totals[r["feed"]] += len(body["items"])
        for item in body["items"]:
            for key, value in (item.items() if isinstance(item, dict) else ()):
                shape = re.sub("[0-9]+", "9", value) if isinstance(value, str) else None
                entry = found[r["feed"], key, TYPES.get(type(value), "number"), shape]
                entry[0] += 1
                entry[1].add(r["response_id"])
                entry[2].append(r["received_at"])
    return [(*k, n, n / totals[k[0]], len(ids), min(at), max(at)) for k, (n, ids, at) in found.items()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_of_landed_responses(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(runs.payload_profile(spark, tables), expected(pq.read_table(f"{tables}/feed_responses.parquet").to_pylist()))


def test_profile_of_unusual_items(spark):
    # Bodies made up for the test: repeated keys, items that are no objects, odd keys, other JSON values.
    bodies = ['{"items": [{"a": 1, "a": "x12y3"}, 5, {"A b.$": null, "": [1], "c": {}, "d": true, "e": 1e300}, []]}',
              '{"items": []}', '[{"items": [{"a": 1}]}]', '{"items": [{"a": 1}]} more', None]
    at = dt.datetime(2025, 3, 2, 9)
    rows = [(i, 1, "total-trade-volume", 200 if i else 500, body, at) for i, body in enumerate(bodies)]
    df = landed(spark, rows + rows[:1])
    want = expected([{"response_id": r[0], "feed": r[2], "body": r[4], "received_at": at} for r in rows])
    assert len(want) == 6
    assert_same_rows(payload_profile(df), want)
