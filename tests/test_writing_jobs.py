"""Jobs that load and publish, as a whole, against plain Python and the mart's expected-result SQL."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from gaslake.jobs import loads, versions
from gaslake.tables import RAW_PRICES, RAW_VOLUMES
from tests.helpers import assert_same_rows, duck_rows
from tests.test_validation_bruteforce import MODELS, verdict

MEASURES = {
    RAW_PRICES: ("daily-reference-price",
                 ["ref_price_eur_tcm", "ref_price_tl_tcm", "ref_price_usd_tcm", "ref_price_usd_mmbtu"]),
    RAW_VOLUMES: ("total-trade-volume", ["trade_volume"]),
}


def instant(text):
    found = dt.datetime.fromisoformat(text)
    return found if found.tzinfo else found.replace(tzinfo=dt.timezone.utc)


def accepted(tables_dir, table):
    """Raw rows that the landed responses of a feed add, by json.loads: (gas_day, measures, created_dt)."""
    feed, _ = MEASURES[table]
    day, keys = MODELS[feed]
    responses = {r["response_id"]: r for r in pq.read_table(f"{tables_dir}/feed_responses.parquet").to_pylist()
                 if r["feed"] == feed}
    return [
        (instant(item[day]), *[None if item[k] is None else float(item[k]) for k in keys], r["received_at"])
        for r in responses.values() if verdict(r)[0] is None for item in json.loads(r["body"])["items"]]


def test_ingest_appends_the_accepted_items(spark, data_dir):
    tables = f"{data_dir}/odd"
    for job, table in ((loads.ingest_prices, RAW_PRICES), (loads.ingest_volumes, RAW_VOLUMES)):
        found = job(spark, tables)
        assert found.where("id is null").isEmpty() and found.select("id").distinct().count() == found.count()
        rows = [(day.replace(tzinfo=None), *rest[:-1], rest[-1].replace(tzinfo=None))
                for day, *rest in ((d.astimezone(dt.timezone.utc), *r) for d, *r in accepted(tables, table))]
        assert_same_rows(found.select("gas_day", *MEASURES[table][1], "created_dt"), rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_mart_is_the_daily_mart(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same_rows(loads.mart_publish(spark, tables).drop("ts"), duck_rows(tables, versions.DAILY_MART_SQL))
