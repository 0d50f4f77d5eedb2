"""Fetching feeds from the market's REST API by date slice.

The driver logs in once and gets a ticket; the request slices are a
DataFrame, and executors fetch them in parallel with ``mapInPandas``, one
POST per feed and slice, carrying the ticket in a ``TGT`` header and the
window as ``{"startDate", "endDate"}``.  Responses come back as rows of
text to be landed, exactly as received, so that validation and loading
read the same bytes that were fetched.

The HTTP layer is a ``Transport``: any picklable callable taking
(method, url, headers, body, timeout) and returning (status, text).  The
default uses the standard library; tests pass a fake one.

``FeedApiSource`` offers the same fetch as a data source
(``spark.read.format("gas_feed_api")``) for a request list planned ahead:
one input partition per feed and slice.
"""

from __future__ import annotations

import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaslake.functions.days import iso_utc_seconds, midnight_in_zone

Transport = Callable[[str, str, dict, bytes, float], tuple[int, str]]

# Feed endpoints, relative to the API base URL.
FEED_PATHS = {
    "daily-reference-price": "natural-gas-service/v1/markets/sgp/data/daily-reference-price",
    "total-trade-volume": "natural-gas-service/v1/markets/sgp/data/total-trade-volume",
}
LOGIN_OK = (200, 201)
# Answers after which the same request may well succeed: time-outs, too many requests, and a server in trouble.
PASSING_ERRORS = (408, 429, 500, 502, 503, 504)

RESPONSE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("slice_no", T.IntegerType()),
    T.StructField("feed", T.StringType()),
    T.StructField("request_body", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def urllib_transport(method: str, url: str, headers: dict, body: bytes, timeout: float) -> tuple[int, str]:
    request = urllib.request.Request(url, data=body, headers=headers, method=method)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class ApiClient:
    """Where the API lives and how to reach it.

    A request that fails for a passing reason is sent up to ``attempts`` times,
    with a ``pause`` in seconds that doubles each time.  The last answer
    counts, whatever it is; a connection that never comes about is an error.
    """

    base_url: str
    login_url: str
    headers: dict = field(default_factory=lambda: {"Accept": "application/json"})
    timeout: float = 60.0
    transport: Transport = urllib_transport
    attempts: int = 3
    pause: float = 2.0

    def _post(self, url: str, headers: dict, body: bytes) -> tuple[int, str]:
        for attempt in range(1, self.attempts + 1):
            try:
                status, text = self.transport("POST", url, headers, body, self.timeout)
                if status not in PASSING_ERRORS or attempt == self.attempts:
                    return status, text
            except OSError:
                if attempt == self.attempts:
                    raise
            time.sleep(self.pause * 2 ** (attempt - 1))
        raise ValueError("attempts must be 1 at least")

    def login(self, username: str, password: str) -> str:
        """A ticket for the data requests; credentials go in a form body, never the URL."""
        body = urllib.parse.urlencode({"username": username, "password": password}).encode()
        headers = {**self.headers, "Content-Type": "application/x-www-form-urlencoded"}
        status, text = self._post(self.login_url, headers, body)
        if status not in LOGIN_OK:
            raise PermissionError(f"login refused with status {status}")
        return text.strip()

    def fetch(self, feed: str, ticket: str, start: str, end: str) -> tuple[str, int, str]:
        request_body = json.dumps({"startDate": start, "endDate": end})
        headers = {**self.headers, "Content-Type": "application/json", "TGT": ticket}
        url = f"{self.base_url.rstrip('/')}/{FEED_PATHS[feed]}"
        status, text = self._post(url, headers, request_body.encode())
        return request_body, status, text


def request_slices(slices: DataFrame, feeds: list[str], zone: str = "UTC") -> DataFrame:
    """One request per feed and date slice, with ISO 8601 bounds.

    ``slices`` has run_id, slice_no, first_day and last_day (both included):
    a request runs from local midnight of the first day to local midnight
    of the day after the last, in ``zone``.
    """
    return slices.select(
        "run_id", "slice_no", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"),
        iso_utc_seconds(midnight_in_zone(F.col("first_day"), zone)).alias("start_date"),
        iso_utc_seconds(midnight_in_zone(F.date_add("last_day", 1), zone)).alias("end_date"),
    )


def fetch_batch(requests: pd.DataFrame, client: ApiClient, ticket: str) -> pd.DataFrame:
    """One response row per request, fetched one after the other."""
    rows = []
    for r in requests.itertuples(index=False):
        request_body, status, text = client.fetch(r.feed, ticket, r.start_date, r.end_date)
        rows.append((r.run_id, r.slice_no, r.feed, request_body, status, pd.Timestamp.now(tz="UTC"), text))
    return pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())


def fetch_slices(requests: DataFrame, client: ApiClient, ticket: str, parallelism: int | None = None) -> DataFrame:
    """Fetch every request on the executors; one response row per request.

    ``parallelism`` spreads the requests over that many tasks (the number of
    concurrent connections to the API).
    """
    if parallelism:
        requests = requests.repartition(parallelism, "feed", "run_id", "slice_no")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fetch_batch(batch, client, ticket)

    return requests.mapInPandas(fetch, RESPONSE_SCHEMA)


# The same fetch as a Spark data source: spark.read.format("gas_feed_api").

def load_transport(path: str) -> Transport:
    """A transport named ``module:function``, importable on every executor."""
    module, _, attr = path.partition(":")
    return getattr(importlib.import_module(module), attr)


class FeedRequest(InputPartition):
    """One feed and date slice, with the ticket the request carries."""

    def __init__(self, request: dict, ticket: str):
        super().__init__(request)
        self.request = request
        self.ticket = ticket


class FeedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def _client(self) -> ApiClient:
        return ApiClient(
            self.options["base_url"], self.options["login_url"],
            timeout=float(self.options.get("timeout", "60")), attempts=int(self.options.get("attempts", "3")),
            transport=load_transport(self.options.get("transport", "gaslake.sources.rest:urllib_transport")),
        )

    def partitions(self):
        # Planned on the driver: log in once; the ticket travels inside the partitions.
        ticket = self._client().login(self.options["username"], self.options["password"])
        return [FeedRequest(r, ticket) for r in json.loads(self.options["requests"])]

    def read(self, partition: FeedRequest):
        r = partition.request
        body, status, text = self._client().fetch(r["feed"], partition.ticket, r["start_date"], r["end_date"])
        yield (r.get("run_id"), r.get("slice_no"), r["feed"], body, status,
               pd.Timestamp.now(tz="UTC").to_pydatetime(), text)


class FeedApiSource(DataSource):
    """Options: base_url, login_url, username, password, requests (a JSON list of
    {run_id, slice_no, feed, start_date, end_date}), and optionally timeout, attempts and transport."""

    @classmethod
    def name(cls) -> str:
        return "gas_feed_api"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return FeedApiReader(self.options)
