"""Jobs over scheduler runs and landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaslake.functions.records import PRICES, VOLUMES
from gaslake.operators import coverage, known, payloads, records, runs
from gaslake.tables import FEED_RESPONSES, LOAD_RUNS, RAW_PRICES, RAW_VOLUMES, read_table


def table_is_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.table_is_empty({name: read_table(spark, tables_dir, name) for name in (RAW_PRICES, RAW_VOLUMES)})


def load_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = {"prices": read_table(spark, tables_dir, RAW_PRICES), "volumes": read_table(spark, tables_dir, RAW_VOLUMES)}
    return runs.load_window(read_table(spark, tables_dir, LOAD_RUNS), feeds, lookback_days=360, force_backfill=True)


def load_window_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.load_window_slices(read_table(spark, tables_dir, LOAD_RUNS), lookback_days=360, slice_days=31)


def run_interval_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_interval_gaps(read_table(spark, tables_dir, LOAD_RUNS))


def run_outcomes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_outcomes_by_month(read_table(spark, tables_dir, LOAD_RUNS))


def run_window_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many runs requested each gas day."""
    return coverage.run_window_overlap(read_table(spark, tables_dir, LOAD_RUNS), lookback_days=360)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_RESPONSES)


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which windows to request again so that every gas day has a value."""
    return coverage.refetch_plan(_responses(spark, tables_dir))


def mart_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which responses and runs delivered each mart day."""
    return known.mart_provenance(_responses(spark, tables_dir), read_table(spark, tables_dir, LOAD_RUNS))


def response_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.dedup_responses(_responses(spark, tables_dir))


def json_items_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.json_items_explode(_responses(spark, tables_dir))


def price_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.typed_records(_responses(spark, tables_dir), PRICES)


def volume_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.typed_records(_responses(spark, tables_dir), VOLUMES)


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.validate_records(_responses(spark, tables_dir))


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.record_quarantine(_responses(spark, tables_dir))


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.response_quarantine(_responses(spark, tables_dir))


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh ids and load times for the items of accepted volume responses."""
    audited = records.with_audit_columns(records.accepted_items(_responses(spark, tables_dir), VOLUMES))
    return audited.select("response_id", "pos", "id", "created_dt")


def response_window_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.response_window_check(_responses(spark, tables_dir))


def payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, JSON types and text formats of the landed items, to notice changes at the API."""
    return payloads.payload_profile(_responses(spark, tables_dir))


# Expected-result SQL (DuckDB dialect) for the jobs above; tests compare the two.

TABLE_IS_EMPTY_SQL = """
SELECT 'gas_reference_prices' AS table_name, NOT EXISTS (SELECT 1 FROM gas_reference_prices) AS is_empty
UNION ALL
SELECT 'gas_trade_volume', NOT EXISTS (SELECT 1 FROM gas_trade_volume)
"""

_ISO = "strftime(date_trunc('second', {c} AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') || '+00:00'"

LOAD_WINDOW_SQL = f"""
SELECT run_id, feed, backfill,
       {_ISO.format(c="CASE WHEN backfill THEN data_interval_start - INTERVAL 360 DAYS ELSE data_interval_start END")}
         AS start_date,
       {_ISO.format(c="data_interval_end")} AS end_date
FROM load_runs, (VALUES ('prices', true), ('volumes', true)) AS f(feed, backfill)
"""

LOAD_WINDOW_SLICES_SQL = """
WITH w AS (
  SELECT run_id, CAST(data_interval_start AT TIME ZONE 'UTC' AS DATE) - 360 AS first,
         CAST(data_interval_end AT TIME ZONE 'UTC' AS DATE) AS last
  FROM load_runs WHERE data_interval_start IS NOT NULL AND data_interval_end IS NOT NULL
)
SELECT run_id, CAST(k + 1 AS INTEGER) AS slice_no, CAST(first + CAST(31 * k AS INTEGER) AS DATE) AS first_day,
       CAST(least(first + CAST(31 * k + 30 AS INTEGER), last) AS DATE) AS last_day
FROM w, range(0, CAST(ceil((last - first + 1) / 31.0) AS BIGINT)) AS r(k)
WHERE last >= first
"""

RUN_INTERVAL_GAPS_SQL = """
WITH ok AS (
  SELECT CAST(data_interval_start AT TIME ZONE 'UTC' AS DATE) AS lo,
         greatest(CAST(data_interval_start AT TIME ZONE 'UTC' AS DATE),
                  CAST(data_interval_end AT TIME ZONE 'UTC' AS DATE) - 1) AS hi
  FROM load_runs
  WHERE state = 'success' AND data_interval_start IS NOT NULL AND data_interval_end IS NOT NULL
), cov AS (
  SELECT DISTINCT CAST(d AS DATE) AS d FROM ok, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
), cal AS (
  SELECT CAST(d AS DATE) AS d FROM (SELECT min(d) AS a, max(d) AS b FROM cov), generate_series(a, b, INTERVAL 1 DAY) AS g(d)
)
SELECT cal.d AS gas_day, (SELECT max(d) FROM cov WHERE cov.d < cal.d) AS prev_covered,
       (SELECT min(d) FROM cov WHERE cov.d > cal.d) AS next_covered
FROM cal WHERE cal.d NOT IN (SELECT d FROM cov)
"""

RESPONSE_DEDUP_SQL = "SELECT DISTINCT * FROM feed_responses"

# Mean durations are sums of whole microseconds, exact in both engines.
RUN_OUTCOMES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', data_interval_start AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_runs,
       count(*) FILTER (WHERE state = 'success') AS n_success,
       count(*) FILTER (WHERE state IN ('failed', 'upstream_failed')) AS n_failed,
       count(*) FILTER (WHERE state IS NULL OR state NOT IN ('success', 'failed', 'upstream_failed')) AS n_open,
       avg(CAST(epoch_us(ended_at) - epoch_us(started_at) AS DOUBLE) / 1000000.0) AS avg_duration_s
FROM load_runs GROUP BY 1
"""

RESPONSE_QUARANTINE_SQL = """
SELECT DISTINCT response_id, run_id, feed, http_status, received_at, reason,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.errors[0].errorMessage') END AS error_message
FROM (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_status'
                 WHEN body IS NULL THEN 'no_body'
                 WHEN NOT json_valid(body) THEN 'not_json'
                 WHEN json_type(body, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items' END AS reason
  FROM feed_responses
)
WHERE reason IS NOT NULL
"""

_ISO_DAY = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
_NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _item_reason_sql(day_key: str, measures: list[str]) -> str:
    keys = [day_key, *measures]
    missing = " OR ".join(f"NOT json_exists(item, '$.{k}')" for k in keys)
    day_text = f"json_extract_string(item, '$.{day_key}')"
    day_ok = (f"json_type(item, '$.{day_key}') = 'VARCHAR' AND regexp_matches({day_text}, '{_ISO_DAY}') "
              f"AND TRY_CAST(CASE WHEN length({day_text}) = 10 THEN {day_text} || 'T00:00:00Z' "
              f"WHEN regexp_matches({day_text}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {day_text} "
              f"ELSE {day_text} || 'Z' END AS TIMESTAMPTZ) IS NOT NULL")
    bad_number = " OR ".join(
        f"NOT (json_type(item, '$.{m}') IN ('NULL', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
        f"OR (json_type(item, '$.{m}') = 'VARCHAR' AND regexp_matches(json_extract_string(item, '$.{m}'), '{_NUMERIC_TEXT}')))"
        for m in measures)
    return (f"CASE WHEN {missing} THEN 'missing_key' WHEN NOT coalesce({day_ok}, false) THEN 'bad_day' "
            f"WHEN {bad_number} THEN 'bad_number' END")


VALIDATE_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM feed_responses),
level AS (
  SELECT response_id, feed, body,
         CASE WHEN http_status <> 200 THEN 'http_status' WHEN body IS NULL THEN 'no_body'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items' END AS reason,
         CASE WHEN json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.items') AS INTEGER) END AS n_items
  FROM r
),
items AS (
  SELECT response_id, feed, pos - 1 AS pos, json_extract(body, '$.items[' || (pos - 1) || ']') AS item
  FROM level, generate_series(1, coalesce(n_items, 0)) AS g(pos)
  WHERE n_items > 0
),
judged AS (
  SELECT response_id, pos,
         CASE WHEN feed = 'daily-reference-price'
              THEN {_item_reason_sql("date", ["grfEur", "grfTl", "grfUsd", "grfUsdMmBtu"])}
              WHEN feed = 'total-trade-volume' THEN {_item_reason_sql("gasDay", ["tradeVolume"])} END AS reason
  FROM items
),
first_bad AS (SELECT response_id, arg_min(reason, pos) AS reason FROM judged WHERE reason IS NOT NULL GROUP BY response_id)
SELECT l.response_id, l.feed, coalesce(l.reason, f.reason) IS NULL AS accepted,
       coalesce(l.reason, f.reason) AS reason, l.n_items
FROM level l LEFT JOIN first_bad f ON l.reason IS NULL AND f.response_id = l.response_id
"""


def _records_sql(feed: str, day_key: str, measures: dict[str, str]) -> str:
    def value(key: str) -> str:
        kind = f"json_type(item, '$.{key}')"
        text = f"json_extract_string(item, '$.{key}')"
        return (f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST({text} AS DOUBLE) "
                f"WHEN {kind} = 'VARCHAR' AND regexp_matches({text}, '{_NUMERIC_TEXT}') "
                f"THEN CAST(trim({text}) AS DOUBLE) END")
    cols = ", ".join(f"{value(k)} AS {c}" for k, c in measures.items())
    return f"""
WITH r AS (SELECT DISTINCT response_id, body FROM feed_responses
           WHERE feed = '{feed}' AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'),
items AS (
  SELECT response_id, CAST(pos - 1 AS INTEGER) AS pos, json_extract(body, '$.items[' || (pos - 1) || ']') AS item
  FROM r, generate_series(1, CAST(json_array_length(body, '$.items') AS BIGINT)) AS g(pos)
)
SELECT response_id, pos,
       CASE WHEN json_type(item, '$.{day_key}') = 'VARCHAR' THEN json_extract_string(item, '$.{day_key}') END
         AS gas_day_text,
       {cols}
FROM items
"""


PRICE_RECORDS_SQL = _records_sql("daily-reference-price", "date", {
    "grfEur": "ref_price_eur_tcm", "grfTl": "ref_price_tl_tcm", "grfUsd": "ref_price_usd_tcm",
    "grfUsdMmBtu": "ref_price_usd_mmbtu"})
VOLUME_RECORDS_SQL = _records_sql("total-trade-volume", "gasDay", {"tradeVolume": "trade_volume"})


def _utc_day_sql(text: str) -> str:
    """UTC date of an ISO 8601 text (date-only or zone-less meaning UTC), null when it does not parse."""
    zoned = (f"CASE WHEN length({text}) = 10 THEN {text} || 'T00:00:00Z' "
             f"WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {text} ELSE {text} || 'Z' END")
    return (f"CASE WHEN regexp_matches({text}, '{_ISO_DAY}') "
            f"THEN CAST(TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) END")


RESPONSE_WINDOW_CHECK_SQL = f"""
WITH r AS (SELECT DISTINCT response_id, feed, request_body, body FROM feed_responses
           WHERE json_valid(body) AND json_type(body, '$.items') = 'ARRAY'),
items AS (
  SELECT response_id, json_extract(body, '$.items[' || (pos - 1) || ']') AS item, feed
  FROM r, generate_series(1, CAST(json_array_length(body, '$.items') AS BIGINT)) AS g(pos)
),
days AS (
  SELECT response_id,
         {_utc_day_sql("CASE WHEN json_type(item, CASE WHEN feed = 'daily-reference-price' THEN '$.date' ELSE '$.gasDay' END) = 'VARCHAR' THEN json_extract_string(item, CASE WHEN feed = 'daily-reference-price' THEN '$.date' ELSE '$.gasDay' END) END")} AS day
  FROM items
),
bounds AS (
  SELECT response_id, feed, CAST(json_array_length(body, '$.items') AS BIGINT) AS n_items,
         {_utc_day_sql("CASE WHEN json_valid(request_body) THEN json_extract_string(request_body, '$.startDate') END")} AS requested_start,
         {_utc_day_sql("CASE WHEN json_valid(request_body) THEN json_extract_string(request_body, '$.endDate') END")} AS requested_end
  FROM r
)
SELECT b.response_id, b.feed, b.requested_start, b.requested_end, b.n_items,
       min(d.day) AS first_day, max(d.day) AS last_day,
       count(d.day) FILTER (WHERE d.day < b.requested_start OR d.day > b.requested_end) AS n_outside
FROM bounds b LEFT JOIN days d ON d.response_id = b.response_id
GROUP BY ALL
"""

RUN_WINDOW_OVERLAP_SQL = """
WITH w AS (
  SELECT CAST(data_interval_start AT TIME ZONE 'UTC' AS DATE) - 360 AS a, CAST(data_interval_end AT TIME ZONE 'UTC' AS DATE) AS b,
         state IS NOT DISTINCT FROM 'success' AS ok
  FROM load_runs WHERE started_at IS NOT NULL AND data_interval_start IS NOT NULL AND data_interval_end IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(a), max(b), INTERVAL 1 DAY)) AS DATE) AS gas_day FROM w WHERE a <= b)
SELECT gas_day, count(w.a), count(w.a) FILTER (ok) FROM d LEFT JOIN w ON gas_day BETWEEN a AND b GROUP BY gas_day
"""
