"""Jobs that write: loads into raw tables, quarantines, publishing, refreshes and backfills.

Each job writes into fresh tables under the session's working folder
(``gaslake.session``) and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaslake.functions.days import midnight_in_zone, parse_day_text
from gaslake.functions.numbers import locale_number_ok, parse_locale_number
from gaslake.functions.records import PRICES, VOLUMES
from gaslake.operators import exports as export_checks
from gaslake.operators import records, versions
from gaslake.operators.mart import build_daily_mart
from gaslake.plans import storage
from gaslake.plans.backfill import sliced_backfill as backfill
from gaslake.plans.ingest import ingest_feed, raw_schema
from gaslake.plans.publish import (
    BUILT_SCHEMA, publish_daily_mart, read_mart_table, refresh_mart_incrementally, write_mart_table,
)
from gaslake.plans.refresh import daily_refresh as run_daily_refresh
from gaslake.plans.rollups import SUMMARY, add_to_summaries
from gaslake.plans.rollups import loads_rollup as roll_up_loads
from gaslake.session import new_work_path
from gaslake.sources import delimited
from gaslake.streaming.keyed import read_latest
from gaslake.tables import (
    DELIMITED_EXPORTS, FEED_RESPONSES, LOAD_RUNS, PRICE_MEASURES, RAW_PRICES, RAW_VOLUMES, read_table,
)

EXPORT_ZONE = "Europe/Moscow"


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as one load of a fresh table and read them back."""
    table = new_work_path(spark, name)
    storage.append_load(spark, rows, table, "all")
    return storage.read_loads(spark, table, rows.schema)


def ingest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed price responses and append accepted rows to a raw price table."""
    responses = read_table(spark, tables_dir, FEED_RESPONSES)
    return ingest_feed(spark, responses, PRICES, new_work_path(spark, RAW_PRICES),
                       new_work_path(spark, "rejected_responses"))


def ingest_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed volume responses and append accepted rows to a raw volume table."""
    responses = read_table(spark, tables_dir, FEED_RESPONSES)
    return ingest_feed(spark, responses, VOLUMES, new_work_path(spark, RAW_VOLUMES),
                       new_work_path(spark, "rejected_responses"))


def mart_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the first-version mart, publish it and read the live mart back."""
    return publish_daily_mart(
        spark, read_table(spark, tables_dir, RAW_PRICES), read_table(spark, tables_dir, RAW_VOLUMES),
        new_work_path(spark, "mart"),
    )


def corrected_mart_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mart with corrected values, local dates and price days without a volume."""
    return publish_daily_mart(
        spark, read_table(spark, tables_dir, RAW_PRICES), read_table(spark, tables_dir, RAW_VOLUMES),
        new_work_path(spark, "mart"), keep="last", how="left", day_tz="Europe/Istanbul",
    )


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing items, written to a quarantine table."""
    rows = records.record_quarantine(read_table(spark, tables_dir, FEED_RESPONSES))
    return _written(spark, rows, "item_quarantine")


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses failing before any item is read, written to a quarantine table."""
    rows = records.response_quarantine(read_table(spark, tables_dir, FEED_RESPONSES))
    return _written(spark, rows, "response_quarantine")


def raw_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced price history, written as a new table; the raw table is untouched."""
    rows = versions.raw_change_points(read_table(spark, tables_dir, RAW_PRICES), PRICE_MEASURES)
    return _written(spark, rows, "price_change_points")


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DELIMITED_EXPORTS)


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delimited.delimited_scan(_exports(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct day texts of the exports as dates and as local midnight in the export zone."""
    texts = delimited.day_texts(_exports(spark, tables_dir)).distinct()
    day = parse_day_text(F.col("day_text"))
    return texts.select("day_text", day.alias("day"), midnight_in_zone(day, EXPORT_ZONE).alias("local_midnight"))


def normalize_locale_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct number texts of the exports with their value and whether they parse."""
    texts = delimited.value_texts(_exports(spark, tables_dir)).distinct()
    text = F.col("value_text")
    return texts.select("value_text", parse_locale_number(text).alias("value"), locale_number_ok(text).alias("ok"))


def delimited_reject_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that cannot become records, written to a quarantine table."""
    return _written(spark, delimited.reject_lines(_exports(spark, tables_dir)), "line_quarantine")


def delimited_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load accepted export files into raw tables; record rejected files.

    The records are written once and both raw appends read from that copy,
    so the rows returned are exactly the rows appended.
    """
    exports = _exports(spark, tables_dir)
    columns = PRICE_MEASURES + ["trade_volume"]
    loaded = _written(spark, delimited.delimited_records(exports, columns).join(
        exports.select("export_id", "exported_at"), "export_id"), "delimited_records")
    for model, name in ((PRICES, RAW_PRICES), (VOLUMES, RAW_VOLUMES)):
        rows = loaded.where(F.col("feed") == model.feed).select(
            "gas_day", *model.columns, records.new_row_id().alias("id"), F.col("exported_at").alias("created_dt")
        )
        storage.append_load(spark, rows.select(*raw_schema(model).fieldNames()), new_work_path(spark, name), "exports")
    storage.append_load(spark, delimited.first_bad_lines(exports), new_work_path(spark, "rejected_exports"), "exports")
    return loaded.select("export_id", "feed", "gas_day", *columns)


def export_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and measures where the raw tables lack or contradict the market's exports."""
    exports = _exports(spark, tables_dir)
    prices, volumes = (
        export_checks.export_reconcile(exports, read_table(spark, tables_dir, table), model, feed)
        for table, model, feed in ((RAW_PRICES, PRICES, "prices"), (RAW_VOLUMES, VOLUMES, "volumes")))
    return prices.unionByName(volumes)


def incremental_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart from the raw tables, ingest landed responses, update only touched dates."""
    base_prices = read_table(spark, tables_dir, RAW_PRICES)
    base_volumes = read_table(spark, tables_dir, RAW_VOLUMES)
    mart = new_work_path(spark, "mart")
    write_mart_table(build_daily_mart(base_prices, base_volumes), mart)
    responses = read_table(spark, tables_dir, FEED_RESPONSES)
    rejects = new_work_path(spark, "rejected_responses")
    new_prices = ingest_feed(spark, responses, PRICES, new_work_path(spark, RAW_PRICES), rejects)
    new_volumes = ingest_feed(spark, responses, VOLUMES, new_work_path(spark, RAW_VOLUMES), rejects)
    prices = base_prices.unionByName(new_prices.select(*raw_schema(PRICES).fieldNames()))
    volumes = base_volumes.unionByName(new_volumes.select(*raw_schema(VOLUMES).fieldNames()))
    refresh_mart_incrementally(spark, prices, volumes, new_prices, new_volumes, mart)
    return read_mart_table(spark, mart, BUILT_SCHEMA)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh over every landed run; return the live mart."""
    return run_daily_refresh(
        spark, read_table(spark, tables_dir, FEED_RESPONSES),
        read_table(spark, tables_dir, RAW_PRICES), read_table(spark, tables_dir, RAW_VOLUMES),
        new_work_path(spark, RAW_PRICES), new_work_path(spark, RAW_VOLUMES),
        new_work_path(spark, "rejected_responses"), new_work_path(spark, "mart"),
    )


def loads_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise both raw tables by month, store the summaries, and estimate quarters and years from them."""
    table = new_work_path(spark, "load_summaries")
    for batch, (feed, name) in enumerate([("prices", RAW_PRICES), ("volumes", RAW_VOLUMES)]):
        add_to_summaries(spark, read_table(spark, tables_dir, name), feed, table, batch)
    return roll_up_loads(read_latest(spark, table, SUMMARY))


def sliced_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill both feeds slice by slice from the landed responses of every run."""
    runs = read_table(spark, tables_dir, LOAD_RUNS)
    responses = read_table(spark, tables_dir, FEED_RESPONSES)
    statuses = [
        backfill(spark, runs, responses, model, new_work_path(spark, name))
        for model, name in ((PRICES, RAW_PRICES), (VOLUMES, RAW_VOLUMES))
    ]
    return statuses[0].unionByName(statuses[1])


# Expected-result SQL (DuckDB dialect) for the export jobs; tests compare the two.

_EXPORT_LINES_CTE = """
f AS (SELECT export_id, string_split(regexp_replace(content, '^' || chr(65279), ''), chr(10)) AS parts
      FROM delimited_exports),
raw_lines AS (SELECT export_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS raw FROM f),
lines AS (SELECT export_id, line_no, regexp_replace(raw, chr(13) || '$', '') AS line FROM raw_lines),
kept AS (SELECT * FROM lines WHERE line <> ''),
headers AS (SELECT export_id, arg_min(line, line_no) AS header_line, min(line_no) AS header_no FROM kept GROUP BY export_id),
data AS (SELECT k.export_id, k.line_no, k.line, string_split(h.header_line, ';') AS header, string_split(k.line, ';') AS fields
         FROM kept k JOIN headers h ON k.export_id = h.export_id AND k.line_no > h.header_no)"""

DELIMITED_SCAN_SQL = f"""
WITH {_EXPORT_LINES_CTE}
SELECT export_id, line_no, header, fields FROM data
"""

NORMALIZE_LOCALE_NUMBERS_SQL = f"""
WITH {_EXPORT_LINES_CTE},
texts AS (SELECT DISTINCT unnest(fields[2:]) AS value_text FROM data),
cleaned AS (SELECT value_text, replace(replace(trim(value_text, ' '), '.', ''), ',', '.') AS c FROM texts)
SELECT value_text,
       CASE WHEN regexp_matches(c, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') THEN CAST(c AS DOUBLE) END AS value,
       trim(value_text, ' ') = '' OR regexp_matches(c, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') AS ok
FROM cleaned
"""

_NUMBER_OK = "(trim({t}, ' ') = '' OR regexp_matches(replace(replace(trim({t}, ' '), '.', ''), ',', '.'), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$'))"
_NUMBER = ("CASE WHEN regexp_matches(replace(replace(trim({t}, ' '), '.', ''), ',', '.'), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') "
           "THEN CAST(replace(replace(trim({t}, ' '), '.', ''), ',', '.') AS DOUBLE) END")
_DAY = ("CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({t} AS DATE) "
        "WHEN regexp_matches({t}, '^\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}$') THEN TRY_CAST(string_split({t}, '.')[3] || '-' "
        "|| lpad(string_split({t}, '.')[2], 2, '0') || '-' || lpad(string_split({t}, '.')[1], 2, '0') AS DATE) END")

_JUDGED_LINES_CTE = _EXPORT_LINES_CTE + """,
judged AS (
  SELECT *, CASE WHEN len(fields) <> len(header) THEN 'field_count'
                 WHEN """ + _DAY.format(t="fields[1]") + """ IS NULL THEN 'bad_day'
                 WHEN NOT list_bool_and(list_transform(fields[2:], lambda v: """ + _NUMBER_OK.format(t="v") + """)) THEN 'bad_number'
            END AS reason
  FROM data)"""

DELIMITED_REJECT_LINES_SQL = f"""
WITH {_JUDGED_LINES_CTE}
SELECT j.export_id, e.file_name, j.line_no, j.line, j.reason
FROM judged j JOIN delimited_exports e ON e.export_id = j.export_id
WHERE j.reason IS NOT NULL
"""


def _column_sql(column: str) -> str:
    out = []
    for feed, model in (("daily-reference-price", PRICES), ("total-trade-volume", VOLUMES)):
        for key, col in model.measures.items():
            if col == column:
                pick = f"fields[list_position(header, '{key}')]"
                out.append(f"WHEN e.feed = '{feed}' AND list_position(header, '{key}') > 0 THEN {_NUMBER.format(t=pick)}")
    return f"CASE {' '.join(out)} END AS {column}" if out else f"CAST(NULL AS DOUBLE) AS {column}"


DELIMITED_INGEST_SQL = f"""
WITH {_JUDGED_LINES_CTE},
bad AS (SELECT DISTINCT export_id FROM judged WHERE reason IS NOT NULL)
SELECT j.export_id, e.feed,
       CAST({_DAY.format(t="fields[1]")} AS TIMESTAMP) AT TIME ZONE 'UTC' AS gas_day,
       {", ".join(_column_sql(c) for c in PRICE_MEASURES + ["trade_volume"])}
FROM judged j JOIN delimited_exports e ON e.export_id = j.export_id
WHERE j.export_id NOT IN (SELECT export_id FROM bad)
"""

NORMALIZE_DATES_SQL = f"""
WITH {_EXPORT_LINES_CTE},
texts AS (SELECT DISTINCT fields[1] AS day_text FROM data),
parsed AS (SELECT day_text, {_DAY.format(t="day_text")} AS day FROM texts)
SELECT day_text, day, CAST(day AS TIMESTAMP) AT TIME ZONE '{EXPORT_ZONE}' AS local_midnight FROM parsed
"""


def _reconcile_sql(feed: str, name: str, table: str, measures: list[str]) -> str:
    """Disagreements of one feed, a branch per measure."""
    sides = f"""
      (SELECT * FROM exported WHERE feed = '{feed}'
       QUALIFY row_number() OVER (PARTITION BY day ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1) e
      LEFT JOIN (SELECT *, CAST(gas_day AT TIME ZONE 'Europe/Istanbul' AS DATE) AS local_day FROM {table}
       QUALIFY row_number() OVER (PARTITION BY CAST(gas_day AT TIME ZONE 'Europe/Istanbul' AS DATE)
                                  ORDER BY created_dt DESC NULLS FIRST, id DESC) = 1) r ON r.local_day = e.day"""
    return " UNION ALL ".join(
        f"""SELECT '{name}', e.day, '{m}', CASE WHEN r.local_day IS NULL THEN 'not_loaded' ELSE 'differs' END, e.{m}, r.{m},
        e.export_id FROM {sides} WHERE r.local_day IS NULL OR e.{m} IS DISTINCT FROM r.{m}""" for m in measures)


EXPORT_RECONCILE_SQL = f"""
WITH {_JUDGED_LINES_CTE},
bad AS (SELECT DISTINCT export_id FROM judged WHERE reason IS NOT NULL),
exported AS (
  SELECT j.export_id, e.feed, e.exported_at, j.line_no, {_DAY.format(t="fields[1]")} AS day,
         {", ".join(_column_sql(c) for c in PRICE_MEASURES + ["trade_volume"])}
  FROM judged j JOIN delimited_exports e ON e.export_id = j.export_id
  WHERE j.export_id NOT IN (SELECT export_id FROM bad))
{_reconcile_sql(PRICES.feed, "prices", RAW_PRICES, PRICE_MEASURES)}
UNION ALL {_reconcile_sql(VOLUMES.feed, "volumes", RAW_VOLUMES, ["trade_volume"])}
"""
