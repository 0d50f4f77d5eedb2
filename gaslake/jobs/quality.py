"""Jobs describing the raw feeds: nulls, coverage, versions, loads and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaslake.jobs.versions import DAILY_MART_SQL
from gaslake.operators import mart, quality, sketches
from gaslake.tables import PRICE_MEASURES, RAW_PRICES, RAW_VOLUMES, MART_ROWS, read_table


def _feeds(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, list[str], str]]:
    """(feed, raw table, measures, tracked value column) for both feeds."""
    return [
        ("prices", read_table(spark, tables_dir, RAW_PRICES), PRICE_MEASURES, "ref_price_tl_tcm"),
        ("volumes", read_table(spark, tables_dir, RAW_VOLUMES), ["trade_volume"], "trade_volume"),
    ]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_measure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([quality.null_measure_report(raw, feed, ms) for feed, raw, ms, _ in _feeds(spark, tables_dir)])


def unmatched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_days(read_table(spark, tables_dir, RAW_PRICES), read_table(spark, tables_dir, RAW_VOLUMES))


def multi_instant_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([quality.multi_instant_days(raw, feed) for feed, raw, _, _ in _feeds(spark, tables_dir)])


def feed_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([quality.feed_coverage_gaps(raw, feed) for feed, raw, _, _ in _feeds(spark, tables_dir)])


def day_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([quality.day_version_counts(raw, feed, v) for feed, raw, _, v in _feeds(spark, tables_dir)])


def load_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([quality.load_batch_summary(raw, feed, ms) for feed, raw, ms, _ in _feeds(spark, tables_dir)])


def first_load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([quality.first_load_lag(raw, feed) for feed, raw, _, _ in _feeds(spark, tables_dir)])


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(read_table(spark, tables_dir, RAW_PRICES))


def approx_distinct_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([sketches.approx_distinct_loads(raw, feed) for feed, raw, _, _ in _feeds(spark, tables_dir)])


def approx_hot_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([sketches.hot_instants(raw, feed, phi=0.01) for feed, raw, _, _ in _feeds(spark, tables_dir)])


def mart_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published mart against a fresh first-version build from the raw tables."""
    published = mart.compact_mart(read_table(spark, tables_dir, MART_ROWS))
    built = mart.build_daily_mart(read_table(spark, tables_dir, RAW_PRICES), read_table(spark, tables_dir, RAW_VOLUMES))
    return quality.mart_reconcile(published, built)


# Expected-result SQL (DuckDB dialect) for the jobs above; tests compare the two.

_UTC_DAY = "CAST(gas_day AT TIME ZONE 'UTC' AS DATE)"
_UTC_MONTH = f"CAST(date_trunc('month', {_UTC_DAY}) AS DATE)"
_FIRST = "row_number() OVER (PARTITION BY gas_day ORDER BY created_dt ASC NULLS LAST, id ASC)"
_PRICE_NULL = ("(ref_price_eur_tcm IS NULL OR ref_price_tl_tcm IS NULL OR ref_price_usd_tcm IS NULL "
               "OR ref_price_usd_mmbtu IS NULL)")
_VOLUME_NULL = "(trade_volume IS NULL)"


def _per_feed(template: str) -> str:
    return (template.format(feed="prices", table="gas_reference_prices", isnull=_PRICE_NULL, value="ref_price_tl_tcm")
            + "\nUNION ALL\n"
            + template.format(feed="volumes", table="gas_trade_volume", isnull=_VOLUME_NULL, value="trade_volume"))


NULL_MEASURE_REPORT_SQL = _per_feed(f"""
SELECT '{{feed}}' AS feed, {_UTC_MONTH} AS month, count(*) AS n_rows, count(*) FILTER (WHERE {{isnull}}) AS n_null,
       count(*) FILTER (WHERE rn = 1) AS n_first, count(*) FILTER (WHERE rn = 1 AND {{isnull}}) AS n_first_null
FROM (SELECT *, {_FIRST} AS rn FROM {{table}}) GROUP BY 2
""")

UNMATCHED_DAYS_SQL = f"""
WITH p AS (SELECT {_UTC_DAY} AS d, count(*) AS n FROM gas_reference_prices GROUP BY 1),
     v AS (SELECT {_UTC_DAY} AS d, count(*) AS n FROM gas_trade_volume GROUP BY 1)
SELECT coalesce(p.d, v.d) AS gas_day, CASE WHEN v.d IS NULL THEN 'prices_only' ELSE 'volumes_only' END AS side,
       coalesce(p.n, v.n) AS n_rows
FROM p FULL OUTER JOIN v ON p.d = v.d WHERE p.d IS NULL OR v.d IS NULL
"""

MULTI_INSTANT_DAYS_SQL = _per_feed(f"""
SELECT '{{feed}}' AS feed, {_UTC_DAY} AS gas_day, count(DISTINCT gas_day) AS n_instants, min(gas_day) AS first_instant,
       max(gas_day) AS last_instant, count(*) AS n_rows
FROM {{table}} GROUP BY 2 HAVING count(DISTINCT gas_day) >= 2
""")

FEED_COVERAGE_GAPS_SQL = _per_feed(f"""
SELECT '{{feed}}' AS feed, CAST(c.d AS DATE) AS gas_day
FROM (SELECT min({_UTC_DAY}) AS lo, max({_UTC_DAY}) AS hi FROM {{table}}) s,
     generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS c(d)
WHERE CAST(c.d AS DATE) > s.lo AND CAST(c.d AS DATE) < s.hi
  AND CAST(c.d AS DATE) NOT IN (SELECT {_UTC_DAY} FROM {{table}})
""")

DAY_VERSION_COUNTS_SQL = _per_feed(f"""
SELECT '{{feed}}' AS feed, {_UTC_DAY} AS gas_day, count(*) AS n_rows, count(DISTINCT gas_day) AS n_instants,
       count(DISTINCT created_dt) AS n_loads, count(DISTINCT {{value}}) AS n_values,
       count(*) / (SELECT count(*) FROM {{table}}) AS share
FROM {{table}} GROUP BY 2
""")

LOAD_BATCH_SUMMARY_SQL = _per_feed(f"""
SELECT '{{feed}}' AS feed, created_dt, count(*) AS n_rows, min(gas_day) AS first_instant, max(gas_day) AS last_instant,
       count(DISTINCT {_UTC_DAY}) AS n_days, count(*) FILTER (WHERE {{isnull}}) AS n_null
FROM {{table}} GROUP BY created_dt
""")

FIRST_LOAD_LAG_SQL = _per_feed("""
SELECT '{feed}' AS feed, gas_day, count(*) AS n_loads, min(created_dt) AS first_loaded,
       CAST(epoch_us(min(created_dt)) - epoch_us(gas_day) AS DOUBLE) / 3600000000.0 AS lag_hours
FROM {table} GROUP BY gas_day
""")

MART_RECONCILE_SQL = f"""
WITH pub AS (
  SELECT * FROM mart_rows
  QUALIFY row_number() OVER (PARTITION BY gas_day ORDER BY ts DESC, ref_price_tl_tcm DESC,
          ref_price_eur_tcm DESC, ref_price_usd_tcm DESC, trade_volume DESC) = 1
), built AS ({DAILY_MART_SQL})
SELECT coalesce(b.gas_day, p.gas_day) AS gas_day,
       CASE WHEN p.gas_day IS NULL THEN 'missing_in_mart' WHEN b.gas_day IS NULL THEN 'extra_in_mart'
            ELSE 'values_differ' END AS status,
       CASE WHEN p.gas_day IS NOT NULL AND b.gas_day IS NOT NULL THEN concat_ws(',',
         CASE WHEN b.ref_price_eur_tcm IS DISTINCT FROM p.ref_price_eur_tcm THEN 'ref_price_eur_tcm' END,
         CASE WHEN b.ref_price_tl_tcm IS DISTINCT FROM p.ref_price_tl_tcm THEN 'ref_price_tl_tcm' END,
         CASE WHEN b.ref_price_usd_tcm IS DISTINCT FROM p.ref_price_usd_tcm THEN 'ref_price_usd_tcm' END,
         CASE WHEN b.trade_volume IS DISTINCT FROM p.trade_volume THEN 'trade_volume' END) END AS diff_columns
FROM built b FULL OUTER JOIN pub p ON b.gas_day = p.gas_day
WHERE p.gas_day IS NULL OR b.gas_day IS NULL
   OR b.ref_price_eur_tcm IS DISTINCT FROM p.ref_price_eur_tcm OR b.ref_price_tl_tcm IS DISTINCT FROM p.ref_price_tl_tcm
   OR b.ref_price_usd_tcm IS DISTINCT FROM p.ref_price_usd_tcm OR b.trade_volume IS DISTINCT FROM p.trade_volume
"""
