"""Jobs over the raw version history and the mart build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaslake.functions.days import MARKET_ZONE, UTC, calendar_date
from gaslake.functions.decimals import to_mart_decimal
from gaslake.operators import mart, versions
from gaslake.tables import PRICE_MEASURES, RAW_PRICES, RAW_VOLUMES, read_table


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, RAW_PRICES), read_table(spark, tables_dir, RAW_VOLUMES)


def daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First version per instant, inner join on the UTC date."""
    return mart.build_daily_mart(*_raw(spark, tables_dir), keep="first", how="inner", day_tz=UTC)


def daily_mart_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last version per instant; every price date kept."""
    return mart.build_daily_mart(*_raw(spark, tables_dir), keep="last", how="left", day_tz=UTC)


def daily_mart_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As daily_mart, with dates in the market's own zone."""
    return mart.build_daily_mart(*_raw(spark, tables_dir), keep="first", how="inner", day_tz=MARKET_ZONE)


def join_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.join_on_day(*_raw(spark, tables_dir))


def first_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-loaded volume row per instant."""
    return versions.first_version(read_table(spark, tables_dir, RAW_VOLUMES))


def last_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-loaded price row per instant."""
    return versions.last_version(read_table(spark, tables_dir, RAW_PRICES))


def version_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.version_rank(read_table(spark, tables_dir, RAW_PRICES))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.revision_history(read_table(spark, tables_dir, RAW_PRICES))


def price_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.price_revision_audit(read_table(spark, tables_dir, RAW_PRICES))


def volume_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.volume_revision_audit(read_table(spark, tables_dir, RAW_VOLUMES))


def raw_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price loads that changed a value, plus every first load."""
    return versions.raw_change_points(read_table(spark, tables_dir, RAW_PRICES), PRICE_MEASURES)


def gas_day_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct instant of both feeds with its UTC and market-zone date."""
    prices, volumes = _raw(spark, tables_dir)
    instants = (
        prices.select(F.lit("prices").alias("feed"), "gas_day")
        .unionByName(volumes.select(F.lit("volumes").alias("feed"), "gas_day"))
        .distinct()
    )
    return instants.select(
        "feed",
        "gas_day",
        calendar_date("gas_day", UTC).alias("day_utc"),
        calendar_date("gas_day", MARKET_ZONE).alias("day_local"),
    )


def measures_to_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw prices at the mart's fixed scale."""
    prices = read_table(spark, tables_dir, RAW_PRICES)
    return prices.select("id", *[to_mart_decimal(m).alias(m) for m in PRICE_MEASURES])


# Expected-result SQL (DuckDB dialect, tables registered as views under their
# names) stating what the jobs above return; tests compare the two.

_FIRST = "row_number() OVER (PARTITION BY gas_day ORDER BY created_dt ASC NULLS LAST, id ASC)"
_LAST = "row_number() OVER (PARTITION BY gas_day ORDER BY created_dt DESC NULLS FIRST, id DESC)"


def _dec(col: str) -> str:
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,10))"


def _mart_sql(order: str, how: str, zone: str) -> str:
    return f"""
WITH p AS (
  SELECT CAST(gas_day AT TIME ZONE '{zone}' AS DATE) AS d, gas_day AS inst,
         ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm
  FROM gas_reference_prices QUALIFY {order} = 1
), v AS (
  SELECT CAST(gas_day AT TIME ZONE '{zone}' AS DATE) AS d, gas_day AS inst, trade_volume
  FROM gas_trade_volume QUALIFY {order} = 1
), p1 AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY d ORDER BY inst DESC) = 1),
   v1 AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY d ORDER BY inst DESC) = 1)
SELECT p1.d AS gas_day, {_dec('p1.ref_price_eur_tcm')} AS ref_price_eur_tcm,
       {_dec('p1.ref_price_tl_tcm')} AS ref_price_tl_tcm, {_dec('p1.ref_price_usd_tcm')} AS ref_price_usd_tcm,
       {_dec('v1.trade_volume')} AS trade_volume
FROM p1 {how} JOIN v1 ON p1.d = v1.d
"""


DAILY_MART_SQL = _mart_sql(_FIRST, "INNER", "UTC")
DAILY_MART_LATEST_SQL = _mart_sql(_LAST, "LEFT", "UTC")
DAILY_MART_LOCAL_DAY_SQL = _mart_sql(_FIRST, "INNER", "Europe/Istanbul")

JOIN_ON_DAY_SQL = f"""
WITH p AS (SELECT * FROM gas_reference_prices QUALIFY {_FIRST} = 1),
     v AS (SELECT * FROM gas_trade_volume QUALIFY {_FIRST} = 1)
SELECT CAST(p.gas_day AT TIME ZONE 'UTC' AS DATE) AS gas_day, p.gas_day AS price_instant,
       v.gas_day AS volume_instant, p.ref_price_eur_tcm, p.ref_price_tl_tcm, p.ref_price_usd_tcm, v.trade_volume
FROM p JOIN v ON CAST(p.gas_day AT TIME ZONE 'UTC' AS DATE) = CAST(v.gas_day AT TIME ZONE 'UTC' AS DATE)
"""

FIRST_VERSION_SQL = f"SELECT gas_day, trade_volume, id, created_dt FROM gas_trade_volume QUALIFY {_FIRST} = 1"

LAST_VERSION_SQL = f"""
SELECT gas_day, ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, ref_price_usd_mmbtu, id, created_dt
FROM gas_reference_prices QUALIFY {_LAST} = 1
"""

VERSION_RANK_SQL = f"SELECT id, gas_day, created_dt, CAST({_FIRST} AS INTEGER) AS rn FROM gas_reference_prices"

REVISION_HISTORY_SQL = f"""
WITH r AS (
  SELECT id, gas_day, CAST({_FIRST} AS INTEGER) AS rn, ref_price_tl_tcm,
         lag(ref_price_tl_tcm) OVER (PARTITION BY gas_day ORDER BY created_dt ASC NULLS LAST, id ASC) AS prev_price_tl
  FROM gas_reference_prices
)
SELECT id, gas_day, rn, ref_price_tl_tcm, prev_price_tl,
       CASE WHEN rn = 1 THEN false ELSE ref_price_tl_tcm IS DISTINCT FROM prev_price_tl END AS changed
FROM r
"""

RAW_CHANGE_POINTS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS rn,
         lag(ref_price_eur_tcm) OVER w AS pe, lag(ref_price_tl_tcm) OVER w AS pt,
         lag(ref_price_usd_tcm) OVER w AS pu, lag(ref_price_usd_mmbtu) OVER w AS pm
  FROM gas_reference_prices
  WINDOW w AS (PARTITION BY gas_day ORDER BY created_dt ASC NULLS LAST, id ASC)
)
SELECT gas_day, ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, ref_price_usd_mmbtu, id, created_dt
FROM r
WHERE rn = 1 OR ref_price_eur_tcm IS DISTINCT FROM pe OR ref_price_tl_tcm IS DISTINCT FROM pt
   OR ref_price_usd_tcm IS DISTINCT FROM pu OR ref_price_usd_mmbtu IS DISTINCT FROM pm
"""

PRICE_REVISION_AUDIT_SQL = f"""
WITH f AS (SELECT * FROM gas_reference_prices QUALIFY {_FIRST} = 1),
     l AS (SELECT * FROM gas_reference_prices
           QUALIFY row_number() OVER (PARTITION BY gas_day ORDER BY created_dt DESC NULLS FIRST, id DESC) = 1),
     n AS (SELECT gas_day, count(*) AS n_versions FROM gas_reference_prices GROUP BY gas_day)
SELECT n.gas_day, n.n_versions, f.ref_price_tl_tcm AS first_tl, l.ref_price_tl_tcm AS last_tl,
       f.ref_price_eur_tcm AS first_eur, l.ref_price_eur_tcm AS last_eur,
       (f.ref_price_eur_tcm IS DISTINCT FROM l.ref_price_eur_tcm OR f.ref_price_tl_tcm IS DISTINCT FROM l.ref_price_tl_tcm
        OR f.ref_price_usd_tcm IS DISTINCT FROM l.ref_price_usd_tcm
        OR f.ref_price_usd_mmbtu IS DISTINCT FROM l.ref_price_usd_mmbtu) AS revised
FROM n JOIN f USING (gas_day) JOIN l USING (gas_day)
"""

VOLUME_REVISION_AUDIT_SQL = f"""
WITH f AS (SELECT * FROM gas_trade_volume QUALIFY {_FIRST} = 1),
     l AS (SELECT * FROM gas_trade_volume
           QUALIFY row_number() OVER (PARTITION BY gas_day ORDER BY created_dt DESC NULLS FIRST, id DESC) = 1),
     n AS (SELECT gas_day, count(*) AS n_versions, count(DISTINCT trade_volume) AS n_values
           FROM gas_trade_volume GROUP BY gas_day)
SELECT n.gas_day, n.n_versions, f.trade_volume AS first_volume, l.trade_volume AS last_volume, n.n_values,
       f.trade_volume IS DISTINCT FROM l.trade_volume AS revised
FROM n JOIN f USING (gas_day) JOIN l USING (gas_day)
"""

GAS_DAY_TO_DATE_SQL = """
WITH i AS (SELECT DISTINCT 'prices' AS feed, gas_day FROM gas_reference_prices
           UNION SELECT DISTINCT 'volumes' AS feed, gas_day FROM gas_trade_volume)
SELECT feed, gas_day, CAST(gas_day AT TIME ZONE 'UTC' AS DATE) AS day_utc,
       CAST(gas_day AT TIME ZONE 'Europe/Istanbul' AS DATE) AS day_local
FROM i
"""

MEASURES_TO_DECIMAL_SQL = f"""
SELECT id, {_dec('ref_price_eur_tcm')} AS ref_price_eur_tcm, {_dec('ref_price_tl_tcm')} AS ref_price_tl_tcm,
       {_dec('ref_price_usd_tcm')} AS ref_price_usd_tcm, {_dec('ref_price_usd_mmbtu')} AS ref_price_usd_mmbtu
FROM gas_reference_prices
"""


def revision_settling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price instant: loads, corrections and hours until the last correction."""
    return versions.revision_settling(read_table(spark, tables_dir, RAW_PRICES), PRICE_MEASURES)


REVISION_SETTLING_SQL = """
WITH r AS (
  SELECT gas_day, created_dt, row_number() OVER w AS rn,
         (ref_price_eur_tcm IS DISTINCT FROM lag(ref_price_eur_tcm) OVER w
          OR ref_price_tl_tcm IS DISTINCT FROM lag(ref_price_tl_tcm) OVER w
          OR ref_price_usd_tcm IS DISTINCT FROM lag(ref_price_usd_tcm) OVER w
          OR ref_price_usd_mmbtu IS DISTINCT FROM lag(ref_price_usd_mmbtu) OVER w) AS diff
  FROM gas_reference_prices
  WINDOW w AS (PARTITION BY gas_day ORDER BY created_dt ASC NULLS LAST, id ASC)
), a AS (
  SELECT gas_day, count(*) AS n_loads, count(*) FILTER (WHERE rn > 1 AND diff) AS n_changes,
         arg_max_null(created_dt, rn) FILTER (WHERE rn = 1) AS first_loaded,
         arg_max_null(created_dt, rn) FILTER (WHERE rn = 1 OR (rn > 1 AND diff)) AS last_changed
  FROM r GROUP BY gas_day
)
SELECT gas_day, n_loads, n_changes, first_loaded, last_changed,
       CAST(epoch_us(last_changed) - epoch_us(first_loaded) AS DOUBLE) / 3600000000.0 AS settle_hours
FROM a
"""


def polling_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, instant and hour of load: loads and loads that repeated the previous values."""
    prices, volumes = _raw(spark, tables_dir)
    return versions.polling_waste(prices, "prices", PRICE_MEASURES).unionByName(
        versions.polling_waste(volumes, "volumes", ["trade_volume"])
    )


def _polling_waste_sql(feed: str, table: str, measures: list[str]) -> str:
    same = " AND ".join(f"{m} IS NOT DISTINCT FROM lag({m}) OVER w" for m in measures)
    return f"""
SELECT '{feed}' AS feed, gas_day, load_hour, count(*) AS n_loads, count(*) FILTER (WHERE rn > 1 AND same) AS n_repeats
FROM (SELECT gas_day, date_trunc('hour', created_dt) AS load_hour, row_number() OVER w AS rn, ({same}) AS same
      FROM {table} WINDOW w AS (PARTITION BY gas_day ORDER BY created_dt ASC NULLS LAST, id ASC))
GROUP BY gas_day, load_hour"""


POLLING_WASTE_SQL = (
    _polling_waste_sql("prices", "gas_reference_prices", PRICE_MEASURES)
    + "\nUNION ALL"
    + _polling_waste_sql("volumes", "gas_trade_volume", ["trade_volume"])
)
