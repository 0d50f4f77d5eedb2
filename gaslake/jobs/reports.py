"""Jobs over the published mart (``mart_rows``), reduced to one row per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaslake.operators import mart as marts
from gaslake.operators import known, quality, reports
from gaslake.operators.markets import market_comparison as compare_markets
from gaslake.operators.mart import compact_mart
from gaslake.tables import LOAD_RUNS, MARKET_PRICES, MARKET_VOLUMES, MART_ROWS, read_table


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact_mart(read_table(spark, tables_dir, MART_ROWS))


def latest_version_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart(spark, tables_dir)


def current_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.current_price_change(_mart(spark, tables_dir))


def monthly_trade_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trade_volume(_mart(spark, tables_dir))


def daily_price_vs_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_price_vs_volume(_mart(spark, tables_dir))


def price_change_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_change_series(_mart(spark, tables_dir))


def price_jump_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_jump_days(_mart(spark, tables_dir), threshold_pct=10)


def monthly_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_price_summary(_mart(spark, tables_dir))


def price_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_moving_average(_mart(spark, tables_dir))


def volume_rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.volume_rolling_sum(_mart(spark, tables_dir))


def top_volume_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_volume_days(_mart(spark, tables_dir), k=10)


def month_over_month_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_over_month_volume(_mart(spark, tables_dir))


def price_volume_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_volume_correlation(_mart(spark, tables_dir))


def price_volume_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_volume_fit(_mart(spark, tables_dir))


def mart_zero_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.mart_zero_measures(read_table(spark, tables_dir, MART_ROWS))


def mart_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.mart_duplicate_check(read_table(spark, tables_dir, MART_ROWS))


def mart_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.mart_diff(read_table(spark, tables_dir, MART_ROWS))


def mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every mart date with its period, so past reports can be reproduced."""
    return marts.mart_history(read_table(spark, tables_dir, MART_ROWS))


def price_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart values that held when each run ended, for the days it requested."""
    return known.price_as_known(
        read_table(spark, tables_dir, LOAD_RUNS), read_table(spark, tables_dir, MART_ROWS), lookback_days=360)


def market_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's daily price and volume against all markets of the day."""
    return compare_markets(
        read_table(spark, tables_dir, MARKET_PRICES), read_table(spark, tables_dir, MARKET_VOLUMES))


# Expected-result SQL (DuckDB dialect) for the jobs above; tests compare the two.

COMPACT_MART_CTE = """
m AS (
  SELECT gas_day, ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, trade_volume, ts FROM mart_rows
  QUALIFY row_number() OVER (PARTITION BY gas_day ORDER BY ts DESC, ref_price_tl_tcm DESC,
          ref_price_eur_tcm DESC, ref_price_usd_tcm DESC, trade_volume DESC) = 1
)"""

LATEST_VERSION_COMPACT_SQL = f"WITH {COMPACT_MART_CTE} SELECT * FROM m"

MONTHLY_TRADE_VOLUME_SQL = f"""
WITH {COMPACT_MART_CTE}
SELECT CAST(date_trunc('month', gas_day) AS DATE) AS month, CAST(sum(trade_volume) AS DECIMAL(38,10)) AS trade_volume
FROM m GROUP BY 1
"""

DAILY_PRICE_VS_VOLUME_SQL = f"""
WITH {COMPACT_MART_CTE}
SELECT gas_day, ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, trade_volume FROM m ORDER BY gas_day
"""

_CHANGE_SELECT = """
SELECT gas_day, price, prev_day, prev_price,
       CAST(CAST(price AS DECIMAL(37,10)) - CAST(prev_price AS DECIMAL(37,10)) AS DECIMAL(38,10)) AS change,
       CASE WHEN prev_price <> 0 THEN CAST(CAST(price AS DECIMAL(37,10)) - CAST(prev_price AS DECIMAL(37,10)) AS DOUBLE)
            / CAST(prev_price AS DOUBLE) * 100.0 END AS change_pct
FROM s"""

PRICE_CHANGE_SERIES_SQL = f"""
WITH {COMPACT_MART_CTE},
s AS (SELECT gas_day, ref_price_tl_tcm AS price, lag(gas_day) OVER (ORDER BY gas_day) AS prev_day,
             lag(ref_price_tl_tcm) OVER (ORDER BY gas_day) AS prev_price FROM m)
{_CHANGE_SELECT}
"""

CURRENT_PRICE_CHANGE_SQL = f"""
WITH {COMPACT_MART_CTE},
s AS (SELECT gas_day, ref_price_tl_tcm AS price, lag(gas_day) OVER (ORDER BY gas_day) AS prev_day,
             lag(ref_price_tl_tcm) OVER (ORDER BY gas_day) AS prev_price FROM m
      QUALIFY gas_day = max(gas_day) OVER ())
{_CHANGE_SELECT}
"""

PRICE_JUMP_DAYS_SQL = f"""
WITH {COMPACT_MART_CTE},
s AS (SELECT gas_day, ref_price_tl_tcm AS price, lag(gas_day) OVER (ORDER BY gas_day) AS prev_day,
             lag(ref_price_tl_tcm) OVER (ORDER BY gas_day) AS prev_price FROM m),
c AS ({_CHANGE_SELECT})
SELECT gas_day, price, prev_price, change_pct FROM c
WHERE price IS NOT NULL AND prev_price IS NOT NULL AND prev_price <> 0
  AND CAST(abs(change) AS DOUBLE) / CAST(prev_price AS DOUBLE) * 100.0 > 10.0
"""

VOLUME_ROLLING_SUM_SQL = f"""
WITH {COMPACT_MART_CTE}
SELECT gas_day,
       CAST(sum(trade_volume) OVER w AS DECIMAL(38,10)) AS volume_30d, count(trade_volume) OVER w AS n_days
FROM m WINDOW w AS (ORDER BY gas_day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

TOP_VOLUME_DAYS_SQL = f"""
WITH {COMPACT_MART_CTE},
r AS (SELECT CAST(year(gas_day) AS INTEGER) AS year,
             CAST(row_number() OVER (PARTITION BY year(gas_day) ORDER BY trade_volume DESC, gas_day ASC) AS INTEGER) AS rank,
             gas_day, trade_volume
      FROM m WHERE trade_volume IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

MONTH_OVER_MONTH_VOLUME_SQL = f"""
WITH {COMPACT_MART_CTE},
t AS (SELECT CAST(date_trunc('month', gas_day) AS DATE) AS month,
             CAST(sum(trade_volume) AS DECIMAL(38,10)) AS trade_volume FROM m GROUP BY 1),
j AS (SELECT t.month, t.trade_volume, p.trade_volume AS prev_volume
      FROM t LEFT JOIN t AS p ON p.month = CAST(t.month - INTERVAL 1 MONTH AS DATE))
SELECT month, trade_volume, prev_volume,
       CAST(CAST(trade_volume AS DECIMAL(37,10)) - CAST(prev_volume AS DECIMAL(37,10)) AS DECIMAL(38,10)) AS change,
       CASE WHEN prev_volume <> 0 THEN CAST(CAST(trade_volume AS DECIMAL(37,10)) - CAST(prev_volume AS DECIMAL(37,10)) AS DOUBLE)
            / CAST(prev_volume AS DOUBLE) * 100.0 END AS change_pct
FROM j
"""

MART_ZERO_MEASURES_SQL = f"""
WITH {COMPACT_MART_CTE}
SELECT gas_day, ts, concat_ws(',',
         CASE WHEN ref_price_eur_tcm = 0 THEN 'ref_price_eur_tcm' END,
         CASE WHEN ref_price_tl_tcm = 0 THEN 'ref_price_tl_tcm' END,
         CASE WHEN ref_price_usd_tcm = 0 THEN 'ref_price_usd_tcm' END,
         CASE WHEN trade_volume = 0 THEN 'trade_volume' END) AS zero_columns
FROM m
WHERE ref_price_eur_tcm = 0 OR ref_price_tl_tcm = 0 OR ref_price_usd_tcm = 0 OR trade_volume = 0
"""

MART_DUPLICATE_CHECK_SQL = """
WITH b AS (
  SELECT gas_day, ts, count(*) AS n_rows,
         count(DISTINCT (ref_price_eur_tcm, ref_price_tl_tcm, ref_price_usd_tcm, trade_volume)) AS n_distinct
  FROM mart_rows GROUP BY gas_day, ts
), v AS (SELECT gas_day, count(*) AS n_versions, max(ts) AS ts FROM b GROUP BY gas_day)
SELECT b.gas_day, b.ts, b.n_rows, b.n_distinct,
       CASE WHEN b.n_distinct = 1 THEN 'exact_copies' ELSE 'conflicting' END AS kind, v.n_versions
FROM b JOIN v ON b.gas_day = v.gas_day AND b.ts = v.ts
WHERE b.n_rows >= 2
"""

MART_DIFF_SQL = """
WITH t AS (SELECT max(ts) AS new_ts FROM mart_rows),
o AS (SELECT max(ts) AS old_ts FROM mart_rows, t WHERE ts < new_ts),
r AS (SELECT * FROM mart_rows
      QUALIFY row_number() OVER (PARTITION BY gas_day, ts ORDER BY ref_price_tl_tcm DESC, ref_price_eur_tcm DESC,
                                 ref_price_usd_tcm DESC, trade_volume DESC) = 1),
n AS (SELECT r.* FROM r, t WHERE r.ts = t.new_ts),
p AS (SELECT r.* FROM r, o WHERE r.ts = o.old_ts)
SELECT coalesce(n.gas_day, p.gas_day) AS gas_day,
       CASE WHEN p.gas_day IS NULL THEN 'added' WHEN n.gas_day IS NULL THEN 'removed' ELSE 'changed' END AS change,
       p.ref_price_tl_tcm AS old_tl, n.ref_price_tl_tcm AS new_tl, p.trade_volume AS old_volume, n.trade_volume AS new_volume
FROM n FULL OUTER JOIN p ON n.gas_day = p.gas_day
WHERE p.gas_day IS NULL OR n.gas_day IS NULL
   OR n.ref_price_eur_tcm IS DISTINCT FROM p.ref_price_eur_tcm OR n.ref_price_tl_tcm IS DISTINCT FROM p.ref_price_tl_tcm
   OR n.ref_price_usd_tcm IS DISTINCT FROM p.ref_price_usd_tcm OR n.trade_volume IS DISTINCT FROM p.trade_volume
"""


def implied_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.implied_fx_rates(_mart(spark, tables_dir))


IMPLIED_FX_RATES_SQL = f"""
WITH {COMPACT_MART_CTE}
SELECT gas_day,
       CASE WHEN ref_price_eur_tcm <> 0 AND ref_price_tl_tcm <> 0
            THEN CAST(ref_price_tl_tcm AS DOUBLE) / CAST(ref_price_eur_tcm AS DOUBLE) END AS eur_try,
       CASE WHEN ref_price_usd_tcm <> 0 AND ref_price_tl_tcm <> 0
            THEN CAST(ref_price_tl_tcm AS DOUBLE) / CAST(ref_price_usd_tcm AS DOUBLE) END AS usd_try,
       CASE WHEN ref_price_eur_tcm <> 0 AND ref_price_usd_tcm <> 0
            THEN CAST(ref_price_usd_tcm AS DOUBLE) / CAST(ref_price_eur_tcm AS DOUBLE) END AS eur_usd
FROM m
"""

# Float-valued reports: compared in tests to about nine significant digits.

PRICE_MOVING_AVERAGE_SQL = f"""
WITH {COMPACT_MART_CTE}
SELECT gas_day,
       CAST(avg(ref_price_tl_tcm) OVER w7 AS DOUBLE) AS ma7, count(ref_price_tl_tcm) OVER w7 AS n7,
       CAST(avg(ref_price_tl_tcm) OVER w30 AS DOUBLE) AS ma30, count(ref_price_tl_tcm) OVER w30 AS n30
FROM m
WINDOW w7 AS (ORDER BY gas_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY gas_day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

MONTHLY_PRICE_SUMMARY_SQL = f"""
WITH {COMPACT_MART_CTE}
SELECT CAST(date_trunc('month', gas_day) AS DATE) AS month, count(*) AS n_days,
       CAST(avg(ref_price_tl_tcm) AS DOUBLE) AS avg_tl, min(ref_price_tl_tcm) AS min_tl, max(ref_price_tl_tcm) AS max_tl,
       CAST(avg(ref_price_eur_tcm) AS DOUBLE) AS avg_eur, min(ref_price_eur_tcm) AS min_eur,
       max(ref_price_eur_tcm) AS max_eur
FROM m GROUP BY 1
"""

PRICE_VOLUME_CORRELATION_SQL = f"""
WITH {COMPACT_MART_CTE},
p AS (SELECT CAST(date_trunc('month', gas_day) AS DATE) AS month,
             CASE WHEN trade_volume IS NOT NULL THEN CAST(ref_price_tl_tcm AS DOUBLE) END AS x,
             CASE WHEN ref_price_tl_tcm IS NOT NULL THEN CAST(trade_volume AS DOUBLE) END AS y FROM m)
SELECT month, count(x) AS n_pairs,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS corr
FROM p GROUP BY month
"""

PRICE_VOLUME_FIT_SQL = f"""
WITH {COMPACT_MART_CTE},
p AS (SELECT CAST(year(gas_day) AS INTEGER) AS year, CAST(ref_price_tl_tcm AS DOUBLE) AS x,
             CAST(trade_volume AS DOUBLE) AS y FROM m
      WHERE ref_price_tl_tcm IS NOT NULL AND trade_volume IS NOT NULL)
SELECT year, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) * corr(x, y) END AS r2
FROM p GROUP BY year
"""

MART_HISTORY_SQL = """
WITH v AS (
  SELECT *, struct_pack(e := ref_price_eur_tcm, t := ref_price_tl_tcm, u := ref_price_usd_tcm, v := trade_volume) AS state
  FROM mart_rows
  QUALIFY row_number() OVER (PARTITION BY gas_day, ts ORDER BY ref_price_tl_tcm DESC, ref_price_eur_tcm DESC,
          ref_price_usd_tcm DESC, trade_volume DESC) = 1),
marked AS (SELECT *, CASE WHEN state IS DISTINCT FROM lag(state) OVER (PARTITION BY gas_day ORDER BY ts) THEN 1 ELSE 0 END AS starts
           FROM v),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY gas_day ORDER BY ts) AS no FROM marked),
periods AS (SELECT gas_day, no, any_value(state) AS state, min(ts) AS valid_from, count(*) AS n_versions
            FROM numbered GROUP BY gas_day, no)
SELECT gas_day, state.e, state.t, state.u, state.v, valid_from,
       lead(valid_from) OVER (PARTITION BY gas_day ORDER BY valid_from) AS valid_to, n_versions
FROM periods
"""

MARKET_COMPARISON_SQL = """
WITH p AS (
  SELECT * FROM market_reference_prices
  QUALIFY row_number() OVER (PARTITION BY market_id, gas_day ORDER BY created_dt ASC NULLS LAST, id) = 1),
v AS (
  SELECT * FROM market_trade_volume
  QUALIFY row_number() OVER (PARTITION BY market_id, gas_day ORDER BY created_dt ASC NULLS LAST, id) = 1),
d AS (
  SELECT p.market_id, CAST(p.gas_day AT TIME ZONE 'UTC' AS DATE) AS gas_day,
         CASE WHEN NOT isnan(ref_price_tl_tcm) THEN ref_price_tl_tcm END AS price,
         CASE WHEN NOT isnan(trade_volume) THEN trade_volume END AS volume
  FROM p JOIN v ON p.market_id = v.market_id
       AND CAST(p.gas_day AT TIME ZONE 'UTC' AS DATE) = CAST(v.gas_day AT TIME ZONE 'UTC' AS DATE)
  QUALIFY row_number() OVER (PARTITION BY p.market_id, CAST(p.gas_day AT TIME ZONE 'UTC' AS DATE)
          ORDER BY p.gas_day DESC, v.gas_day DESC) = 1),
s AS (SELECT gas_day, count(price) AS n_markets, median(price) AS median_tl, sum(volume) AS total FROM d GROUP BY gas_day)
SELECT d.market_id, d.gas_day, d.price, d.volume, s.n_markets, s.median_tl,
       CASE WHEN s.median_tl <> 0 THEN (d.price / s.median_tl - 1) * 100 END,
       CASE WHEN s.total <> 0 THEN d.volume / s.total END
FROM d JOIN s ON d.gas_day = s.gas_day
"""

PRICE_AS_KNOWN_SQL = f"""
WITH {COMPACT_MART_CTE},
r AS (SELECT run_id, ended_at, CAST(data_interval_start AT TIME ZONE 'UTC' AS DATE) - 360 AS a,
             CAST(data_interval_end AT TIME ZONE 'UTC' AS DATE) AS b
      FROM load_runs WHERE ended_at IS NOT NULL AND data_interval_start IS NOT NULL AND data_interval_end IS NOT NULL),
k AS (SELECT r.run_id, v.* FROM r JOIN mart_rows v ON v.gas_day BETWEEN r.a AND r.b AND v.ts <= r.ended_at
      QUALIFY row_number() OVER (PARTITION BY run_id, gas_day ORDER BY ts DESC, ref_price_tl_tcm DESC,
              ref_price_eur_tcm DESC, ref_price_usd_tcm DESC, trade_volume DESC) = 1)
SELECT k.run_id, k.gas_day, k.ref_price_eur_tcm, k.ref_price_tl_tcm, k.ref_price_usd_tcm, k.trade_volume, k.ts,
       k.ref_price_eur_tcm <> m.ref_price_eur_tcm OR k.ref_price_tl_tcm <> m.ref_price_tl_tcm
         OR k.ref_price_usd_tcm <> m.ref_price_usd_tcm OR k.trade_volume <> m.trade_volume AS restated
FROM k JOIN m ON m.gas_day = k.gas_day
"""
