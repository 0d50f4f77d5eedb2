"""Jobs over the raw loads of many markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaslake.operators import market_marts, market_signals
from gaslake.operators.markets import MARKET, market_days
from gaslake.operators.versions import revision_reversals as find_reversals
from gaslake.plans.publish import publish_market_mart
from gaslake.session import new_work_path
from gaslake.tables import MARKET_PRICES, MARKET_VOLUMES, read_table


def market_mart_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mart of all markets with corrected values, leaving out loads that lost their decimal point."""
    return publish_market_mart(
        spark, read_table(spark, tables_dir, MARKET_PRICES), read_table(spark, tables_dir, MARKET_VOLUMES),
        new_work_path(spark, "market_mart"), new_work_path(spark, "misplaced_loads"))


def _published_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prices that the published mart of all markets has."""
    prices = read_table(spark, tables_dir, MARKET_PRICES)
    return market_marts.market_prices(market_marts.sound_prices(prices, market_marts.misplaced_loads(prices)))


def price_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The levels each market's price held, and the dates on which it shifted."""
    return market_signals.price_regimes(_published_prices(spark, tables_dir), penalty=0.1)


def market_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days each market's price moves before or after all markets."""
    return market_signals.market_lead_lag(_published_prices(spark, tables_dir), max_lag=30, min_pairs=30)


def market_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a market's price or volume left the range of the days around."""
    return market_signals.market_outliers(market_days(
        read_table(spark, tables_dir, MARKET_PRICES), read_table(spark, tables_dir, MARKET_VOLUMES)), around=15, limit=3.0)


def revision_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price corrections of every market that were later taken back."""
    return find_reversals(read_table(spark, tables_dir, MARKET_PRICES), MARKET)


# Expected-result SQL (DuckDB dialect) for the jobs above; tests compare the two.

REVISION_REVERSALS_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS rn, lag(ref_price_tl_tcm) OVER w AS before FROM market_reference_prices
           WHERE ref_price_tl_tcm IS NOT NULL AND NOT isnan(ref_price_tl_tcm)
           WINDOW w AS (PARTITION BY market_id, gas_day ORDER BY created_dt ASC NULLS LAST, id)),
s AS (SELECT * FROM r WHERE ref_price_tl_tcm IS DISTINCT FROM before),
n AS (SELECT *, lead(ref_price_tl_tcm) OVER w AS after, lead(rn) OVER w AS next_rn, lead(created_dt) OVER w AS reversed_at
      FROM s WINDOW w AS (PARTITION BY market_id, gas_day ORDER BY rn))
SELECT market_id, gas_day, id, before, ref_price_tl_tcm, next_rn - rn, created_dt, reversed_at FROM n WHERE before = after
"""

_MARKET_MART_CTE = """
p AS (SELECT *, CASE WHEN ref_price_tl_tcm > 0 AND NOT isnan(ref_price_tl_tcm) THEN ref_price_tl_tcm END AS price,
             CAST(gas_day AT TIME ZONE 'Europe/Istanbul' AS DATE) AS day, CASE WHEN created_dt IS NULL THEN id END AS row_id
      FROM market_reference_prices),
l AS (SELECT day, list_sort(list(price))[(count(*) + 1) // 2] AS level FROM p WHERE price IS NOT NULL GROUP BY day),
bad AS (SELECT market_id, created_dt, row_id FROM p JOIN l ON p.day = l.day WHERE price IS NOT NULL
        GROUP BY market_id, created_dt, row_id HAVING list_sort(list(price / level))[(count(*) + 1) // 2] >= 10),
good AS (SELECT p.* FROM p LEFT JOIN bad b ON b.market_id = p.market_id AND b.created_dt IS NOT DISTINCT FROM p.created_dt
                AND b.row_id IS NOT DISTINCT FROM p.row_id WHERE b.market_id IS NULL),
pm AS (SELECT * FROM (SELECT * FROM good QUALIFY row_number() OVER (
                PARTITION BY market_id, gas_day ORDER BY created_dt DESC NULLS FIRST, id DESC) = 1)
       QUALIFY row_number() OVER (PARTITION BY market_id, day ORDER BY gas_day DESC) = 1),
vm AS (SELECT *, CAST(gas_day AT TIME ZONE 'Europe/Istanbul' AS DATE) AS day FROM (
                SELECT * FROM market_trade_volume QUALIFY row_number() OVER (
                PARTITION BY market_id, gas_day ORDER BY created_dt DESC NULLS FIRST, id DESC) = 1)
       QUALIFY row_number() OVER (PARTITION BY market_id, CAST(gas_day AT TIME ZONE 'Europe/Istanbul' AS DATE)
                                  ORDER BY gas_day DESC) = 1)"""


def _fixed(column: str) -> str:
    return f"CAST(CAST(CASE WHEN NOT isnan({column}) THEN {column} END AS VARCHAR) AS DECIMAL(38,10))"


# Without ts, the time of the build.
MARKET_MART_SQL = f"""
WITH {_MARKET_MART_CTE}
SELECT pm.market_id, pm.day, {_fixed("ref_price_eur_tcm")}, {_fixed("ref_price_tl_tcm")}, {_fixed("ref_price_usd_tcm")},
       {_fixed("trade_volume")}
FROM pm LEFT JOIN vm ON vm.market_id = pm.market_id AND vm.day = pm.day
"""
