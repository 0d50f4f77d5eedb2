"""Each job against its expected-result SQL, on the sample tables and the odd tables."""

import pytest

from gaslake.jobs import loads as L
from gaslake.jobs import markets as M
from gaslake.jobs import quality as Q
from gaslake.jobs import reports as R
from gaslake.jobs import runs as U
from gaslake.jobs import versions as V
from tests.helpers import assert_same_rows, duck_rows

CASES = {
    "daily_mart": (V.daily_mart, V.DAILY_MART_SQL),
    "daily_mart_latest": (V.daily_mart_latest, V.DAILY_MART_LATEST_SQL),
    "daily_mart_local_day": (V.daily_mart_local_day, V.DAILY_MART_LOCAL_DAY_SQL),
    "join_on_day": (V.join_on_day, V.JOIN_ON_DAY_SQL),
    "first_version": (V.first_version, V.FIRST_VERSION_SQL),
    "last_version": (V.last_version, V.LAST_VERSION_SQL),
    "version_rank": (V.version_rank, V.VERSION_RANK_SQL),
    "revision_history": (V.revision_history, V.REVISION_HISTORY_SQL),
    "raw_change_points": (V.raw_change_points, V.RAW_CHANGE_POINTS_SQL),
    "price_revision_audit": (V.price_revision_audit, V.PRICE_REVISION_AUDIT_SQL),
    "volume_revision_audit": (V.volume_revision_audit, V.VOLUME_REVISION_AUDIT_SQL),
    "gas_day_to_date": (V.gas_day_to_date, V.GAS_DAY_TO_DATE_SQL),
    "measures_to_decimal": (V.measures_to_decimal, V.MEASURES_TO_DECIMAL_SQL),
}


CASES.update({
    "latest_version_compact": (R.latest_version_compact, R.LATEST_VERSION_COMPACT_SQL),
    "monthly_trade_volume": (R.monthly_trade_volume, R.MONTHLY_TRADE_VOLUME_SQL),
    "daily_price_vs_volume": (R.daily_price_vs_volume, R.DAILY_PRICE_VS_VOLUME_SQL),
    "price_change_series": (R.price_change_series, R.PRICE_CHANGE_SERIES_SQL),
    "current_price_change": (R.current_price_change, R.CURRENT_PRICE_CHANGE_SQL),
    "price_jump_days": (R.price_jump_days, R.PRICE_JUMP_DAYS_SQL),
    "volume_rolling_sum": (R.volume_rolling_sum, R.VOLUME_ROLLING_SUM_SQL),
    "top_volume_days": (R.top_volume_days, R.TOP_VOLUME_DAYS_SQL),
    "month_over_month_volume": (R.month_over_month_volume, R.MONTH_OVER_MONTH_VOLUME_SQL),
    "mart_zero_measures": (R.mart_zero_measures, R.MART_ZERO_MEASURES_SQL),
    "mart_duplicate_check": (R.mart_duplicate_check, R.MART_DUPLICATE_CHECK_SQL),
    "mart_diff": (R.mart_diff, R.MART_DIFF_SQL),
})

CASES.update({
    "null_measure_report": (Q.null_measure_report, Q.NULL_MEASURE_REPORT_SQL),
    "unmatched_days": (Q.unmatched_days, Q.UNMATCHED_DAYS_SQL),
    "multi_instant_days": (Q.multi_instant_days, Q.MULTI_INSTANT_DAYS_SQL),
    "feed_coverage_gaps": (Q.feed_coverage_gaps, Q.FEED_COVERAGE_GAPS_SQL),
    "day_version_counts": (Q.day_version_counts, Q.DAY_VERSION_COUNTS_SQL),
    "load_batch_summary": (Q.load_batch_summary, Q.LOAD_BATCH_SUMMARY_SQL),
    "first_load_lag": (Q.first_load_lag, Q.FIRST_LOAD_LAG_SQL),
    "mart_reconcile": (Q.mart_reconcile, Q.MART_RECONCILE_SQL),
    "table_is_empty": (U.table_is_empty, U.TABLE_IS_EMPTY_SQL),
    "load_window": (U.load_window, U.LOAD_WINDOW_SQL),
    "load_window_slices": (U.load_window_slices, U.LOAD_WINDOW_SLICES_SQL),
    "run_interval_gaps": (U.run_interval_gaps, U.RUN_INTERVAL_GAPS_SQL),
    "response_dedup": (U.response_dedup, U.RESPONSE_DEDUP_SQL),
    "implied_fx_rates": (R.implied_fx_rates, R.IMPLIED_FX_RATES_SQL),
    "revision_settling": (V.revision_settling, V.REVISION_SETTLING_SQL),
    "polling_waste": (V.polling_waste, V.POLLING_WASTE_SQL),
    "response_quarantine": (U.response_quarantine, U.RESPONSE_QUARANTINE_SQL),
    "validate_records": (U.validate_records, U.VALIDATE_RECORDS_SQL),
    "price_records": (U.price_records, U.PRICE_RECORDS_SQL),
    "volume_records": (U.volume_records, U.VOLUME_RECORDS_SQL),
    "response_window_check": (U.response_window_check, U.RESPONSE_WINDOW_CHECK_SQL),
    "delimited_scan": (L.delimited_scan, L.DELIMITED_SCAN_SQL),
    "normalize_locale_numbers": (L.normalize_locale_numbers, L.NORMALIZE_LOCALE_NUMBERS_SQL),
    "delimited_reject_lines": (L.delimited_reject_lines, L.DELIMITED_REJECT_LINES_SQL),
    "delimited_ingest": (L.delimited_ingest, L.DELIMITED_INGEST_SQL),
    "normalize_dates": (L.normalize_dates, L.NORMALIZE_DATES_SQL),
    "mart_history": (R.mart_history, R.MART_HISTORY_SQL),
    "market_comparison": (R.market_comparison, R.MARKET_COMPARISON_SQL),
    "export_reconcile": (L.export_reconcile, L.EXPORT_RECONCILE_SQL),
    "price_moving_average": (R.price_moving_average, R.PRICE_MOVING_AVERAGE_SQL),
    "monthly_price_summary": (R.monthly_price_summary, R.MONTHLY_PRICE_SUMMARY_SQL),
    "price_volume_correlation": (R.price_volume_correlation, R.PRICE_VOLUME_CORRELATION_SQL),
    "price_volume_fit": (R.price_volume_fit, R.PRICE_VOLUME_FIT_SQL),
    "run_window_overlap": (U.run_window_overlap, U.RUN_WINDOW_OVERLAP_SQL),
    "price_as_known": (R.price_as_known, R.PRICE_AS_KNOWN_SQL),
    "revision_reversals": (M.revision_reversals, M.REVISION_REVERSALS_SQL),
    "market_mart": (lambda spark, tables: M.market_mart_publish(spark, tables).drop("ts"), M.MARKET_MART_SQL),
    "run_outcomes_by_month": (U.run_outcomes_by_month, U.RUN_OUTCOMES_BY_MONTH_SQL),
})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    tables = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables), duck_rows(tables, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segmented_numbering_matches_sql(spark, data_dir, scale):
    from gaslake.operators.versions import number_loads
    from gaslake.tables import RAW_PRICES, read_table

    tables = f"{data_dir}/{scale}"
    numbered = number_loads(read_table(spark, tables, RAW_PRICES))
    assert_same_rows(numbered.select("id", "gas_day", "created_dt", "rn"), duck_rows(tables, V.VERSION_RANK_SQL))
