"""Results do not depend on the session time zone: dates are computed in explicit zones."""

import pytest

from gaslake.jobs import loads, quality, reports, runs, versions

JOBS = [versions.daily_mart, versions.daily_mart_local_day, versions.gas_day_to_date, versions.join_on_day,
        quality.null_measure_report, quality.feed_coverage_gaps, reports.monthly_trade_volume,
        runs.load_window, runs.load_window_slices, runs.run_interval_gaps, runs.response_window_check,
        loads.normalize_dates]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_zone(spark, data_dir, job):
    tables = f"{data_dir}/sf0.01"
    in_utc = sorted(map(tuple, job(spark, tables).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = sorted(map(tuple, job(spark, tables).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
