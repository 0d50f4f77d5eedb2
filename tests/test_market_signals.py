"""Levels, unusual days and leads of many markets, each against a plain calculation."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from gaslake.jobs import markets as jobs
from gaslake.operators.market_signals import cut_into_levels, market_lead_lag, market_outliers, price_regimes


def best_cost(values, penalty):
    """Least cost over all cuts, trying every last part."""
    best = [0.0]
    for end in range(1, len(values) + 1):
        best.append(min(best[a] + penalty + sum((v - statistics.fmean(values[a:end])) ** 2 for v in values[a:end])
                        for a in range(end)))
    return best[-1]


def cost_of(values, starts, penalty):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(penalty + sum((v - statistics.fmean(p)) ** 2 for v in p) for p in parts)


def test_cuts_are_the_best_possible():
    rng = random.Random(51)
    for _ in range(60):
        level, values = 5.0, []
        for _ in range(rng.randrange(1, 45)):
            level += rng.choice([0, 0, 0, 0, rng.gauss(0, 1)])
            values.append(level + rng.gauss(0, 0.1))
        penalty = rng.choice([0.01, 0.1, 1.0])
        starts = cut_into_levels(np.array(values), penalty)
        assert starts[0] == 0 and starts == sorted(set(starts))
        assert math.isclose(cost_of(values, starts, penalty), best_cost(values, penalty), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regimes_cover_every_priced_day_of_the_mart(spark, data_dir, scale):
    mart = jobs.market_mart_publish(spark, f"{data_dir}/{scale}").where("ref_price_tl_tcm > 0")
    prices = defaultdict(dict)
    for row in mart.collect():
        prices[row["market_id"]][row["gas_day"]] = math.log(row["ref_price_tl_tcm"])
    found = defaultdict(list)
    for row in jobs.price_regimes(spark, f"{data_dir}/{scale}").collect():
        found[row["market_id"]].append(row)
    assert found.keys() == prices.keys()
    for market, rows in found.items():
        rows.sort(key=lambda r: r["start_day"])
        days, at, before = sorted(prices[market]), 0, None
        for row in rows:
            part = days[at:at + row["n_days"]]
            assert (row["start_day"], row["end_day"]) == (part[0], part[-1])
            level = math.exp(statistics.fmean(prices[market][d] for d in part))
            assert math.isclose(row["level"], level, rel_tol=1e-9)
            assert row["change_pct"] is None if before is None else math.isclose(
                row["change_pct"], (level / before - 1) * 100, rel_tol=1e-6, abs_tol=1e-9)
            at, before = at + row["n_days"], level
        assert at == len(days)


def test_scaled_prices_shift_on_the_same_days(spark):
    day = dt.date(2025, 1, 1)
    rows = [(m, day + dt.timedelta(i), scale * (100.0 if i < 20 else 150.0) * (1 + 0.01 * (i % 3)))
            for m, scale in ((1, 1.0), (2, 40.0)) for i in range(50)]
    table = spark.createDataFrame([*rows, (3, day, 0.0), (4, day, None)], "market_id long, gas_day date, ref_price_tl_tcm double")
    found = sorted((r["market_id"], r["start_day"], r["n_days"]) for r in price_regimes(table).collect())
    shift = day + dt.timedelta(20)
    assert found == [(1, day, 20), (1, shift, 30), (2, day, 20), (2, shift, 30)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outliers_against_plain_medians(spark, data_dir, scale):
    from gaslake.jobs.reports import market_comparison

    values = defaultdict(dict)
    for r in market_comparison(spark, f"{data_dir}/{scale}").collect():
        for measure in ("ref_price_tl_tcm", "trade_volume"):
            if r[measure] is not None:
                values[r["market_id"], measure][r["gas_day"]] = r[measure]
    expected = {}
    for (market, measure), days in values.items():
        for day, value in days.items():
            near = [days[d] for k in range(-15, 16) if (d := day + dt.timedelta(k)) in days]
            median = statistics.median(near)
            spread = 1.4826 * statistics.median(abs(v - median) for v in near)
            if abs(value - median) > 3 * spread:
                expected[market, day, measure] = (value, median, spread)
    found = {(r["market_id"], r["gas_day"], r["measure"]): (r["value"], r["median"], r["spread"])
             for r in jobs.market_outliers(spark, f"{data_dir}/{scale}").collect()}
    assert expected and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v, rel=1e-9) for k, v in expected.items())


def test_a_flat_market_has_every_other_value_as_outlier(spark):
    rows = [(1, dt.date(2025, 1, d), 5.0 if d != 9 else 5.5, None) for d in range(1, 20)]
    table = spark.createDataFrame(rows, "market_id long, gas_day date, ref_price_tl_tcm double, trade_volume double")
    assert [(r["gas_day"].day, r["spread"]) for r in market_outliers(table).collect()] == [(9, 0.0)]


def plain_lead_lag(prices, max_lag, min_pairs):
    changes = {m: {d: math.log(p / days[e]) for d, p in days.items() if (e := d - dt.timedelta(1)) in days}
               for m, days in prices.items()}
    of_day = defaultdict(list)
    for days in changes.values():
        for d, c in days.items():
            of_day[d].append(c)
    overall = {d: statistics.median(c) for d, c in of_day.items()}
    found = {}
    for market, days in changes.items():
        for lag in range(-max_lag, max_lag + 1):
            pairs = [(c, overall[e]) for d, c in days.items() if (e := d + dt.timedelta(lag)) in overall]
            ok = len(pairs) >= min_pairs and all(len(set(side)) > 1 for side in zip(*pairs))
            found[market, lag] = (len(pairs), np.corrcoef(*zip(*pairs))[0, 1] if ok else None)
    return found


def test_lead_lag_against_plain_correlation(spark, data_dir):
    tables = f"{data_dir}/odd"
    prices = defaultdict(dict)
    for r in jobs.market_mart_publish(spark, tables).where("ref_price_tl_tcm > 0").collect():
        prices[r["market_id"]][r["gas_day"]] = float(r["ref_price_tl_tcm"])
    expected = plain_lead_lag(prices, 30, 30)
    rows = jobs.market_lead_lag(spark, tables).collect()
    assert {(r["market_id"], r["lag"]) for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        n, correlation = expected[r["market_id"], r["lag"]]
        assert r["n_pairs"] == n
        assert r["correlation"] == (None if correlation is None else pytest.approx(correlation, abs=1e-9))
    assert all(sum(r["best"] for r in rows if r["market_id"] == m) <= 1 for m in prices)


def test_the_market_that_moves_first_has_a_positive_lag(spark):
    rng = random.Random(52)
    moves = [rng.gauss(0, 0.02) for _ in range(200)]
    rows = []
    for market, ahead in ((1, 3), (2, 0), (3, 0), (4, 0)):
        price = 100.0
        for i in range(150):
            price *= math.exp(moves[i + ahead])
            rows.append((market, dt.date(2025, 1, 1) + dt.timedelta(i), price))
    table = spark.createDataFrame(rows, "market_id long, gas_day date, ref_price_tl_tcm double")
    best = {r["market_id"]: r["lag"] for r in market_lead_lag(table, 5, 30).where("best").collect()}
    assert best == {1: 3, 2: 0, 3: 0, 4: 0}
