"""Hand-worked cases: small made-up tables with revisions, nulls and gaps."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gaslake.functions.days import MARKET_ZONE, calendar_date, iso_utc_seconds
from gaslake.functions.decimals import to_mart_decimal
from gaslake.operators import mart, runs, versions
from gaslake.tables import RAW_PRICES, RAW_VOLUMES, SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


# Made-up price loads: p2 revises p1, p3 is a first load of nulls, p6 has no volume.
PRICES = [
    ("2025-01-30T00:00:00Z", 380, 14000, 400, 11.0, "p1", "2025-02-01T09:00:00Z"),
    ("2025-01-30T00:00:00Z", 381, 14050, 401, 11.1, "p2", "2025-02-02T09:00:00Z"),
    ("2025-01-31T00:00:00Z", None, None, None, None, "p3", "2025-02-01T09:00:00Z"),
    ("2025-01-31T00:00:00Z", 385, 14200, 405, 11.2, "p4", "2025-02-02T09:00:00Z"),
    ("2025-02-01T00:00:00Z", 390, 14400, 410, 11.3, "p5", "2025-02-02T09:00:00Z"),
    ("2025-02-02T00:00:00Z", 392, 14500, 412, 11.4, "p6", "2025-02-03T09:00:00Z"),
    ("2025-02-03T00:00:00Z", 388, 14300, 408, 11.25, "p7", "2025-02-04T09:00:00Z"),
]
# Made-up volume loads: v2 revises v1, v4 is null, v6 has no price.
VOLUMES = [
    ("2025-01-30T00:00:00Z", 1000, "v1", "2025-02-01T09:00:00Z"),
    ("2025-01-30T00:00:00Z", 1100, "v2", "2025-02-02T09:00:00Z"),
    ("2025-01-31T00:00:00Z", 2000, "v3", "2025-02-01T09:00:00Z"),
    ("2025-02-01T00:00:00Z", None, "v4", "2025-02-02T09:00:00Z"),
    ("2025-02-03T00:00:00Z", 500, "v5", "2025-02-04T09:00:00Z"),
    ("2025-02-04T00:00:00Z", 700, "v6", "2025-02-05T09:00:00Z"),
]


def _f(v):
    return None if v is None else float(v)


def prices_df(spark, rows=PRICES):
    data = [(ts(g), _f(a), _f(b), _f(c), _f(d), i, ts(c_) if c_ else None) for g, a, b, c, d, i, c_ in rows]
    return spark.createDataFrame(data, SCHEMAS[RAW_PRICES])


def volumes_df(spark, rows=VOLUMES):
    data = [(ts(g), _f(v), i, ts(c) if c else None) for g, v, i, c in rows]
    return spark.createDataFrame(data, SCHEMAS[RAW_VOLUMES])


def rows_of(df):
    out = []
    for r in df.orderBy("gas_day").collect():
        out.append(tuple(None if v is None else (v.normalize() if isinstance(v, Decimal) else v) for v in r))
    return out


def D(x):
    return None if x is None else Decimal(str(x)).normalize()


def test_first_version_inner_mart(spark):
    got = rows_of(mart.build_daily_mart(prices_df(spark), volumes_df(spark)))
    assert got == [
        (dt.date(2025, 1, 30), D(380), D(14000), D(400), D(1000)),
        (dt.date(2025, 1, 31), None, None, None, D(2000)),
        (dt.date(2025, 2, 1), D(390), D(14400), D(410), None),
        (dt.date(2025, 2, 3), D(388), D(14300), D(408), D(500)),
    ]


def test_last_version_left_mart(spark):
    got = rows_of(mart.build_daily_mart(prices_df(spark), volumes_df(spark), keep="last", how="left"))
    assert got == [
        (dt.date(2025, 1, 30), D(381), D(14050), D(401), D(1100)),
        (dt.date(2025, 1, 31), D(385), D(14200), D(405), D(2000)),
        (dt.date(2025, 2, 1), D(390), D(14400), D(410), None),
        (dt.date(2025, 2, 2), D(392), D(14500), D(412), None),
        (dt.date(2025, 2, 3), D(388), D(14300), D(408), D(500)),
    ]


def _mart_rows(spark, built):
    return built.withColumn("ts", F.lit(dt.datetime(2025, 2, 5, 9)).cast("timestamp"))


def test_two_instants_on_one_date_keep_the_later(spark):
    prices = prices_df(spark, [
        ("2025-03-01T00:00:00Z", 1, 10, 1, 1, "a", "2025-03-02T09:00:00Z"),
        ("2025-03-01T06:00:00Z", 2, 20, 2, 2, "b", "2025-03-02T09:00:00Z"),
    ])
    volumes = volumes_df(spark, [("2025-03-01T00:00:00Z", 5, "v", "2025-03-02T09:00:00Z")])
    assert mart.join_on_day(prices, volumes).count() == 2
    got = rows_of(mart.build_daily_mart(prices, volumes))
    assert got == [(dt.date(2025, 3, 1), D(2), D(20), D(2), D(5))]


def test_ties_on_load_time_break_by_id(spark):
    prices = prices_df(spark, [
        ("2025-03-01T00:00:00Z", 2, 2, 2, 2, "b", "2025-03-02T09:00:00Z"),
        ("2025-03-01T00:00:00Z", 1, 1, 1, 1, "a", "2025-03-02T09:00:00Z"),
        ("2025-03-01T00:00:00Z", 3, 3, 3, 3, "c", None),
    ])
    assert versions.first_version(prices).collect()[0].id == "a"
    assert versions.last_version(prices).collect()[0].id == "c"
    ranks = {r.id: r.rn for r in versions.version_rank(prices).collect()}
    assert ranks == {"a": 1, "b": 2, "c": 3}


def test_numbering_crosses_segments(spark):
    # Made-up loads of one instant spread over several hours and no load time,
    # so the per-load numbering must join segment offsets correctly.
    rows = [("2025-03-01T00:00:00Z", float(k % 3), 1, 1, 1, f"id{k:03d}", f"2025-03-0{1 + k // 40}T{k % 24:02d}:00:00Z")
            for k in range(120)]
    rows += [("2025-03-01T00:00:00Z", None, 1, 1, 1, f"z{k}", None) for k in range(5)]
    prices = prices_df(spark, rows)
    numbered = versions.number_loads(prices, ["ref_price_eur_tcm"]).orderBy("rn").collect()
    assert [r.rn for r in numbered] == list(range(1, 126))
    order = sorted(rows, key=lambda r: (r[6] is None, r[6] or "", r[5]))
    assert [r.id for r in numbered] == [r[5] for r in order]
    assert numbered[0].prev_ref_price_eur_tcm is None
    assert all(numbered[i].prev_ref_price_eur_tcm == numbered[i - 1].ref_price_eur_tcm for i in range(1, 125))


def test_calendar_dates_in_two_zones(spark):
    df = spark.createDataFrame([(ts("2025-03-01T00:00:00+03:00"),)], "t timestamp")
    r = df.select(calendar_date("t").alias("u"), calendar_date("t", MARKET_ZONE).alias("l")).collect()[0]
    assert (r.u, r.l) == (dt.date(2025, 2, 28), dt.date(2025, 3, 1))


def test_decimal_rounding_and_nan(spark):
    df = spark.createDataFrame([(1.23456789016,), (float("nan"),), (None,), (0.0,)], "x double")
    got = [r[0] for r in df.select(to_mart_decimal("x")).collect()]
    assert got == [Decimal("1.2345678902"), None, None, Decimal("0E-10")]


def test_load_window_bounds(spark):
    runs_df = spark.createDataFrame(
        [(1, ts("2025-03-01T09:00:00.9Z"), ts("2025-03-02T09:00:00Z"))],
        "run_id long, data_interval_start timestamp, data_interval_end timestamp")
    empty = spark.createDataFrame([], "x int")
    full = spark.createDataFrame([(1,)], "x int")
    back = runs.load_window(runs_df, {"prices": empty}, force_backfill=False).collect()[0]
    assert back.start_date == "2024-03-06T09:00:00+00:00" and back.backfill
    inc = runs.load_window(runs_df, {"prices": full}, force_backfill=False).collect()[0]
    assert inc.start_date == "2025-03-01T09:00:00+00:00" and not inc.backfill
    assert inc.end_date == "2025-03-02T09:00:00+00:00"
    one = spark.createDataFrame([(ts("1999-12-31T23:59:59.999999Z"),)], "t timestamp")
    assert one.select(iso_utc_seconds(F.col("t"))).collect()[0][0] == "1999-12-31T23:59:59+00:00"


def test_load_window_slices_cover_each_day_once(spark):
    runs_df = spark.createDataFrame(
        [(7, ts("2025-03-01T09:00:00Z"), ts("2025-03-02T09:00:00Z"))],
        "run_id long, data_interval_start timestamp, data_interval_end timestamp")
    slices = runs.load_window_slices(runs_df).orderBy("slice_no").collect()
    days = []
    for s in slices:
        d = s.first_day
        while d <= s.last_day:
            days.append(d)
            d += dt.timedelta(days=1)
    assert days[0] == dt.date(2025, 3, 1) - dt.timedelta(days=360) and days[-1] == dt.date(2025, 3, 2)
    assert len(days) == len(set(days)) == 362
    assert all((s.last_day - s.first_day).days == 30 for s in slices[:-1])


def test_sql_over_registered_views(spark, data_dir):
    from gaslake.tables import register_views

    register_views(spark, f"{data_dir}/sf0.01", ["gas_trade_volume"])
    n = spark.sql("SELECT count(DISTINCT gas_day) AS n FROM gas_trade_volume").collect()[0].n
    assert n == versions.first_version(spark.table("gas_trade_volume")).count()
