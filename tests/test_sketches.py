"""Approximate reports against exact values and their error bounds."""

from collections import Counter, defaultdict

from gaslake.jobs import quality
from gaslake.operators.versions import number_loads
from gaslake.tables import RAW_PRICES, RAW_VOLUMES, read_table


def by_month(spark, tables, name):
    months = defaultdict(list)
    for r in read_table(spark, tables, name).collect():
        months[r.gas_day.date().replace(day=1)].append(r)
    return months


def test_quantiles_are_near_the_exact_rank(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    months = by_month(spark, tables, RAW_PRICES)
    found = quality.approx_price_quantiles(spark, tables).collect()
    assert len(found) > 12
    for r in found:
        values = sorted(x.ref_price_tl_tcm for x in months[r.month] if x.ref_price_tl_tcm is not None)
        assert r.n == len(values)
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below - 0.01 * len(values) - 1 <= share * len(values) <= upto + 0.01 * len(values) + 1


def test_distinct_counts_are_within_their_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    months = {"price": by_month(spark, tables, RAW_PRICES), "volume": by_month(spark, tables, RAW_VOLUMES)}
    found = quality.approx_distinct_loads(spark, tables).collect()
    for r in found:
        rows = months["price" if "price" in r.feed else "volume"][r.month]
        assert r.n_rows == len(rows)
        for value, exact in ((r.approx_loads, len({x.created_dt for x in rows if x.created_dt})),
                             (r.approx_instants, len({x.gas_day for x in rows}))):
            assert abs(value - exact) <= max(2, 0.05 * exact)


def test_hot_days_hold_their_share(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = [r.gas_day for r in read_table(spark, tables, RAW_PRICES).collect()]
    hot = {day: n for day, n in Counter(rows).items() if n >= 0.01 * len(rows)}
    found = {r.gas_day: r.approx_rows for r in quality.approx_hot_days(spark, tables).collect() if "price" in r.feed}
    assert found == hot and hot


def test_one_polled_instant_does_not_fill_a_slice_alone(spark, data_dir):
    """A third of the rows share an instant; numbering still spreads them over the tasks."""
    rows = read_table(spark, f"{data_dir}/sf0.01", RAW_PRICES)
    hot = rows.limit(1).selectExpr("gas_day as hot").first().hot
    third = spark.range(rows.count() // 2).selectExpr(
        f"timestamp'{hot}' as gas_day", "1D as ref_price_eur_tcm", "1D as ref_price_tl_tcm", "1D as ref_price_usd_tcm",
        "1D as ref_price_usd_mmbtu", "cast(id as string) as id", "timestamp_seconds(1700000000 + id) as created_dt")
    both = rows.unionByName(third)
    numbered = number_loads(both)
    sizes = [r["count"] for r in numbered.groupBy("gas_day").count().collect()]
    assert max(sizes) > sum(sizes) / 3
    assert numbered.groupBy("gas_day").agg({"rn": "max"}).where("gas_day = timestamp'%s'" % hot).first()[1] == max(sizes)
    from gaslake.operators.positions import sliced
    from gaslake.operators.versions import load_order
    slices = [r["count"] for r in sliced(both, ["gas_day", *load_order()]).groupBy("_slice").count().collect()]
    assert max(slices) < 3 * sum(slices) / len(slices)
