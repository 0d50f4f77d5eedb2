"""Physical plans: top-1 reductions run before the shuffle, and nothing runs in Python."""

import io
from contextlib import redirect_stdout

from gaslake.jobs import runs, versions

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_mart_reduces_versions_before_the_shuffle(spark, data_dir):
    plan = plan_of(versions.daily_mart(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan and ", Partial" in plan
    assert not any(op in plan for op in PYTHON_OPERATORS)
    scan = plan[plan.index("Scan parquet"):]
    assert "ref_price_usd_mmbtu" not in scan.split("ReadSchema:")[1].splitlines()[0]


def test_validation_stays_in_the_jvm(spark, data_dir):
    plan = plan_of(runs.validate_records(spark, f"{data_dir}/sf0.01"))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_load_numbering_shuffles_on_slices_not_on_the_instant_alone(spark, data_dir):
    from gaslake.operators.versions import number_loads
    from gaslake.tables import RAW_PRICES, read_table

    plan = plan_of(number_loads(read_table(spark, f"{data_dir}/sf0.01", RAW_PRICES)))
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any("_slice" in line for line in exchanges)


def test_unusual_days_sort_each_neighbourhood_once(spark, data_dir):
    from gaslake.jobs import markets

    plan = plan_of(markets.market_outliers(spark, f"{data_dir}/sf0.01"))
    # Once for the median, once for the differences from it.
    assert plan.count("sort_array(") + plan.count("array_sort(") == 2
