"""Panel, grid, features, split and plan operators on small hand-built series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import explore, features, panel, plan, split
from tests.builders import sales_df, sales_rows

D0 = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def ramp(spark):
    return panel.latest_sales_rows(sales_df(spark, sales_rows("R", D0, list(range(1, 41)))))


def test_ramp_features(ramp):
    ft = features.feature_table(ramp).orderBy("date").collect()
    assert len(ft) == 10 and ft[0]["date"] == dt.date(2024, 1, 31)
    r = ft[0]
    assert [r[f"lag_{k}"] for k in (1, 2, 3, 7, 14)] == [30, 29, 28, 24, 17]
    assert [r[f"roll_mean_{n}"] for n in (7, 14, 30)] == [27, 23.5, 15.5]
    assert [round(r[f"roll_std_{n}"], 6) for n in (7, 14, 30)] == [2.160247, 4.1833, 8.803408]


def test_ramp_trend(ramp):
    t = [r["avg_units"] for r in explore.demand_trend(ramp).orderBy("date").collect()]
    assert t[:6] == [None] * 6 and t[6:] == [float(v) for v in range(4, 38)]


@pytest.mark.parametrize("n,n_test", [(1, 1), (13, 1), (14, 2), (100, 15), (700, 105)])
def test_holdout_counts(spark, n, n_test):
    rows = [("S", D0 + dt.timedelta(days=i)) for i in range(n)]
    df = split.holdout_flags(spark.createDataFrame(rows, "sku_id string, date date"))
    got = df.collect()
    tests = sorted(r["date"] for r in got if r["is_test"])
    trains = sorted(r["date"] for r in got if not r["is_test"])
    assert len(tests) == n_test and all(r["n_rows"] == n for r in got)
    assert not trains or trains[-1] < tests[0]


def test_null_rmse_row_gives_null_safety_without_fallback(spark):
    stats = spark.createDataFrame([("S", 10.0, 3.0)], "sku_id string, avg_units double, std_units double")
    errs = spark.createDataFrame([("S", None)], "sku_id string, rmse double")
    u = plan.demand_uncertainty(stats, errs).first()
    assert u["from_model"] is True and u["sigma"] is None
    assert plan.inventory_plan(stats, errs).first()["safety_stock_units"] is None


def test_panel_picks_latest_then_larger_units_then_smallest_category(spark):
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    d = dt.date(2024, 1, 1)
    rows = [
        (d, "A", "x", 5, t1), (d, "A", "y", 1, t2),                          # later row wins
        (d, "B", "x", None, t2), (d, "B", "y", 3, t2),                       # null units lowest
        (d, "C", "b", 3, t2), (d, "C", "a", 3, t2), (d, "C", None, 3, t2),   # smallest category, null last
        (d, "D", None, 3, t2), (d, "D", None, 3, t2),                        # exact copies
    ]
    got = {r["sku_id"]: (r["category"], r["units_sold"]) for r in panel.latest_sales_rows(sales_df(spark, rows)).collect()}
    assert got == {"A": ("y", 1), "B": ("y", 3), "C": ("a", 3), "D": (None, 3)}


def test_category_summary_over_sku_day_rows(spark):
    rows = sales_rows("A", D0, [10], "Toys") + sales_rows("B", D0, [30], "Toys") + sales_rows("C", D0, [5], "Toys ")
    r = {x["category"]: x for x in explore.category_summary(sales_df(spark, rows)).collect()}
    assert (r["Toys"]["avg_daily_units"], r["Toys"]["std_dev"], r["Toys"]["total_units_2yr"]) == (20.0, 14.1, 40)
    assert r["Toys "]["std_dev"] is None and r["Toys "]["total_units_2yr"] == 5
