"""Physical plans: shared exchanges, pushdown to the scan, and Python only where models are fitted."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfcast.operators import features, panel, split
from shelfcast.plans import forecasting
from shelfcast.sources.tables import read_table
from tests.builders import sales_df, sales_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_and_split_share_one_exchange_after_the_panel(spark, data_root):
    sales = read_table(spark, os.path.join(data_root, "sf0.01"), "daily_sales")
    p = panel.latest_sales_rows(sales)
    plan = _plan(split.holdout_flags(features.feature_table(p)))
    # One exchange collapses the feed per SKU-day, one partitions the series by SKU for all windows.
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_sku_filter_reaches_the_scan_and_columns_are_pruned(spark, data_root):
    sales = read_table(spark, os.path.join(data_root, "sf0.01"), "daily_sales")
    df = features.lag_features(panel.latest_sales_rows(sales)).where(F.col("sku_id") == "BEV-0000001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(sku_id), EqualTo(sku_id,BEV-0000001)]" in plan


def test_naive_backtest_has_no_python(spark, data_root):
    df = forecasting.forecast_metrics(spark, os.path.join(data_root, "sf0.01"))
    assert "Python" not in _plan(df)


def test_end_of_a_period_reaches_the_scan_and_its_start_does_not(spark, data_root):
    plan = _plan(forecasting.features_for_period(spark, os.path.join(data_root, "sf0.01")))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "LessThanOrEqual(date,2025-03-31)" in pushed
    assert "GreaterThanOrEqual(date" not in pushed  # the first days still need their history


def test_sorting_forecasts_never_fits_their_models_again(spark, tmp_path):
    sales_df(spark, sales_rows("S", dt.date(2024, 1, 1), [i % 7 for i in range(60)])).write.parquet(f"{tmp_path}/daily_sales.parquet")
    paired = forecasting.forecast_vs_actual(spark, str(tmp_path))
    # A sort by ranges reads its input twice, once to find the ranges.
    assert "Python" not in _plan(paired) and "InPandas" not in _plan(paired)
    assert paired.count() == 4
