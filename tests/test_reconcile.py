"""Forecasts of all levels add up, and change as little as possible."""

from __future__ import annotations

import os

import numpy as np
import pytest
from shelfcast.plans import forecasting
from shelfcast.sources import schemas
CATEGORIES = {"a": "X", "b": "X", "c": "X", "d": "Y", "e": "Z"}


def test_no_sales_give_no_forecasts(spark, tmp_path):
    for name in ("daily_sales", "products"):
        spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert forecasting.forecast_ahead(spark, str(tmp_path)).collect() == []
    assert forecasting.reconciled_forecasts(spark, str(tmp_path)).collect() == []
