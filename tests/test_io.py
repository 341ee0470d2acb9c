"""Readers and writers: declared schemas, CSV and Parquet round trips, failing on bad dates."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shelfcast.sources import tables
from tests.builders import sales_df, sales_rows


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shelfcast-io-")


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_sales_round_trip(spark, scratch, fmt):
    rows = sales_rows("S", dt.date(2024, 1, 1), [1, None, 3], "Home & Kitchen ") + sales_rows("T", dt.date(2024, 2, 29), [0], None)
    df = sales_df(spark, rows)
    path = os.path.join(scratch, f"sales.{fmt}")
    tables.write_sales(df, path, fmt)
    back = tables.read_sales(spark, path, fmt)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_metrics_csv_uses_published_headers(spark, scratch):
    m = spark.createDataFrame([("S", "RandomForest", 1.25, 2.5, None)], "sku_id string, model string, mae double, rmse double, mape_pct double")
    path = os.path.join(scratch, "metrics.csv")
    tables.write_metrics(m, path, "csv")
    header = spark.read.text(path).first()["value"]
    assert header == "sku_id,model,MAE,RMSE,MAPE_%"
    assert tables.read_metrics(spark, path, "csv").collect() == m.collect()


def test_plan_round_trip(spark, scratch):
    plan = spark.createDataFrame([("S", 175.9, 64.7, 238.0, 1117.0, 896.0, 0.95, 5)], tables.schemas.PLAN)
    path = os.path.join(scratch, "plan.csv")
    tables.write_plan(plan, path, "csv", single_file=True)
    assert tables.read_plan(spark, path, "csv").collect() == plan.collect()


def test_unparseable_date_fails(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        # Made-up feed with one corrupted date, for the test.
        f.write("date,sku_id,category,units_sold,recorded_at\n2024-01-01,S,C,1,2024-01-02 00:00:00\n2024-13-45,S,C,2,2024-01-02 00:00:00\n")
    with pytest.raises(Exception):
        tables.read_sales(spark, path, "csv").collect()
