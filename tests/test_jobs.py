"""Jobs that write tables: ingestion, merges, backtest and the whole run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import forecast
from shelfcast.plans import forecasting, ordering, panel, planning
from shelfcast.sources import ingest
from shelfcast.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, run_sql


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="shelfcast-jobs-")


def test_ingest_daily_sales_rerun_replaces(spark, data_root, out_dir):
    d = os.path.join(data_root, "odd")
    first = ingest.ingest_daily_sales(spark, d, out_dir).count()
    again, report = ingest.ingest_daily_sales_files(spark, table_path(d, "daily_sales"), out_dir)
    assert again.count() == first
    assert_same_rows(again, run_sql(panel.SALES_PANEL_SQL, d), key=["sku_id", "date"])
    r = report.first()
    assert r["n_rows"] == read_table(spark, d, "daily_sales").count() and r["n_repeated_keys"] > 0


def test_ingest_order_lines_quarantines_missing_quantities(spark, data_root, out_dir):
    d = os.path.join(data_root, "odd")
    clean, quarantine = ingest.ingest_order_line_files(spark, table_path(d, "order_lines"), out_dir)
    assert_same_rows(clean, run_sql(ingest.INGEST_ORDER_LINES_SQL, d), key=["line_id"])
    assert quarantine.where(F.col("quantity").isNotNull()).count() == 0
    assert quarantine.count() > 0


def test_merge_is_idempotent_and_order_free(spark, data_root, out_dir):
    d = os.path.join(data_root, "odd")
    sales = read_table(spark, d, "daily_sales")
    early = sales.where(F.col("recorded_at") < F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))
    late = sales.where(F.col("recorded_at") >= F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))
    table = f"{out_dir}/panel"
    ingest.write_sales_panel(early, table)
    ingest.merge_sales_batch(spark, table, late, f"{out_dir}/m1")
    once = ingest.read_partitioned(spark, table, ingest.PANEL_SCHEMA).collect()
    again = ingest.merge_sales_batch(spark, table, late, f"{out_dir}/m2")
    assert again.where("changed").count() == 0
    twice = ingest.read_partitioned(spark, table, ingest.PANEL_SCHEMA).collect()
    assert sorted(once) == sorted(twice)
    # Merging the newest rows first and the older ones after gives the same table.
    table2 = f"{out_dir}/panel2"
    ingest.write_sales_panel(late, table2)
    ingest.merge_sales_batch(spark, table2, early, f"{out_dir}/m3")
    other = ingest.read_partitioned(spark, table2, ingest.PANEL_SCHEMA).collect()
    assert sorted(other) == sorted(once)


def test_backtest_job_rows_and_laws(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.001")
    m = forecasting.backtest_job(spark, d, out_dir).collect()
    naive = {r["sku_id"]: r for r in forecasting.forecast_metrics(spark, d).collect()}
    by_sku = {}
    for r in m:
        by_sku.setdefault(r["sku_id"], []).append(r["model"])
    assert set(by_sku) == set(naive)
    for sku, models in by_sku.items():
        assert models[0] == forecast.NAIVE and models[1:] in ([], [forecast.FOREST, forecast.BOOSTING])
    for r in m:
        if r["model"] == forecast.NAIVE:
            assert (r["mae"], r["rmse"], r["mape_pct"]) == (naive[r["sku_id"]]["mae"], naive[r["sku_id"]]["rmse"], naive[r["sku_id"]]["mape_pct"])
        else:
            assert r["rmse"] >= r["mae"]
    assert [r["sku_id"] for r in m] == sorted(r["sku_id"] for r in m)
    preds = spark.read.parquet(f"{out_dir}/predictions")
    forest = preds.where(F.col("model") == forecast.FOREST)
    frame = forecasting.backtest_frame(panel.sales_panel(spark, d)).where(~F.col("is_test"))
    rng = frame.groupBy("sku_id").agg(F.min("units_sold").alias("lo"), F.max("units_sold").alias("hi"))
    assert forest.join(rng, "sku_id").where((F.col("predicted") < F.col("lo")) | (F.col("predicted") > F.col("hi"))).count() == 0


def test_plan_from_backtest_model_fits_only_the_chosen_model(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.001")
    plan = forecasting.plan_from_backtest_model(spark, d, model=forecast.BOOSTING, out_dir=out_dir)
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    assert {r["model"] for r in predictions.select("model").distinct().collect()} == {forecast.BOOSTING}
    stats = spark.read.parquet(f"{out_dir}/sales_panel").select("sku_id").distinct()
    assert sorted(r["sku_id"] for r in plan.collect()) == sorted(r["sku_id"] for r in stats.collect())
    scored = predictions.groupBy("sku_id").agg(
        F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("rmse")
    )
    for row in plan.join(scored, "sku_id").collect():
        # The plan rounds to 1 decimal the RMSE that the metrics rounded to 2.
        assert abs(row["forecast_rmse"] - row["rmse"]) <= 0.0551


def test_plan_from_backtest_model_rejects_unknown_models(spark, data_root):
    with pytest.raises(ValueError):
        forecasting.plan_from_backtest_model(spark, os.path.join(data_root, "sf0.001"), model="Prophet")


def test_forecast_vs_actual_pairs_every_tree_test_day_with_its_units(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = forecasting.forecast_vs_actual(spark, d)
    rows = got.collect()
    assert got.columns == ["sku_id", "date", "actual", "predicted"] and rows == sorted(rows, key=lambda r: (r["sku_id"], r["date"]))
    frame = forecasting.backtest_frame(panel.sales_panel(spark, d))
    trained = {r[0] for r in frame.where("not is_test").select("sku_id").distinct().collect()}
    units = {(r[0], r[1]): float(r[2]) for r in frame.where("is_test").select("sku_id", "date", "units_sold").collect() if r[0] in trained}
    assert {(r["sku_id"], r["date"]): r["actual"] for r in rows} == units
    assert all(r["predicted"] is not None for r in rows)


def test_reports_name_what_was_collapsed_or_cannot_be_checked(spark, data_root, out_dir):
    d = os.path.join(data_root, "odd")
    planning.load_reported_errors(spark, d, out_dir)
    assert_same_rows(spark.read.parquet(f"{out_dir}/repeated_errors"), run_sql(planning.REPORTED_ERROR_REPEATS_SQL, d), key=["sku_id", "model"])

    planning.inventory_plan_job(spark, d, out_dir)
    latest = "SELECT *, max(reported_at) OVER (PARTITION BY sku_id, model) AS last FROM reported_errors"
    conflicts = run_sql(f"SELECT sku_id, model FROM ({latest}) WHERE reported_at = last GROUP BY ALL HAVING count(DISTINCT (mae, rmse, mape_pct)) > 1", d)
    written = spark.read.parquet(f"{out_dir}/error_conflicts").select("sku_id", "model").collect()
    assert sorted(map(tuple, written)) == sorted(conflicts.itertuples(index=False, name=None))

    ordering.orders_due(spark, d, out_dir)
    levels = {r["sku_id"]: r["reorder_point_units"] for r in spark.read.parquet(f"{out_dir}/plan/inventory_plan").collect()}
    counted = {r[0] for r in read_table(spark, d, "stock_counts").where("on_hand is not null").select("sku_id").distinct().collect()}
    lacking = {(s, s not in counted, v is None or v != v) for s, v in levels.items() if s not in counted or v is None or v != v}
    assert {tuple(r) for r in spark.read.parquet(f"{out_dir}/unchecked_skus").collect()} == lacking
