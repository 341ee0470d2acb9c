"""CSV exports of the sales panel, model errors and plan, read back with their declared schemas.

CSV with a header row is the interchange format of the published metrics and
plan files (``MAE, RMSE, MAPE_%`` headers for errors). Each query writes a
whole table as CSV under a run folder and returns what reading it back
gives, so a round trip that loses a value, a null or a type shows up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import plan
from shelfcast.plans.panel import sales_panel
from shelfcast.plans.planning import INVENTORY_PLAN_SQL, inventory_plan_job
from shelfcast.session import run_dir
from shelfcast.sources import tables


def sales_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales panel written as CSV and read back."""
    path = f"{run_dir(spark, 'sales-csv')}/sales_panel.csv"
    tables.write_sales(sales_panel(spark, data_dir), path, "csv")
    return tables.read_sales(spark, path, "csv").select("sku_id", "date", "category", "units_sold", "recorded_at")


def metrics_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current saved model errors written as a metrics CSV and read back."""
    path = f"{run_dir(spark, 'metrics-csv')}/metrics.csv"
    current = plan.latest_errors(tables.read_table(spark, data_dir, "reported_errors"))
    tables.write_metrics(current, path, "csv")
    return tables.read_metrics(spark, path, "csv")


def plan_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory plan written as CSV and read back."""
    path = f"{run_dir(spark, 'plan-csv')}/inventory_plan.csv"
    tables.write_plan(inventory_plan_job(spark, data_dir), path, "csv")
    return tables.read_plan(spark, path, "csv")


# Reference SQL (DuckDB): a round trip returns exactly its input.

SALES_CSV_ROUNDTRIP_SQL = """SELECT sku_id, date, category, units_sold, recorded_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sku_id, date
        ORDER BY recorded_at DESC, units_sold DESC NULLS LAST, category ASC NULLS LAST) AS rn
    FROM daily_sales)
WHERE rn = 1"""

METRICS_CSV_ROUNDTRIP_SQL = """SELECT sku_id, model, mae, rmse, mape_pct
FROM (SELECT *, row_number() OVER (
          PARTITION BY sku_id, model
          ORDER BY reported_at DESC, rmse DESC NULLS LAST, mae DESC NULLS LAST, mape_pct DESC NULLS LAST) AS rn
      FROM reported_errors)
WHERE rn = 1"""

PLAN_CSV_ROUNDTRIP_SQL = INVENTORY_PLAN_SQL
