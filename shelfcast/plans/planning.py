"""Planning queries: saved model errors, demand uncertainty, stock formulas and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.policy import Policy
from shelfcast.operators import explore, metrics, outside, plan
from shelfcast.operators.forecast import NAIVE
from shelfcast.plans.panel import PANEL_CTE, sales_panel
from shelfcast.session import run_dir
from shelfcast.sources.tables import read_table, write_and_read, write_plan, write_table

OUTSIDE_PLAN_MODEL = "vendor_ml"


def _current_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.latest_errors(read_table(spark, data_dir, "reported_errors"))


def load_reported_errors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current error row per (sku_id, model) of the saved errors.

    Pairs with more than one row are written to ``repeated_errors`` under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "reported-errors")
    write_table(reported_error_repeats(spark, data_dir), f"{out_dir}/repeated_errors")
    return _current_errors(spark, data_dir)


def reported_error_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sku_id, model) pairs that were reported more than once."""
    return plan.repeated_error_keys(read_table(spark, data_dir, "reported_errors"))


def model_errors_for(spark: SparkSession, data_dir: str, model: str = plan.PLAN_MODEL) -> DataFrame:
    return plan.model_errors_for(_current_errors(spark, data_dir), model)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """On how many SKUs each model's saved errors are smaller than the naive baseline's."""
    return metrics.compare_with_baseline(_current_errors(spark, data_dir), NAIVE)


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.demand_stats(sales_panel(spark, data_dir))


def demand_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    u = plan.demand_uncertainty(_stats(spark, data_dir), model_errors_for(spark, data_dir))
    return u.select("sku_id", "sigma", "from_model")


def _quantities(spark: SparkSession, data_dir: str, policy: Policy = Policy()) -> DataFrame:
    u = plan.demand_uncertainty(_stats(spark, data_dir), model_errors_for(spark, data_dir))
    return plan.plan_quantities(u, policy)


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quantities(spark, data_dir).select("sku_id", "sigma", "safety_stock")


def reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quantities(spark, data_dir).select("sku_id", "avg_units", "safety_stock", "reorder_point")


def eoq(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.plan_quantities(
        _stats(spark, data_dir).withColumn("sigma", F.lit(None).cast("double"))
    ).select("sku_id", "annual_demand", "eoq")


def inventory_plan_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, policy: Policy = Policy()
) -> DataFrame:
    """Plan from the saved RandomForest errors; writes the plan ordered by SKU and returns it.

    Where the latest error rows of a (sku_id, model) disagree, the plan takes the
    largest error, and the pair is written to ``error_conflicts`` under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "plan")
    errors = read_table(spark, data_dir, "reported_errors")
    write_table(plan.conflicting_errors(errors), f"{out_dir}/error_conflicts")
    current = plan.latest_errors(errors)
    result = plan.inventory_plan(_stats(spark, data_dir), plan.model_errors_for(current, plan.PLAN_MODEL), policy)
    path = f"{out_dir}/inventory_plan"
    write_plan(result.orderBy("sku_id"), path)
    return spark.read.parquet(path).orderBy("sku_id")


def outside_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return outside.outside_vs_actual(read_table(spark, data_dir, "outside_forecasts"), sales_panel(spark, data_dir))


def outside_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return outside.outside_metrics(outside_forecast_vs_actual(spark, data_dir))


def plan_from_outside_forecasts(
    spark: SparkSession, data_dir: str, model: str = OUTSIDE_PLAN_MODEL, policy: Policy = Policy()
) -> DataFrame:
    """Plan whose demand uncertainty is an outside forecaster's measured RMSE.

    The panel feeds both the demand statistics and the forecast pairing, so
    it is written once under a run folder.
    """
    series = write_and_read(sales_panel(spark, data_dir), f"{run_dir(spark, 'outside-plan')}/sales_panel")
    pairs = outside.outside_vs_actual(read_table(spark, data_dir, "outside_forecasts"), series)
    scored = outside.outside_metrics(pairs).where(F.col("model") == F.lit(model))
    return plan.inventory_plan(explore.demand_stats(series), scored.select("sku_id", "rmse"), policy)


# Reference SQL (DuckDB) of the planning queries.

LATEST_ERRORS_CTE = """current_errors AS (
    SELECT sku_id, model, mae, rmse, mape_pct, reported_at
    FROM (SELECT *, row_number() OVER (
              PARTITION BY sku_id, model
              ORDER BY reported_at DESC, rmse DESC NULLS LAST, mae DESC NULLS LAST, mape_pct DESC NULLS LAST) AS rn
          FROM reported_errors)
    WHERE rn = 1)"""

STATS_CTE = """stats AS (
    SELECT sku_id, avg(units_sold) AS avg_units, CASE WHEN count(units_sold) >= 2 THEN sqrt(CAST(count(units_sold) * sum(units_sold * units_sold) - sum(units_sold) * sum(units_sold) AS DOUBLE) / CAST(count(units_sold) * (count(units_sold) - 1) AS DOUBLE)) END AS std_units
    FROM series GROUP BY sku_id)"""

# Plan from ``stats`` and a relation ``model_rmse(sku_id, rmse)``.
PLAN_CTE = """uncertainty AS (
    SELECT s.sku_id, s.avg_units, s.std_units, m.sku_id IS NOT NULL AS from_model,
           CASE WHEN m.sku_id IS NOT NULL THEN m.rmse ELSE s.std_units END AS sigma
    FROM stats s LEFT JOIN model_rmse m ON m.sku_id = s.sku_id),
quantities AS (
    SELECT *, CAST(1.6448536269514715 AS DOUBLE) * sigma * sqrt(CAST(5 AS DOUBLE)) AS safety_stock,
           avg_units * CAST(365 AS DOUBLE) AS annual_demand
    FROM uncertainty),
plan AS (
    SELECT sku_id,
           round_even(avg_units * 10, 0) / 10 AS avg_daily_demand,
           round_even(sigma * 10, 0) / 10 AS forecast_rmse,
           round_even(safety_stock, 0) AS safety_stock_units,
           round_even(avg_units * CAST(5 AS DOUBLE) + safety_stock, 0) AS reorder_point_units,
           round_even(CASE WHEN annual_demand >= 0 THEN sqrt(CAST(2 AS DOUBLE) * annual_demand * CAST(50 AS DOUBLE) / CAST(8 AS DOUBLE)) END, 0)
               AS economic_order_qty_units,
           CAST(0.95 AS DOUBLE) AS service_level_target,
           CAST(5 AS INTEGER) AS lead_time_days
    FROM quantities)"""

PANEL_PLAN_PREFIX = f"""WITH {PANEL_CTE},
series AS (SELECT * FROM panel),
{STATS_CTE},
{LATEST_ERRORS_CTE},
model_rmse AS (SELECT sku_id, rmse FROM current_errors WHERE model = 'RandomForest'),
{PLAN_CTE}
"""

LOAD_REPORTED_ERRORS_SQL = f"WITH {LATEST_ERRORS_CTE} SELECT * FROM current_errors"

MODEL_COMPARISON_SQL = f"""WITH {LATEST_ERRORS_CTE},
clean AS (
    SELECT sku_id, model, CASE WHEN NOT isnan(mae) THEN mae END AS mae, CASE WHEN NOT isnan(rmse) THEN rmse END AS rmse,
           CASE WHEN NOT isnan(mape_pct) THEN mape_pct END AS mape
    FROM current_errors)
SELECT m.model, count(*) AS n_skus,
       count(*) FILTER (m.mae IS NOT NULL AND b.mae IS NOT NULL) AS mae_compared, count(*) FILTER (m.mae < b.mae) AS mae_better,
       count(*) FILTER (m.rmse IS NOT NULL AND b.rmse IS NOT NULL) AS rmse_compared, count(*) FILTER (m.rmse < b.rmse) AS rmse_better,
       count(*) FILTER (m.mape IS NOT NULL AND b.mape IS NOT NULL) AS mape_compared, count(*) FILTER (m.mape < b.mape) AS mape_better
FROM clean m LEFT JOIN clean b ON b.sku_id = m.sku_id AND b.model = 'Naive Baseline'
WHERE m.model <> 'Naive Baseline' GROUP BY m.model"""

MODEL_ERRORS_FOR_SQL = f"""WITH {LATEST_ERRORS_CTE}
SELECT sku_id, mae, rmse, mape_pct, reported_at FROM current_errors WHERE model = 'RandomForest'"""

DEMAND_UNCERTAINTY_SQL = PANEL_PLAN_PREFIX + "SELECT sku_id, sigma, from_model FROM uncertainty"

SAFETY_STOCK_SQL = PANEL_PLAN_PREFIX + "SELECT sku_id, sigma, safety_stock FROM quantities"

REORDER_POINT_SQL = PANEL_PLAN_PREFIX + """SELECT sku_id, avg_units, safety_stock,
       avg_units * CAST(5 AS DOUBLE) + safety_stock AS reorder_point FROM quantities"""

EOQ_SQL = PANEL_PLAN_PREFIX + """SELECT sku_id, annual_demand,
       CASE WHEN annual_demand >= 0 THEN sqrt(CAST(2 AS DOUBLE) * annual_demand * CAST(50 AS DOUBLE) / CAST(8 AS DOUBLE)) END AS eoq
FROM quantities"""

INVENTORY_PLAN_SQL = PANEL_PLAN_PREFIX + "SELECT * FROM plan"

OUTSIDE_PAIRS_CTE = """current_forecasts AS (
    SELECT sku_id, date, model, predicted, issued_at
    FROM (SELECT sku_id, date, model, issued_at,
                 CASE WHEN isnan(predicted) THEN NULL ELSE predicted END AS predicted,
                 row_number() OVER (
                     PARTITION BY sku_id, date, model
                     ORDER BY issued_at DESC, CASE WHEN isnan(predicted) THEN NULL ELSE predicted END DESC NULLS LAST) AS rn
          FROM outside_forecasts)
    WHERE rn = 1),
outside_pairs AS (
    SELECT f.sku_id, f.date, f.model, CAST(p.units_sold AS DOUBLE) AS actual, f.predicted, f.issued_at
    FROM current_forecasts f JOIN panel p ON p.sku_id = f.sku_id AND p.date = f.date),
outside_scores AS (
    SELECT sku_id, model, CAST(count(*) AS BIGINT) AS n_days,
           round_even(avg(abs(actual - predicted)) * 100, 0) / 100 AS mae,
           round_even(sqrt(avg((actual - predicted) * (actual - predicted))) * 100, 0) / 100 AS rmse,
           round_even(100.0 * avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) * 100, 0) / 100 AS mape_pct
    FROM outside_pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL
    GROUP BY sku_id, model)"""

OUTSIDE_FORECAST_VS_ACTUAL_SQL = f"WITH {PANEL_CTE},\n{OUTSIDE_PAIRS_CTE}\nSELECT * FROM outside_pairs"

OUTSIDE_FORECAST_METRICS_SQL = f"WITH {PANEL_CTE},\n{OUTSIDE_PAIRS_CTE}\nSELECT * FROM outside_scores"

PLAN_FROM_OUTSIDE_FORECASTS_SQL = f"""WITH {PANEL_CTE},
series AS (SELECT * FROM panel),
{STATS_CTE},
{OUTSIDE_PAIRS_CTE},
model_rmse AS (SELECT sku_id, rmse FROM outside_scores WHERE model = 'vendor_ml'),
{PLAN_CTE}
SELECT * FROM plan"""

REPORTED_ERROR_REPEATS_SQL = """SELECT sku_id, model, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (mae, rmse, mape_pct, reported_at)) AS BIGINT) AS n_versions
FROM reported_errors GROUP BY sku_id, model HAVING count(*) > 1"""
