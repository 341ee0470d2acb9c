"""Feature, split and backtest queries over the sales panel, and the backtest job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.policy import Policy
from shelfcast.operators import ahead, explore, forecast, metrics, plan, pooled, reconcile, split
from shelfcast.operators import features as feat
from shelfcast.operators._trees import BoostingParams, ForestParams
from shelfcast.plans.panel import CALENDAR_COLUMNS_SQL, PANEL_CTE, SALE_SEASON_SQL_EXPR, sales_panel
from shelfcast.plans.planning import PLAN_CTE, STATS_CTE
from shelfcast.session import run_dir
from shelfcast.sources.tables import read_table, write_and_read, write_plan, write_table

PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2025, 3, 31)


def backtest_frame(series: DataFrame) -> DataFrame:
    """Feature rows of ``series`` with ``is_test`` and ``n_rows``; one exchange on ``sku_id``."""
    return split.holdout_flags(feat.feature_table(series))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.lag_features(sales_panel(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_mean(sales_panel(spark, data_dir))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_std(sales_panel(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_table(sales_panel(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.model_inputs(feat.feature_table(sales_panel(spark, data_dir)))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.holdout_split(feat.feature_table(sales_panel(spark, data_dir)))


def features_for_period(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return feat.features_for_period(sales_panel(spark, data_dir), start, end)


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.naive_forecast(backtest_frame(sales_panel(spark, data_dir)))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.forecast_metrics(forecast.naive_forecast(backtest_frame(sales_panel(spark, data_dir))))


def _written_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest frame, written once: fitting and scoring read it more than once."""
    return write_and_read(backtest_frame(sales_panel(spark, data_dir)), f"{run_dir(spark, 'forecast')}/backtest_frame")


def _tree_query(spark: SparkSession, data_dir: str, models: tuple[str, ...]) -> DataFrame:
    return forecast.tree_forecasts(_written_frame(spark, data_dir), models=models)


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU random forest predictions of the test days."""
    return _tree_query(spark, data_dir, (forecast.FOREST,))


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU gradient-boosting predictions of the test days."""
    return _tree_query(spark, data_dir, (forecast.BOOSTING,))


def pooled_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.pooled_forest_forecast(_written_frame(spark, data_dir))


def pooled_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.pooled_boosted_forecast(_written_frame(spark, data_dir))


def backtest(
    series: DataFrame,
    out_dir: str,
    forest: ForestParams = ForestParams(),
    boosting: BoostingParams = BoostingParams(),
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit all three models per SKU once and write their stacked predictions.

    The feature rows are written once and read by both the naive and the tree
    branch. Returns ``(predictions, metrics)``, both read back from the
    written predictions, so later consumers never refit a model.
    """
    spark = series.sparkSession
    frame = write_and_read(backtest_frame(series), f"{out_dir}/backtest_frame")
    stacked = forecast.stack_predictions(
        forecast.naive_forecast(frame),
        forecast.tree_forecasts(frame, forest, boosting, num_partitions=num_partitions),
    )
    path = f"{out_dir}/predictions"
    write_table(stacked, path)
    predictions = spark.read.parquet(path)
    return predictions, metrics.forecast_metrics(predictions)


def stack_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted predictions of all three backtest models."""
    predictions, _ = backtest(sales_panel(spark, data_dir), run_dir(spark, "predictions"))
    return predictions


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest prediction beside the actual units per SKU and test day.

    The predictions are written first: sorting reads its input twice, and would fit every forest twice.
    """
    predictions = write_and_read(forest_forecast(spark, data_dir), f"{run_dir(spark, 'forecast')}/predictions")
    return forecast.forecast_vs_actual(predictions)


def write_backtest(series: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Backtest ``series`` and write its metrics next to the predictions."""
    spark = series.sparkSession
    _, m = backtest(series, out_dir)
    path = f"{out_dir}/metrics"
    write_table(metrics.report_order(m), path, single_file=False)
    written = spark.read.parquet(path)
    return spark.read.parquet(f"{out_dir}/predictions"), written


def backtest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backtest the panel's SKUs, write predictions and metrics; returns the metrics in report order."""
    out_dir = out_dir or run_dir(spark, "backtest")
    _, m = write_backtest(sales_panel(spark, data_dir), out_dir)
    return metrics.report_order(m)


BACKTEST_MODELS = (forecast.NAIVE, forecast.FOREST, forecast.BOOSTING)


def plan_from_backtest_model(
    spark: SparkSession,
    data_dir: str,
    model: str = forecast.FOREST,
    out_dir: str | None = None,
    policy: Policy = Policy(),
) -> DataFrame:
    """Plan whose demand uncertainty is one backtest model's RMSE on the panel.

    Only the chosen model is fitted (none for the naive baseline), so plans
    of different models can be compared without fitting all three each time.
    The panel feeds both the demand statistics and the backtest and is
    written once; the plan is written ordered by SKU and returned.
    """
    if model not in BACKTEST_MODELS:
        raise ValueError(f"model must be one of {BACKTEST_MODELS}, got {model!r}")
    out_dir = out_dir or run_dir(spark, "model-plan")
    series = write_and_read(sales_panel(spark, data_dir), f"{out_dir}/sales_panel")
    frame = write_and_read(backtest_frame(series), f"{out_dir}/backtest_frame")
    if model == forecast.NAIVE:
        predictions = forecast.naive_forecast(frame)
    else:
        predictions = forecast.tree_forecasts(frame, models=(model,))
    predictions = write_and_read(predictions, f"{out_dir}/predictions")
    errors = metrics.forecast_metrics(predictions).select("sku_id", "rmse")
    result = plan.inventory_plan(explore.demand_stats(series), errors, policy)
    path = f"{out_dir}/inventory_plan"
    write_plan(result.orderBy("sku_id"), path)
    return spark.read.parquet(path).orderBy("sku_id")


def forecast_ahead(
    spark: SparkSession,
    data_dir: str,
    n_days: int = Policy().lead_time_days,
    out_dir: str | None = None,
    forest: ForestParams = ForestParams(),
) -> DataFrame:
    """Daily units expected of each SKU still on sale while an order placed now is under way.

    Replaces the forecasts in ``forecast_ahead`` under ``out_dir`` and returns them.
    """
    out_dir = out_dir or run_dir(spark, "ahead")
    series = sales_panel(spark, data_dir)
    history = write_and_read(ahead.history_with_features(_on_sale(spark, data_dir, series)), f"{out_dir}/history")
    last_day = series.agg(F.max("date")).first()[0]
    return write_and_read(ahead.forecast_ahead(history, last_day, n_days, forest), f"{out_dir}/forecast_ahead")


def _on_sale(spark: SparkSession, data_dir: str, series: DataFrame) -> DataFrame:
    gone = read_table(spark, data_dir, "products").where(F.col("discontinued_on").isNotNull())
    return series.join(gone.select("sku_id"), "sku_id", "left_anti")


def reconciled_forecasts(
    spark: SparkSession,
    data_dir: str,
    n_days: int = Policy().lead_time_days,
    out_dir: str | None = None,
    forest: ForestParams = ForestParams(),
) -> DataFrame:
    """Daily units expected of every SKU, category and the whole catalogue, adjusted so that they add up.

    Categories and the total are forecast like a SKU with their summed units.
    Replaces the forecasts in ``reconciled_forecasts`` under ``out_dir`` and returns them.
    """
    out_dir = out_dir or run_dir(spark, "reconciled")
    series = write_and_read(sales_panel(spark, data_dir), f"{out_dir}/sales_panel")
    categories = read_table(spark, data_dir, "products").select("sku_id", "category_code")
    on_sale = _on_sale(spark, data_dir, series).join(categories, "sku_id", "left_semi").where(F.col("units_sold").isNotNull())
    nodes = on_sale.select("sku_id", "date", "category", "units_sold").unionByName(reconcile.upper_series(on_sale, categories))
    history = write_and_read(ahead.history_with_features(nodes), f"{out_dir}/history")
    last_day = series.agg(F.max("date")).first()[0]
    base = ahead.forecast_ahead(history, last_day, n_days, forest).select("sku_id", "date", F.col("predicted").alias("base"))
    weighed = write_and_read(base.join(reconcile.node_weights(history), "sku_id"), f"{out_dir}/base")
    return write_and_read(reconcile.reconcile(weighed, categories), f"{out_dir}/reconciled_forecasts")


# Reference SQL (DuckDB). FEATURE_CTE reads a relation named ``series`` (the
# panel, or a daily grid) and defines ``feature_rows`` (all rows, nulls kept),
# ``features`` (complete rows), ``split`` (with is_test) and ``naive``.

def _full_window_stat(stat: str, n: int) -> str:
    if stat == "stddev_samp":
        value = f"sqrt(CAST({n} * sum(units_sold * units_sold) OVER p{n} - sum(units_sold) OVER p{n} * sum(units_sold) OVER p{n} AS DOUBLE) / CAST({n * (n - 1)} AS DOUBLE))"
    else:
        value = f"{stat}(units_sold) OVER p{n}"
    return f"CASE WHEN count(units_sold) OVER p{n} = {n} THEN {value} END"


FEATURE_CTE = f"""feature_rows AS (
    SELECT date, sku_id, category, units_sold,
           CAST(lag(units_sold, 1) OVER s AS DOUBLE) AS lag_1,
           CAST(lag(units_sold, 2) OVER s AS DOUBLE) AS lag_2,
           CAST(lag(units_sold, 3) OVER s AS DOUBLE) AS lag_3,
           CAST(lag(units_sold, 7) OVER s AS DOUBLE) AS lag_7,
           CAST(lag(units_sold, 14) OVER s AS DOUBLE) AS lag_14,
           {_full_window_stat("avg", 7)} AS roll_mean_7,
           {_full_window_stat("stddev_samp", 7)} AS roll_std_7,
           {_full_window_stat("avg", 14)} AS roll_mean_14,
           {_full_window_stat("stddev_samp", 14)} AS roll_std_14,
           {_full_window_stat("avg", 30)} AS roll_mean_30,
           {_full_window_stat("stddev_samp", 30)} AS roll_std_30,
           {CALENDAR_COLUMNS_SQL},
           {SALE_SEASON_SQL_EXPR} AS is_sale_season
    FROM series
    WINDOW s AS (PARTITION BY sku_id ORDER BY date),
           p7 AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           p14 AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
           p30 AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
features AS (
    SELECT * FROM feature_rows
    WHERE COLUMNS(*) IS NOT NULL),
split AS (
    SELECT *, rn > n_rows - greatest(1, CAST(floor(n_rows * CAST(0.15 AS DOUBLE)) AS BIGINT)) AS is_test
    FROM (SELECT *, CAST(count(*) OVER (PARTITION BY sku_id) AS BIGINT) AS n_rows,
                 row_number() OVER (PARTITION BY sku_id ORDER BY date) AS rn
          FROM features)),
naive AS (
    SELECT sku_id, date, 'Naive Baseline' AS model, CAST(units_sold AS DOUBLE) AS actual, lag_1 AS predicted
    FROM split WHERE is_test),
naive_metrics AS (
    SELECT sku_id, model,
           round_even(avg(abs(actual - predicted)) * 100, 0) / 100 AS mae,
           round_even(sqrt(avg((actual - predicted) * (actual - predicted))) * 100, 0) / 100 AS rmse,
           round_even(100.0 * avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) * 100, 0) / 100 AS mape_pct
    FROM naive GROUP BY sku_id, model)"""

PANEL_FEATURES_PREFIX = f"WITH {PANEL_CTE},\nseries AS (SELECT * FROM panel),\n{FEATURE_CTE}\n"

LAG_FEATURES_SQL = PANEL_FEATURES_PREFIX + "SELECT sku_id, date, units_sold, lag_1, lag_2, lag_3, lag_7, lag_14 FROM feature_rows"

ROLLING_MEAN_SQL = PANEL_FEATURES_PREFIX + "SELECT sku_id, date, roll_mean_7, roll_mean_14, roll_mean_30 FROM feature_rows"

ROLLING_STD_SQL = PANEL_FEATURES_PREFIX + "SELECT sku_id, date, roll_std_7, roll_std_14, roll_std_30 FROM feature_rows"

FEATURE_TABLE_SQL = PANEL_FEATURES_PREFIX + "SELECT * FROM features"

MODEL_INPUTS_SQL = PANEL_FEATURES_PREFIX + """SELECT sku_id, date, CAST(units_sold AS DOUBLE) AS target,
       lag_1, lag_2, lag_3, lag_7, lag_14, roll_mean_7, roll_mean_14, roll_mean_30,
       roll_std_7, roll_std_14, roll_std_30,
       day_of_week, is_weekend, day_of_month, month, day_of_year, is_sale_season
FROM features"""

HOLDOUT_SPLIT_SQL = PANEL_FEATURES_PREFIX + "SELECT sku_id, date, is_test, n_rows FROM split"

FEATURES_FOR_PERIOD_SQL = PANEL_FEATURES_PREFIX + "SELECT * FROM features WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"

NAIVE_FORECAST_SQL = PANEL_FEATURES_PREFIX + "SELECT * FROM naive"

FORECAST_METRICS_SQL = PANEL_FEATURES_PREFIX + "SELECT * FROM naive_metrics"

# The plan of ``plan_from_backtest_model`` with the naive baseline's RMSE.
NAIVE_MODEL_PLAN_SQL = PANEL_FEATURES_PREFIX + f""",
{STATS_CTE},
model_rmse AS (SELECT sku_id, rmse FROM naive_metrics),
{PLAN_CTE}
SELECT * FROM plan"""
