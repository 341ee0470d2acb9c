"""Inventory planning: saved model errors, demand uncertainty and the restocking plan.

The plan uses the historical mean of daily units as demand; a model only
contributes its RMSE, already rounded to 2 decimals, as the demand
uncertainty. A SKU without an error row for the chosen model falls back to
the sample deviation of its own sales. The fallback is chosen by whether the
row exists, not by whether its RMSE is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import round_half_even
from shelfcast.functions.policy import Policy, annual_demand, eoq, reorder_point, safety_stock

PLAN_MODEL = "RandomForest"


def latest_errors(errors: DataFrame) -> DataFrame:
    """One current row per (sku_id, model), names compared exactly.

    Latest ``reported_at``; ties go to the larger rmse (null lowest), then the larger mae.
    """
    key = F.struct("reported_at", "rmse", "mae", "mape_pct")
    return errors.groupBy("sku_id", "model").agg(F.max(key).alias("_r")).select(
        "sku_id", "model", "_r.mae", "_r.rmse", "_r.mape_pct", "_r.reported_at"
    )


def repeated_error_keys(errors: DataFrame) -> DataFrame:
    """(sku_id, model) pairs reported more than once, with their row and version counts."""
    return (
        errors.groupBy("sku_id", "model")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct(F.struct("mae", "rmse", "mape_pct", "reported_at")).cast("bigint").alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
    )


def conflicting_errors(errors: DataFrame) -> DataFrame:
    """(sku_id, model) pairs whose latest report came with different values, with the number of versions."""
    versions = errors.groupBy("sku_id", "model", "reported_at").agg(F.count_distinct(F.struct("mae", "rmse", "mape_pct")).cast("bigint").alias("n_versions"))
    latest = versions.groupBy("sku_id", "model").agg(F.max(F.struct("reported_at", "n_versions")).alias("_r"))
    return latest.select("sku_id", "model", "_r.reported_at", "_r.n_versions").where("n_versions > 1")


def model_errors_for(current: DataFrame, model: str = PLAN_MODEL) -> DataFrame:
    """The current error rows of one model, matched exactly, keyed by SKU."""
    return current.where(F.col("model") == F.lit(model)).drop("model")


def demand_uncertainty(stats: DataFrame, model_errors: DataFrame) -> DataFrame:
    """``sku_id, sigma, from_model`` for every SKU of ``stats``.

    ``sigma`` is the model's rmse when the SKU has an error row (even a null
    rmse), else the SKU's sample deviation ``std_units``.
    """
    m = model_errors.select("sku_id", F.col("rmse").alias("_rmse"), F.lit(True).alias("_matched"))
    joined = stats.join(m, on="sku_id", how="left")
    from_model = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        "sku_id",
        F.when(from_model, F.col("_rmse")).otherwise(F.col("std_units")).alias("sigma"),
        from_model.alias("from_model"),
        *[c for c in stats.columns if c != "sku_id"],
    )


def plan_quantities(uncertainty: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Unrounded safety stock, reorder point, annual demand and EOQ per SKU.

    Needs ``sku_id, avg_units, sigma``.
    """
    safety = safety_stock(F.col("sigma"), policy)
    annual = annual_demand(F.col("avg_units"), policy)
    return uncertainty.select(
        "*",
        safety.alias("safety_stock"),
        reorder_point(F.col("avg_units"), safety, policy).alias("reorder_point"),
        annual.alias("annual_demand"),
        eoq(annual, policy).alias("eoq"),
    )


def plan_columns(quantities: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The eight published plan columns, rounded half to even."""
    return quantities.select(
        "sku_id",
        round_half_even(F.col("avg_units"), 1).alias("avg_daily_demand"),
        round_half_even(F.col("sigma"), 1).alias("forecast_rmse"),
        round_half_even(F.col("safety_stock"), 0).alias("safety_stock_units"),
        round_half_even(F.col("reorder_point"), 0).alias("reorder_point_units"),
        round_half_even(F.col("eoq"), 0).alias("economic_order_qty_units"),
        F.lit(float(policy.service_level)).alias("service_level_target"),
        F.lit(int(policy.lead_time_days)).cast("int").alias("lead_time_days"),
    )


def inventory_plan(stats: DataFrame, model_errors: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Restocking plan per SKU of ``stats`` (``sku_id, avg_units, std_units``).

    ``model_errors`` has one row per SKU with an ``rmse`` column (the chosen model's).
    """
    return plan_columns(plan_quantities(demand_uncertainty(stats, model_errors), policy), policy)
