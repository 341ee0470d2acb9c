"""Forecasts bought from outside forecasters, paired with actual sales and scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.errors import error_columns


def current_outside_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per (sku_id, date, model): the latest issued, ties to the larger value.

    A NaN forecast counts as missing (null), and a missing value ranks lowest.
    """
    p = F.col("predicted")
    clean = forecasts.withColumn("predicted", F.when(F.isnan(p), F.lit(None).cast("double")).otherwise(p))
    key = F.struct("issued_at", "predicted")
    return clean.groupBy("sku_id", "date", "model").agg(F.max(key).alias("_r")).select(
        "sku_id", "date", "model", "_r.predicted", "_r.issued_at"
    )


def outside_vs_actual(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Current outside forecasts of days that have a panel row, beside the actual units."""
    actual = panel.select("sku_id", "date", F.col("units_sold").cast("double").alias("actual"))
    return current_outside_forecasts(forecasts).join(actual, on=["sku_id", "date"], how="inner").select(
        "sku_id", "date", "model", "actual", "predicted", "issued_at"
    )


def outside_metrics(pairs: DataFrame, decimals: int = 2) -> DataFrame:
    """Per (sku_id, model): days scored and their MAE, RMSE and MAPE, over non-null pairs."""
    scored = pairs.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    return scored.groupBy("sku_id", "model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"), *error_columns("actual", "predicted", decimals)
    )
