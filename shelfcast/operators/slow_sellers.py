"""Forecasts for SKUs that sell only now and then (Croston's method, corrected for its bias)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = 0.1


def slow_seller_forecast(panel: DataFrame, weight: float = WEIGHT) -> DataFrame:
    """Expected daily units per SKU, from the usual size of a sale and the usual days between two.

    Days count from the SKU's first to its last panel row; missing ones are days
    without a sale, and so are null and negative units. Size and gap are smoothed
    over the days with sales in their order. Only those days are kept for a SKU,
    and the recursion runs over them as an expression inside Spark.
    """
    sold = F.when(F.col("units_sold") > 0, F.struct("date", F.col("units_sold").cast("double").alias("units")))
    skus = panel.groupBy("sku_id").agg(F.min("date").alias("first"), F.max("date").alias("last"), F.array_sort(F.collect_list(sold)).alias("sales"))

    def smooth(state, sale):
        day = F.date_diff(sale["date"], F.col("first")).cast("double") + 1
        step = lambda old, new: F.when(state["day"] == 0, new).otherwise(old + weight * (new - old))
        return F.struct(
            step(state["size"], sale["units"]).alias("size"), step(state["gap"], day - state["day"]).alias("gap"), day.alias("day")
        )

    start = F.struct(*(F.lit(0.0).alias(name) for name in ("size", "gap", "day")))
    smoothed = skus.withColumn("state", F.aggregate("sales", start, smooth))
    sells = F.size("sales") > 0
    size, gap = (F.when(sells, F.col(f"state.{name}")) for name in ("size", "gap"))
    return smoothed.select(
        "sku_id",
        (F.date_diff("last", "first") + 1).cast("bigint").alias("n_days"),
        F.size("sales").cast("bigint").alias("n_sale_days"),
        size.alias("size"),
        gap.alias("gap"),
        F.when(sells, (1 - weight / 2) * F.col("state.size") / F.col("state.gap")).otherwise(0.0).alias("predicted"),
    )
