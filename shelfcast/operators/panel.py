"""The sales panel: one row per (sku_id, date) out of a feed with repeats and corrections.

A feed may deliver a SKU-day several times: exact copies and later corrections.
The panel keeps, per key, the row with the latest ``recorded_at``; among rows
recorded at the same instant, the larger ``units_sold`` (null lowest), then the
smallest ``category`` in code-point order (null last).

The choice is one ``min`` aggregate over an ordering struct, so Spark combines
copies map-side before the shuffle: a key delivered millions of times costs one
row per map task in the exchange, not one task holding all copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.sources.tables import timestamp_micros

PANEL_COLUMNS = ["sku_id", "date", "category", "units_sold", "recorded_at"]


def _panel_rank_key() -> Column:
    """Struct whose minimum is the panel row of a key (see module docstring)."""
    units = F.col("units_sold")
    category = F.col("category")
    return F.struct(
        (-timestamp_micros(F.col("recorded_at"))).alias("k_recorded"),
        units.isNull().alias("k_units_null"),
        (-units).alias("k_units"),
        category.isNull().alias("k_category_null"),
        category.alias("k_category"),
        F.col("recorded_at").alias("recorded_at"),
    )


def latest_sales_rows(sales: DataFrame) -> DataFrame:
    """Collapse the daily sales feed to the panel: one current row per (sku_id, date)."""
    picked = sales.groupBy("sku_id", "date").agg(F.min(_panel_rank_key()).alias("_r"))
    return picked.select(
        "sku_id",
        "date",
        F.col("_r.k_category").alias("category"),
        (-F.col("_r.k_units")).alias("units_sold"),
        F.col("_r.recorded_at").alias("recorded_at"),
    )


def panel_counts(sales: DataFrame) -> DataFrame:
    """One row: raw rows, distinct (sku_id, date) keys and distinct SKUs, all exact.

    Counted bottom-up (per key, then per SKU, then overall) so that every level
    is a partial-plus-final hash aggregate instead of an Expand of distincts.
    """
    per_key = sales.groupBy("sku_id", "date").agg(F.count(F.lit(1)).alias("n"))
    per_sku = per_key.groupBy("sku_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"))
    return per_sku.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_panel_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_skus"),
    )


def repeated_sales_keys(sales: DataFrame) -> DataFrame:
    """SKU-days delivered more than once, with how many distinct versions they had.

    A version is a distinct (category, units_sold) pair, null equal to null.
    """
    per_version = sales.groupBy("sku_id", "date", "category", "units_sold").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("recorded_at").alias("lo"),
        F.max("recorded_at").alias("hi"),
    )
    return (
        per_version.groupBy("sku_id", "date")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
            F.min("lo").alias("first_recorded_at"),
            F.max("hi").alias("last_recorded_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def panel_gaps(sales: DataFrame) -> DataFrame:
    """Per SKU: first and last date, distinct days, missing days and the longest run of missing days."""
    days = sales.select("sku_id", "date").distinct()
    w = Window.partitionBy("sku_id").orderBy("date")
    gap = F.date_diff(F.col("date"), F.lag("date").over(w)) - 1
    return (
        days.withColumn("_gap", gap)
        .groupBy("sku_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).cast("bigint").alias("n_days"),
            F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
        )
        .select(
            "sku_id",
            "first_date",
            "last_date",
            "n_days",
            (F.date_diff("last_date", "first_date") + 1 - F.col("n_days")).cast("bigint").alias("n_missing"),
            "longest_gap",
        )
    )
