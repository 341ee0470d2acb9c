"""Exploratory tables: demand trend, weekday profile and matrix, category summary, demand statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.functions.calendar import (
    WEEKDAY_NAMES,
    day_name,
    day_of_month,
    day_of_week,
    day_of_year,
    is_sale_season,
    is_weekend,
    month,
    promo_strength,
)
from shelfcast.functions.numeric import integer_sample_std, round_half_even

TREND_WINDOW = 7

# Promotion strength of the days behind each mean of ``promotion_uplift``.
PROMOTION_LEVELS = {"normal_units": 0.0, "partial_units": 0.6, "full_units": 1.0}


def demand_trend(panel: DataFrame, n: int = TREND_WINDOW) -> DataFrame:
    """Moving average of the current row and the ``n - 1`` before it, per SKU.

    Null for a series' first ``n - 1`` rows and whenever a value in the frame is null.
    """
    f = Window.partitionBy("sku_id").orderBy("date").rowsBetween(-(n - 1), 0)
    u = F.col("units_sold")
    return panel.select("sku_id", "date", F.when(F.count(u).over(f) == n, F.avg(u).over(f)).alias("avg_units"))


def weekday_profile(panel: DataFrame) -> DataFrame:
    """Mean units per SKU and weekday (long form), with the number of panel rows behind it."""
    return (
        panel.groupBy("sku_id", day_of_week("date").alias("day_number"))
        .agg(F.avg("units_sold").alias("avg_units"), F.count(F.lit(1)).cast("bigint").alias("n_days"))
        .select(
            "sku_id",
            F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day_number") + 1).alias("day_name"),
            F.col("day_number").cast("int").alias("day_number"),
            "avg_units",
            "n_days",
        )
    )


def weekday_matrix(profile: DataFrame) -> DataFrame:
    """One row per SKU with one column per weekday, Monday first.

    The pivot values are given, so Spark needs no extra pass to discover them,
    and the table grows by rows (SKUs), never by columns.
    """
    wide = profile.groupBy("sku_id").pivot("day_number", list(range(7))).agg(F.first("avg_units"))
    return wide.select("sku_id", *[F.col(str(i)).alias(WEEKDAY_NAMES[i].lower()) for i in range(7)])


def category_summary(panel: DataFrame) -> DataFrame:
    """Mean, sample deviation (1 decimal, half to even) and total units per category, over SKU-day rows.

    Categories are grouped exactly as stored; rows with a null category are left out.
    """
    return (
        panel.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            round_half_even(F.avg("units_sold"), 1).alias("avg_daily_units"),
            round_half_even(integer_sample_std("units_sold"), 1).alias("std_dev"),
            F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("total_units_2yr"),
        )
    )


def demand_stats(panel: DataFrame) -> DataFrame:
    """Per SKU mean, sample deviation and count of non-null daily units over its whole history."""
    return panel.groupBy("sku_id").agg(
        F.avg("units_sold").alias("avg_units"),
        integer_sample_std("units_sold").alias("std_units"),
        F.count("units_sold").cast("bigint").alias("n_values"),
    )


def calendar_table(dates: DataFrame) -> DataFrame:
    """Calendar columns per distinct date."""
    d = dates.select("date").distinct()
    return d.select(
        "date",
        day_of_week("date").alias("day_of_week"),
        is_weekend("date").alias("is_weekend"),
        day_of_month("date").alias("day_of_month"),
        month("date").alias("month"),
        day_of_year("date").alias("day_of_year"),
        day_name("date").alias("day_name"),
        is_sale_season("date").alias("is_sale_season"),
    )


def promo_table(dates: DataFrame) -> DataFrame:
    """Promotion strength and sale-season flag per distinct date."""
    d = dates.select("date").distinct()
    return d.select("date", promo_strength("date").alias("strength"), is_sale_season("date").alias("in_sale_season"))


def promotion_uplift(panel: DataFrame) -> DataFrame:
    """Mean units per SKU on normal days and in partial and full promotions, and their ratios to normal days.

    A ratio is null where a part is missing or the normal mean is 0.
    """
    strength = promo_strength("date")
    means = panel.groupBy("sku_id").agg(
        *[F.avg(F.when(strength == level, F.col("units_sold"))).alias(name) for name, level in PROMOTION_LEVELS.items()]
    )
    normal = F.when(F.col("normal_units") != 0, F.col("normal_units"))
    return means.select(
        "*", (F.col("partial_units") / normal).alias("partial_uplift"), (F.col("full_units") / normal).alias("full_uplift")
    )
