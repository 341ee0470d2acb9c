"""Revenue and prices per SKU, from order lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import round_half_even
from shelfcast.session import run_dir
from shelfcast.sources.tables import write_and_read

#: Share of the revenue before a SKU, below which it belongs to the class.
CLASS_BOUNDS = (("A", 0.8), ("B", 0.95))
LAST_CLASS = "C"


def _finite(column: str):
    return F.col(column).isNotNull() & ~F.isnan(column) & (F.abs(column) < float("inf"))


def price_sensitivity(lines: DataFrame, least_days: int = 3, least_spread: float = 1.01) -> DataFrame:
    """Elasticity of each SKU's daily units to the day's average price.

    The slope of a least-squares line through the logarithms, one point for each
    day with sales. Spark keeps the line's sums while it aggregates, so no SKU's
    days have to meet in one place. Null with fewer than ``least_days`` days, or
    if the highest price is less than ``least_spread`` times the lowest.
    """
    sales = lines.where((F.col("quantity") > 0) & _finite("unit_price") & (F.col("unit_price") > 0))
    sales = sales.select("line_id", "sku_id", F.to_date("sold_at").alias("date"), "quantity", "unit_price").distinct()
    days = sales.groupBy("sku_id", "date").agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("paid"))
    days = days.withColumn("price", F.col("paid") / F.col("units"))
    lines_of = days.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.regr_slope(F.log("units"), F.log("price")).alias("slope"),
    )
    known = (F.col("n_days") >= least_days) & (F.col("high") >= least_spread * F.col("low"))
    return lines_of.select("sku_id", "n_days", F.when(known, F.col("slope")).alias("elasticity"))


def sku_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per SKU in exact decimals, each price rounded to cents; returns subtract."""
    priced = lines.where(F.col("quantity").isNotNull() & _finite("unit_price")).select("line_id", "sku_id", "quantity", "unit_price").distinct()
    amount = F.col("quantity").cast("decimal(19,0)") * round_half_even("unit_price", 2).cast("decimal(18,2)")
    return priced.groupBy("sku_id").agg(F.sum(amount).cast("decimal(38,2)").alias("revenue"))


def value_classes(revenues: DataFrame) -> DataFrame:
    """SKUs ranked by revenue and classed by the share that better ones bring in.

    The rank runs over all SKUs, but no task sees them all: they are dealt in
    ranges of revenue, ranked inside each range, and raised by the number and
    revenue of the ranges before. The ranges are written once, since Spark
    chooses their bounds from a sample.
    """
    spark, best_first = revenues.sparkSession, [F.desc("revenue"), F.asc("sku_id")]
    dealt = revenues.repartitionByRange(*best_first).withColumn("range", F.spark_partition_id())
    dealt = write_and_read(dealt, f"{run_dir(spark, 'value-classes')}/ranges")

    earns = F.when(F.col("revenue") > 0, F.col("revenue")).otherwise(F.lit(0).cast("decimal(38,2)"))
    ranges = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("skus"), F.sum(earns).alias("earned")).collect()
    offsets, ranked, earned = [], 0, Decimal(0)
    for row in sorted(ranges, key=lambda r: r["range"]):
        offsets.append((row["range"], ranked, earned))
        ranked, earned = ranked + row["skus"], earned + row["earned"]
    before = spark.createDataFrame(offsets, "range int, ranked bigint, earned decimal(38,2)")

    inside = Window.partitionBy("range").orderBy(*best_first)
    better = F.coalesce(F.sum(earns).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("earned")
    placed = dealt.join(F.broadcast(before), "range").select(
        "sku_id", "revenue", (F.row_number().over(inside) + F.col("ranked")).alias("revenue_rank"), better.cast("double").alias("better")
    )
    share = F.when(F.col("revenue") > 0, F.col("better") / F.lit(float(earned)))
    classed = F.lit(LAST_CLASS)
    for name, bound in reversed(CLASS_BOUNDS):
        classed = F.when(F.col("share_before") < bound, name).otherwise(classed)
    return placed.select("sku_id", "revenue", "revenue_rank", share.alias("share_before")).withColumn("class", classed)
