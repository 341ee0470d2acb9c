"""Quantiles of order sizes per SKU, kept current delivery by delivery.

The state is a folder with two tables for each delivery:

* ``lines/delivery=<name>``: the order lines that were new in it, by sale day
* ``sizes/<name>``: for every SKU, how many lines have each quantity, over all
  deliveries so far

A new delivery reads the earlier lines of the days it touches, to leave out lines
that were sent again, and adds its counts to the latest ones. Older lines are not
read. Counts of whole numbers merge without error, so the quantiles are exact
however late lines arrive, and a SKU takes no more rows than it has order sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.ingest import on_days_of
from shelfcast.sources.tables import is_complete, write_and_read

LINES = "line_id bigint, sku_id string, quantity bigint, delivery string, day date"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def add_delivery(spark: SparkSession, state: str, deliveries: list[str], name: str, lines: DataFrame) -> DataFrame:
    """Adds the order lines of delivery ``name`` to ``state`` and returns the counts by SKU and quantity.

    ``deliveries`` names the earlier ones in their order. A delivery that was
    added before is not added again; one that was stopped is done anew.
    """
    sizes = f"{state}/sizes/{name}"
    if is_complete(spark, sizes):
        return spark.read.parquet(sizes)
    sold = lines.where("quantity > 0").select("line_id", "sku_id", "quantity", F.to_date("sold_at").alias("day")).distinct()
    if deliveries:
        earlier = spark.read.schema(LINES).parquet(f"{state}/lines").where(F.col("delivery").isin(deliveries))
        sold = sold.join(on_days_of(earlier, sold).select("line_id"), "line_id", "left_anti")
    sold.repartitionByRange("day", "sku_id").write.mode("overwrite").partitionBy("day").parquet(f"{state}/lines/delivery={name}")
    new = spark.read.schema(LINES).parquet(f"{state}/lines").where(F.col("delivery") == name).groupBy("sku_id", "quantity").agg(F.count(F.lit(1)).alias("n"))
    if deliveries:
        new = new.unionByName(spark.read.parquet(f"{state}/sizes/{deliveries[-1]}")).groupBy("sku_id", "quantity").agg(F.sum("n").alias("n"))
    return write_and_read(new, sizes)


def size_quantiles(sizes: DataFrame, quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """Per SKU its number of lines and, for each quantile, the smallest quantity that reaches this share of them."""
    by_size = Window.partitionBy("sku_id").orderBy("quantity")
    ranked = sizes.withColumn("upto", F.sum("n").over(by_size)).withColumn("all", F.sum("n").over(Window.partitionBy("sku_id")))
    reached = [F.min(F.when(F.col("upto") >= share * F.col("all"), F.col("quantity"))).alias(name) for name, share in quantiles.items()]
    return ranked.groupBy("sku_id").agg(F.sum("n").alias("n_lines"), *reached)
