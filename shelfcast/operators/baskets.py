"""SKUs that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_dimension

#: SKUs of one order that a task pairs at a time; larger orders are dealt in pairs of blocks.
BLOCK_SKUS = 500


def bought_together(lines: DataFrame, least_orders: int = 10, block_skus: int = BLOCK_SKUS) -> DataFrame:
    """Pairs of SKUs that at least ``least_orders`` orders contain together, with their lift.

    An order contains a SKU that it has a line for with a quantity above 0. SKUs
    in fewer orders than that cannot be part of a pair and are dropped before
    orders are paired with themselves. The SKUs of an order are cut into blocks,
    and each pair of blocks is paired by itself, so that a huge order is no
    single task's work. Pairs are counted before they are shuffled.
    """
    baskets = lines.where("quantity > 0").select("order_id", "sku_id").distinct()
    orders = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    n_orders = baskets.agg(F.count_distinct("order_id")).first()[0]

    often = join_dimension(baskets, orders.where(F.col("n") >= least_orders).select("sku_id"), "sku_id", "inner")
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / block_skus)
    dealt = often.withColumn("blocks", blocks).where("blocks > 0").withColumn("own", F.pmod(F.xxhash64("sku_id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    first = dealt.select("order_id", "own", "other", F.col("sku_id").alias("sku_a"))
    second = dealt.select("order_id", F.col("own").alias("other"), F.col("other").alias("own"), F.col("sku_id").alias("sku_b"))
    pairs = first.join(second, ["order_id", "own", "other"]).where("sku_a < sku_b")
    both = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= least_orders)

    found = both.join(orders.toDF("sku_a", "n_a"), "sku_a").join(orders.toDF("sku_b", "n_b"), "sku_b")
    lift = F.col("n_both").cast("double") * n_orders / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("sku_a", "sku_b", "n_both", "n_a", "n_b", lift.alias("lift"))
