"""What the books said about a shelf when something was sold from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["sku_id", "store_code"]


def stock_at_sale(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct order line with the last successful count of its SKU and store before the sale.

    Sales and counts are put in one order and the last count is carried
    forward, one SKU, store and day at a time: the count that a day starts with
    comes from a summary with one row for each day. So even a SKU that is sold
    all the time is spread over as many tasks as it has days. Of counts at the
    same instant the smaller ``on_hand`` is taken; a count at the instant of a
    sale does not yet apply to it.
    """
    sales = lines.select("line_id", *PLACE, "sold_at", "quantity").distinct()
    # The greatest of these is the latest count, and of equally late ones the smallest.
    count = F.struct("counted_at", (-F.col("on_hand")).alias("less"))
    known = counts.where("on_hand is not null and store_code is not null").select(*PLACE, F.to_date("counted_at").alias("day"), count.alias("count"))
    in_store = sales.where("store_code is not null").withColumn("day", F.to_date("sold_at"))

    days = known.groupBy(*PLACE, "day").agg(F.max("count").alias("count")).unionByName(in_store.select(*PLACE, "day").distinct(), allowMissingColumns=True)
    days = days.groupBy(*PLACE, "day").agg(F.max("count").alias("count"))
    earlier = Window.partitionBy(PLACE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(*PLACE, "day", F.last("count", ignorenulls=True).over(earlier).alias("count")).where("count is not null")

    events = in_store.withColumn("at", F.col("sold_at")).unionByName(known.unionByName(opening).withColumn("at", F.col("count.counted_at")), allowMissingColumns=True)
    # At one instant sales come first, then counts from the largest to the smallest.
    so_far = Window.partitionBy(*PLACE, "day").orderBy("at", F.col("count").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("last", F.last("count", ignorenulls=True).over(so_far)).where("line_id is not null")
    found = matched.select("line_id", *PLACE, "sold_at", "quantity", (-F.col("last.less")).alias("on_hand"), F.col("last.counted_at").alias("counted_at"))
    return found.unionByName(sales.where("store_code is null"), allowMissingColumns=True)
