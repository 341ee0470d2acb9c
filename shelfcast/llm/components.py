"""Connected components of a table of links, with one row of state for each link and no step on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Components of links ``(a, b)`` of longs: one row (node, component) for every node that links to another.

    ``component`` is the smallest node reachable. In each round every node
    passes its smallest neighbour first to its larger, then to its smaller
    neighbours, until all links point at the smallest node of their component.
    The minimum is taken before rows meet, so a node with very many links costs
    no task more than its share. Rounds are written to the shared folder and
    read back, which keeps plans short and survives lost executors.
    """
    spark = links.sparkSession
    work = run_dir(spark, "components")
    links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{work}/0")
    stars, state, turn = spark.read.parquet(f"{work}/0"), None, 0
    while True:
        new = stars.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if new == state or not new.n:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, turn = new, turn + 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().write.parquet(f"{work}/{turn}")
        stars = spark.read.parquet(f"{work}/{turn}")
