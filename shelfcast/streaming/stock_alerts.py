"""Alerts from a stream of stock counts: one whenever a SKU's stock falls to its reorder point.

Spark keeps a small state for every SKU: the latest count of each place, and
whether the SKU was low on its last day with a count and on the one before. Each
micro-batch writes what it knows about the days it touched, the current day
included, so the newest alerts do not wait for a later count. If later counts of
the same day change the picture, the later row of that day counts.

State and progress are part of the checkpoint, and a micro-batch that is repeated
after a stop replaces its own output. No alert is lost or given twice.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfcast.sources import schemas
from shelfcast.sources.tables import path_exists, timestamp_micros

DAY_SCHEMA = "sku_id string, date date, stock_units bigint, reorder_point_units double, alert boolean"
ALERT_COLUMNS = ["sku_id", "date", "stock_units", "reorder_point_units"]


def _precedence(count: list) -> tuple:
    """Later counts come before earlier ones; at one instant the smaller one does, unknown orders first."""
    at, on_hand, on_order = count
    return at, -on_hand, float("inf") if on_order is None else -on_order


def follow_stock(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Applies a SKU's new counts, in their order, and returns one row for each day they touch.

    The state is text: ``places`` maps a place to its latest count (time, units
    on hand, units on order), ``day`` is the last day with a count, ``low`` tells
    whether the SKU is low on it, and ``was_low`` whether it was on the day before.
    """
    held = json.loads(state.get[0]) if state.exists else {"places": {}, "day": "", "low": False, "was_low": False}
    counts = pd.concat(list(batches)).sort_values("at", kind="stable")
    days: dict[str, tuple] = {}
    for day, store, at, on_hand, on_order, level in zip(*(counts[c] for c in ("date", "store_code", "at", "on_hand", "on_order", "level"))):
        if str(day) > held["day"]:
            held["was_low"], held["day"] = held["low"], str(day)
        new, old = [int(at), int(on_hand), None if pd.isna(on_order) else int(on_order)], held["places"].get(store)
        if old is None or _precedence(new) > _precedence(old):
            held["places"][store] = new
        stock = sum(hand + (ordered or 0) for _, hand, ordered in held["places"].values())
        held["low"] = bool(stock <= level)
        days[held["day"]] = (key[0], dt.date.fromisoformat(held["day"]), stock, float(level), held["low"] and not held["was_low"])
    state.update((json.dumps(held),))
    yield pd.DataFrame(list(days.values()), columns=[c.split()[0] for c in DAY_SCHEMA.split(", ")])


def run_stock_alerts(
    spark: SparkSession, source_dir: str, levels: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Consume every stock-count file now in ``source_dir`` and return all alerts so far.

    Files hold counts in the order of ``counted_at``. ``levels`` gives the
    ``reorder_point_units`` of the SKUs to watch; others raise no alert. Pass a
    written table, since every micro-batch reads it.
    """
    stream = spark.readStream.schema(schemas.STOCK_COUNTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    watched = levels.where(F.col("reorder_point_units").isNotNull() & ~F.isnan("reorder_point_units"))
    counts = stream.where(F.col("on_hand").isNotNull()).join(watched.select("sku_id", F.col("reorder_point_units").alias("level")), "sku_id")
    keyed = counts.select("sku_id", F.to_date("counted_at").alias("date"), "store_code", timestamp_micros(F.col("counted_at")).alias("at"), "on_hand", "on_order", "level")
    days = keyed.groupBy("sku_id").applyInPandasWithState(follow_stock, DAY_SCHEMA, "held string", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = days.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], DAY_SCHEMA).select(*ALERT_COLUMNS)
    return current_alerts(spark.read.schema(f"{DAY_SCHEMA}, batch bigint").parquet(out_dir))


def current_alerts(days: DataFrame) -> DataFrame:
    """The alerts among the rows of all micro-batches; of several rows for a SKU and day the latest counts."""
    latest = F.row_number().over(Window.partitionBy("sku_id", "date").orderBy(F.desc("batch")))
    return days.withColumn("n", latest).where("n = 1 and alert").select(*ALERT_COLUMNS)
