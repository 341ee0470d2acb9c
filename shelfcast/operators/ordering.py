"""Acting on a plan: which SKUs are due for an order, and how the plan would have done in the past."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import is_sale_season
from shelfcast.functions.policy import Policy
from shelfcast.sources.tables import timestamp_micros


def stock_position(counts: DataFrame) -> DataFrame:
    """Units on hand and on order per SKU, from the latest successful count of every place.

    Counts without ``on_hand`` failed and are left out. Of counts at the same
    instant the smaller ``on_hand`` is kept, then the smaller ``on_order`` (null lowest).
    """
    newest_first = F.struct((-timestamp_micros(F.col("counted_at"))).alias("age"), "on_hand", "on_order")
    places = counts.where(F.col("on_hand").isNotNull()).groupBy("sku_id", "store_code").agg(F.min(newest_first).alias("_r"))
    return places.groupBy("sku_id").agg(
        F.sum("_r.on_hand").alias("on_hand"),
        F.sum(F.coalesce("_r.on_order", F.lit(0))).alias("on_order"),
    )


def plan_with_stock(plan: DataFrame, position: DataFrame, products: DataFrame) -> DataFrame:
    """Plan rows with their stock (null where never counted) and whether the product was discontinued."""
    gone = products.where(F.col("discontinued_on").isNotNull()).select("sku_id", F.lit(True).alias("_gone")).distinct()
    levels = plan.select("sku_id", "reorder_point_units", "economic_order_qty_units")
    joined = levels.join(position, "sku_id", "left").join(gone, "sku_id", "left")
    return joined.withColumn("discontinued", F.coalesce("_gone", F.lit(False))).drop("_gone")


def _usable(x: str):
    # Spark orders NaN above every number, so a comparison alone would let it pass.
    return F.col(x).isNotNull() & ~F.isnan(x)


def orders_due(stocked: DataFrame) -> DataFrame:
    """SKUs on sale whose stock on hand and on order is at or below the reorder point: one order each."""
    due = (
        ~F.col("discontinued")
        & _usable("reorder_point_units")
        & (F.col("on_hand") + F.col("on_order") <= F.col("reorder_point_units"))
        & _usable("economic_order_qty_units")
        & (F.col("economic_order_qty_units") > 0)
    )
    return stocked.where(due).select(
        "sku_id", "on_hand", "on_order", "reorder_point_units", F.col("economic_order_qty_units").alias("order_units")
    )


def unchecked_skus(stocked: DataFrame) -> DataFrame:
    """Plan SKUs that cannot be checked, with what they lack: a successful count or a reorder point."""
    return stocked.select(
        "sku_id",
        F.col("on_hand").isNull().alias("lacks_count"),
        (~_usable("reorder_point_units")).alias("lacks_reorder_point"),
    ).where("lacks_count OR lacks_reorder_point")


REPLAY_SCHEMA = (
    "sku_id string, n_days bigint, demand_units bigint, lost_units bigint, season_lost_units bigint, "
    "stockout_days bigint, n_orders bigint, avg_stock double, fill_rate double"
)


def replay_policy(grid: DataFrame, plan: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Stockouts, lost sales and stock per SKU, had the plan been followed over the days of ``grid``.

    A SKU starts with its reorder point plus one order in stock. Each day an
    order placed ``lead_time_days`` (at least 1) earlier arrives, a new one is
    placed if the stock and the orders under way are at or below the reorder
    point, and the demand is sold as far as stock lasts. Missing or negative
    units count as no demand. SKUs whose plan has no valid reorder point or
    order quantity keep only their days and demand.

    Each day depends on the one before, so a SKU's days, bounded by its history,
    are replayed in one Python call; SKUs run in parallel.
    """
    lead, columns = policy.lead_time_days, [c.split()[0] for c in REPLAY_SCHEMA.split(", ")]

    def replay(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        demand = [int(d) for d in days["demand"]]
        sku, level, quantity = days["sku_id"].iloc[0], days["level"].iloc[0], days["quantity"].iloc[0]
        known = [sku, len(demand), sum(demand)]
        if not all(v is not None and math.isfinite(v) and v >= 0 for v in (level, quantity)):
            return pd.DataFrame([known + [None] * 6], columns=columns, dtype=object)
        level, quantity = int(level), int(quantity)
        stock, under_way, placed = level + quantity, 0, []
        lost = season_lost = stockouts = held = 0
        for day, (units, season) in enumerate(zip(demand, days["season"])):
            if day >= lead and placed[day - lead]:
                stock, under_way = stock + quantity, under_way - quantity
            placed.append(quantity > 0 and stock + under_way <= level)
            under_way += quantity * placed[-1]
            missed = max(units - stock, 0)
            stock -= units - missed
            lost, season_lost = lost + missed, season_lost + missed * int(season)
            stockouts, held = stockouts + (missed > 0), held + stock
        fill = 1 - lost / known[2] if known[2] else None
        return pd.DataFrame([known + [lost, season_lost, stockouts, sum(placed), held / len(demand), fill]], columns=columns, dtype=object)

    units = F.greatest(F.coalesce("units_sold", F.lit(0)), F.lit(0))
    days = grid.select("sku_id", "date", units.alias("demand"), is_sale_season("date").alias("season"))
    levels = plan.select("sku_id", F.col("reorder_point_units").alias("level"), F.col("economic_order_qty_units").alias("quantity"))
    return days.join(levels, "sku_id", "left").groupBy("sku_id").applyInPandas(replay, REPLAY_SCHEMA)
