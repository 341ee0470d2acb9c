"""Jobs that act on the inventory plan: the daily order list and the replay of past demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.policy import Policy
from shelfcast.operators import ordering
from shelfcast.plans.panel import PANEL_DAILY_GRID_SQL, SALE_SEASON_SQL_EXPR, panel_daily_grid
from shelfcast.plans.planning import INVENTORY_PLAN_SQL, inventory_plan_job
from shelfcast.session import run_dir
from shelfcast.sources.tables import read_table, write_and_read, write_table


def orders_due(spark: SparkSession, data_dir: str, out_dir: str | None = None, policy: Policy = Policy()) -> DataFrame:
    """SKUs to order today and how much.

    Replaces the list in ``orders_due`` under ``out_dir``, and writes the plan's
    SKUs without a successful count or a reorder point to ``unchecked_skus``.
    """
    out_dir = out_dir or run_dir(spark, "orders")
    plan = inventory_plan_job(spark, data_dir, f"{out_dir}/plan", policy)
    position = ordering.stock_position(read_table(spark, data_dir, "stock_counts"))
    stocked = ordering.plan_with_stock(plan, position, read_table(spark, data_dir, "products"))
    stocked = write_and_read(stocked, f"{out_dir}/plan_with_stock")
    write_table(ordering.unchecked_skus(stocked), f"{out_dir}/unchecked_skus")
    return write_and_read(ordering.orders_due(stocked), f"{out_dir}/orders_due")


def alert_levels(spark: SparkSession, data_dir: str, out_dir: str | None = None, policy: Policy = Policy()) -> DataFrame:
    """Reorder points of the SKUs that are still sold, written once for ``streaming.stock_alerts`` to watch."""
    out_dir = out_dir or run_dir(spark, "alert-levels")
    plan = inventory_plan_job(spark, data_dir, f"{out_dir}/plan", policy)
    gone = read_table(spark, data_dir, "products").where("discontinued_on is not null")
    levels = plan.select("sku_id", "reorder_point_units").join(gone.select("sku_id"), "sku_id", "left_anti")
    return write_and_read(levels, f"{out_dir}/levels")


def policy_replay(spark: SparkSession, data_dir: str, policy: Policy = Policy()) -> DataFrame:
    """How the inventory plan would have served the past daily demand of every SKU."""
    return ordering.replay_policy(panel_daily_grid(spark, data_dir), inventory_plan_job(spark, data_dir, policy=policy), policy)


# Reference SQL (DuckDB).

ORDERS_DUE_SQL = f"""WITH plan AS ({INVENTORY_PLAN_SQL}),
places AS (
    SELECT sku_id, on_hand, coalesce(on_order, 0) AS on_order
    FROM (SELECT *, row_number() OVER (
              PARTITION BY sku_id, store_code ORDER BY counted_at DESC, on_hand, on_order NULLS FIRST) AS rn
          FROM stock_counts WHERE on_hand IS NOT NULL)
    WHERE rn = 1),
stock AS (SELECT sku_id, CAST(sum(on_hand) AS BIGINT) AS on_hand, CAST(sum(on_order) AS BIGINT) AS on_order FROM places GROUP BY sku_id)
SELECT sku_id, on_hand, on_order, reorder_point_units, economic_order_qty_units AS order_units
FROM plan JOIN stock USING (sku_id)
WHERE sku_id NOT IN (SELECT sku_id FROM products WHERE discontinued_on IS NOT NULL AND sku_id IS NOT NULL)
  AND on_hand + on_order <= reorder_point_units AND NOT isnan(reorder_point_units)
  AND economic_order_qty_units > 0 AND NOT isnan(economic_order_qty_units)"""

# o1 to o5 are the units ordered one to five days before.
POLICY_REPLAY_SQL = f"""WITH RECURSIVE plan AS ({INVENTORY_PLAN_SQL}),
grid AS ({PANEL_DAILY_GRID_SQL}),
days AS MATERIALIZED (
    SELECT sku_id, row_number() OVER (PARTITION BY sku_id ORDER BY date) AS n,
           greatest(coalesce(units_sold, 0), 0) AS demand, {SALE_SEASON_SQL_EXPR} AS season
    FROM grid),
levels AS MATERIALIZED (
    SELECT sku_id, reorder_point_units AS r, economic_order_qty_units AS q FROM plan
    WHERE isfinite(reorder_point_units) AND isfinite(economic_order_qty_units)
      AND reorder_point_units >= 0 AND economic_order_qty_units >= 0),
replay AS (
    SELECT sku_id, CAST(0 AS BIGINT) AS n, r, q, r + q AS stock, CAST(0 AS DOUBLE) AS lost, 0 AS season,
           CAST(0 AS DOUBLE) AS o1, CAST(0 AS DOUBLE) AS o2, CAST(0 AS DOUBLE) AS o3, CAST(0 AS DOUBLE) AS o4, CAST(0 AS DOUBLE) AS o5
    FROM levels
    UNION ALL
    SELECT s.sku_id, d.n, r, q, greatest(stock + o5 - demand, 0), greatest(demand - stock - o5, 0), d.season,
           CASE WHEN stock + o5 + o4 + o3 + o2 + o1 <= r THEN q ELSE 0 END, o1, o2, o3, o4
    FROM replay s JOIN days d ON d.sku_id = s.sku_id AND d.n = s.n + 1),
results AS (
    SELECT sku_id, sum(lost) AS lost, sum(lost * season) AS season_lost, count(*) FILTER (lost > 0) AS stockouts,
           count(*) FILTER (o1 > 0) AS n_orders, avg(stock) AS avg_stock
    FROM replay WHERE n > 0 GROUP BY sku_id),
totals AS (SELECT sku_id, count(*) AS n_days, CAST(sum(demand) AS BIGINT) AS demand_units FROM days GROUP BY sku_id)
SELECT sku_id, n_days, demand_units, CAST(lost AS BIGINT) AS lost_units, CAST(season_lost AS BIGINT) AS season_lost_units,
       stockouts AS stockout_days, n_orders, avg_stock, CASE WHEN demand_units > 0 THEN 1 - lost / demand_units END AS fill_rate
FROM totals LEFT JOIN results USING (sku_id)"""
