"""Queries about how SKUs sell: stock at the sale, prices, baskets, revenue classes and slow sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import baskets, order_sizes, revenue, slow_sellers, stock
from shelfcast.plans.panel import PANEL_CTE, sales_panel
from shelfcast.session import run_dir
from shelfcast.sources.tables import read_table


def stock_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines beside the stock last counted in their store, to find sales from shelves the books call empty."""
    return stock.stock_at_sale(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "stock_counts"))


def slow_seller_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily units of SKUs that sell only now and then."""
    return slow_sellers.slow_seller_forecast(sales_panel(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each SKU's daily units react to the price paid."""
    return revenue.price_sensitivity(read_table(spark, data_dir, "order_lines"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SKUs that at least ten orders contain together."""
    return baskets.bought_together(read_table(spark, data_dir, "order_lines"))


def value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs in classes A, B and C by their share of the revenue."""
    return revenue.value_classes(revenue.sku_revenue(read_table(spark, data_dir, "order_lines")))


def demand_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typical and extreme order sizes per SKU.

    Loads what arrived before the last day with arrivals, then that day's lines
    as a daily run would, into the state kept in ``out_dir``.
    """
    state = out_dir or run_dir(spark, "order-sizes")
    lines = read_table(spark, data_dir, "order_lines")
    last = lines.agg(F.max(F.to_date("ingested_at"))).first()[0]
    arrived = F.coalesce(F.to_date("ingested_at") < F.lit(last), F.lit(True))
    order_sizes.add_delivery(spark, state, [], "backlog", lines.where(arrived))
    sizes = order_sizes.add_delivery(spark, state, ["backlog"], f"day-{last}", lines.where(~arrived))
    return order_sizes.size_quantiles(sizes)


# Reference SQL (DuckDB).

STOCK_AT_SALE_SQL = """WITH counts AS (
    SELECT sku_id, store_code, counted_at, min(on_hand) AS on_hand
    FROM stock_counts WHERE on_hand IS NOT NULL GROUP BY ALL)
SELECT l.line_id, l.sku_id, l.store_code, l.sold_at, l.quantity, c.on_hand, c.counted_at
FROM (SELECT DISTINCT line_id, sku_id, store_code, sold_at, quantity FROM order_lines) l
ASOF LEFT JOIN counts c ON l.sku_id = c.sku_id AND l.store_code = c.store_code AND l.sold_at > c.counted_at"""

# The recursion in closed form: a value counts 0.9 to the power of the sale days after it.
SLOW_SELLER_FORECAST_SQL = f"""WITH {PANEL_CTE},
days AS (SELECT sku_id, min(date) AS first, max(date) - min(date) + 1 AS n_days FROM panel GROUP BY sku_id),
sales AS (
    SELECT sku_id, units_sold, date - coalesce(lag(date) OVER s, first - 1) AS gap,
           row_number() OVER s AS n, count(*) OVER (PARTITION BY sku_id) AS m
    FROM panel JOIN days USING (sku_id) WHERE units_sold > 0
    WINDOW s AS (PARTITION BY sku_id ORDER BY date)),
weighed AS (SELECT *, power(0.9, m - n) * CASE WHEN n = 1 THEN 1 ELSE 0.1 END AS w FROM sales),
smoothed AS (SELECT sku_id, count(*) AS n_sale_days, sum(w * units_sold) AS size, sum(w * gap) AS gap FROM weighed GROUP BY sku_id)
SELECT sku_id, n_days, coalesce(n_sale_days, 0) AS n_sale_days, size, gap, coalesce(0.95 * size / gap, 0) AS predicted
FROM days LEFT JOIN smoothed USING (sku_id)"""

PRICE_SENSITIVITY_SQL = """WITH lines AS (
    SELECT DISTINCT line_id, sku_id, CAST(sold_at AS DATE) AS date, quantity, unit_price
    FROM order_lines WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)),
days AS (
    SELECT sku_id, sum(quantity) AS units, sum(quantity * unit_price) / sum(quantity) AS price
    FROM lines GROUP BY sku_id, date)
SELECT sku_id, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND max(price) >= 1.01 * min(price) THEN regr_slope(ln(units), ln(price)) END AS elasticity
FROM days GROUP BY sku_id"""

BOUGHT_TOGETHER_SQL = """WITH baskets AS (SELECT DISTINCT order_id, sku_id FROM order_lines WHERE quantity > 0),
skus AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n_both
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
    GROUP BY ALL HAVING count(*) >= 10)
SELECT sku_a, sku_b, n_both, a.n AS n_a, b.n AS n_b,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN skus a ON a.sku_id = sku_a JOIN skus b ON b.sku_id = sku_b"""

VALUE_CLASSES_SQL = """WITH lines AS (
    SELECT DISTINCT line_id, sku_id, quantity, CAST(round_even(unit_price * 100, 0) AS BIGINT) AS cents
    FROM order_lines WHERE quantity IS NOT NULL AND isfinite(unit_price)),
revenues AS (SELECT sku_id, sum(quantity * cents) AS cents FROM lines GROUP BY sku_id),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank,
           coalesce(sum(cents) OVER (best ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS better
    FROM revenues WINDOW best AS (ORDER BY cents DESC, sku_id)),
shares AS (
    SELECT *, CASE WHEN cents > 0 THEN CAST(better AS DOUBLE) / (SELECT sum(cents) FROM revenues WHERE cents > 0) END AS share_before
    FROM ranked)
SELECT sku_id, CAST(cents AS DECIMAL(38, 0)) / 100 AS revenue, revenue_rank, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS class
FROM shares"""

DEMAND_QUANTILES_SQL = """WITH lines AS (SELECT DISTINCT line_id, sku_id, quantity FROM order_lines WHERE quantity > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY quantity) AS n, count(*) OVER (PARTITION BY sku_id) AS m FROM lines)
SELECT sku_id, count(*) AS n_lines, min(quantity) FILTER (n >= 0.5 * m) AS p50,
       min(quantity) FILTER (n >= 0.9 * m) AS p90, min(quantity) FILTER (n >= 0.99 * m) AS p99
FROM ranked GROUP BY sku_id"""
