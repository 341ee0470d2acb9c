"""Queries over the store-reported daily sales feed: the panel and its validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import explore, grid, panel
from shelfcast.sources.tables import read_table


def sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales")


def sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel: one current row per (sku_id, date)."""
    return panel.latest_sales_rows(sales_feed(spark, data_dir))


def panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct SKU-days and distinct SKUs of the feed."""
    return panel.panel_counts(sales_feed(spark, data_dir))


def repeated_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU-days delivered more than once, with their number of distinct versions."""
    return panel.repeated_sales_keys(sales_feed(spark, data_dir))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU distance from a gap-free series."""
    return panel.panel_gaps(sales_feed(spark, data_dir))


def panel_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with missing days filled by zero-unit rows."""
    return grid.panel_daily_grid(sales_panel(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar model columns per distinct sales date."""
    return explore.calendar_table(sales_feed(spark, data_dir))


def promo_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion strength per distinct sales date."""
    return explore.promo_table(sales_feed(spark, data_dir))


# Reference SQL (DuckDB) stating what each query returns, over views named
# after the tables. Used by the tests as an independent statement of the result.

PANEL_CTE = """panel AS (
    SELECT sku_id, date, category, units_sold, recorded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sku_id, date
            ORDER BY recorded_at DESC, units_sold DESC NULLS LAST, category ASC NULLS LAST) AS rn
        FROM daily_sales)
    WHERE rn = 1)"""

SALES_PANEL_SQL = f"""WITH {PANEL_CTE}
SELECT sku_id, date, category, units_sold, recorded_at FROM panel"""

PANEL_COUNTS_SQL = """SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT sku_id, date FROM daily_sales)) AS BIGINT) AS n_panel_rows,
       CAST(count(DISTINCT sku_id) AS BIGINT) AS n_skus
FROM daily_sales"""

REPEATED_SALES_KEYS_SQL = """SELECT sku_id, date,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (category, units_sold)) AS BIGINT) AS n_versions,
       min(recorded_at) AS first_recorded_at,
       max(recorded_at) AS last_recorded_at
FROM daily_sales
GROUP BY sku_id, date
HAVING count(*) >= 2"""

PANEL_GAPS_SQL = """WITH days AS (SELECT DISTINCT sku_id, date FROM daily_sales),
gaps AS (SELECT sku_id, date, date_diff('day', lag(date) OVER (PARTITION BY sku_id ORDER BY date), date) - 1 AS gap FROM days)
SELECT sku_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) AS BIGINT) AS n_days,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS n_missing,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM gaps GROUP BY sku_id"""

PANEL_DAILY_GRID_SQL = f"""WITH {PANEL_CTE},
bounds AS (SELECT sku_id, min(date) AS lo, max(date) AS hi FROM panel GROUP BY sku_id),
days AS (SELECT sku_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
modal AS (
    SELECT sku_id, category FROM (
        SELECT sku_id, category, row_number() OVER (PARTITION BY sku_id ORDER BY count(*) DESC, category ASC) AS rn
        FROM panel WHERE category IS NOT NULL GROUP BY sku_id, category)
    WHERE rn = 1)
SELECT d.sku_id, d.date,
       CASE WHEN p.sku_id IS NULL THEN m.category ELSE p.category END AS category,
       CAST(CASE WHEN p.sku_id IS NULL THEN 0 ELSE p.units_sold END AS BIGINT) AS units_sold,
       p.sku_id IS NULL AS filled
FROM days d
LEFT JOIN panel p ON p.sku_id = d.sku_id AND p.date = d.date
LEFT JOIN modal m ON m.sku_id = d.sku_id"""

SALE_SEASON_SQL_EXPR = """CAST(CASE WHEN (month(date) * 100 + day(date)) BETWEEN 1001 AND 1105
            OR (month(date) * 100 + day(date)) >= 1225
            OR (month(date) * 100 + day(date)) = 101 THEN 1 ELSE 0 END AS INTEGER)"""

CALENDAR_COLUMNS_SQL = f"""CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(month(date) AS INTEGER) AS month,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year"""

CALENDAR_FEATURES_SQL = f"""SELECT date, {CALENDAR_COLUMNS_SQL},
       dayname(date) AS day_name,
       {SALE_SEASON_SQL_EXPR} AS is_sale_season
FROM (SELECT DISTINCT date FROM daily_sales)"""

PROMO_STRENGTH_SQL = f"""SELECT date,
       CAST(CASE WHEN (month(date) * 100 + day(date)) BETWEEN 1001 AND 1015 THEN 1.0
                 WHEN (month(date) * 100 + day(date)) BETWEEN 1020 AND 1105 THEN 1.0
                 WHEN (month(date) * 100 + day(date)) >= 1225 THEN 0.6
                 WHEN (month(date) * 100 + day(date)) = 101 THEN 0.6
                 ELSE 0.0 END AS DOUBLE) AS strength,
       {SALE_SEASON_SQL_EXPR} AS in_sale_season
FROM (SELECT DISTINCT date FROM daily_sales)"""
