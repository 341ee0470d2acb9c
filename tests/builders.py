"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from shelfcast.sources import schemas

STAMP = dt.datetime(2024, 6, 1, 12, 0, 0)


def sales_rows(sku: str, start: dt.date, units, category: str | None = "Snacks", stamp: dt.datetime = STAMP):
    """Consecutive daily rows of one SKU from ``start`` with the given units (None allowed)."""
    return [(start + dt.timedelta(days=i), sku, category, u, stamp) for i, u in enumerate(units)]


def sales_df(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_SALES)


def line_rows(rows):
    """Order lines from (line_id, sku_id, sold_at, quantity) tuples; other columns filled."""
    out = []
    for line_id, sku, sold_at, qty in rows:
        out.append((line_id, line_id // 10, sku, sold_at, qty, 1.0, "web", None, sold_at + dt.timedelta(hours=1)))
    return out


def lines_df(spark, rows):
    return spark.createDataFrame(line_rows(rows), schemas.ORDER_LINES)
