"""Declared schemas of every table the library reads or writes.

Types are declared once here and never inferred. Timestamps carry no time
zone (``timestamp_ntz``), so the session time zone never shifts a sale day.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DAILY_SALES = _schema(
    ("date", DateType()),
    ("sku_id", StringType()),
    ("category", StringType()),
    ("units_sold", LongType()),
    ("recorded_at", TimestampNTZType()),
)

ORDER_LINES = _schema(
    ("line_id", LongType()),
    ("order_id", LongType()),
    ("sku_id", StringType()),
    ("sold_at", TimestampNTZType()),
    ("quantity", LongType()),
    ("unit_price", DoubleType()),
    ("channel", StringType()),
    ("store_code", StringType()),
    ("ingested_at", TimestampNTZType()),
)

PRODUCTS = _schema(
    ("sku_id", StringType()),
    ("category_code", StringType()),
    ("product_name", StringType()),
    ("description", StringType()),
    ("pack_size", IntegerType()),
    ("list_price", DoubleType()),
    ("launched_on", DateType()),
    ("discontinued_on", DateType()),
)

CATEGORIES = _schema(
    ("category_code", StringType()),
    ("category_name", StringType()),
    ("department", StringType()),
)

REPORTED_ERRORS = _schema(
    ("sku_id", StringType()),
    ("model", StringType()),
    ("mae", DoubleType()),
    ("rmse", DoubleType()),
    ("mape_pct", DoubleType()),
    ("reported_at", TimestampNTZType()),
)

OUTSIDE_FORECASTS = _schema(
    ("sku_id", StringType()),
    ("date", DateType()),
    ("model", StringType()),
    ("predicted", DoubleType()),
    ("issued_at", TimestampNTZType()),
)

STOCK_COUNTS = _schema(
    ("sku_id", StringType()),
    ("store_code", StringType()),
    ("on_hand", LongType()),
    ("on_order", LongType()),
    ("counted_at", TimestampNTZType()),
)

# Output tables.

METRICS = _schema(
    ("sku_id", StringType()),
    ("model", StringType()),
    ("mae", DoubleType()),
    ("rmse", DoubleType()),
    ("mape_pct", DoubleType()),
)

PREDICTIONS = _schema(
    ("sku_id", StringType()),
    ("date", DateType()),
    ("model", StringType()),
    ("actual", DoubleType()),
    ("predicted", DoubleType()),
)

PLAN = _schema(
    ("sku_id", StringType()),
    ("avg_daily_demand", DoubleType()),
    ("forecast_rmse", DoubleType()),
    ("safety_stock_units", DoubleType()),
    ("reorder_point_units", DoubleType()),
    ("economic_order_qty_units", DoubleType()),
    ("service_level_target", DoubleType()),
    ("lead_time_days", IntegerType()),
)

GRID = _schema(
    ("sku_id", StringType()),
    ("date", DateType()),
    ("category", StringType()),
    ("units_sold", LongType()),
)

FILLED_FLAG = StructField("filled", BooleanType(), True)

# Published CSV headers of the metrics file; the last one is not a valid
# identifier, so the DataFrame column is ``mape_pct`` and only the file uses it.
METRICS_CSV_HEADERS = {"mae": "MAE", "rmse": "RMSE", "mape_pct": "MAPE_%"}

TABLE_SCHEMAS = {
    "daily_sales": DAILY_SALES,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "reported_errors": REPORTED_ERRORS,
    "outside_forecasts": OUTSIDE_FORECASTS,
    "stock_counts": STOCK_COUNTS,
}
