"""Ingestion jobs: raw feeds to clean, date-partitioned tables.

Tables are Parquet folders partitioned by day. A rerun overwrites the table,
and an upsert reads and rewrites only the day partitions its batch touches. The
merged days are complete in a staged copy before the first of them is replaced;
after a stop in between, repeating the batch replaces them from that copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shelfcast.operators.panel import PANEL_COLUMNS, latest_sales_rows
from shelfcast.session import run_dir
from shelfcast.sources import schemas
from shelfcast.sources.tables import is_complete, read_with_schema, table_path

ORDER_LINE_COLUMNS = schemas.ORDER_LINES.fieldNames()
PARTITION_COLUMN = "day"


def _with_day(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(PARTITION_COLUMN, DateType(), True)])


PANEL_SCHEMA = StructType([schemas.DAILY_SALES[c] for c in PANEL_COLUMNS])
PANEL_TABLE_SCHEMA = _with_day(schemas.DAILY_SALES)


def _write_partitioned(df: DataFrame, path: str, day_col, mode_dynamic: bool = False) -> None:
    """Write ``df`` partitioned by day.

    Rows are range-partitioned on (day, sku_id) first, so each task writes a
    contiguous block of days (few files per day) and a large day is still
    split over several tasks.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = df.withColumn(PARTITION_COLUMN, day_col)
    out = out.repartitionByRange(n, PARTITION_COLUMN, "sku_id").sortWithinPartitions(PARTITION_COLUMN, "sku_id")
    writer = out.write.mode("overwrite").partitionBy(PARTITION_COLUMN)
    if mode_dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a day-partitioned table back with its declared columns, also if it is empty (the partition column dropped)."""
    return spark.read.schema(_with_day(schema)).parquet(path).select(*schema.fieldNames())


def on_days_of(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of a day-partitioned table on the days of ``batch``; other days' folders are not read.

    The list of days is bounded by the calendar.
    """
    days = [r[0] for r in batch.select(PARTITION_COLUMN).distinct().collect()]
    known = F.col(PARTITION_COLUMN).isin([d for d in days if d is not None]) if any(days) else F.lit(False)
    return table.where(known | F.col(PARTITION_COLUMN).isNull() if None in days else known)


def sales_feed_report(sales: DataFrame) -> DataFrame:
    """One row: rows read, SKU-days delivered more than once, and rows with null units."""
    per_key = sales.groupBy("sku_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("units_sold").isNull().cast("int")).alias("nulls")
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum((F.col("n") > 1).cast("int")), F.lit(0)).cast("bigint").alias("n_repeated_keys"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("n_null_units"),
    )


def write_sales_panel(sales: DataFrame, path: str) -> None:
    """Collapse a sales feed to its panel and overwrite the day-partitioned table at ``path``."""
    _write_partitioned(latest_sales_rows(sales), path, F.col("date"))


def ingest_daily_sales_files(
    spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Load a raw daily sales feed with the declared schema and write its panel and report.

    Returns ``(panel, report)`` read back from ``out_dir``.
    """
    sales = read_with_schema(spark, source, schemas.DAILY_SALES, fmt)
    panel_path = f"{out_dir}/sales_panel"
    report_path = f"{out_dir}/ingest_report"
    write_sales_panel(sales, panel_path)
    sales_feed_report(sales).write.mode("overwrite").parquet(report_path)
    return read_partitioned(spark, panel_path, PANEL_SCHEMA), spark.read.parquet(report_path)


def ingest_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingested panel of ``daily_sales`` in ``data_dir``: one current row per SKU-day."""
    out_dir = out_dir or run_dir(spark, "ingest-sales")
    panel, _ = ingest_daily_sales_files(spark, table_path(data_dir, "daily_sales"), out_dir)
    return panel


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` among lines with a quantity.

    Non-identical rows of a line keep the latest ``ingested_at``, then the
    larger quantity. The choice is a ``max`` aggregate, combined map-side.
    """
    others = [c for c in ORDER_LINE_COLUMNS if c not in ("line_id", "ingested_at", "quantity")]
    key = F.struct("ingested_at", "quantity", *others)
    picked = lines.where(F.col("quantity").isNotNull()).groupBy("line_id").agg(F.max(key).alias("_r"))
    return picked.select("line_id", *[F.col(f"_r.{c}").alias(c) for c in ORDER_LINE_COLUMNS if c != "line_id"]).select(
        *ORDER_LINE_COLUMNS
    )


def quarantined_order_lines(lines: DataFrame) -> DataFrame:
    """Rows without a quantity, which cannot count towards daily units; identical copies kept once.

    A line whose other copies carry a quantity is still clean; only the copy
    without one is set aside here, so the quarantine shows every row ingestion
    did not use. The copy removal is an aggregate on all columns, combined
    map-side.
    """
    return lines.where(F.col("quantity").isNull()).dropDuplicates()


def ingest_order_line_files(
    spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Write clean lines partitioned by sale day, and lines without a quantity to a quarantine table.

    Returns ``(clean, quarantine)`` read back from ``out_dir``.
    """
    lines = read_with_schema(spark, source, schemas.ORDER_LINES, fmt)
    clean_path = f"{out_dir}/order_lines_clean"
    quarantine_path = f"{out_dir}/order_lines_quarantine"
    _write_partitioned(clean_order_lines(lines), clean_path, F.to_date("sold_at"))
    quarantined_order_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    return read_partitioned(spark, clean_path, schemas.ORDER_LINES), spark.read.parquet(quarantine_path)


def ingest_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean order lines of ``data_dir``: re-sent copies dropped, lines without quantity quarantined."""
    out_dir = out_dir or run_dir(spark, "ingest-lines")
    clean, _ = ingest_order_line_files(spark, table_path(data_dir, "order_lines"), out_dir)
    return clean


def order_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table written by the order-line ingestion of ``data_dir``."""
    out_dir = out_dir or run_dir(spark, "ingest-lines")
    _, quarantine = ingest_order_line_files(spark, table_path(data_dir, "order_lines"), out_dir)
    return quarantine


def sales_feed_load_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The load report written by the daily-sales ingestion of ``data_dir``."""
    out_dir = out_dir or run_dir(spark, "ingest-sales")
    _, report = ingest_daily_sales_files(spark, table_path(data_dir, "daily_sales"), out_dir)
    return report


def _same(a: str, b: str):
    return F.col(a).eqNullSafe(F.col(b))


def merge_sales_batch(spark: SparkSession, table: str, batch: DataFrame, staging: str) -> DataFrame:
    """Upsert a batch of daily sales rows into the day-partitioned panel table at ``table``.

    Only the days present in the batch are read and rewritten. A key's row is
    replaced only by a row that wins the panel ordering (later ``recorded_at``
    first), so an older row never replaces a newer one, and merging the same
    batch again leaves the table unchanged. The merged days are staged under
    ``staging``, a folder of this batch alone, before they replace the table's
    partitions. If a complete copy is there already, the merge was stopped while
    replacing them, and the copy is used as it is.

    Returns the staged rows of the touched days with ``changed``: true where
    the key was new or its row differs from the one it replaced.
    """
    if not is_complete(spark, staging):
        _stage_merged_sales(spark, table, batch, staging)
    staged = spark.read.parquet(staging)
    _write_partitioned(staged.select(*PANEL_COLUMNS), table, F.col("date"), mode_dynamic=True)
    return staged.select(*PANEL_COLUMNS, "changed")


def _stage_merged_sales(spark: SparkSession, table: str, batch: DataFrame, staging: str) -> None:
    """Write the days of ``batch`` as they are after the merge, with ``changed`` for each key."""
    incoming = latest_sales_rows(batch.select(*PANEL_COLUMNS))
    days = batch.select(F.col("date").alias(PARTITION_COLUMN))
    current = on_days_of(spark.read.schema(PANEL_TABLE_SCHEMA).parquet(table), days).select(*PANEL_COLUMNS)
    merged = latest_sales_rows(current.unionByName(incoming))
    old = current.select("sku_id", "date", *[F.col(c).alias(f"_old_{c}") for c in ("category", "units_sold", "recorded_at")]).withColumn(
        "_had", F.lit(True)
    )
    compared = merged.join(old, on=["sku_id", "date"], how="left")
    unchanged = (
        F.col("_had").isNotNull()
        & _same("category", "_old_category")
        & _same("units_sold", "_old_units_sold")
        & _same("recorded_at", "_old_recorded_at")
    )
    staged = compared.select(*PANEL_COLUMNS, (~unchanged).alias("changed"))
    staged.write.mode("overwrite").parquet(staging)


def upsert_sales_files(
    spark: SparkSession, existing: DataFrame, batch: DataFrame, out_dir: str
) -> DataFrame:
    """Create the panel table from ``existing`` rows, merge ``batch`` into it, and return the
    whole merged table with ``changed`` per key."""
    table = f"{out_dir}/sales_panel"
    write_sales_panel(existing, table)
    staged = merge_sales_batch(spark, table, batch, f"{out_dir}/merge-{uuid.uuid4().hex[:12]}")
    flags = staged.where("changed").select("sku_id", "date", F.lit(True).alias("_changed"))
    merged = read_partitioned(spark, table, PANEL_SCHEMA)
    return merged.join(flags, on=["sku_id", "date"], how="left").select(
        *PANEL_COLUMNS, F.coalesce(F.col("_changed"), F.lit(False)).alias("changed")
    )


# Reference SQL (DuckDB): one row per line_id among lines with a quantity,
# the latest ingested, ties to the larger quantity.
INGEST_ORDER_LINES_SQL = """SELECT line_id, order_id, sku_id, sold_at, quantity, unit_price, channel, store_code, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC, quantity DESC) AS rn
      FROM order_lines WHERE quantity IS NOT NULL)
WHERE rn = 1"""

# Distinct order-line rows without a quantity.
ORDER_LINE_QUARANTINE_SQL = "SELECT DISTINCT * FROM order_lines WHERE quantity IS NULL"

# One row: raw rows, SKU-days delivered more than once, rows with null units.
SALES_FEED_REPORT_SQL = """SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT 1 FROM daily_sales GROUP BY sku_id, date HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST(count(*) - count(units_sold) AS BIGINT) AS n_null_units
FROM daily_sales"""
