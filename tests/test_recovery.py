"""Merges that were stopped halfway, empty feeds, reports of disagreeing rows, and sums over very many rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfcast.operators import explore, plan, split
from shelfcast.sources import ingest, schemas
from shelfcast.streaming import daily_units
from tests.builders import lines_df, sales_df, sales_rows

DAY = dt.date(2024, 5, 1)


def _without_day(path: str, day: dt.date) -> None:
    """Made up: the state after a stop between removing a day's folder and putting the new one in place."""
    os.rename(f"{path}/day={day}", tempfile.mkdtemp(prefix="shelfcast-lost-") + "/day")


def test_a_stopped_sales_merge_is_completed_from_its_staged_copy(spark):
    work = tempfile.mkdtemp(prefix="shelfcast-merge-")
    ingest.write_sales_panel(sales_df(spark, sales_rows("A", DAY, range(10)) + sales_rows("B", DAY, range(10))), f"{work}/panel")
    batch = sales_df(spark, sales_rows("A", DAY, [99], stamp=dt.datetime(2024, 7, 1)))
    ingest.merge_sales_batch(spark, f"{work}/panel", batch, f"{work}/staged")
    _without_day(f"{work}/panel", DAY)
    ingest.merge_sales_batch(spark, f"{work}/panel", batch, f"{work}/staged")
    rows = {(r.sku_id, r.date): r.units_sold for r in ingest.read_partitioned(spark, f"{work}/panel", ingest.PANEL_SCHEMA).collect()}
    assert len(rows) == 20 and rows["A", DAY] == 99 and rows["B", DAY] == 0


def test_a_stopped_line_merge_is_completed_from_its_staged_copy(spark):
    work = tempfile.mkdtemp(prefix="shelfcast-merge-")
    daily_units._ensure(spark, f"{work}/lines", daily_units.LINES_SCHEMA)
    daily_units._ensure(spark, f"{work}/units", daily_units.TOTALS_SCHEMA)
    noon = dt.datetime(2024, 5, 1, 12)
    daily_units.merge_line_batch(spark, f"{work}/lines", f"{work}/units", lines_df(spark, [(1, "A", noon, 5)]), f"{work}/staged-0")
    late = lines_df(spark, [(2, "A", noon, 7)])
    daily_units.merge_line_batch(spark, f"{work}/lines", f"{work}/units", late, f"{work}/staged-1")
    _without_day(f"{work}/lines", DAY)
    daily_units.merge_line_batch(spark, f"{work}/lines", f"{work}/units", late, f"{work}/staged-1")
    assert spark.read.parquet(f"{work}/lines").count() == 2
    assert spark.read.parquet(f"{work}/units").first().units_sold == 12


def test_a_merge_reads_only_the_days_of_its_batch(spark):
    path = tempfile.mkdtemp(prefix="shelfcast-days-") + "/panel"
    rows = sales_df(spark, sales_rows("A", DAY, range(5)))
    ingest.write_sales_panel(rows, path)
    table = spark.read.schema(ingest.PANEL_TABLE_SCHEMA).parquet(path)
    read = ingest.on_days_of(table, rows.limit(1).select(F.col("date").alias("day")))
    assert "PartitionFilters: [isnotnull(day" in read._jdf.queryExecution().executedPlan().toString()
    assert read.count() == 1


def test_empty_feeds_give_empty_tables_with_their_columns(spark):
    work = tempfile.mkdtemp(prefix="shelfcast-empty-")
    sales_df(spark, []).write.parquet(f"{work}/sales")
    panel, report = ingest.ingest_daily_sales_files(spark, f"{work}/sales", f"{work}/a")
    assert panel.columns == ingest.PANEL_COLUMNS and panel.count() == 0 and report.first().n_rows == 0
    lines_df(spark, [(1, "A", dt.datetime(2024, 5, 1), None)]).write.parquet(f"{work}/lines")
    clean, quarantine = ingest.ingest_order_line_files(spark, f"{work}/lines", f"{work}/b")
    assert clean.columns == ingest.ORDER_LINE_COLUMNS and clean.count() == 0 and quarantine.count() == 1


def test_latest_errors_that_disagree_are_reported(spark):
    new, old = dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 1)
    rows = [("A", "m", 1.0, 2.0, 3.0, new), ("A", "m", 1.0, 2.5, 3.0, new), ("B", "m", 1.0, 2.0, 3.0, old), ("B", "m", 1.0, 9.0, 3.0, new), ("C", "m", 1.0, 2.0, 3.0, new), ("C", "m", 1.0, 2.0, 3.0, new)]
    errors = spark.createDataFrame(rows, schemas.REPORTED_ERRORS)
    assert [(r.sku_id, r.n_versions) for r in plan.conflicting_errors(errors).collect()] == [("A", 2)]
    assert {r.sku_id for r in plan.repeated_error_keys(errors).collect()} == {"A", "B", "C"}


def test_deviation_of_a_category_with_ten_million_rows(spark):
    many = spark.range(10_000_000).select(F.lit("Snacks").alias("category"), (F.col("id") % 600).alias("units_sold"))
    row = explore.category_summary(many).first()
    assert abs(row.std_dev - many.agg(F.stddev_samp("units_sold")).first()[0]) <= 0.05
