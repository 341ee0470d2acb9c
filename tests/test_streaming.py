"""Streaming upserts equal the batch result, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F
from shelfcast.plans.panel import SALES_PANEL_SQL
from shelfcast.sources.tables import read_table
from shelfcast.streaming.sales_panel import run_sales_panel_stream
from tests.compare import assert_same_rows, run_sql


def _arrivals(df, stamp, folder, months):
    """Append ``df`` to ``folder`` as one file per range of ``months`` months of ``stamp``, oldest first."""
    b = df.select(F.min(stamp).alias("lo"), F.max(stamp).alias("hi")).first()
    start = b["lo"].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    files = 0
    while start <= b["hi"]:
        m = start.month - 1 + months
        end = start.replace(year=start.year + m // 12, month=m % 12 + 1)
        part = df.where((F.col(stamp) >= F.lit(start)) & (F.col(stamp) < F.lit(end)))
        part.coalesce(1).write.mode("append").parquet(folder)
        files += 1
        time.sleep(0.02)
        start = end
    return files


def test_sales_panel_stream_survives_restart(spark, data_root):
    d = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="shelfcast-stream-")
    sales = read_table(spark, d, "daily_sales")
    cut = F.lit("2024-09-01 00:00:00").cast("timestamp_ntz")
    _arrivals(sales.where(F.col("recorded_at") < cut), "recorded_at", f"{work}/source", 6)
    args = (f"{work}/source", f"{work}/panel", f"{work}/checkpoint")
    run_sales_panel_stream(spark, *args, files_per_batch=1)
    # The job stops; more files arrive; it restarts from its checkpoint.
    _arrivals(sales.where(F.col("recorded_at") >= cut), "recorded_at", f"{work}/source", 6)
    result = run_sales_panel_stream(spark, *args, files_per_batch=2)
    assert_same_rows(result, run_sql(SALES_PANEL_SQL, d), key=["sku_id", "date"])
    # Running again with nothing new changes nothing.
    assert_same_rows(run_sales_panel_stream(spark, *args), run_sql(SALES_PANEL_SQL, d), key=["sku_id", "date"])
