"""The per-SKU tree learner and the Spark job that fits it per SKU."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from shelfcast.operators import forecast, panel, split
from tests.builders import sales_df, sales_rows


def _brute_tree(x, y, w, depth, max_depth):
    """Exhaustive recursive squared-error tree, the definition the learner must follow."""
    total = w.sum()
    mean = (w * y).sum() / total
    sse = (w * y * y).sum() - (w * y).sum() ** 2 / total
    if depth == max_depth or len(y) < 2 or sse <= 1e-10 * max((w * y * y).sum(), 1e-300):
        return ("leaf", mean)
    best = None
    for f in range(x.shape[1]):
        o = np.argsort(x[:, f], kind="stable")
        xs = x[o, f]
        for i in range(len(o) - 1):
            if xs[i] < xs[i + 1]:
                left, right = o[: i + 1], o[i + 1 :]
                g = (w[left] * y[left]).sum() ** 2 / w[left].sum() + (w[right] * y[right]).sum() ** 2 / w[right].sum()
                if best is None or g > best[0] + 1e-12 * abs(g):
                    thr = xs[i] / 2 + xs[i + 1] / 2
                    best = (g, f, xs[i] if thr == xs[i + 1] else thr)
    if best is None:
        return ("leaf", mean)
    _, f, thr = best
    m = x[:, f] <= thr
    return ("split", f, thr, _brute_tree(x[m], y[m], w[m], depth + 1, max_depth), _brute_tree(x[~m], y[~m], w[~m], depth + 1, max_depth))


def _brute_predict(node, row):
    while node[0] == "split":
        node = node[3] if row[node[1]] <= node[2] else node[4]
    return node[1]


def _weekly_sales(spark):
    # 400 days: 100 units on weekdays and 150 at weekends.
    start = dt.date(2023, 1, 2)
    units = [150 if (start + dt.timedelta(days=i)).weekday() >= 5 else 100 for i in range(400)]
    return panel.latest_sales_rows(sales_df(spark, sales_rows("W", start, units) + sales_rows("V", start, [u + 7 for u in units])))


def test_fit_task_count_spreads_small_catalogues_and_scales_with_skus(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.createDataFrame([(f"S{i}",) for i in range(3)], "sku_id string")
    assert forecast.fit_task_count(few) == 3
    none = spark.createDataFrame([], "sku_id string")
    assert forecast.fit_task_count(none) == 1
    many = spark.range(40_000).select(F.concat(F.lit("S"), F.col("id").cast("string")).alias("sku_id"))
    n = forecast.fit_task_count(many)
    assert n >= forecast.FIT_TASKS_PER_CORE * cores
    assert abs(n - 40_000 / forecast.SKUS_PER_FIT_TASK) <= 0.05 * 40_000 / forecast.SKUS_PER_FIT_TASK
