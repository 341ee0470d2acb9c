"""Exponential smoothing with a weekly season, fitted per SKU."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKLY_SMOOTHING = "WeeklySmoothing"
WEIGHTS = (0.05, 0.1, 0.2, 0.4)
SMOOTHED_SCHEMA = "sku_id string, date date, model string, actual double, predicted double, level_weight double, season_weight double"


def weekly_smoothing(series: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One-day-ahead forecasts of every test day from a level and seven weekday offsets.

    ``series`` is gap-free by day, with ``units_sold`` and ``is_test``. Each day's
    error moves the level and its weekday's offset by a share of it; a day with
    null units moves nothing. The two shares are the pair of ``weights`` with the
    smallest squared error before the first test day, smaller ones on ties. All
    pairs are followed side by side, so one pass over the days serves them all.
    """
    pairs = np.array(list(product(sorted(weights), repeat=2)))
    label, columns = WEEKLY_SMOOTHING, [part.split()[0] for part in SMOOTHED_SCHEMA.split(", ")]

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        test = pdf["is_test"].to_numpy(dtype=bool)
        if not test.any():
            return pd.DataFrame(columns=columns)
        units, weekday = pdf["units"].to_numpy(dtype=np.float64, na_value=np.nan), pdf["weekday"].to_numpy()
        first_week = units[:7][np.isfinite(units[:7])]
        level = np.full(len(pairs), first_week.mean() if len(first_week) else 0.0)
        season = np.zeros((7, len(pairs)))
        predicted = np.empty((len(units), len(pairs)))
        for day, (sold, of_week) in enumerate(zip(units, weekday)):
            predicted[day] = level + season[of_week]
            if sold == sold:
                error = sold - predicted[day]
                level = level + pairs[:, 0] * error
                season[of_week] += pairs[:, 1] * error
        before = slice(0, int(test.argmax()))
        best = int(np.nansum((units[before, None] - predicted[before]) ** 2, axis=0).argmin())
        days = pdf.loc[test, ["sku_id", "date"]]
        values = (days["sku_id"].values, days["date"].values, label, units[test], predicted[test, best], *pairs[best])
        return pd.DataFrame(dict(zip(columns, values)))

    keyed = series.select("sku_id", "date", F.weekday("date").alias("weekday"), F.col("units_sold").cast("double").alias("units"), "is_test")
    return keyed.groupBy("sku_id").applyInPandas(smooth, SMOOTHED_SCHEMA)
