"""Model features over each SKU's series: lags, rolling statistics and calendar columns.

A series is a SKU's rows in date order, and every offset counts rows, not
days. Rolling statistics look at the ``n`` rows before the current one (the
current row excluded, so the target never leaks into its own features) and
are defined only when all ``n`` values exist and are non-null: Spark would
otherwise average a partial frame. Deviations come from exact integer sums
(see ``functions.numeric.sample_std_from_sums``).

All window columns share one ``partitionBy('sku_id').orderBy('date')``
specification, so Spark plans them as a single exchange, sort and window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.functions.calendar import CALENDAR_FEATURES, calendar_columns
from shelfcast.functions.numeric import sample_std_from_sums

LAGS = (1, 2, 3, 7, 14)
WINDOWS = (7, 14, 30)

LAG_FEATURES = [f"lag_{k}" for k in LAGS]
ROLLING_MEANS = [f"roll_mean_{n}" for n in WINDOWS]
ROLLING_STDS = [f"roll_std_{n}" for n in WINDOWS]

# Model input order: lags, the three means, the three deviations, calendar columns.
MODEL_FEATURES = LAG_FEATURES + ROLLING_MEANS + ROLLING_STDS + CALENDAR_FEATURES

# Feature-table order: each rolling mean is followed by its deviation.
TABLE_FEATURES = (
    LAG_FEATURES + [c for n in WINDOWS for c in (f"roll_mean_{n}", f"roll_std_{n}")] + CALENDAR_FEATURES
)

FEATURE_TABLE_COLUMNS = ["date", "sku_id", "category", "units_sold"] + TABLE_FEATURES


def series_window():
    return Window.partitionBy("sku_id").orderBy("date")


def lag_columns(units: str = "units_sold", lags=LAGS) -> list[Column]:
    w = series_window()
    return [F.lag(F.col(units), k).over(w).cast("double").alias(f"lag_{k}") for k in lags]


def _full_frame(n: int):
    return series_window().rowsBetween(-n, -1)


def rolling_mean_columns(units: str = "units_sold", windows=WINDOWS) -> list[Column]:
    cols = []
    for n in windows:
        f = _full_frame(n)
        u = F.col(units)
        cols.append(F.when(F.count(u).over(f) == n, F.avg(u).over(f)).alias(f"roll_mean_{n}"))
    return cols


def rolling_std_columns(units: str = "units_sold", windows=WINDOWS) -> list[Column]:
    """Sample deviation of the previous n rows, from exact integer sums over the frame."""
    cols = []
    for n in windows:
        f = _full_frame(n)
        u = F.col(units)
        std = sample_std_from_sums(F.lit(n).cast("bigint"), F.sum(u).over(f), F.sum(u * u).over(f))
        cols.append(F.when(F.count(u).over(f) == n, std).alias(f"roll_std_{n}"))
    return cols


def lag_features(panel: DataFrame, lags=LAGS) -> DataFrame:
    """``sku_id, date, units_sold`` plus ``lag_k`` for each k."""
    return panel.select("sku_id", "date", "units_sold", *lag_columns(lags=lags))


def rolling_mean(panel: DataFrame, windows=WINDOWS) -> DataFrame:
    """``sku_id, date`` plus ``roll_mean_n``, the mean of the previous n rows over full windows."""
    return panel.select("sku_id", "date", *rolling_mean_columns(windows=windows))


def rolling_std(panel: DataFrame, windows=WINDOWS) -> DataFrame:
    """``sku_id, date`` plus ``roll_std_n``, the sample deviation of the previous n rows."""
    return panel.select("sku_id", "date", *rolling_std_columns(windows=windows))


def with_features(panel: DataFrame) -> DataFrame:
    """All rows of the panel with the 17 features (nulls kept), in feature-table order."""
    cols = lag_columns()
    means = rolling_mean_columns()
    stds = rolling_std_columns()
    ordered = list(cols)
    for m, s in zip(means, stds):
        ordered += [m, s]
    return panel.select("date", "sku_id", "category", "units_sold", *ordered, *calendar_columns("date"))


def is_complete() -> Column:
    """Whether a row of ``with_features`` belongs to the feature table."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in FEATURE_TABLE_COLUMNS])


def feature_table(panel: DataFrame) -> DataFrame:
    """The supervised table: panel rows with all 21 columns non-null.

    Dropping rows with any null removes each series' first 30 rows, the 30 rows
    after a null ``units_sold`` (and that row), and rows with a null category.
    """
    return with_features(panel).na.drop(how="any", subset=FEATURE_TABLE_COLUMNS)


def model_inputs(features: DataFrame) -> DataFrame:
    """Keys, the target as double, and the 17 features in model order."""
    return features.select("sku_id", "date", F.col("units_sold").cast("double").alias("target"), *MODEL_FEATURES)


def features_for_period(panel: DataFrame, start, end) -> DataFrame:
    """Feature rows dated in ``[start, end]``, computed over the full history.

    Rows after ``end`` never affect earlier features and are left out before the
    windows, which lets the filter reach the scan. ``start`` is applied after
    them, so the first rows of the range still see their earlier history.
    """
    start_c = F.lit(str(start)).cast("date")
    end_c = F.lit(str(end)).cast("date")
    return feature_table(panel.where(F.col("date") <= end_c)).where(F.col("date") >= start_c)
