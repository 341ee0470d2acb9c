"""Time-ordered holdout: the last share of each SKU's feature rows are test rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TEST_FRACTION = 0.15


def _test_count(n_rows: str, test_fraction: float) -> Column:
    share = F.floor(F.col(n_rows).cast("double") * F.lit(float(test_fraction)))
    return F.greatest(F.lit(1).cast("bigint"), share)


def holdout_flags(features: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``is_test`` and ``n_rows`` to feature rows.

    A SKU with ``n`` rows has ``max(1, floor(n * fraction))`` test rows, the
    product taken in double precision (``floor(100 * 0.15)`` is 15, while a
    decimal literal would give a different answer for some ``n``). Shares the
    SKU partitioning and date order of the feature windows.
    """
    w_all = Window.partitionBy("sku_id")
    w = Window.partitionBy("sku_id").orderBy("date")
    n = F.count(F.lit(1)).over(w_all)
    return (
        features.withColumn("n_rows", n.cast("bigint"))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("is_test", F.col("_rn") > F.col("n_rows") - _test_count("n_rows", test_fraction))
        .drop("_rn")
    )


def flags_among_all_rows(rows: DataFrame, complete: str = "complete", test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``is_test`` to all rows of a panel, splitting its ``complete`` rows as ``holdout_flags`` does.

    For backtests that also need the rows between and after the feature rows.
    """
    of_sku = Window.partitionBy("sku_id")
    up_to_here = of_sku.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_n", F.count_if(complete).over(of_sku))
        .withColumn("_rn", F.count_if(complete).over(up_to_here))
        .withColumn("is_test", F.col(complete) & (F.col("_rn") > F.col("_n") - _test_count("_n", test_fraction)))
        .drop("_n", "_rn")
    )


def holdout_split(features: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """``sku_id, date, is_test, n_rows`` per feature row."""
    return holdout_flags(features, test_fraction).select("sku_id", "date", "is_test", "n_rows")
