"""Backtest predictions: the naive baseline, per-SKU tree ensembles and their stack.

This is a one-step-ahead backtest: features are built before the split, so a
test row's lags may be actual values of earlier test days. Models are fitted
once per SKU on its training rows; no date after the data is predicted.

Tree models are fitted with ``applyInPandas`` on groups of a few SKUs, whose
rows (bounded by the length of their histories) go to one Python task, which fits
a forest and a boosted model for each SKU with NumPy and returns only
predictions. Groups are fitted in parallel across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import _trees
from shelfcast.operators.features import MODEL_FEATURES

NAIVE = "Naive Baseline"
FOREST = "RandomForest"
BOOSTING = "GradientBoosting"

PREDICTION_COLUMNS = ["sku_id", "date", "model", "actual", "predicted"]
PREDICTION_SCHEMA = "sku_id string, date date, model string, actual double, predicted double"


def naive_forecast(split: DataFrame) -> DataFrame:
    """Predict each test day with the previous row's actual units (``lag_1``)."""
    return split.where(F.col("is_test")).select(
        "sku_id",
        "date",
        F.lit(NAIVE).alias("model"),
        F.col("units_sold").cast("double").alias("actual"),
        F.col("lag_1").alias("predicted"),
    )


# Per-SKU fits cost seconds of CPU each, so fitting tasks are sized by SKU
# count, not bytes: about this many SKUs per task, within these bounds.
SKUS_PER_FIT_TASK = 16
#: Groups of SKUs that a task fits, on average; the SKUs of a group share the calls of the learner.
GROUPS_PER_FIT_TASK = 2
MAX_FIT_TASKS = 50_000


# Fitting tasks per core when the catalogue is small. Fit times vary by SKU
# and a hash spreads SKUs unevenly, so several small tasks per core let the
# scheduler even out the load (8 per core fitted 200 SKUs about 20 % faster
# than 2 per core on 8 cores).
FIT_TASKS_PER_CORE = 8


def fit_task_count(inputs: DataFrame) -> int:
    """Number of fitting tasks for ``inputs``: its approximate SKU count over ``SKUS_PER_FIT_TASK``.

    At least ``FIT_TASKS_PER_CORE`` tasks per core, but no more than the SKU
    count, so a small catalogue still spreads evenly over the cluster.
    """
    spark = inputs.sparkSession
    skus = inputs.agg(F.approx_count_distinct("sku_id").alias("k")).first()["k"] or 0
    floor = min(FIT_TASKS_PER_CORE * spark.sparkContext.defaultParallelism, skus)
    return int(max(1, min(MAX_FIT_TASKS, max(floor, -(-skus // SKUS_PER_FIT_TASK)))))


def tree_forecasts(
    split: DataFrame,
    forest: _trees.ForestParams = _trees.ForestParams(),
    boosting: _trees.BoostingParams = _trees.BoostingParams(),
    models: tuple[str, ...] = (FOREST, BOOSTING),
    num_partitions: int | None = None,
) -> DataFrame:
    """Forest and boosted-tree predictions of every test row, fitted per SKU.

    ``split`` carries the model inputs, ``units_sold`` and ``is_test``. SKUs
    without a training row get no tree rows.

    Fitting is CPU-bound with little data per SKU, so the rows are first
    spread over ``num_partitions`` tasks (default: ``fit_task_count``) by a
    hash of the SKU. A fixed task count is never merged by adaptive
    execution, and a derived key keeps Spark from reusing an existing,
    coarser ``sku_id`` partitioning that would put many SKUs into one task.
    A group holds a few SKUs, and each of them gets models of its own.
    """
    _trees.ship_to_executors()
    n = num_partitions or fit_task_count(split.select("sku_id"))
    cols = [
        "sku_id",
        F.pmod(F.xxhash64("sku_id"), F.lit(n * GROUPS_PER_FIT_TASK)).alias("fit_key"),
        "date",
        F.col("units_sold").cast("double").alias("target"),
        "is_test",
        *MODEL_FEATURES,
    ]
    inputs = split.select(*cols)
    fit = _trees.grouped_fit_function(forest, boosting, models, FOREST, BOOSTING)
    return inputs.repartition(n, "fit_key").groupBy("fit_key").applyInPandas(fit, PREDICTION_SCHEMA)


def stack_predictions(*frames: DataFrame) -> DataFrame:
    """Union prediction tables by column name under their model labels."""
    out = frames[0].select(*PREDICTION_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*PREDICTION_COLUMNS))
    return out


def forecast_vs_actual(predictions: DataFrame, model: str = FOREST) -> DataFrame:
    """Actual units beside one model's prediction per SKU and test day, ordered by SKU and date."""
    return (
        predictions.where(F.col("model") == model)
        .select("sku_id", "date", "actual", "predicted")
        .orderBy("sku_id", "date")
    )
