"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table to a dimension table.

    The dimension is broadcast only when it is proven small; otherwise the join
    is left to Spark's planner (sort-merge, or a broadcast chosen at runtime by
    adaptive execution from measured sizes).
    """
    if is_small(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on=on, how=how)
