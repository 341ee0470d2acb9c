"""Components of embeddings as whole numbers, and their exact sums over a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: str) -> Column:
    """True for vectors without null, NaN or infinite components; false for null."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & plain, F.lit(False))


def whole_components(vector: str, scale: int, most: int) -> Column:
    """``floor(scale * x)`` for each component, held between ``-most`` and ``most - 1``."""
    held = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale).cast("double"), F.lit(float(most - 1))), F.lit(float(-most)))
    return F.transform(vector, lambda x: held(x).cast("long"))


def sums_by_cell(parts: DataFrame) -> dict[int, list[int]]:
    """Adds up the arrays ``sums`` of rows (cell, sums), place by place; the number of cells must be bounded."""
    places = parts.select("cell", F.posexplode("sums").alias("place", "value"))
    found: dict[int, list[int]] = {}
    for row in places.groupBy("cell", "place").agg(F.sum("value").alias("total")).orderBy("cell", "place").collect():
        found.setdefault(row.cell, []).append(row.total)
    return found
