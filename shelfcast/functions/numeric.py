"""Rounding that matches NumPy: scale, round half to even, unscale.

``F.round`` rounds ties away from zero and ``F.bround`` rounds the decimal
text, so neither gives NumPy's ``round(1.015, 2) == 1.01``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x, decimals: int = 0) -> Column:
    """Nearest of ``x * 10**d`` with ties to even, divided by ``10**d``; null stays null."""
    x = F.col(x) if isinstance(x, str) else x
    if decimals == 0:
        return F.rint(x)
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def sample_std_from_sums(n, total, total_sq) -> Column:
    """Sample standard deviation from a count and exact integer sums of values and squares.

    ``sqrt((n * sum(x^2) - sum(x)^2) / (n * (n - 1)))``. For integer data
    the numerator is exact, so the result is rounded once per operation and
    is the same whatever the row order or partitioning (a running-moment
    aggregate merges partial states in partition order). Null for fewer than
    two values.
    """
    n = F.col(n) if isinstance(n, str) else n
    num = (n * total_sq - total * total).cast("double")
    den = n.cast("double") * (n - F.lit(1)).cast("double")
    return F.when(n >= 2, F.sqrt(num / den))


def integer_sample_std(x) -> Column:
    """Aggregate: sample standard deviation of an integer column (see ``sample_std_from_sums``)."""
    x = F.col(x) if isinstance(x, str) else x
    # Products of sums over millions of rows pass the range of a bigint.
    count, total, total_sq = (s.cast("decimal(38,0)") for s in (F.count(x), F.sum(x), F.sum(x * x)))
    return sample_std_from_sums(count, total, total_sq)
