"""Inventory policy formulas: safety stock, reorder point and economic order quantity.

All are closed-form Column expressions; nothing is optimised numerically.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Policy:
    """Restocking policy constants."""

    lead_time_days: int = 5
    service_level: float = 0.95
    order_cost: float = 50.0
    holding_cost: float = 8.0
    days_per_year: int = 365

    @property
    def z(self) -> float:
        """One-sided standard normal quantile of the service level (0.95 -> 1.6448536269514715)."""
        return service_z(self.service_level)


def service_z(level: float) -> float:
    return NormalDist().inv_cdf(level)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safety_stock(sigma, policy: Policy = Policy()) -> Column:
    """``z * sigma * sqrt(L)``; null when sigma is null."""
    return F.lit(policy.z) * _c(sigma) * F.lit(math.sqrt(policy.lead_time_days))


def reorder_point(avg, safety, policy: Policy = Policy()) -> Column:
    """``avg * L + safety`` from unrounded inputs."""
    return _c(avg) * F.lit(float(policy.lead_time_days)) + _c(safety)


def annual_demand(avg, policy: Policy = Policy()) -> Column:
    return _c(avg) * F.lit(float(policy.days_per_year))


def eoq(annual, policy: Policy = Policy()) -> Column:
    """``sqrt(2 * annual * S / H)``; null for a null or negative annual demand."""
    a = _c(annual)
    value = F.sqrt(F.lit(2.0) * a * F.lit(float(policy.order_cost)) / F.lit(float(policy.holding_cost)))
    return F.when(a >= 0, value)
