"""Calendar columns used as model features and for tagging promotions.

Weekdays follow the Monday = 0 ... Sunday = 6 convention, and weekday names are
full English names. The sale calendar and the promotion calendar are two
different lists of yearly (month, day) ranges: October 16-19 is in the sale
season but carries no promotion strength.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yearly sale season, inclusive (month, day) bounds: Oct 1 - Nov 5, Dec 25 - Dec 31, Jan 1.
SALE_SEASON = [
    ((10, 1), (11, 5)),
    ((12, 25), (12, 31)),
    ((1, 1), (1, 1)),
]

# Yearly promotion windows with their strength, inclusive (month, day) bounds:
# Oct 1-15 and Oct 20 - Nov 5 at full strength, Dec 25 - Jan 1 at 0.6.
PROMOTION_WINDOWS = [
    ((10, 1), (10, 15), 1.0),
    ((10, 20), (11, 5), 1.0),
    ((12, 25), (12, 31), 0.6),
    ((1, 1), (1, 1), 0.6),
]

# Full English weekday names, Monday first (index = day_of_week).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(d) -> Column:
    return F.col(d) if isinstance(d, str) else d


def month_day(d) -> Column:
    """``month * 100 + day``, so yearly ranges become integer ranges."""
    d = _col(d)
    return F.month(d) * 100 + F.dayofmonth(d)


def _in_range(md: Column, lo: tuple[int, int], hi: tuple[int, int]) -> Column:
    return md.between(lo[0] * 100 + lo[1], hi[0] * 100 + hi[1])


def day_of_week(d) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_col(d))


def is_weekend(d) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return (F.weekday(_col(d)) >= 5).cast("int")


def day_of_month(d) -> Column:
    return F.dayofmonth(_col(d))


def month(d) -> Column:
    return F.month(_col(d))


def day_of_year(d) -> Column:
    return F.dayofyear(_col(d))


def day_name(d) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(_col(d), "EEEE")


def is_sale_season(d) -> Column:
    """1 when the date falls in one of the ``SALE_SEASON`` ranges, in any year."""
    md = month_day(d)
    cond = None
    for lo, hi in SALE_SEASON:
        c = _in_range(md, lo, hi)
        cond = c if cond is None else cond | c
    return cond.cast("int")


def promo_strength(d) -> Column:
    """Promotion strength (1.0, 0.6 or 0.0) of the ``PROMOTION_WINDOWS`` calendar."""
    md = month_day(d)
    expr = None
    for lo, hi, strength in PROMOTION_WINDOWS:
        cond = _in_range(md, lo, hi)
        expr = F.when(cond, F.lit(strength)) if expr is None else expr.when(cond, F.lit(strength))
    return expr.otherwise(F.lit(0.0))


CALENDAR_FEATURES = ["day_of_week", "is_weekend", "day_of_month", "month", "day_of_year", "is_sale_season"]


def calendar_columns(d="date") -> list[Column]:
    """The six calendar model features, in model order."""
    return [
        day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        day_of_month(d).alias("day_of_month"),
        month(d).alias("month"),
        day_of_year(d).alias("day_of_year"),
        is_sale_season(d).alias("is_sale_season"),
    ]
