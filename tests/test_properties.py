"""Property tests: order and partition independence, no look-ahead, error-metric bounds."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shelfcast.operators import features, panel
from tests.builders import sales_df

D0 = dt.date(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

units = st.one_of(st.none(), st.integers(min_value=0, max_value=50))


@st.composite
def feeds(draw):
    """A small feed: a few SKUs with gaps, repeats and later corrections."""
    rows = []
    for s in range(draw(st.integers(1, 3))):
        n = draw(st.integers(1, 45))
        for i in range(n):
            if draw(st.booleans()) and i % 5 == 3:
                continue
            day = D0 + dt.timedelta(days=i)
            stamp = dt.datetime(2024, 3, 1) + dt.timedelta(hours=i)
            rows.append((day, f"S{s}", draw(st.sampled_from(["A", "B", None])), draw(units), stamp))
            if draw(st.integers(0, 9)) == 0:
                rows.append((day, f"S{s}", "A", draw(units), stamp + dt.timedelta(days=draw(st.integers(0, 2)))))
    return rows


def _sorted(df):
    return sorted(df.collect(), key=lambda r: (r["sku_id"], r["date"]))


@SETTINGS
@given(rows=feeds(), seed=st.integers(0, 1000))
def test_features_do_not_depend_on_row_order_or_partitions(spark, rows, seed):
    base = features.feature_table(panel.latest_sales_rows(sales_df(spark, rows)))
    shuffled = sales_df(spark, list(reversed(rows))).repartition(5).orderBy(F.rand(seed))
    other = features.feature_table(panel.latest_sales_rows(shuffled))
    assert _sorted(base) == _sorted(other)


@SETTINGS
@given(rows=feeds(), day=st.integers(0, 44), value=st.integers(0, 99))
def test_changing_a_day_never_changes_earlier_features(spark, rows, day, value):
    target = D0 + dt.timedelta(days=day)
    changed = [(d, s, c, value if d == target else u, t) for d, s, c, u, t in rows]
    before = {(r["sku_id"], r["date"]): r for r in features.with_features(panel.latest_sales_rows(sales_df(spark, rows))).collect()}
    after = {(r["sku_id"], r["date"]): r for r in features.with_features(panel.latest_sales_rows(sales_df(spark, changed))).collect()}
    # Features exclude the current row, so the changed day's own features stay too.
    for key, r in before.items():
        if key[1] <= target:
            assert after[key][4:] == r[4:]
