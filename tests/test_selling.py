"""Queries about how SKUs sell, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import baskets, order_sizes, revenue, slow_sellers, stock
from shelfcast.sources import schemas
from tests.builders import sales_df, sales_rows

NOON = dt.datetime(2024, 3, 1, 12)


def _lines(spark, rows):
    """Order lines from (line_id, order_id, sku_id, sold_at, quantity, unit_price, store_code)."""
    return spark.createDataFrame([(*r[:6], "store", r[6], r[3]) for r in rows], schemas.ORDER_LINES)


def _counts(spark, rows):
    return spark.createDataFrame([(s, p, n, 0, at) for s, p, n, at in rows], "sku_id string, store_code string, on_hand bigint, on_order bigint, counted_at timestamp_ntz")


def test_stock_at_sale_equals_a_plain_search(spark):
    rng = random.Random(5)
    moment = lambda: NOON + dt.timedelta(hours=rng.randrange(200) * 6)
    lines = [(n, n, rng.choice("AB"), moment(), rng.choice([1, -1, None]), 1.0, rng.choice(["S1", "S2", None])) for n in range(300)]
    counts = [(rng.choice("AB"), rng.choice(["S1", "S2"]), rng.choice([None, 0, 3, 9, -1]), moment()) for _ in range(60)]
    got = stock.stock_at_sale(_lines(spark, lines + lines[:40]), _counts(spark, counts + counts[:20])).collect()
    assert len(got) == len(lines)
    by_id = {r["line_id"]: r for r in got}
    for line_id, _, sku, sold_at, quantity, _, store in lines:
        earlier = [(at, -n) for s, p, n, at in counts if (s, p) == (sku, store) and n is not None and at < sold_at]
        at, less = max(earlier, default=(None, None))
        expected = (line_id, sku, store, sold_at, quantity, None if at is None else -less, at)
        assert tuple(by_id[line_id]) == expected


def test_slow_seller_example_and_laws(spark):
    start = dt.date(2024, 1, 1)
    rows = sales_rows("A", start, [0, 4, 0, 0, 2]) + sales_rows("twice", start, [0, 8, None, -3, 4])
    rows += sales_rows("later", start, [0, 4, 0, 0, 2, 0, 0]) + sales_rows("never", start, [0, None])
    rows += [r for r in sales_rows("gaps", start, [0, 4, 0, 0, 2]) if r[3] or r[0] == start]  # days without a row
    got = {r["sku_id"]: r for r in slow_sellers.slow_seller_forecast(sales_df(spark, rows)).collect()}
    assert (got["A"]["size"], got["A"]["gap"]) == (pytest.approx(3.8), pytest.approx(2.1))
    assert got["A"]["predicted"] == pytest.approx(0.95 * 3.8 / 2.1)
    assert got["twice"]["predicted"] == pytest.approx(2 * got["A"]["predicted"])
    assert tuple(got["gaps"])[1:] == tuple(got["A"])[1:]
    assert tuple(got["later"])[2:] == tuple(got["A"])[2:] and got["later"]["n_days"] == 7
    assert tuple(got["never"])[1:] == (2, 0, None, None, 0.0)


def test_pairs_of_large_orders_are_counted_in_full(spark):
    rng = random.Random(2)
    orders = [rng.sample(range(40), rng.choice([1, 2, 3, 30])) for _ in range(60)]
    rows = [(o * 100 + k, o, f"S{k:02}", NOON, 1, 1.0, None) for o, skus in enumerate(orders) for k in skus]
    returned = [(9999, 0, "S99", NOON, -1, 1.0, None), (9998, 0, "S98", NOON, None, 1.0, None)]
    counted = Counter(pair for skus in orders for pair in itertools.combinations(sorted(f"S{k:02}" for k in skus), 2))
    expected = {pair: n for pair, n in counted.items() if n >= 10}
    for block in (4, 500):
        got = baskets.bought_together(_lines(spark, rows + rows[:50] + returned), block_skus=block).collect()
        assert {(r["sku_a"], r["sku_b"]): r["n_both"] for r in got} == expected
    one = got[0]
    assert one["lift"] == pytest.approx(one["n_both"] * 60 / (one["n_a"] * one["n_b"]))


def test_price_sensitivity_is_the_slope_whatever_the_units(spark):
    rows, n = [], itertools.count()
    for sku, pay, buy in (("A", 1.0, 1), ("dear", 7.0, 1), ("bulk", 1.0, 5)):
        for day, price in enumerate((1.0, 2.0, 4.0)):
            rows.append((next(n), 1, sku, NOON + dt.timedelta(days=day), buy * int(64 / price**2), pay * price, None))
    rows += [(next(n), 1, "flat", NOON + dt.timedelta(days=d), d + 1, 5.0, None) for d in range(5)]
    rows += [(next(n), 1, "few", NOON + dt.timedelta(days=d), 1, 1.0 + d, None) for d in range(2)]
    rows += [(next(n), 1, "A", NOON, q, p, None) for q, p in ((-5, 1.0), (3, float("nan")), (3, None), (None, 1.0), (3, 0.0))]
    got = {r["sku_id"]: (r["n_days"], r["elasticity"]) for r in revenue.price_sensitivity(_lines(spark, rows + rows[:4])).collect()}
    for sku in ("A", "dear", "bulk"):
        assert got[sku] == (3, pytest.approx(-2.0))
    assert got["flat"] == (5, None) and got["few"] == (2, None)


def test_value_classes_rank_across_many_ranges(spark):
    rng = random.Random(1)
    earned = {f"S{k:03}": rng.choice([0, 5, 5, 20, 300, 4000, -7]) for k in range(200)}
    rows = [(k, k, sku, NOON, 1 if e >= 0 else -1, abs(e) + 0.005, None) for k, (sku, e) in enumerate(earned.items())]
    got = revenue.value_classes(revenue.sku_revenue(_lines(spark, rows + rows[:30]))).orderBy("revenue_rank").collect()
    assert [r["revenue_rank"] for r in got] == list(range(1, 201))
    assert [(r["revenue"], r["sku_id"]) for r in got] == sorted(((r["revenue"], r["sku_id"]) for r in got), key=lambda x: (-x[0], x[1]))
    total, before = sum(r["revenue"] for r in got if r["revenue"] > 0), 0
    for r in got:
        share = float(before) / float(total) if r["revenue"] > 0 else None
        assert r["share_before"] == (share if share is None else pytest.approx(share))
        assert r["class"] == ("C" if share is None or share >= 0.95 else "A" if share < 0.8 else "B")
        before += max(r["revenue"], 0)


def test_quantiles_do_not_depend_on_deliveries(spark, tmp_path):
    rng = random.Random(4)
    rows = [(n, n, rng.choice("AAAB"), NOON + dt.timedelta(days=rng.randrange(5)), rng.choice([1, 1, 2, 3, 50, -1, None]), 1.0, None) for n in range(400)]
    state, names = str(tmp_path), []
    late = sorted(rows, key=lambda r: rng.random())
    for k in range(4):  # every delivery sends some earlier lines again
        sizes = order_sizes.add_delivery(spark, state, names, f"d{k}", _lines(spark, late[max(0, k * 100 - 30) : k * 100 + 100]))
        names.append(f"d{k}")
    again = order_sizes.add_delivery(spark, state, names[:-1], "d3", _lines(spark, rows))  # was added before
    assert sorted(again.collect()) == sorted(sizes.collect())
    for row in order_sizes.size_quantiles(sizes).collect():
        own = [r[4] for r in rows if r[2] == row["sku_id"] and (r[4] or 0) > 0]
        assert row["n_lines"] == len(own)
        for name, share in order_sizes.QUANTILES.items():
            below, upto = (sum(f(q) for q in own) / len(own) for f in (row[name].__gt__, row[name].__ge__))
            assert row[name] in own and below <= share <= upto


def test_tables_without_lines_give_no_rows(spark):
    none = _lines(spark, [])
    for found in (stock.stock_at_sale(none, _counts(spark, [])), baskets.bought_together(none), revenue.price_sensitivity(none), revenue.value_classes(revenue.sku_revenue(none))):
        assert found.agg(F.count(F.lit(1))).first()[0] == 0
