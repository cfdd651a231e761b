"""Price levels, as-of prices, the drill-down and stored report totals, on made-up rows."""

import datetime as dt
import itertools
import random
import tempfile
import time
from decimal import Decimal

from pricemart.operators.price_as_of import price_as_of
from pricemart.operators.price_levels import level_starts, lower_median, price_levels
from pricemart.operators.reports import discount_drilldown
from pricemart.operators.star import StarModel
from tests import fixtures


def cheapest_cut(prices):
    step, best = lower_median(prices), None
    for n in range(len(prices)):
        for later in itertools.combinations(range(1, len(prices)), n):
            starts = (0, *later)
            cost = step * n
            for a, b in zip(starts, (*later, len(prices))):
                cost += sum(abs(p - lower_median(prices[a:b])) for p in prices[a:b])
            best = min(best or (cost, n, starts), (cost, n, starts))
    return best[2]


def test_levels_equal_exhaustive_search():
    pick = random.Random(11)
    for _ in range(400):
        prices = [pick.choice([1, 2, 3, 9, 10, 30]) for _ in range(pick.randint(1, 9))]
        assert level_starts(prices) == cheapest_cut(prices), prices
    assert level_starts([100] * 50 + [160] * 50 + [100] * 2 + [160] * 50) == (0, 50)


def test_long_steady_series_are_cut_quickly():
    """The search must not compare every pair of days within a level."""
    pick = random.Random(13)
    prices = [1000 + pick.randint(-20, 20) for _ in range(8000)] + [1500] * 10
    began = time.process_time()
    assert level_starts(prices) == (0, 8000)
    assert time.process_time() - began < 5


def test_levels_of_regular_prices(spark):
    prices = [("A", d, "10.00" if d < 6 else "30.00", False) for d in range(1, 13)] + [("A", 20, "1.00", True), ("B", 1, "0.00", False)]
    rows = [(sku, dt.date(2024, 4, d), Decimal(p), sale) for sku, d, p, sale in prices]
    found = price_levels(spark.createDataFrame(rows, "sku string, date_id date, price decimal(10,2), on_sale boolean"))
    got = [(r.level_no, r.start_date.day, r.end_date.day, r.n_facts, str(r.level_price), r.change_pct) for r in found.orderBy("level_no").collect()]
    assert got == [(1, 1, 5, 5, "10.00", None), (2, 6, 12, 7, "30.00", 200.0)]


def test_as_of_prices_equal_brute_force(spark):
    """Half of all rows are of one SKU; instants repeat, and some rows come twice or lack a price."""
    pick = random.Random(12)
    start = dt.datetime(2024, 4, 1)
    snaps = []
    for seq in range(400):
        landed = start + dt.timedelta(hours=seq // 3)
        day = (landed - dt.timedelta(days=pick.choice([0, 0, 1, 5]))).date()
        row = (seq, pick.choice("AAAB"), day, None if pick.random() < 0.1 else Decimal(pick.randint(1, 99)), landed)
        snaps += [row] * pick.choice([1, 1, 2])
    asked = [(i, pick.choice("AABZ"), start + dt.timedelta(hours=pick.randint(-9, 150))) for i in range(200)]
    found = price_as_of(
        spark.createDataFrame(asked, "response_id long, sku string, at timestamp"),
        spark.createDataFrame(snaps, "snap_seq long, sku string, date_id date, price decimal(10,2), landed_at timestamp"),
    )
    want = set()
    for i, sku, at in asked:
        known = [(day, -seq, price) for seq, own, day, price, landed in snaps if own == sku and price is not None and landed <= at]
        day, _, price = max(known, default=(None, None, None))
        want.add((i, sku, at, day, price))
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(asked)


def test_drill_down_keeps_null_names_apart_from_totals(spark):
    lines = fixtures.catalog_lines(spark, [(1, "KET1", "K", None, None, "Kettles", "1"), (3, "LMP1", "L", "Bolt", "Home", None, "1")])
    rows = discount_drilldown(StarModel(lines, fixtures.observations(spark))).collect()
    found = {(r.level, r.category, r.subcategory, r.brand_name): (r.n_products, r.n_facts) for r in rows}
    assert len(found) == len(rows) == 9
    assert found["catalog", None, None, None] == (2, 5)
    assert found["category", "", None, None] == found["line", "", "Kettles", ""] == found["brand", None, None, ""] == (1, 3)
    assert found["subcategory", "Home", "", None] == (1, 2)
    assert {r.level: r.pct_of_all_on_sale for r in rows}["catalog"] == 100
