"""Price reviews against values worked out by hand or by brute force. All rows are invented."""

import datetime as dt
import math
import random
from statistics import median

import numpy as np
import pytest

from pricemart import jobs
from pricemart.operators import price_review
from pricemart.operators.star import StarModel
from tests import fixtures


def model(spark, prices):
    """A model of ``KET1`` observed on consecutive days: (day offset, price, on sale)."""
    start = dt.date(2024, 1, 1)
    rows = [(i, "KET1", str(start + dt.timedelta(d)), p, True, s) for i, (d, p, s) in enumerate(prices, 1)]
    return StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark, rows))


def test_suspect_prices_by_hand(spark):
    usual = [(d, p, False) for d, p in enumerate(["10.00", "10.10", "9.90", "10.00", "10.20", "9.80", "10.00"])]
    odd = [(7, "10.50", False), (8, "10.51", False), (9, "1.00", True), (10, "0.00", True), (60, "99.00", False)]
    rows = price_review.suspect_prices(model(spark, usual + odd).facts).orderBy("date_id").collect()
    # On day 7: median 10.00, distances 0 0 0 .1 .1 .2 .2, so 10.50 is just within five spreads.
    # On day 8 its own distance .5 joins them; the spread stays 0.10 and 10.51 is just beyond.
    assert [(r.date_id.isoformat(), r.n_history, r.level, r.spread) for r in rows] == [
        ("2024-01-09", 8, 10.0, 0.1),
        ("2024-01-11", 1, 1.0, 0.0),
    ]


def test_unusual_prices_of_a_long_series_with_gaps():
    pick = random.Random(14)
    days = np.array(sorted(pick.sample(range(9000), 6000)))
    prices = np.array([pick.choice([0, 900, 1000, 1010, 1020, 5000]) for _ in days])
    expected = []
    for i, (day, price) in enumerate(zip(days.tolist(), prices.tolist())):
        past = [p for d, p in zip(days[max(0, i - 28) : i].tolist(), prices[max(0, i - 28) : i].tolist()) if day - d <= 28]
        level = median(past) if past else None
        spread = median([abs(p - level) for p in past]) if past else None
        if price <= 0 or (len(past) >= 7 and abs(price - level) > 5 * spread):
            expected.append((day, price, len(past), level * 2 if past else None, spread * 4 if past else None))
    assert price_review.unusual_prices(days, prices) == expected


def test_suspect_prices_brute_force(spark, sf0001):
    facts = jobs.snapshot_backfill(spark, sf0001).collect()
    series = {}
    for f in facts:
        series.setdefault((f.sku, f.on_sale), []).append(f)
    expected = set()
    for rows in series.values():
        for f in rows:
            past = [g.price for g in rows if 1 <= (f.date_id - g.date_id).days <= 28]
            level = median(past) if past else None
            spread = median([abs(p - level) for p in past]) if past else None
            if f.price <= 0 or (len(past) >= 7 and abs(f.price - level) > 5 * spread):
                expected.add((f.sku, f.date_id, f.price, len(past)))
    got = {(r.sku, r.date_id, r.price, r.n_history) for r in jobs.suspect_prices(spark, sf0001).collect()}
    assert expected and got == expected


def test_real_promo_cuts_by_hand(spark):
    prices = [(0, "10.00", False), (1, "8.00", True), (2, "7.50", True), (3, "9.00", False), (4, "7.50", True), (40, "5.00", True)]
    m = model(spark, prices)
    rows = price_review.real_promo_cuts(m.facts, m.product_attributes()).orderBy("start_date").collect()
    assert [(str(r.min_price), r.prior_low and str(r.prior_low), r.real_cut_pct, r.is_real) for r in rows] == [
        ("7.50", "10.00", 25.0, True),
        ("7.50", "7.50", 0.0, False),
        ("5.00", None, None, None),
    ]


def test_matched_price_index_ignores_new_products(spark):
    days = [("KET1", "2024-01-05", "10.00"), ("KET1", "2024-02-05", "12.00"), ("KET2", "2024-02-06", "900.00"),
            ("KET1", "2024-03-05", "12.00"), ("KET2", "2024-03-05", "225.00"), ("KET1", "2024-05-01", "1.00")]
    rows = [(i, sku, day, price, True, False) for i, (sku, day, price) in enumerate(days, 1)]
    m = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark, rows))
    got = price_review.matched_price_index(m.facts, m.product_attributes()).orderBy("month").collect()
    assert [(r.month.month, r.n_matched) for r in got] == [(1, 0), (2, 1), (3, 2), (5, 0)]
    assert [r.price_index for r in got] == pytest.approx([100, 120, 60, 60])
    assert got[0].change_pct is None and got[3].change_pct is None
    assert [got[1].change_pct, got[2].change_pct] == pytest.approx([20, 100 * (math.sqrt(0.25) - 1)])
