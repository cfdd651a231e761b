"""Property tests of the day load against a direct Python statement of the rules."""

import datetime as dt
import itertools
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pricemart.operators.facts import load_days, observation_digest
from pricemart.operators.star import StarModel
from tests import fixtures

SKUS = ["KET1", "KET2", "LMP1", "ZZ", "ket1", " KET1"]
DAYS = [dt.date(2024, 3, 29), dt.date(2024, 3, 30), dt.date(2024, 4, 1)]

observation = st.tuples(
    st.sampled_from(SKUS),
    st.sampled_from(DAYS),
    st.one_of(st.none(), st.decimals(min_value=-5, max_value=500, places=2, allow_nan=False)),
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.booleans()),
)


def expected(rows, known):
    """rows: (seq, sku, day, price, in_stock, on_sale); returns (facts, metrics)."""
    bad = {r[2] for r in rows if r[1] in known and r[3] is None}
    facts, metrics = {}, {}
    for day in {r[2] for r in rows}:
        day_rows = [r for r in rows if r[2] == day]
        resolved = [r for r in day_rows if r[1] in known]
        skipped = len(day_rows) - len(resolved)
        if day in bad:
            metrics[day] = (0, skipped, 0, True)
            continue
        firsts = {}
        for r in sorted(resolved, key=lambda r: r[0]):
            firsts.setdefault(r[1], r)
        for sku, r in firsts.items():
            facts[(sku, day)] = (r[3], bool(r[4]), bool(r[5]), r[0])
        metrics[day] = (len(firsts), skipped, len(resolved) - len(firsts), False)
    return facts, metrics


@settings(max_examples=15, deadline=None)
@given(st.lists(observation, min_size=1, max_size=25), st.data())
def test_day_load_matches_the_rules(spark, drawn, data):
    rows = []
    for i, (sku, day, price, in_stock, on_sale) in enumerate(drawn):
        rows.append((10 * i + 1, sku, day, price, in_stock, on_sale))
    # Replays: some rows arrive twice with the same sequence number and content.
    replays = data.draw(st.lists(st.sampled_from(rows), max_size=5))
    rows = rows + replays
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark, []))
    products = model.product_attributes()
    obs = spark.createDataFrame(
        [(seq, sku, day, price, i, o) for seq, sku, day, price, i, o in rows],
        "seq long, sku string, date_id date, price decimal(10,2), in_stock boolean, on_sale boolean",
    )
    load = load_days(obs, products)
    got_facts = {
        (r.sku, r.date_id): (r.price, r.in_stock, r.on_sale, r.price_obs_id) for r in load.facts.collect()
    }
    got_metrics = {
        r.date_id: (r.inserted, r.skipped, r.duplicates, r.rejected) for r in load.metrics.collect()
    }
    known = {"KET1", "KET2", "LMP1", "RUG1", "MAT1"}
    want_facts, want_metrics = expected(rows, known)
    assert got_facts == want_facts
    assert got_metrics == want_metrics
    for day, (inserted, skipped, duplicates, rejected) in got_metrics.items():
        if not rejected:
            assert inserted + skipped + duplicates == sum(1 for r in rows if r[2] == day)


def test_loading_on_top_of_the_same_facts_adds_nothing(spark):
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark))
    again = load_days(fixtures.observations(spark), model.product_attributes(), model.facts)
    assert again.facts.count() == 0
    assert sum(r.duplicates for r in again.metrics.collect()) == 10


def test_prices_keep_their_cents(spark):
    rows = [(1, "KET1", "2024-03-29", "-0.05", True, True)]
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark, rows))
    assert model.facts.first().price == Decimal("-0.05")


def test_digest_keeps_every_price_and_flag(spark):
    prices = [None, Decimal("0.00"), Decimal("-0.01"), Decimal("112.43"), Decimal("99999999.99"), Decimal("-99999999.99")]
    flags = [None, True, False]
    states = itertools.product(prices, flags, flags)
    rows = [(seq, f"S{seq}", dt.date(2026, 1, 1), *state) for seq, state in enumerate(states)]
    obs = spark.createDataFrame(rows, "seq long, sku string, date_id date, price decimal(10,2), in_stock boolean, on_sale boolean")
    assert sorted(map(tuple, observation_digest(obs).select(*obs.columns).collect()), key=lambda row: row[0]) == rows
