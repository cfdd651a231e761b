"""Requested runs: failed, rejected and loaded outcomes, and keys shared between runs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricemart.operators.dispatch import dispatch_runs
from pricemart.operators.star import StarModel
from pricemart.schemas import INGEST_RUNS
from tests import fixtures

REQUESTED = dt.datetime(2024, 4, 2, 8, 0, 0)


def runs(spark, rows):
    return spark.createDataFrame(
        [(run_id, dt.date.fromisoformat(day), mode, REQUESTED) for run_id, day, mode in rows], INGEST_RUNS
    )


def run_obs(spark, rows):
    obs = fixtures.observations(spark, [r[1:] for r in rows])
    ids = spark.createDataFrame([(r[1], r[0]) for r in rows], "seq long, run_id long")
    return obs.join(ids, "seq").select("run_id", "seq", "sku", "date_id", "price", "in_stock", "on_sale")


def test_outcomes_and_first_loaded_run_wins(spark):
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark))
    requested = runs(
        spark,
        [
            (1, "2024-03-29", "simulate"),
            (2, "2024-03-29", "api"),
            (3, "2024-03-30", "scraper"),
            (4, "2024-03-30", "simulate"),
            (5, "2024-04-01", "simulate"),
            (6, "2024-04-05", "simulate"),
        ],
    )
    observations = run_obs(
        spark,
        [
            (1, 1, "KET1", "2024-03-29", "100.00", True, False),
            (1, 2, "ZZ", "2024-03-29", None, True, False),
            (2, 3, "KET1", "2024-03-29", "99.00", True, False),
            (2, 4, "KET2", "2024-03-29", "50.00", None, None),
            (4, 5, "KET1", "2024-03-30", None, True, False),
            (4, 6, "KET2", "2024-03-30", "55.00", True, False),
            (5, 7, "KET1", "2024-04-01", "90.00", True, False),
            (5, 8, "KET1", "2024-04-01", "91.00", True, False),
        ],
    )
    result = dispatch_runs(requested, observations, model.product_attributes())
    got = {r.run_id: (r.outcome, r.inserted, r.skipped, r.duplicates) for r in result.outcomes.collect()}
    assert got == {
        1: ("loaded", 1, 1, 0),
        2: ("loaded", 1, 0, 1),
        3: ("failed", 0, 0, 0),
        4: ("rejected", 0, 0, 0),
        5: ("loaded", 1, 0, 1),
        6: ("loaded", 0, 0, 0),
    }
    facts = {(r.sku, r.date_id): r for r in result.facts.collect()}
    assert facts[("KET1", dt.date(2024, 3, 29))].price == Decimal("100.00")
    assert facts[("KET2", dt.date(2024, 3, 29))].in_stock is False
    assert facts[("KET1", dt.date(2024, 4, 1))].price == Decimal("90.00")
    assert ("KET2", dt.date(2024, 3, 30)) not in facts
    days = {r.date_id for r in result.loaded_dates.collect()}
    assert days == {dt.date(2024, 3, 29), dt.date(2024, 4, 1), dt.date(2024, 4, 5)}


def test_existing_facts_count_as_duplicates(spark):
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark))
    existing = model.facts.where(F.col("date_id") == F.lit(dt.date(2024, 4, 1)))
    requested = runs(spark, [(1, "2024-04-01", "simulate")])
    observations = run_obs(spark, [(1, 10, "KET1", "2024-04-01", "70.00", True, False)])
    result = dispatch_runs(requested, observations, model.product_attributes(), existing)
    row = result.outcomes.first()
    assert (row.outcome, row.inserted, row.duplicates) == ("loaded", 0, 1)


def sequential(requested, observations, known):
    """The runs replayed one by one, as a scheduler would execute them."""
    facts, outcomes = {}, {}
    for run_id, day, mode in sorted(requested):
        if mode not in ("simulate", "bestbuy", "api"):
            outcomes[run_id] = ("failed", 0, 0, 0)
            continue
        rows = sorted((r for r in observations if r[0] == run_id), key=lambda r: r[1])
        resolved = [r for r in rows if r[2] in known]
        skipped = len(rows) - len(resolved)
        if any(r[4] is None for r in resolved):
            outcomes[run_id] = ("rejected", 0, skipped, 0)
            continue
        inserted = 0
        for r in resolved:
            key = (r[2], r[3])
            if key not in facts:
                facts[key] = r[4]
                inserted += 1
        outcomes[run_id] = ("loaded", inserted, skipped, len(resolved) - inserted)
    return outcomes, facts


def test_set_based_dispatch_equals_sequential_replay(spark):
    import random

    rng = random.Random(7)
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark))
    products = model.product_attributes()
    days = ["2024-03-29", "2024-03-30"]
    for trial in range(6):
        requested = [
            (run_id, rng.choice(days), rng.choice(["simulate", "api", "bestbuy", "scraper", "Simulate"]))
            for run_id in range(1, 9)
        ]
        obs, seq = [], 0
        for run_id, day, _ in requested:
            for _ in range(rng.randint(0, 5)):
                seq += 1
                price = None if rng.random() < 0.08 else f"{rng.randint(1, 99)}.00"
                obs.append((run_id, seq, rng.choice(["KET1", "KET2", "LMP1", "ZZ"]), day, price, True, False))
        want_outcomes, want_facts = sequential(
            [(r, dt.date.fromisoformat(d), m) for r, d, m in requested],
            [(o[0], o[1], o[2], dt.date.fromisoformat(o[3]), o[4]) for o in obs],
            {"KET1", "KET2", "LMP1", "RUG1", "MAT1"},
        )
        result = dispatch_runs(runs(spark, requested), run_obs(spark, obs), products)
        got = {r.run_id: (r.outcome, r.inserted, r.skipped, r.duplicates) for r in result.outcomes.collect()}
        assert got == want_outcomes, trial
        facts = {(r.sku, r.date_id): (str(r.price) if r.price is not None else None) for r in result.facts.collect()}
        assert facts == want_facts, trial
