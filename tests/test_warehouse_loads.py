"""On-disk loads: create-if-absent, insert-only ids, reruns, split loads and rejected days."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from pricemart import jobs
from pricemart.operators.facts import snapshot_observations
from pricemart.plans.warehouse import Warehouse
from pricemart.sources import feeds
from tests import fixtures


def fresh(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pricemart-wh-test-"))
    wh.create_tables()
    return wh


def counts(wh):
    return {r.table_name: r.n_rows for r in wh.row_counts().collect()}


def test_create_tables_twice_keeps_existing_rows(spark):
    wh = fresh(spark)
    wh.load_catalog(fixtures.catalog_lines(spark))
    before = counts(wh)
    wh.create_tables()
    assert counts(wh) == before


def test_rerun_adds_nothing_and_counts_duplicates(spark):
    wh = fresh(spark)
    wh.load_catalog(fixtures.catalog_lines(spark))
    first = wh.load_observations(fixtures.observations(spark)).collect()
    second = wh.load_observations(fixtures.observations(spark)).collect()
    assert sum(r.inserted for r in first) == 9
    assert sum(r.inserted for r in second) == 0
    assert sum(r.skipped for r in second) == 1
    assert sum(r.duplicates for r in second) == 10
    assert counts(wh)["fact_price_history"] == 9
    assert counts(wh)["dim_date"] == 3


def test_split_catalog_load_keeps_ids(spark):
    lines = fixtures.catalog_lines(spark)
    whole = fresh(spark)
    whole.load_catalog(lines)
    split = fresh(spark)
    split.load_catalog(lines.where("line_seq <= 3"))
    early = {r.brand_name: r.brand_id for r in split.table("dim_brand").collect()}
    split.load_catalog(lines.where("line_seq > 3"))
    for name in ("dim_brand", "dim_category", "dim_product"):
        a = sorted(whole.table(name).collect())
        b = sorted(split.table(name).collect())
        assert a == b
    late = {r.brand_name: r.brand_id for r in split.table("dim_brand").collect()}
    assert all(late[k] == v for k, v in early.items())


def test_reload_of_overlapping_lines_changes_nothing(spark):
    wh = fresh(spark)
    lines = fixtures.catalog_lines(spark)
    wh.load_catalog(lines)
    before = sorted(wh.table("dim_product").collect())
    wh.load_catalog(lines)
    assert sorted(wh.table("dim_product").collect()) == before


def test_rejected_day_leaves_tables_untouched(spark):
    wh = fresh(spark)
    wh.load_catalog(fixtures.catalog_lines(spark))
    wh.load_observations(fixtures.observations(spark))
    before = counts(wh)
    bad = fixtures.observations(
        spark, [(20, "KET1", "2024-04-02", None, True, False), (21, "KET2", "2024-04-02", "5.00", True, False)]
    )
    metrics = wh.load_observations(bad).collect()
    assert metrics[0].rejected
    assert counts(wh) == before


def test_day_split_or_order_gives_the_same_facts(spark, sf0001):
    obs = snapshot_observations(feeds.price_snapshots(spark, sf0001))
    lines = feeds.catalog_feed(spark, sf0001)
    one = fresh(spark)
    one.load_catalog(lines)
    one.load_observations(obs)
    two = fresh(spark)
    two.load_catalog(lines)
    cut = F.lit(dt.date(2025, 12, 31))
    two.load_observations(obs.where(F.col("date_id") > cut))
    two.load_observations(obs.where(F.col("date_id") <= cut))
    assert sorted(one.table("fact_price_history").collect()) == sorted(two.table("fact_price_history").collect())


def test_a_load_that_breaks_off_shows_nothing(spark):
    wh = fresh(spark)
    wh.load_catalog(fixtures.catalog_lines(spark))
    broken = wh.begin_load(fixtures.observations(spark))
    broken.write_dates()
    broken.write_facts()
    assert counts(wh)["dim_date"] == 0 and counts(wh)["fact_price_history"] == 0
    wh.load_observations(fixtures.observations(spark))
    assert counts(wh)["dim_date"] == 3 and counts(wh)["fact_price_history"] == 9
    assert sum(r.inserted for r in wh.load_counts().collect()) == 9


def test_second_pass_completes_interrupted_days(spark, sf0001):
    rows = jobs.interrupted_load_recovery(spark, sf0001).collect()
    facts = jobs.snapshot_backfill(spark, sf0001).groupBy("date_id").count().collect()
    facts = {r.date_id: r["count"] for r in facts}
    for r in rows:
        shown = r.outcome == "loaded"
        assert r.has_date_row == shown
        assert r.n_facts == (facts.get(r.date_id, 0) if shown else 0)
        if r.pass_no == 1:
            assert (r.date_id.day == 1 and r.outcome != "loaded") or r.outcome != "interrupted"
            assert r.outcome == "rejected" or r.inserted == r.n_facts
        elif r.outcome == "loaded":
            assert r.inserted == (r.n_facts if r.date_id.day == 1 else 0)
    assert {r.outcome for r in rows} == {"loaded", "interrupted", "rejected"}


def test_metrics_balance(spark, sf0001):
    wh = fresh(spark)
    wh.load_catalog(feeds.catalog_feed(spark, sf0001))
    snaps = feeds.price_snapshots(spark, sf0001)
    metrics = wh.load_observations(snapshot_observations(snaps))
    per_day = {r.date_id: r.n for r in snaps.groupBy("date_id").agg(F.count("*").alias("n")).collect()}
    for r in metrics.collect():
        if not r.rejected:
            assert r.inserted + r.skipped + r.duplicates == per_day[r.date_id]


def test_splitting_days_in_arrival_order_changes_nothing(spark, sf0001):
    snaps = feeds.price_snapshots(spark, sf0001)
    lines = feeds.catalog_feed(spark, sf0001)
    cut = snaps.approxQuantile("snap_seq", [0.5], 0.0001)[0]
    obs = snapshot_observations(snaps)
    one = fresh(spark)
    one.load_catalog(lines)
    one.load_observations(obs)
    two = fresh(spark)
    two.load_catalog(lines)
    # Only days that no batch rejects compare: a null price rejects just the batch it is in.
    two.load_observations(obs.where(F.col("seq") <= cut))
    two.load_observations(obs.where(F.col("seq") > cut))
    bad = {r.date_id for r in snaps.where(F.col("price").isNull()).select("date_id").distinct().collect()}
    def keep(rows):
        return sorted(r for r in rows if r.date_id not in bad)

    assert keep(one.table("fact_price_history").collect()) == keep(two.table("fact_price_history").collect())


def test_repartitioned_input_gives_the_same_load(spark, sf0001):
    from pricemart.operators.facts import load_days
    from pricemart.operators.star import StarModel

    model = StarModel.from_feeds(spark, sf0001)
    obs = snapshot_observations(feeds.price_snapshots(spark, sf0001))
    a = load_days(obs, model.product_attributes())
    b = load_days(obs.repartition(7, "seq"), model.product_attributes())
    assert sorted(a.facts.collect()) == sorted(b.facts.collect())
    assert sorted(a.metrics.collect()) == sorted(b.metrics.collect())


def test_daily_load_rerun_and_unknown_mode(spark, sf0001):
    from pricemart.jobs import daily_snapshot_load_for

    wh = fresh(spark)
    wh.load_catalog(feeds.catalog_feed(spark, sf0001))
    day = dt.date(2026, 6, 30)
    first = daily_snapshot_load_for(spark, sf0001, wh, day, "simulate").first()
    before = counts(wh)
    second = daily_snapshot_load_for(spark, sf0001, wh, day, "simulate").first()
    assert first.outcome == "loaded" and first.inserted > 0
    assert second.outcome == "loaded" and second.inserted == 0
    assert second.duplicates == first.inserted + first.duplicates
    assert counts(wh) == before
    failed = daily_snapshot_load_for(spark, sf0001, wh, day, "scraper").first()
    assert (failed.outcome, failed.inserted, failed.skipped, failed.duplicates) == ("failed", 0, 0, 0)
    assert counts(wh) == before
    empty_day = daily_snapshot_load_for(spark, sf0001, wh, dt.date(2026, 7, 2), "simulate").first()
    assert empty_day.outcome == "loaded" and empty_day.inserted == 0
    assert counts(wh)["dim_date"] == before["dim_date"] + 1
