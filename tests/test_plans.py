"""Physical plans: no Python in the report paths, pruned scans, bounded top-k."""

import contextlib
import io
import re

from pricemart import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str, table: str) -> list[str]:
    schemas = []
    for block in text.split("\n\n"):
        if "Scan parquet" in block and f"{table}.parquet" in block:
            found = re.search(r"ReadSchema: (struct<.*>)", block)
            if found:
                schemas.append(found.group(1))
    return schemas


def test_reports_run_without_python(spark, sf0001):
    for job in (jobs.price_volatility, jobs.category_price_promo, jobs.price_movers, jobs.load_metrics):
        text = plan(job(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_snapshot_scan_reads_only_needed_columns(spark, sf0001):
    schemas = read_schemas(plan(jobs.daily_price_trend(spark, sf0001)), "price_snapshots")
    assert schemas
    for schema in schemas:
        assert "landed_at" not in schema


def test_late_arrivals_reads_two_columns(spark, sf0001):
    schemas = read_schemas(plan(jobs.late_arrivals(spark, sf0001)), "price_snapshots")
    assert schemas == ["struct<date_id:date,landed_at:timestamp>"]


def test_top_k_is_a_bounded_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(jobs.price_movers(spark, sf0001))


def test_digest_is_hash_aggregated(spark, sf0001):
    assert "SortAggregate" not in plan(jobs.load_metrics(spark, sf0001))


def test_day_load_prunes_existing_facts_to_its_days(spark, sf0001):
    import tempfile

    from pyspark.sql import functions as F

    from pricemart.operators.facts import load_days, snapshot_observations
    from pricemart.plans.warehouse import Warehouse
    from pricemart.sources import feeds

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pricemart-plan-"))
    wh.create_tables()
    wh.load_catalog(feeds.catalog_feed(spark, sf0001))
    obs = snapshot_observations(feeds.price_snapshots(spark, sf0001))
    wh.load_observations(obs)
    literal_day = obs.where(F.col("date_id") == F.lit("2026-06-30").cast("date"))
    text = plan(load_days(literal_day, wh.table("dim_product"), wh.table("fact_price_history")).metrics)
    assert re.search(r"PartitionFilters: \[[^\n]*\(date_id#\d+ = 2026-06-30\)", text)
    some_rows = obs.where(F.col("seq") > 177000000000000000)
    text = plan(load_days(some_rows, wh.table("dim_product"), wh.table("fact_price_history")).metrics)
    assert "dynamicpruningexpression(date_id" in text


def test_a_load_aggregates_the_feed_once(spark, sf0001):
    from pricemart.operators.facts import load_days, snapshot_observations
    from pricemart.operators.star import StarModel
    from pricemart.sources import feeds

    obs = snapshot_observations(feeds.price_snapshots(spark, sf0001))
    load = load_days(obs, StarModel.from_feeds(spark, sf0001).product_attributes(), materialise_digest=True)
    assert "price_snapshots" not in plan(load.facts) + plan(load.metrics)


def test_monthly_loads_read_only_their_month(spark, sf0001, monkeypatch):
    from pricemart.plans.warehouse import Warehouse

    wh = jobs._warehouse(spark, sf0001, "monthly-plans")
    plans = []
    monkeypatch.setattr(Warehouse, "load_observations", lambda self, rows: plans.append(plan(rows)))
    months = [month for month, _ in jobs._monthly_loads(spark, sf0001, wh)]
    assert len(months) > 1
    for month, text in zip(months, plans):
        assert re.search(rf"PartitionFilters: \[[^\n]*\(month#\d+ = {month}\)", text)


def test_stored_reports_join_products_after_grouping(spark):
    from pricemart.operators import reports
    from pricemart.operators.star import StarModel, StoredStar
    from tests import fixtures

    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark)).materialise_facts()
    stored = StoredStar(model.products, model.brands, model.categories, model.facts.drop("sku"))
    assert "Join" not in plan(reports.price_trend(stored))
    for report in (reports.price_wide, reports.price_volatility, reports.promo_intensity, reports.stockout_by_brand):
        assert sorted(report(stored).collect()) == sorted(report(model).collect())
