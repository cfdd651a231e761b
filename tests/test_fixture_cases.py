"""The hand-worked catalog and observations: every report's expected values."""

import datetime as dt
from decimal import Decimal

import pytest

from pricemart.operators import reports
from pricemart.operators.facts import date_rows
from pricemart.operators.star import StarModel
from tests import fixtures


@pytest.fixture(scope="module")
def model(spark):
    return StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark))


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_dimension_counts_keep_brands_of_ignored_lines(model):
    counts = {r.table_name: r.n_rows for r in model.dims.row_counts().collect()}
    assert counts == {"dim_brand": 3, "dim_category": 4, "dim_product": 5}


def test_first_line_wins_for_repeated_sku(model):
    ket1 = model.products.where("sku = 'KET1'").collect()
    assert len(ket1) == 1 and ket1[0].product_name == "Alpha Kettle"
    assert ket1[0].list_price == Decimal("100.00")


def test_ids_follow_first_appearance(model):
    brands = sorted(model.brands.collect(), key=lambda r: r.brand_id)
    assert [b.brand_name for b in brands] == ["Acme", "Bolt", "Ghost"]
    products = sorted(model.products.collect(), key=lambda r: r.product_id)
    assert [p.sku for p in products] == ["KET1", "KET2", "LMP1", "RUG1", "MAT1"]


def test_calendar_rows(model):
    rows = by_key(date_rows(model.load.loaded_days).collect(), "date_id")
    fri, sat, mon = dt.date(2024, 3, 29), dt.date(2024, 3, 30), dt.date(2024, 4, 1)
    assert (rows[fri].day_of_week, rows[fri].quarter, rows[fri].is_weekend) == ("Friday", 1, False)
    assert (rows[sat].day_of_week, rows[sat].is_weekend) == ("Saturday", True)
    assert (rows[mon].day_of_week, rows[mon].quarter, rows[mon].month_name) == ("Monday", 2, "April")


def test_load_metrics_totals(model):
    rows = model.load.metrics.collect()
    assert sum(r.inserted for r in rows) == 9
    assert sum(r.skipped for r in rows) == 1
    assert sum(r.duplicates for r in rows) == 1
    assert not any(r.rejected for r in rows)


def test_history_summary(model):
    row = reports.history_summary(model).first()
    assert (row.n_observations, row.n_products, row.n_days) == (9, 4, 3)


def test_latest_snapshot(model):
    rows = reports.latest_snapshot(model).collect()
    assert [(r.sku, r.price) for r in rows] == [("KET1", Decimal("90.00")), ("KET2", Decimal("60.00"))]


def test_price_movers(model):
    rows = reports.price_movers(model).collect()
    got = [(r.sku, r.abs_change, r.pct_change) for r in rows]
    assert got == [("LMP1", 20.0, None), ("KET1", -10.0, -10.0), ("KET2", 10.0, 20.0), ("RUG1", 0.0, 0.0)]


def test_category_price_promo(model):
    rows = reports.category_price_promo(model).collect()
    got = [(r.subcategory, r.n_products, r.avg_price, r.pct_observations_on_sale) for r in rows]
    assert got == [("Lamps", 1, 10.0, 50.0), ("Kettles", 2, 72.5, 16.7), ("Rugs", 1, 10.02, 0.0)]


def test_brand_stockout(model):
    rows = reports.brand_stockout(model).collect()
    assert [(r.brand_name, r.stockout_rate_pct, r.observations) for r in rows] == [
        ("Bolt", 33.3, 3),
        ("Acme", 16.7, 6),
    ]


def test_daily_trend_rounds_half_up(model):
    rows = reports.daily_price_trend(model).collect()
    assert [(r.avg_price, r.pct_on_sale) for r in rows] == [(40.01, 25.0), (51.67, 33.3), (75.0, 0.0)]


def test_price_trend_rounds_half_even(model):
    rows = reports.price_trend(model).collect()
    assert [(r.avg_price, r.pct_on_sale) for r in rows] == [(40.0, 25.0), (51.67, 33.33), (75.0, 0.0)]


def test_price_volatility(model):
    rows = reports.price_volatility(model).collect()
    assert [(r.sku, r.volatility_pct) for r in rows] == [
        ("LMP1", 141.4),
        ("KET1", 11.1),
        ("KET2", 9.1),
        ("RUG1", None),
    ]


def test_report_highlights_trend_endpoints(model):
    rows = [r for r in reports.report_highlights(model).collect() if r.section == "trend"]
    assert sorted((r.rank, r.label, r.value) for r in rows) == [(1, "2024-03-29", 40.0), (2, "2024-04-01", 75.0)]


def test_null_price_for_known_sku_rejects_the_day(spark):
    rows = fixtures.OBSERVATIONS + [(12, "KET1", "2024-04-02", None, True, False)]
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark, rows))
    metrics = by_key(model.load.metrics.collect(), "date_id")
    bad = metrics[dt.date(2024, 4, 2)]
    assert bad.rejected and bad.inserted == 0 and bad.duplicates == 0
    days = {r.date_id for r in date_rows(model.load.loaded_days).collect()}
    assert dt.date(2024, 4, 2) not in days
    assert model.facts.where("date_id = date'2024-04-02'").count() == 0


def test_constraint_check_counts_and_strict_rejection(spark):
    from pricemart.operators.quality import ConstraintViolation, constraint_check, require_clean

    rows = fixtures.OBSERVATIONS + [(12, "KET1", "2024-04-02", None, True, False)]
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark, rows))
    checks = constraint_check(model.dims, model.observations)
    got = {(r.table_name, r.rule): r.n_violations for r in checks.collect()}
    assert got == {
        ("dim_product", "unique_sku"): 1,
        ("fact_price_history", "fk_product"): 1,
        ("fact_price_history", "not_null_price"): 1,
        ("fact_price_history", "unique_product_date"): 1,
        ("fact_price_history", "rejected_days"): 1,
    }
    with pytest.raises(ConstraintViolation):
        require_clean(checks)
    clean = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark))
    require_clean(constraint_check(clean.dims, clean.observations))
