"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from pricemart import jobs
from pricemart.operators import catalog_sql as C
from pricemart.operators import reports_sql as R
from pricemart.operators import warehouse_sql as W
from tests.compare import assert_same_rows, duckdb_rows

PAIRS = [
    (jobs.price_wide, R.PRICE_WIDE_SQL),
    (jobs.history_summary, R.HISTORY_SUMMARY_SQL),
    (jobs.latest_snapshot, R.LATEST_SNAPSHOT_SQL),
    (jobs.price_movers, R.PRICE_MOVERS_SQL),
    (jobs.category_price_promo, R.CATEGORY_PRICE_PROMO_SQL),
    (jobs.brand_stockout, R.BRAND_STOCKOUT_SQL),
    (jobs.daily_price_trend, R.DAILY_PRICE_TREND_SQL),
    (jobs.price_volatility, R.PRICE_VOLATILITY_SQL),
    (jobs.promo_intensity, R.PROMO_INTENSITY_SQL),
    (jobs.stockout_by_brand, R.STOCKOUT_BY_BRAND_SQL),
    (jobs.price_trend, R.PRICE_TREND_SQL),
    (jobs.price_drift, R.PRICE_DRIFT_SQL),
    (jobs.promo_vs_catalog_average, R.PROMO_VS_CATALOG_AVERAGE_SQL),
    (jobs.repeated_stockout_skus, R.REPEATED_STOCKOUT_SKUS_SQL),
    (jobs.volatile_promoted_subcategories, R.VOLATILE_PROMOTED_SUBCATEGORIES_SQL),
    (jobs.price_floor_breaches, R.PRICE_FLOOR_BREACHES_SQL),
    (jobs.latest_price_per_product, R.LATEST_PRICE_PER_PRODUCT_SQL),
    (jobs.category_daily_trend, R.CATEGORY_DAILY_TREND_SQL),
    (jobs.brand_daily_availability, R.BRAND_DAILY_AVAILABILITY_SQL),
    (jobs.weekly_price_index, R.WEEKLY_PRICE_INDEX_SQL),
    (jobs.resolve_sku, W.RESOLVE_SKU_SQL),
    (jobs.unknown_skus, W.UNKNOWN_SKUS_SQL),
    (jobs.load_metrics, W.LOAD_METRICS_SQL),
    (jobs.constraint_check, W.CONSTRAINT_CHECK_SQL),
    (jobs.rejected_snapshot_days, W.REJECTED_SNAPSHOT_DAYS_SQL),
    (jobs.duplicate_observations, W.DUPLICATE_OBSERVATIONS_SQL),
    (jobs.late_arrivals, W.LATE_ARRIVALS_SQL),
    (jobs.source_price_comparison, W.SOURCE_PRICE_COMPARISON_SQL),
    (jobs.dim_row_counts, W.DIM_ROW_COUNTS_SQL),
    (jobs.warehouse_setup, W.WAREHOUSE_SETUP_SQL),
    (jobs.snapshot_backfill, W.SNAPSHOT_BACKFILL_SQL),
    (jobs.fact_idempotent_append, W.FACT_IDEMPOTENT_APPEND_SQL),
    (jobs.dim_date_load, W.DIM_DATE_LOAD_SQL),
    (jobs.stockout_streaks, W.STOCKOUT_STREAKS_SQL),
    (jobs.price_change_events, W.PRICE_CHANGE_EVENTS_SQL),
    (jobs.observation_gaps, W.OBSERVATION_GAPS_SQL),
    (jobs.heavy_hitter_skus, W.HEAVY_HITTER_SKUS_SQL),
    (jobs.catalog_change_audit, W.CATALOG_CHANGE_AUDIT_SQL),
    (jobs.price_payload_normalize, W.PRICE_PAYLOAD_NORMALIZE_SQL),
    (jobs.provider_payload_normalize, W.PROVIDER_PAYLOAD_NORMALIZE_SQL),
    (jobs.search_payload_scan, C.SEARCH_PAYLOAD_SCAN_SQL),
    (jobs.catalog_top_per_term, C.CATALOG_TOP_PER_TERM_SQL),
    (jobs.catalog_valid_products, C.CATALOG_VALID_PRODUCTS_SQL),
    (jobs.catalog_dedup_sku, C.CATALOG_DEDUP_SKU_SQL),
    (jobs.catalog_hierarchy, C.CATALOG_HIERARCHY_SQL),
    (jobs.catalog_defaults, C.CATALOG_DEFAULTS_SQL),
    (jobs.catalog_seed_from_search, C.CATALOG_SEED_FROM_SEARCH_SQL),
]

ORDERED = {"latest_snapshot", "price_movers", "daily_price_trend", "price_trend"}


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    rows = df.collect()
    cols, expected = duckdb_rows(sf001, sql)
    assert list(df.columns) == cols
    assert_same_rows(rows, expected, cols, ordered=job.__name__ in ORDERED)


ODD_JOBS = [p for p in PAIRS if p[0].__name__ in {
    "price_volatility", "load_metrics", "constraint_check", "warehouse_setup",
    "catalog_change_audit", "duplicate_observations", "category_price_promo", "brand_stockout",
    "price_payload_normalize", "provider_payload_normalize", "dim_row_counts", "price_movers",
    "search_payload_scan", "catalog_seed_from_search", "snapshot_backfill", "stockout_streaks",
    "source_price_comparison", "rejected_snapshot_days",
}]


@pytest.mark.parametrize("job,sql", ODD_JOBS, ids=[p[0].__name__ for p in ODD_JOBS])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    df = job(spark, odd)
    cols, expected = duckdb_rows(odd, sql)
    assert_same_rows(df.collect(), expected, cols)
