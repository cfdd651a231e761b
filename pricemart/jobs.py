"""Ready-to-run jobs: each reads the feeds landed under ``root`` and returns a DataFrame.

Every function takes ``(spark, root)``; ``root`` is the folder holding one Parquet dataset
per feed (``catalog_feed``, ``price_snapshots``, ``search_responses``, ``price_responses``,
``provider_responses``, ``ingest_runs``). Jobs that write (warehouse loads, CSV exports,
rejects) do so under a fresh folder inside the session's checkpoint root, and return what
they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.calendar import utc_date
from pricemart.operators import catalog, price_review, quality, reports, sketches, timeseries
from pricemart.operators.category_model import predict_categories
from pricemart.operators.dispatch import dispatch_runs
from pricemart.operators.facts import (
    load_days,
    resolve_observations,
    snapshot_observations,
    unknown_sku_counts,
)
from pricemart.operators.families import connected_families, sku_name_edges
from pricemart.operators.forecast import price_forecast as forecast_prices
from pricemart.operators.forecast import stockout_forecast as forecast_stockouts
from pricemart.operators.price_as_of import price_as_of
from pricemart.operators.price_levels import price_levels
from pricemart.operators.sku_repair import repairable_observations
from pricemart.operators.star import StarModel, StoredStar
from pricemart.plans.compaction import compact_facts, fact_files
from pricemart.plans.export import export_reports
from pricemart.plans.product_history import load_product_history, product_versions
from pricemart.plans.report_totals import refresh_totals, report_figures
from pricemart.plans.warehouse import Warehouse
from pricemart.session import fresh_work_dir, materialise
from pricemart.sources import feeds, payloads
from pricemart.sources.catalog_csv import read_catalog_text, write_catalog_csv
from pricemart.sources.observations import day_observations, failed_runs, run_observations

FACT_OUTPUT = ["sku", "date_id", "price", "in_stock", "on_sale"]


def _model(spark: SparkSession, root: str) -> StarModel:
    return StarModel.from_feeds(spark, root)


# ---------------------------------------------------------------------------------------------
# Reports over the lazily loaded star
# ---------------------------------------------------------------------------------------------


def price_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every fact joined to its product, brand and category: the analysts' wide table."""
    return reports.price_wide(_model(spark, root))


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many facts were loaded, how many products they cover and how many days they span."""
    return reports.history_summary(_model(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every product observed on the latest loaded day, by category and price."""
    return reports.latest_snapshot(_model(spark, root).of_latest_day())


def price_movers(spark: SparkSession, root: str) -> DataFrame:
    """The 15 products whose price moved most between their first and last observed day."""
    return reports.price_movers(_model(spark, root))


def category_price_promo(spark: SparkSession, root: str) -> DataFrame:
    """Per category pair: products, mean observed price and share of observations on sale."""
    return reports.category_price_promo(_model(spark, root))


def brand_stockout(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: share of observations out of stock and the number of observations."""
    return reports.brand_stockout(_model(spark, root))


def daily_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per day, from the fact table alone: mean price and share on sale (half away from zero)."""
    return reports.daily_price_trend(_model(spark, root))


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU: mean, sample std, min, max and coefficient of variation of price levels."""
    return reports.price_volatility(_model(spark, root))


def promo_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per category pair: percent of observations on sale, half to even (BI export)."""
    return reports.promo_intensity(_model(spark, root))


def stockout_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: percent of observations out of stock, half to even (BI export)."""
    return reports.stockout_by_brand(_model(spark, root))


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per day from the wide table: mean price and percent on sale, 2 dp half to even."""
    return reports.price_trend(_model(spark, root))


def report_highlights(spark: SparkSession, root: str) -> DataFrame:
    """The printed highlights: top volatile SKUs, promoted pairs, stock-out brands, trend ends."""
    return reports.report_highlights(_model(spark, root).materialise_facts())


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Overall price drift: percent change of mean price between the first and last day."""
    return reports.price_drift(_model(spark, root))


def promo_vs_catalog_average(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's share on sale beside the whole catalog's share, and the excess."""
    return reports.promo_vs_catalog_average(_model(spark, root))


def repeated_stockout_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs out of stock on at least three observed days, for replenishment review."""
    return reports.repeated_stockout_skus(_model(spark, root))


def volatile_promoted_subcategories(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: mean SKU volatility beside the promotion share."""
    return reports.volatile_promoted_subcategories(_model(spark, root).materialise_facts())


def price_floor_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Facts priced below 80% of the product's list price."""
    return reports.price_floor_breaches(_model(spark, root))


def latest_price_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Each product's own latest fact and how many days it trails the latest day."""
    return reports.latest_price_per_product(_model(spark, root).materialise_facts())


def category_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per pair and day: mean price, share on sale and share out of stock."""
    return reports.category_daily_trend(_model(spark, root))


def brand_daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and day: observations, out-of-stock observations and their percentage."""
    return reports.brand_daily_availability(_model(spark, root))


def weekly_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Per category pair and week: observed prices as a percentage of list prices."""
    return reports.weekly_price_index(_model(spark, root))


# ---------------------------------------------------------------------------------------------
# Time series, sketches, families and forecasts
# ---------------------------------------------------------------------------------------------


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each product's runs of consecutive days out of stock."""
    return timeseries.stockout_streaks(_model(spark, root).facts)


def promo_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each product's runs of consecutive days on sale, with the deepest cut of the run."""
    model = _model(spark, root)
    return timeseries.promo_episodes(model.facts, model.product_attributes())


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every price change of a product against its previous fact."""
    return timeseries.price_change_events(_model(spark, root).facts)


def price_ewma(spark: SparkSession, root: str) -> DataFrame:
    """Each product's price series smoothed with an exponentially weighted mean (alpha 0.3)."""
    return timeseries.price_ewma(_model(spark, root).facts)


def suspect_prices(spark: SparkSession, root: str) -> DataFrame:
    """Facts priced at or below zero, or far from the product's recent level."""
    return price_review.suspect_prices(_model(spark, root).facts)


def real_promo_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Each promotion's lowest price against the product's lowest price in the 30 days before."""
    model = _model(spark, root).materialise_facts()
    return price_review.real_promo_cuts(model.facts, model.product_attributes())


def matched_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index per subcategory that compares each product only with itself."""
    model = _model(spark, root)
    return price_review.matched_price_index(model.facts, model.product_attributes())


def observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per product: days without a fact between its first and last fact, and the longest gap."""
    return timeseries.observation_gaps(_model(spark, root).facts)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per category pair: approximate median, 90th and 99th percentile of price."""
    return sketches.approx_price_quantiles(_model(spark, root).wide)


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows and an HLL++ estimate of distinct SKU texts."""
    return sketches.approx_distinct_products(feeds.price_snapshots(spark, root))


def heavy_hitter_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs holding at least 1% of the feed's rows, with their counts and shares."""
    return sketches.heavy_hitter_skus(feeds.price_snapshots(spark, root))


def sku_family_groups(spark: SparkSession, root: str) -> DataFrame:
    """SKUs connected through shared product names (connected components)."""
    accepted = _model(spark, root).dims.accepted
    return connected_families(sku_name_edges(accepted))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day price forecasts for the last quarter, learned from earlier days only."""
    return forecast_prices(_model(spark, root).materialise_facts().facts)


def stockout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Stock-out probabilities for the last quarter, learned from earlier days only."""
    return forecast_stockouts(_model(spark, root).materialise_facts().facts)


def price_guardrails(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """Price floors and ceilings for the most volatile SKUs."""
    return reports.price_guardrails(_model(spark, root).materialise_facts(), top_n)


# ---------------------------------------------------------------------------------------------
# Quality and load views
# ---------------------------------------------------------------------------------------------


def resolve_sku(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows mapped to their catalogued product (exact SKU text)."""
    model = _model(spark, root)
    return resolve_observations(feeds.price_snapshots(spark, root), model.product_attributes())


def unknown_skus(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows skipped because their SKU is not catalogued, and distinct such SKUs."""
    model = _model(spark, root)
    return unknown_sku_counts(feeds.price_snapshots(spark, root), model.product_attributes())


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the feed: inserted, skipped, duplicate counts and whether the day was rejected."""
    return _model(spark, root).load.metrics.select("date_id", "inserted", "skipped", "duplicates", "rejected")


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL, UNIQUE and foreign-key violations of a candidate load."""
    model = _model(spark, root)
    return quality.constraint_check(model.dims, model.observations)


def rejected_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Days rejected whole because a catalogued SKU came without a price."""
    model = _model(spark, root)
    return quality.rejected_snapshot_days(feeds.price_snapshots(spark, root), model.product_attributes())


def duplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Product-days with more than one observation, and which one is kept."""
    model = _model(spark, root)
    return quality.duplicate_observations(feeds.price_snapshots(spark, root), model.product_attributes())


def catalog_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Catalog re-listings whose attributes differ from the loaded product."""
    return quality.catalog_change_audit(feeds.catalog_feed(spark, root))


def source_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per product and day: the snapshot fact's price beside the retailer's price response."""
    model = _model(spark, root)
    retailer = payloads.price_observations(feeds.price_responses(spark, root))
    return quality.source_price_comparison(model.facts, retailer, model.product_attributes())


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per day: observations that landed two or more days late."""
    return quality.late_arrivals(feeds.price_snapshots(spark, root))


def dim_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the brand, category and product dimensions."""
    return _model(spark, root).dims.row_counts()


# ---------------------------------------------------------------------------------------------
# Payloads and the catalog seeded from search
# ---------------------------------------------------------------------------------------------


def search_payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """Search responses flattened to one row per product hit; failures go to a rejects folder."""
    responses = feeds.search_responses(spark, root)
    rejects = payloads.response_rejects(responses, "search")
    rejects.write.mode("overwrite").parquet(fresh_work_dir(spark, "search-rejects"))
    return payloads.search_hits(responses)


def price_payload_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Retailer price responses as observations from each response's first product."""
    return payloads.price_observations(feeds.price_responses(spark, root))


def provider_payload_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Generic-provider responses as observations of the common shape."""
    return payloads.provider_observations(feeds.provider_responses(spark, root))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response that yields no row, with the reason."""
    return payloads.payload_rejects(
        feeds.search_responses(spark, root),
        feeds.price_responses(spark, root),
        feeds.provider_responses(spark, root),
    )


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return payloads.search_hits(feeds.search_responses(spark, root))


def catalog_top_per_term(spark: SparkSession, root: str, per_term: int = 20) -> DataFrame:
    """The 20 highest-priced hits of each search request."""
    return catalog.top_per_term(_hits(spark, root), per_term).select(
        "response_id", "term_seq", "pos", "sku", "sale_price", "price_rank"
    )


def catalog_valid_products(spark: SparkSession, root: str, per_term: int = 20) -> DataFrame:
    """Top hits with a usable SKU and a nonzero sale price."""
    kept = catalog.top_per_term(_hits(spark, root), per_term)
    return catalog.valid_products(kept).select("response_id", "term_seq", "pos", "sku", "sale_price")


def _kept_hits(spark: SparkSession, root: str, per_term: int = 20) -> DataFrame:
    return catalog.dedup_sku(catalog.valid_products(catalog.top_per_term(_hits(spark, root), per_term)))


def catalog_dedup_sku(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's first valid hit in search order, then page order."""
    return _kept_hits(spark, root).select("sku", "response_id", "term_seq", "pos")


def catalog_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Category and subcategory of each kept hit from its category path."""
    return catalog.with_hierarchy(_kept_hits(spark, root)).select("sku", "category", "subcategory")


def category_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The likeliest category pair of each product hit, judged without its own category path."""
    return predict_categories(materialise(_kept_hits(spark, root)))


def catalog_defaults(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Name, brand, list price and first-seen stamp of each kept hit."""
    stamp = as_of if as_of is not None else catalog.search_as_of(feeds.search_responses(spark, root))
    return catalog.with_defaults(_kept_hits(spark, root), stamp).select(
        "sku", "product_name", "brand", "list_price", "first_seen"
    )


def _seeded(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    responses = feeds.search_responses(spark, root)
    stamp = as_of if as_of is not None else catalog.search_as_of(responses)
    return catalog.seed_catalog(payloads.search_hits(responses), stamp)


def catalog_seed_from_search(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The seven-column catalog seeded from search responses, also written as CSV."""
    seeded = materialise(_seeded(spark, root, as_of))
    write_catalog_csv(seeded, fresh_work_dir(spark, "catalog") + "/catalog.csv")
    return seeded


def catalog_csv_sink(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The seeded catalog written as one CSV file and read back as text."""
    path = fresh_work_dir(spark, "catalog") + "/catalog.csv"
    write_catalog_csv(_seeded(spark, root, as_of), path)
    return read_catalog_text(spark, path)


def observation_source(spark: SparkSession, root: str) -> DataFrame:
    """Each requested run's observations from the source its mode names."""
    runs = feeds.ingest_runs(spark, root)
    failed_runs(runs).write.mode("overwrite").parquet(fresh_work_dir(spark, "failed-runs"))
    return run_observations(
        runs,
        feeds.price_snapshots(spark, root),
        feeds.price_responses(spark, root),
        feeds.provider_responses(spark, root),
    )


def retailer_price_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each retailer price beside the feed's price as it was known when the response came."""
    prices = payloads.price_observations(feeds.price_responses(spark, root), "fetched_at").where("price is not null")
    moments = prices.select("response_id", "sku", F.col("fetched_at").alias("at"), F.col("price").alias("retailer_price"))
    found = price_as_of(moments, feeds.price_snapshots(spark, root))
    gap = (F.col("retailer_price") - F.col("feed_price")).cast("decimal(11,2)")
    return found.withColumn("price_gap", gap).withColumnRenamed("at", "fetched_at")


def price_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each product's regular price settled at a new level."""
    return price_levels(_model(spark, root).facts)


def discount_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Where discounting and stock-outs are concentrated, from the catalog down to single brands."""
    return reports.discount_drilldown(_model(spark, root).materialise_facts())


# ---------------------------------------------------------------------------------------------
# The on-disk warehouse
# ---------------------------------------------------------------------------------------------


def _warehouse(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    wh = Warehouse(spark, fresh_work_dir(spark, purpose))
    wh.create_tables()
    wh.load_catalog(feeds.catalog_feed(spark, root), rejects_path=wh.path("catalog_rejects"))
    return wh


def warehouse_setup(spark: SparkSession, root: str) -> DataFrame:
    """Catalog feed loaded into the on-disk dimensions; every product with its brand and category."""
    wh = _warehouse(spark, root, "warehouse")
    wh.row_counts().where(F.col("table_name").isin("dim_brand", "dim_category", "dim_product")).write.parquet(
        wh.path("row_counts")
    )
    stored = StoredStar(wh.table("dim_product"), wh.table("dim_brand"), wh.table("dim_category"), wh.table("fact_price_history"))
    return stored.product_attributes().join(
        wh.table("dim_product").select("product_id", "first_seen", "is_active"), "product_id"
    ).select(
        "sku", "product_name", "brand_name", "category", "subcategory", "list_price", "first_seen", "is_active"
    )


def dim_brand_load(spark: SparkSession, root: str) -> DataFrame:
    """The brand dimension after an insert-only catalog load."""
    wh = _warehouse(spark, root, "dim-brand")
    return wh.table("dim_brand").select("brand_name", "brand_id", "first_line_seq")


def dim_category_load(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension after an insert-only catalog load."""
    wh = _warehouse(spark, root, "dim-category")
    return wh.table("dim_category").select("category", "subcategory", "category_id", "first_line_seq")


def dim_product_load(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension after an insert-only catalog load."""
    wh = _warehouse(spark, root, "dim-product")
    return wh.table("dim_product").select(
        "sku",
        "product_id",
        "product_name",
        "brand_id",
        "category_id",
        "list_price",
        "first_seen",
        "is_active",
        "first_line_seq",
    )


def dim_date_load(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows for every observed day and every requested run date."""
    wh = Warehouse(spark, fresh_work_dir(spark, "dim-date"))
    wh.create_tables()
    days = (
        feeds.price_snapshots(spark, root)
        .select("date_id")
        .unionByName(feeds.ingest_runs(spark, root).select(F.col("run_date").alias("date_id")))
    )
    wh.add_dates(days)
    return wh.table("dim_date")


def snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the snapshot feed loaded into an empty on-disk warehouse; the facts."""
    wh = _warehouse(spark, root, "backfill")
    wh.load_observations(snapshot_observations(feeds.price_snapshots(spark, root)))
    return wh.facts_with_sku().select(*FACT_OUTPUT)


def interrupted_load_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Two loads of the whole feed, the first broken off on every first day of a month.

    Per pass and day: the outcome, the load's counts, and what a reader sees of the day once
    the pass is over. Interrupted days show neither date row nor facts until the second pass.
    """
    wh = _warehouse(spark, root, "recovery")
    obs = snapshot_observations(feeds.price_snapshots(spark, root))
    breaks_off = F.dayofmonth("date_id") == 1

    broken = wh.begin_load(obs.where(breaks_off))
    broken.write_dates()
    first = wh.load_observations(obs.where(~breaks_off)).withColumn("broken", F.lit(False))
    first = first.unionByName(broken.metrics.withColumn("broken", F.lit(True)))
    after_first = _seen_after(wh, 1, first)
    second = wh.load_observations(obs).withColumn("broken", F.lit(False))
    return after_first.unionByName(_seen_after(wh, 2, second))


def _seen_after(wh: Warehouse, pass_no: int, metrics: DataFrame) -> DataFrame:
    """The counts of a pass beside the date rows and facts that are visible now."""
    dates = wh.table("dim_date").select("date_id", F.lit(True).alias("dated"))
    facts = wh.table("fact_price_history").groupBy("date_id").agg(F.count("*").alias("n"))
    broken = F.col("broken") & ~F.col("rejected")
    outcome = F.when(F.col("rejected"), "rejected").when(broken, "interrupted").otherwise("loaded")
    counts = [F.when(broken, F.lit(0)).otherwise(F.col(c)).cast("bigint").alias(c) for c in ("inserted", "skipped", "duplicates")]
    seen = metrics.join(dates, "date_id", "left").join(facts, "date_id", "left")
    return materialise(
        seen.select(
            F.lit(pass_no).alias("pass_no"),
            "date_id",
            outcome.alias("outcome"),
            *counts,
            F.coalesce("dated", F.lit(False)).alias("has_date_row"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n_facts"),
        )
    )


def star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five star tables after creating and filling them on disk."""
    wh = _warehouse(spark, root, "star")
    wh.load_observations(snapshot_observations(feeds.price_snapshots(spark, root)))
    return wh.row_counts()


def fact_idempotent_append(
    spark: SparkSession, root: str, first_cutoff: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """Two appends into one fact table: rows landed before ``first_cutoff`` (UTC), then all."""
    wh = _warehouse(spark, root, "append")
    snaps = feeds.price_snapshots(spark, root)
    obs = snapshot_observations(snaps)
    rejected = load_days(obs, wh.table("dim_product")).metrics.where(F.col("rejected")).select("date_id")
    kept = snaps.join(rejected, "date_id", "left_anti")
    cutoff = F.lit(first_cutoff.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    wh.load_observations(snapshot_observations(kept.where(F.col("landed_at") < cutoff)))
    wh.load_observations(snapshot_observations(kept))
    return wh.facts_with_sku().select(*FACT_OUTPUT, F.col("price_obs_id").alias("snap_seq"))


def _monthly_loads(spark: SparkSession, root: str, wh: Warehouse) -> Iterator[tuple[dt.date, DataFrame]]:
    """Load the days that nothing rejects, one run per UTC month in which rows landed.

    The feed is divided by month once, so that each run reads its own rows only. Yields each
    month's first day and its load's counts.
    """
    snaps = feeds.price_snapshots(spark, root)
    rejected = materialise(quality.rejected_snapshot_days(snaps, wh.table("dim_product")).select("date_id"))
    month = F.trunc(utc_date("landed_at"), "month")
    kept = snaps.join(rejected, "date_id", "left_anti").withColumn("month", month)
    kept.write.partitionBy("month").parquet(wh.path("landed"))
    kept = spark.read.schema(kept.schema).parquet(wh.path("landed"))
    known = kept.join(wh.table("dim_product").select("sku"), "sku", "left_semi")
    for (first_day,) in known.select("month").distinct().orderBy("month").collect():
        yield first_day, wh.load_observations(snapshot_observations(kept.where(F.col("month") == F.lit(first_day))))


def fact_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The feed loaded month by month, then its small files merged; facts and files per day."""
    wh = _warehouse(spark, root, "compaction")
    for _ in _monthly_loads(spark, root, wh):
        pass
    compact_facts(wh)
    return fact_files(wh).groupBy("date_id").agg(F.sum("n_facts").alias("n_facts"), F.count("*").alias("n_files"))


def sku_repair_load(spark: SparkSession, root: str) -> DataFrame:
    """Facts won back, after a backfill, from observations whose SKU was padded or in the wrong case."""
    wh = _warehouse(spark, root, "repair")
    snaps = feeds.price_snapshots(spark, root)
    wh.load_observations(snapshot_observations(snaps))
    products = wh.table("dim_product")
    rejected = quality.rejected_snapshot_days(snaps, products).select("date_id")
    priced = snapshot_observations(snaps.where("price is not null")).join(rejected, "date_id", "left_anti")
    repairable = materialise(repairable_observations(priced, products).dropDuplicates(["seq"]))
    wh.load_observations(repairable.drop("sent_sku"))
    sent = repairable.select(F.col("seq").alias("price_obs_id"), "sent_sku")
    return wh.facts_with_sku().join(sent, "price_obs_id").select(*FACT_OUTPUT, F.col("price_obs_id").alias("snap_seq"), "sent_sku")


def product_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each product, loaded in two runs; the second ends versions of the first."""
    wh = Warehouse(spark, fresh_work_dir(spark, "product-history"))
    wh.create_tables()
    lines = feeds.catalog_feed(spark, root)
    half = lines.agg((F.min("line_seq") + F.max("line_seq")) / 2).scalar()
    load_product_history(wh, lines.where(F.col("line_seq") <= half))
    load_product_history(wh, lines.where(F.col("line_seq") > half))
    return product_versions(wh)


def report_totals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The reports' figures after each monthly load, from totals renewed for its days only."""
    wh = _warehouse(spark, root, "totals")
    figures = wh.path("figures")
    for month, counts in _monthly_loads(spark, root, wh):
        refresh_totals(wh, [row[0] for row in counts.where("inserted > 0").select("date_id").collect()])
        report_figures(wh).select(F.lit(month).alias("load_month"), "*").write.mode("append").parquet(figures)
    return spark.read.parquet(figures)


def daily_run_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """The requested runs executed in order; each run's outcome and counts."""
    wh = _warehouse(spark, root, "dispatch")
    runs = feeds.ingest_runs(spark, root)
    run_obs = run_observations(
        runs,
        feeds.price_snapshots(spark, root),
        feeds.price_responses(spark, root),
        feeds.provider_responses(spark, root),
    )
    result = dispatch_runs(runs, run_obs, wh.table("dim_product"), wh.table("fact_price_history"))
    outcomes = materialise(result.outcomes)
    wh.append_loaded(result.facts, result.loaded_dates)
    return outcomes


def daily_snapshot_load_for(
    spark: SparkSession, root: str, wh: Warehouse, run_date: dt.date, mode: str | None
) -> DataFrame:
    """Load one day from the source ``mode`` names into ``wh``; one row of counts."""
    return _load_day(spark, wh, run_date, _read_day(spark, root, run_date, mode))


def _read_day(spark: SparkSession, root: str, run_date: dt.date, mode: str | None) -> DataFrame | None:
    """All observations of a day, read completely; None if there is no such source."""
    obs = day_observations(
        mode,
        run_date,
        feeds.price_snapshots(spark, root),
        feeds.price_responses(spark, root),
        feeds.provider_responses(spark, root),
    )
    return None if obs is None else materialise(obs)


def _load_day(spark: SparkSession, wh: Warehouse | None, run_date: dt.date, obs: DataFrame | None) -> DataFrame:
    """Load a day's observations; one row of counts."""
    day = spark.range(1).select(F.lit(run_date).cast("date").alias("run_date"))
    if obs is None:
        return day.select(
            "run_date",
            F.lit("failed").alias("outcome"),
            *[F.lit(0).cast("bigint").alias(c) for c in ("inserted", "skipped", "duplicates")],
        )
    metrics = wh.load_observations(obs, run_dates=day.select(F.col("run_date").alias("date_id")))
    totals = metrics.agg(
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.sum("skipped"), F.lit(0)).cast("bigint").alias("skipped"),
        F.coalesce(F.sum("duplicates"), F.lit(0)).cast("bigint").alias("duplicates"),
        F.coalesce(F.max("rejected"), F.lit(False)).alias("rejected"),
    )
    return totals.select(
        F.lit(run_date).cast("date").alias("run_date"),
        F.when(F.col("rejected"), "rejected").otherwise("loaded").alias("outcome"),
        "inserted",
        "skipped",
        "duplicates",
    )


def daily_snapshot_load(
    spark: SparkSession, root: str, run_date: dt.date | None = None, mode: str = "simulate"
) -> DataFrame:
    """The scheduled daily entry point: load ``run_date`` (default: today, in UTC).

    The day is read before anything is written, so an unknown mode or a failing source leaves
    no table behind.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    obs = _read_day(spark, root, run_date, mode)
    return _load_day(spark, None if obs is None else _warehouse(spark, root, "daily"), run_date, obs)


def report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The five BI exports written from the star derived from the feeds; what each file holds."""
    model = _model(spark, root).materialise_facts()
    return export_reports(spark, model, fresh_work_dir(spark, "exports")).files


def analysis_export(spark: SparkSession, root: str) -> DataFrame:
    """The wide table and four BI reports written as CSV exports; what each file holds."""
    wh = _warehouse(spark, root, "export")
    wh.load_observations(snapshot_observations(feeds.price_snapshots(spark, root)))
    stored = StoredStar(wh.table("dim_product"), wh.table("dim_brand"), wh.table("dim_category"), wh.table("fact_price_history"))
    result = export_reports(spark, stored, wh.path("exports"))
    result.summary.write.json(wh.path("history_summary"))
    result.highlights.write.json(wh.path("report_highlights"))
    return result.files
