"""Analyst reports over the facts and the wide table.

Each report aggregates the facts by ``product_id`` (or by day) first and joins the small
product, brand and category attributes afterwards, so the wide join is never built for an
aggregate. Money is summed as integer cents and every rounded ratio goes through
``pricemart.functions.numeric``: the SQL-style reports round half away from zero, the
exported BI reports half to even. Every sort ends with the natural key so ties are stable.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricemart.functions.numeric import (
    HALF_EVEN,
    HALF_UP,
    cents,
    exact_mean,
    mean_price,
    percent,
    round_ratio,
)
from pricemart.operators.star import StarModel


def _sums(*group: str | Column) -> list[Column]:
    """The additive measures every report is built from."""
    return [
        F.count("*").alias("n"),
        F.sum(cents("price")).alias("sum_cents"),
        F.count_if(F.col("on_sale")).alias("n_on_sale"),
        F.count_if(~F.col("in_stock")).alias("n_out"),
    ]


def per_product(facts: DataFrame) -> DataFrame:
    """Per product: n, sum_cents, n_on_sale, n_out."""
    return facts.groupBy("product_id").agg(*_sums())


def _with_attributes(per_prod: DataFrame, model: StarModel, *cols: str) -> DataFrame:
    return per_prod.join(model.product_attributes().select("product_id", *cols), "product_id")


# ---------------------------------------------------------------------------------------------
# The wide table and its summary
# ---------------------------------------------------------------------------------------------


def price_wide(model: StarModel) -> DataFrame:
    return model.wide


def history_summary(model: StarModel) -> DataFrame:
    """n_observations, n_products and n_days of the loaded history (one row)."""
    return model.keyed_facts.agg(
        F.count("*").alias("n_observations"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("date_id").alias("n_days"),
    )


# ---------------------------------------------------------------------------------------------
# The five business questions (SQL family: half away from zero)
# ---------------------------------------------------------------------------------------------


def latest_snapshot(model: StarModel) -> DataFrame:
    """Every fact of the single latest loaded day, by category, price descending, sku."""
    facts = model.facts
    last_day = facts.agg(F.max("date_id")).scalar()
    day = facts.where(F.col("date_id") == last_day)
    attrs = model.product_attributes().select(
        "product_id", "product_name", "brand_name", "category", "subcategory"
    )
    return (
        day.join(attrs, "product_id")
        .select(
            "sku",
            "product_name",
            "brand_name",
            "category",
            "subcategory",
            "price",
            "in_stock",
            "on_sale",
            "date_id",
        )
        .orderBy(F.col("category").asc(), F.col("price").desc(), F.col("sku").asc())
    )


def endpoints(facts: DataFrame) -> DataFrame:
    """Per product: price on its first and on its last fact day (one partial-aggregated pass)."""
    return facts.groupBy("product_id").agg(
        F.min_by("price", "date_id").alias("first_price"),
        F.max_by("price", "date_id").alias("last_price"),
    )


def price_movers(model: StarModel, top_n: int = 15) -> DataFrame:
    """The ``top_n`` products with the largest absolute first-to-last price change."""
    ends = endpoints(model.facts)
    change_cents = cents("last_price") - cents("first_price")
    movers = (
        ends.withColumn("_change", change_cents)
        .join(model.product_attributes().select("product_id", "sku", "product_name"), "product_id")
        .select(
            "sku",
            "product_name",
            "first_price",
            "last_price",
            (F.col("_change").cast("double") / F.lit(100.0)).alias("abs_change"),
            round_ratio(F.col("_change") * 100, cents("first_price"), 1, HALF_UP).alias(
                "pct_change"
            ),
            F.abs(F.col("_change")).alias("_size"),
        )
    )
    return (
        movers.orderBy(F.col("_size").desc(), F.col("sku").asc()).limit(top_n).drop("_size")
    )


def _pair_sums(model: StarModel) -> DataFrame:
    """Per (category, subcategory): n_products and the additive measures."""
    per_prod = _with_attributes(per_product(model.keyed_facts), model, "category", "subcategory")
    return per_prod.groupBy("category", "subcategory").agg(
        F.count("*").alias("n_products"),
        F.sum("n").alias("n"),
        F.sum("sum_cents").alias("sum_cents"),
        F.sum("n_on_sale").alias("n_on_sale"),
        F.sum("n_out").alias("n_out"),
    )


def _brand_sums(model: StarModel) -> DataFrame:
    per_prod = _with_attributes(per_product(model.keyed_facts), model, "brand_name")
    return per_prod.groupBy("brand_name").agg(
        F.sum("n").alias("n"),
        F.sum("n_out").alias("n_out"),
        F.sum("n_on_sale").alias("n_on_sale"),
    )


def category_price_promo(model: StarModel) -> DataFrame:
    pairs = _pair_sums(model)
    return pairs.select(
        "category",
        "subcategory",
        F.col("n_products").cast("bigint").alias("n_products"),
        mean_price(F.col("sum_cents"), F.col("n"), 2, HALF_UP).alias("avg_price"),
        percent(F.col("n_on_sale"), F.col("n"), 1, HALF_UP).alias("pct_observations_on_sale"),
    ).orderBy(F.col("pct_observations_on_sale").desc(), "category", "subcategory")


def brand_stockout(model: StarModel) -> DataFrame:
    brands = _brand_sums(model)
    return brands.select(
        "brand_name",
        percent(F.col("n_out"), F.col("n"), 1, HALF_UP).alias("stockout_rate_pct"),
        F.col("n").cast("bigint").alias("observations"),
    ).orderBy(F.col("stockout_rate_pct").desc(), "brand_name")


def _daily(facts: DataFrame) -> DataFrame:
    return facts.groupBy("date_id").agg(*_sums())


def daily_price_trend(model: StarModel) -> DataFrame:
    """Per day from the fact table alone: mean price (2 dp) and percent on sale (1 dp)."""
    return (
        _daily(model.keyed_facts)
        .select(
            "date_id",
            mean_price(F.col("sum_cents"), F.col("n"), 2, HALF_UP).alias("avg_price"),
            percent(F.col("n_on_sale"), F.col("n"), 1, HALF_UP).alias("pct_on_sale"),
        )
        .orderBy("date_id")
    )


# ---------------------------------------------------------------------------------------------
# The BI exports (pandas family: half to even)
# ---------------------------------------------------------------------------------------------


def _volatility_stats(facts: DataFrame) -> DataFrame:
    """Per product: n, mean, sample std, min, max and unrounded coefficient of variation.

    The variance is formed from exact integer sums of cents and squared cents, so the result
    does not depend on how rows were split over tasks.
    """
    c = cents("price").cast("decimal(38,0)")
    stats = facts.groupBy("product_id").agg(
        F.count("*").alias("n"),
        F.sum(c).alias("s1"),
        F.sum(c * c).alias("s2"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    n = F.col("n").cast("decimal(38,0)")
    numer = n * F.col("s2") - F.col("s1") * F.col("s1")
    variance = F.when(
        F.col("n") > 1,
        numer.cast("double") / (F.col("n").cast("double") * (F.col("n") - 1).cast("double")),
    )
    # greatest() skips nulls, so keep the single-fact case null explicitly.
    std = F.when(variance.isNotNull(), F.sqrt(F.greatest(variance, F.lit(0.0))) / F.lit(100.0))
    mean = exact_mean(F.col("s1"), F.col("n"))
    return stats.select(
        "product_id",
        "n",
        mean.alias("mean"),
        std.alias("std"),
        F.col("min_price").cast("double").alias("min"),
        F.col("max_price").cast("double").alias("max"),
        F.when(F.col("s1") != 0, std / mean * F.lit(100.0)).alias("volatility_raw"),
    )


def price_volatility(model: StarModel) -> DataFrame:
    """Per SKU: mean, sample std, min, max and the coefficient of variation in percent."""
    stats = _volatility_stats(model.keyed_facts).join(
        model.product_attributes().select("product_id", "sku", "product_name"), "product_id"
    )
    return stats.select(
        "sku",
        "product_name",
        "mean",
        "std",
        "min",
        "max",
        F.bround(F.col("volatility_raw"), 1).alias("volatility_pct"),
    ).orderBy(F.col("volatility_pct").desc_nulls_last(), F.col("sku").asc())


def promo_intensity(model: StarModel) -> DataFrame:
    return (
        _pair_sums(model)
        .select(
            "category",
            "subcategory",
            percent(F.col("n_on_sale"), F.col("n"), 1, HALF_EVEN).alias("pct_on_sale"),
        )
        .orderBy(F.col("pct_on_sale").desc(), "category", "subcategory")
    )


def stockout_by_brand(model: StarModel) -> DataFrame:
    return (
        _brand_sums(model)
        .select(
            "brand_name",
            percent(F.col("n_out"), F.col("n"), 1, HALF_EVEN).alias("stockout_rate_pct"),
        )
        .orderBy(F.col("stockout_rate_pct").desc(), "brand_name")
    )


def price_trend(model: StarModel) -> DataFrame:
    """Per day from the wide table: mean price and percent on sale, both 2 dp half to even."""
    return (
        _daily(model.keyed_facts)
        .select(
            "date_id",
            mean_price(F.col("sum_cents"), F.col("n"), 2, HALF_EVEN).alias("avg_price"),
            percent(F.col("n_on_sale"), F.col("n"), 2, HALF_EVEN).alias("pct_on_sale"),
        )
        .orderBy("date_id")
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int, section: str, label: Column,
                value: Column) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.lit(section).alias("section"),
        F.row_number().over(w).cast("int").alias("rank"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def report_highlights(model: StarModel, top_n: int = 5) -> DataFrame:
    """The printed highlights as (section, rank, label, value) rows.

    Top ``top_n`` of volatility, promotion and stock-out reports, and the first and last day
    of the price trend (the same row twice for a one-day history). Each top-k is taken with a
    bounded ordered limit; ranks are numbered over at most ``top_n`` rows.
    """
    vol = price_volatility(model)
    promo = promo_intensity(model)
    stock = stockout_by_brand(model)
    trend = price_trend(model)
    parts = [
        _ranked_top(
            vol,
            [F.col("volatility_pct").desc_nulls_last(), F.col("sku").asc()],
            top_n,
            "volatility",
            F.col("product_name"),
            F.col("volatility_pct"),
        ),
        _ranked_top(
            promo,
            [F.col("pct_on_sale").desc(), F.col("category").asc(), F.col("subcategory").asc()],
            top_n,
            "promo",
            F.concat_ws(" / ", "category", "subcategory"),
            F.col("pct_on_sale"),
        ),
        _ranked_top(
            stock,
            [F.col("stockout_rate_pct").desc(), F.col("brand_name").asc()],
            top_n,
            "stockout",
            F.col("brand_name"),
            F.col("stockout_rate_pct"),
        ),
        trend.orderBy(F.col("date_id").asc()).limit(1).select(
            F.lit("trend").alias("section"),
            F.lit(1).alias("rank"),
            F.date_format("date_id", "yyyy-MM-dd").alias("label"),
            F.col("avg_price").alias("value"),
        ),
        trend.orderBy(F.col("date_id").desc()).limit(1).select(
            F.lit("trend").alias("section"),
            F.lit(2).alias("rank"),
            F.date_format("date_id", "yyyy-MM-dd").alias("label"),
            F.col("avg_price").alias("value"),
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------------------------
# Findings follow-ups
# ---------------------------------------------------------------------------------------------


def price_drift(model: StarModel) -> DataFrame:
    """Percent change of mean selling price between the first and last loaded day."""
    daily = model.facts.groupBy("date_id").agg(
        F.sum(cents("price")).alias("sum_cents"), F.count("*").alias("n")
    )
    ends = daily.agg(
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
        F.min_by(F.struct("sum_cents", "n"), "date_id").alias("f"),
        F.max_by(F.struct("sum_cents", "n"), "date_id").alias("l"),
    ).where(F.col("first_date").isNotNull())
    fs, fn = F.col("f.sum_cents").cast("decimal(38,0)"), F.col("f.n").cast("decimal(38,0)")
    ls, ln = F.col("l.sum_cents").cast("decimal(38,0)"), F.col("l.n").cast("decimal(38,0)")
    return ends.select(
        "first_date",
        "last_date",
        exact_mean(F.col("f.sum_cents"), F.col("f.n")).alias("first_avg_price"),
        exact_mean(F.col("l.sum_cents"), F.col("l.n")).alias("last_avg_price"),
        round_ratio((ls * fn - fs * ln) * 100, ln * fs, 1, HALF_EVEN).alias("drift_pct"),
    )


def promo_vs_catalog_average(model: StarModel) -> DataFrame:
    """Each pair's percent on sale beside the whole catalog's, and the excess.

    The catalog totals are a window over the per-pair aggregate, which holds one row per
    category pair, never over facts.
    """
    everything = Window.partitionBy()
    pairs = (
        _pair_sums(model)
        .select("category", "subcategory", "n", "n_on_sale")
        .withColumn("total_n", F.sum("n").over(everything))
        .withColumn("total_on", F.sum("n_on_sale").over(everything))
    )
    a = F.col("n_on_sale").cast("decimal(38,0)")
    b = F.col("n").cast("decimal(38,0)")
    big_a = F.col("total_on").cast("decimal(38,0)")
    big_b = F.col("total_n").cast("decimal(38,0)")
    return pairs.select(
        "category",
        "subcategory",
        percent(F.col("n_on_sale"), F.col("n"), 1, HALF_EVEN).alias("pct_on_sale"),
        percent(F.col("total_on"), F.col("total_n"), 1, HALF_EVEN).alias("catalog_pct_on_sale"),
        round_ratio((a * big_b - big_a * b) * 100, b * big_b, 1, HALF_EVEN).alias("excess_pct"),
    ).orderBy(F.col("excess_pct").desc(), "category", "subcategory")


def repeated_stockout_skus(model: StarModel, min_days: int = 3) -> DataFrame:
    per_prod = per_product(model.facts).where(F.col("n_out") >= min_days)
    return (
        _with_attributes(per_prod, model, "sku", "product_name", "brand_name")
        .select(
            "sku",
            "product_name",
            "brand_name",
            F.col("n_out").cast("bigint").alias("stockout_days"),
            F.col("n").cast("bigint").alias("observed_days"),
            percent(F.col("n_out"), F.col("n"), 1, HALF_EVEN).alias("stockout_rate_pct"),
        )
        .orderBy(F.col("stockout_days").desc(), "sku")
    )


def volatile_promoted_subcategories(model: StarModel) -> DataFrame:
    """Per pair: mean SKU volatility beside the promotion share."""
    vol = _volatility_stats(model.facts).select("product_id", "volatility_raw")
    per_prod = per_product(model.facts).join(vol, "product_id")
    pairs = _with_attributes(per_prod, model, "category", "subcategory").groupBy(
        "category", "subcategory"
    ).agg(
        F.count("*").alias("n_skus"),
        F.avg("volatility_raw").alias("avg_vol"),
        F.sum("n").alias("n"),
        F.sum("n_on_sale").alias("n_on_sale"),
    )
    return pairs.select(
        "category",
        "subcategory",
        F.col("n_skus").cast("bigint").alias("n_skus"),
        F.bround(F.col("avg_vol"), 1).alias("avg_volatility_pct"),
        percent(F.col("n_on_sale"), F.col("n"), 1, HALF_EVEN).alias("pct_on_sale"),
    ).orderBy(F.col("avg_volatility_pct").desc_nulls_last(), "category", "subcategory")


def price_floor_breaches(model: StarModel, floor: float | str | Decimal = "0.80") -> DataFrame:
    """Facts priced below ``floor`` times the product's list price (exact decimal compare)."""
    floor_lit = F.lit(Decimal(str(floor)))
    wide = model.wide
    hit = (
        F.col("list_price").isNotNull()
        & (F.col("list_price") != 0)
        & (F.col("price") < F.col("list_price") * floor_lit)
    )
    return wide.where(hit).select(
        "sku",
        "date_id",
        "price",
        "list_price",
        "on_sale",
        round_ratio(cents("price") * 100, cents("list_price"), 1, HALF_EVEN).alias("ratio_pct"),
    )


def latest_price_per_product(model: StarModel) -> DataFrame:
    """Each product's own most recent fact and how many days it trails the latest day."""
    facts = model.facts
    last_day = facts.agg(F.max("date_id")).scalar()
    latest = facts.groupBy("product_id").agg(
        F.max_by(F.struct("date_id", "price", "in_stock", "on_sale"), "date_id").alias("l")
    )
    return _with_attributes(latest, model, "sku", "product_name", "category", "subcategory").select(
        "sku",
        "product_name",
        "category",
        "subcategory",
        F.col("l.date_id").alias("date_id"),
        F.col("l.price").alias("price"),
        F.col("l.in_stock").alias("in_stock"),
        F.col("l.on_sale").alias("on_sale"),
        F.datediff(last_day, F.col("l.date_id")).cast("int").alias("days_behind"),
    )


def category_daily_trend(model: StarModel) -> DataFrame:
    """Per (category, subcategory, day): n_obs, mean price and shares, 2 dp half to even."""
    keyed = model.facts.join(
        model.product_attributes().select("product_id", "category", "subcategory"), "product_id"
    )
    sums = keyed.groupBy("category", "subcategory", "date_id").agg(*_sums())
    return sums.select(
        "category",
        "subcategory",
        "date_id",
        F.col("n").cast("bigint").alias("n_obs"),
        mean_price(F.col("sum_cents"), F.col("n"), 2, HALF_EVEN).alias("avg_price"),
        percent(F.col("n_on_sale"), F.col("n"), 2, HALF_EVEN).alias("pct_on_sale"),
        percent(F.col("n_out"), F.col("n"), 2, HALF_EVEN).alias("pct_out_of_stock"),
    )


def brand_daily_availability(model: StarModel) -> DataFrame:
    """Per (brand, day): observations, how many were out of stock, and the percentage."""
    keyed = model.facts.join(
        model.product_attributes().select("product_id", "brand_name"), "product_id"
    )
    sums = keyed.groupBy("brand_name", "date_id").agg(
        F.count("*").alias("n"), F.count_if(~F.col("in_stock")).alias("n_out")
    )
    return sums.select(
        "brand_name",
        "date_id",
        F.col("n").cast("bigint").alias("n_obs"),
        F.col("n_out").cast("bigint").alias("n_out"),
        percent(F.col("n_out"), F.col("n"), 2, HALF_EVEN).alias("pct_out_of_stock"),
    )


def price_guardrails(model: StarModel, top_n: int = 20, width: float = 2.0) -> DataFrame:
    """Price floors and ceilings for the ``top_n`` most volatile SKUs.

    The band is the SKU's mean price plus or minus ``width`` sample standard deviations (the
    floor never below zero), rounded half to even to cents; the counts say how many of its
    facts fell outside it, so the band can be judged against the history it came from.
    """
    vol = price_volatility(model).where(F.col("volatility_pct").isNotNull())
    top = vol.orderBy(F.col("volatility_pct").desc(), F.col("sku").asc()).limit(top_n)
    band = top.select(
        "sku",
        "product_name",
        "volatility_pct",
        "mean",
        "std",
        F.bround(F.greatest(F.col("mean") - F.lit(width) * F.col("std"), F.lit(0.0)), 2).alias("floor_price"),
        F.bround(F.col("mean") + F.lit(width) * F.col("std"), 2).alias("ceiling_price"),
    )
    facts = model.facts.join(band.select("sku", "floor_price", "ceiling_price"), "sku", "left_semi")
    priced = facts.join(band.select("sku", "floor_price", "ceiling_price"), "sku")
    counts = priced.groupBy("sku").agg(
        F.count_if(F.col("price").cast("double") < F.col("floor_price")).cast("bigint").alias("n_below_floor"),
        F.count_if(F.col("price").cast("double") > F.col("ceiling_price")).cast("bigint").alias("n_above_ceiling"),
        F.count("*").cast("bigint").alias("n_obs"),
    )
    return band.join(counts, "sku").select(
        "sku",
        "product_name",
        "volatility_pct",
        "mean",
        "floor_price",
        "ceiling_price",
        "n_obs",
        "n_below_floor",
        "n_above_ceiling",
    ).orderBy(F.col("volatility_pct").desc(), "sku")


def weekly_price_index(model: StarModel) -> DataFrame:
    """Per (category, subcategory, week): observed prices as a percentage of list prices.

    ``price_index_pct`` = 100 * sum of prices / sum of list prices over the week's facts of
    products with a positive list price (a discount-depth index that weights each observation
    by its list price), with the share of those facts on sale; weeks start on Monday, both
    ratios exact and rounded half to even to 1 decimal.
    """
    attrs = model.product_attributes().select("product_id", "category", "subcategory", "list_price")
    priced = model.facts.join(attrs, "product_id").where(
        F.col("list_price").isNotNull() & (F.col("list_price") > 0)
    )
    week = F.date_trunc("week", F.col("date_id")).cast("date").alias("week_start")
    sums = priced.groupBy("category", "subcategory", week).agg(
        F.count("*").alias("n"),
        F.sum(cents("price")).alias("price_cents"),
        F.sum(cents("list_price")).alias("list_cents"),
        F.count_if(F.col("on_sale")).alias("n_on_sale"),
    )
    return sums.select(
        "category",
        "subcategory",
        "week_start",
        F.col("n").cast("bigint").alias("n_obs"),
        round_ratio(F.col("price_cents") * 100, F.col("list_cents"), 1, HALF_EVEN).alias(
            "price_index_pct"
        ),
        percent(F.col("n_on_sale"), F.col("n"), 1, HALF_EVEN).alias("pct_on_sale"),
    )


#: The columns that name a group on each level of the discount drill-down.
DRILL_LEVELS = {
    "catalog": [],
    "category": ["category"],
    "subcategory": ["category", "subcategory"],
    "brand": ["brand_name"],
    "line": ["category", "subcategory", "brand_name"],
}


def discount_drilldown(model: StarModel) -> DataFrame:
    """Discounting and stock-outs from the whole catalog down to brands within a subcategory.

    Facts are counted per product first; grouping sets then give all levels in one pass, in
    which products need no distinct count. Null names count as empty, so a null always means
    that the level doesn't divide by that column.
    """
    names = ["category", "subcategory", "brand_name"]
    counts = model.facts.groupBy("product_id").agg(
        F.count("*").alias("n"), F.count_if("on_sale").alias("on_sale"), F.count_if(~F.col("in_stock")).alias("out")
    )
    attributes = model.product_attributes().select("product_id", *[F.coalesce(c, F.lit("")).alias(c) for c in names])
    sets = [[F.col(c) for c in columns] for columns in DRILL_LEVELS.values()]
    grouped = counts.join(attributes, "product_id").groupingSets(sets, *names).agg(
        F.grouping_id().alias("_id"),
        F.count("*").alias("n_products"),
        F.sum("n").alias("n_facts"),
        F.sum("on_sale").alias("on_sale"),
        F.sum("out").alias("out"),
    )
    # The grouping id has a bit for each column that a level leaves out.
    ids = {sum(1 << i for i, c in enumerate(reversed(names)) if c not in columns): level for level, columns in DRILL_LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("_id") == i, name) for i, name in ids.items()])
    whole = counts.agg(F.sum("on_sale")).scalar()
    return grouped.where("n_facts > 0").select(
        level.alias("level"),
        *names,
        "n_products",
        "n_facts",
        (F.col("on_sale") * 100.0 / F.col("n_facts")).alias("pct_on_sale"),
        (F.col("out") * 100.0 / F.col("n_facts")).alias("pct_out_of_stock"),
        F.when(whole > 0, F.col("on_sale") * 100.0 / whole).alias("pct_of_all_on_sale"),
    )
