"""Data-quality views of a load: constraint violations, rejected days, duplicates, audits.

They answer "what would the load do, and why" before anything is written, from the same
digest the load uses, so the checks cost one pass over the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.calendar import utc_date
from pricemart.operators.dimensions import CatalogDimensions, parse_list_price
from pricemart.operators.facts import observation_digest, resolve_digest


class ConstraintViolation(Exception):
    """A candidate batch breaks a rule that rejects it before anything is written."""


def constraint_check(dims: CatalogDimensions, observations: DataFrame) -> DataFrame:
    """(table_name, rule, n_violations) for the five load rules, zeros included.

    ``observations`` has the common shape; ``dims`` the products they resolve against.
    """
    tagged = resolve_digest(observation_digest(observations), dims.products)
    resolved = F.col("product_id").isNotNull()
    obs = tagged.agg(
        F.coalesce(F.sum(F.when(~resolved, F.col("n_rows"))), F.lit(0)).alias("fk_product"),
        F.coalesce(F.sum(F.when(resolved, F.col("n_null_price"))), F.lit(0)).alias("not_null"),
        F.coalesce(F.sum(F.when(resolved, F.col("n_rows") - 1)), F.lit(0)).alias("unique_pd"),
        F.count_distinct(F.when(resolved & (F.col("n_null_price") > 0), F.col("date_id"))).alias(
            "rejected_days"
        ),
    )
    cat = dims.accepted.agg(
        (F.count("*") - F.count_distinct("sku")).alias("unique_sku")
    )
    rows = cat.select(
        F.lit("dim_product").alias("table_name"),
        F.lit("unique_sku").alias("rule"),
        F.col("unique_sku").cast("bigint").alias("n_violations"),
    )
    rules = [
        ("fk_product", "fk_product"),
        ("not_null_price", "not_null"),
        ("unique_product_date", "unique_pd"),
        ("rejected_days", "rejected_days"),
    ]
    stacked = obs.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"), F.col(col).cast("bigint").alias("n_violations")
                    )
                    for rule, col in rules
                ]
            )
        )
    ).select(F.lit("fact_price_history").alias("table_name"), "rule", "n_violations")
    return rows.unionByName(stacked)


def require_clean(checks: DataFrame, rules: tuple[str, ...] = ("not_null_price",)) -> None:
    """Raise ``ConstraintViolation`` when any of ``rules`` has violations."""
    bad = checks.where(F.col("rule").isin(*rules) & (F.col("n_violations") > 0)).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['rule']}={r['n_violations']}" for r in bad)
        raise ConstraintViolation(f"batch rejected: {detail}")


def rejected_snapshot_days(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Days whose batch is rejected because a catalogued SKU came without a price."""
    bad = snapshots.where(F.col("price").isNull()).join(
        products.select("sku"), "sku", "left_semi"
    )
    per_day = bad.groupBy("date_id").agg(
        F.count("*").alias("n_null_price"),
        F.min(F.struct("snap_seq", "sku")).alias("first_bad"),
    )
    day_rows = snapshots.join(per_day.select("date_id"), "date_id", "left_semi").groupBy(
        "date_id"
    ).agg(F.count("*").alias("n_rows"))
    return per_day.join(day_rows, "date_id").select(
        "date_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_null_price").cast("bigint").alias("n_null_price"),
        F.col("first_bad.snap_seq").alias("first_bad_snap_seq"),
        F.col("first_bad.sku").alias("first_bad_sku"),
    )


def duplicate_observations(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Product-days with more than one resolved observation, and which one is kept.

    Replays share ``snap_seq`` and content, so a first (sku, day, snap_seq) aggregation
    collapses them before the per-key statistics.
    """
    per_seq = snapshots.groupBy("sku", "date_id", "snap_seq").agg(
        F.count("*").alias("copies"), F.first("price").alias("price")
    )
    keyed = per_seq.groupBy("sku", "date_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_seqs"),
        F.count_distinct("price").alias("n_distinct_prices"),
        F.min(F.struct("snap_seq", "price")).alias("kept"),
    ).where(F.col("n_rows") >= 2)
    # Only now are there few rows of any SKU, however often it is polled.
    keyed = keyed.join(products.select("sku"), "sku", "left_semi")
    kept_price = F.col("kept.price")
    # A non-null price differs from the kept one exactly when there are two distinct
    # non-null prices, or one while the kept row has none.
    n_prices = F.col("n_distinct_prices")
    changed = (n_prices > 1) | ((n_prices == 1) & kept_price.isNull())
    return keyed.select(
        "sku",
        "date_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("n_seqs")).cast("bigint").alias("n_replays"),
        F.col("n_distinct_prices").cast("bigint").alias("n_distinct_prices"),
        kept_price.alias("kept_price"),
        F.col("kept.snap_seq").alias("kept_snap_seq"),
        changed.alias("price_changed"),
    )


AUDITED_FIELDS = ["product_name", "brand", "category", "subcategory", "list_price"]


def catalog_change_audit(lines: DataFrame) -> DataFrame:
    """Re-listings of a known SKU whose attributes differ from the line that was loaded.

    One row per (ignored line, differing field) with the kept and the ignored original text.
    Text compares exactly; list prices compare as parsed numbers, null equal to null.
    """
    value, readable = parse_list_price(F.col("list_price"))
    typed = lines.where(readable).select(
        "line_seq",
        "file_name",
        "sku",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in AUDITED_FIELDS[:4]],
        F.col("list_price").alias("list_price_text"),
        value.alias("list_price_value"),
    )
    kept = typed.groupBy("sku").agg(
        F.min(
            F.struct(
                "line_seq",
                *AUDITED_FIELDS[:4],
                "list_price_value",
                "list_price_text",
            )
        ).alias("k")
    )
    first = kept.select(
        "sku",
        F.col("k.line_seq").alias("k_seq"),
        *[F.col(f"k.{c}").alias(f"k_{c}") for c in AUDITED_FIELDS[:4]],
        F.col("k.list_price_value").alias("k_value"),
        F.col("k.list_price_text").alias("k_text"),
    )
    later = typed.join(first, "sku").where(F.col("line_seq") != F.col("k_seq"))
    checks = [
        F.struct(
            F.lit(c).alias("field"),
            (F.col(c) != F.col(f"k_{c}")).alias("differs"),
            F.col(f"k_{c}").alias("kept_value"),
            F.col(c).alias("ignored_value"),
        )
        for c in AUDITED_FIELDS[:4]
    ] + [
        F.struct(
            F.lit("list_price").alias("field"),
            (~F.col("list_price_value").eqNullSafe(F.col("k_value"))).alias("differs"),
            F.col("k_text").alias("kept_value"),
            F.col("list_price_text").alias("ignored_value"),
        )
    ]
    return (
        later.select("sku", "line_seq", "file_name", F.inline(F.array(*checks)))
        .where(F.col("differs"))
        .select("sku", "line_seq", "field", "kept_value", "ignored_value", "file_name")
    )


def late_arrivals(snapshots: DataFrame, min_lag: int = 2) -> DataFrame:
    """Per observed day: rows that landed ``min_lag`` or more days after the day they describe."""
    lag = F.datediff(utc_date("landed_at"), F.col("date_id"))
    late = lag >= min_lag
    per_day = snapshots.groupBy("date_id").agg(
        F.count_if(late).alias("n_late"),
        F.count("*").alias("n_rows"),
        F.max(F.when(late, lag)).alias("max_lag_days"),
        F.min(F.when(late, F.col("landed_at"))).alias("first_late_landed_at"),
    )
    return per_day.where(F.col("n_late") > 0).select(
        "date_id",
        F.col("n_late").cast("bigint").alias("n_late"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
        "first_late_landed_at",
    )


def source_price_comparison(facts: DataFrame, retailer: DataFrame, products: DataFrame) -> DataFrame:
    """Per (sku, day) present in both: the snapshot fact's price beside the retailer's.

    ``retailer`` rows are price-response observations; only those with a price and a
    catalogued SKU count, and the earliest response per (sku, day) is taken.
    """
    from pricemart.functions.numeric import HALF_EVEN, cents, round_ratio

    priced = retailer.where(F.col("price").isNotNull())
    first = priced.groupBy("sku", "date_id").agg(
        F.min_by("price", "response_id").alias("api_price"),
        F.min_by("in_stock", "response_id").alias("api_in_stock"),
        F.min_by("on_sale", "response_id").alias("api_on_sale"),
    ).join(products.select("sku"), "sku", "left_semi")
    both = facts.select(
        "sku", "date_id", F.col("price").alias("snapshot_price"), "in_stock", "on_sale"
    ).join(first, ["sku", "date_id"], "inner")
    diff = F.col("api_price") - F.col("snapshot_price")
    return both.select(
        "sku",
        "date_id",
        "snapshot_price",
        "api_price",
        diff.cast("decimal(11,2)").alias("diff"),
        round_ratio(
            (cents("api_price") - cents("snapshot_price")) * 100, cents("snapshot_price"), 1, HALF_EVEN
        ).alias("pct_diff"),
        (
            (F.col("in_stock") == F.col("api_in_stock")) & (F.col("on_sale") == F.col("api_on_sale"))
        ).alias("flags_match"),
    )
