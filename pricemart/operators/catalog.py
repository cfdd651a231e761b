"""Search hits to the seven-column product catalog.

The steps run in this order, each a plain DataFrame step over ``search_hits`` rows:

1. ``top_per_term``   keep the ``per_term`` highest-priced hits of each search request, as
   the provider's sorted, size-limited page would (nulls last, ties by position).
2. ``valid_products`` drop hits without a usable SKU or with a missing or zero sale price;
   negative prices pass. This runs before deduplication, so an unpriced hit never claims
   its SKU.
3. ``dedup_sku``      keep each SKU's first hit in search order, then page order.
4. ``hierarchy``      category is the path's second name, else its first, else a default;
   subcategory is its last name, else the title-cased search term.
5. ``defaults``       name cut to 120 characters, brand fallback, list-price fallback and the
   first-seen stamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.text import title_words

DEFAULT_CATEGORY = "Sporting Goods"
DEFAULT_BRAND = "Unknown"
NAME_LIMIT = 120


def top_per_term(hits: DataFrame, per_term: int = 20) -> DataFrame:
    """Ranks 1..per_term of each request by sale price descending (nulls last), then pos."""
    w = Window.partitionBy("term_seq").orderBy(
        F.col("sale_price").desc_nulls_last(), F.col("pos").asc()
    )
    return hits.withColumn("price_rank", F.row_number().over(w).cast("int")).where(
        F.col("price_rank") <= per_term
    )


def valid_products(hits: DataFrame) -> DataFrame:
    """Hits with a non-empty SKU and a non-null, nonzero sale price."""
    return hits.where(
        F.col("sku").isNotNull()
        & (F.col("sku") != "")
        & F.col("sale_price").isNotNull()
        & (F.col("sale_price") != 0)
    )


def dedup_sku(hits: DataFrame) -> DataFrame:
    """Each SKU's first hit by (term_seq, pos).

    A rank-1 filter over a per-SKU window: Spark applies the limit on both sides of the
    shuffle (WindowGroupLimit), so a SKU that recurs under every search term still sends at
    most one hit per task across the network, and the parsed hits are read once.
    """
    w = Window.partitionBy("sku").orderBy(F.col("term_seq").asc(), F.col("pos").asc())
    return hits.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop(
        "_first"
    )


def hierarchy(category_names: Column, term: Column, default: str = DEFAULT_CATEGORY) -> tuple[Column, Column]:
    """(category, subcategory) from a category path's names and the search term."""
    names = F.filter(category_names, lambda n: n.isNotNull() & (n != ""))
    n = F.coalesce(F.size(names), F.lit(0))
    category = F.coalesce(
        F.when(n > 1, F.get(names, 1)), F.when(n > 0, F.get(names, 0)), F.lit(default)
    )
    subcategory = F.coalesce(F.when(n > 0, F.get(names, n - 1)), title_words(term))
    return category, subcategory


def with_hierarchy(hits: DataFrame, default: str = DEFAULT_CATEGORY) -> DataFrame:
    category, subcategory = hierarchy(F.col("category_names"), F.col("term"), default)
    return hits.withColumn("category", category).withColumn("subcategory", subcategory)


def with_defaults(hits: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """product_name, brand, list_price and first_seen of each kept hit."""
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of)
    manufacturer = F.col("manufacturer")
    regular = F.col("regular_price")
    return (
        hits.withColumn("product_name", F.substring(F.coalesce(F.col("name"), F.lit("")), 1, NAME_LIMIT))
        .withColumn(
            "brand",
            F.when(manufacturer.isNull() | (manufacturer == ""), F.lit(DEFAULT_BRAND)).otherwise(
                manufacturer
            ),
        )
        .withColumn(
            "list_price",
            F.when(regular.isNull() | (regular == 0), F.col("sale_price")).otherwise(regular),
        )
        .withColumn("first_seen", stamp.cast("date"))
    )


def search_as_of(responses: DataFrame) -> Column:
    """The UTC day the latest search ran: the default first-seen stamp of a seeded catalog."""
    from pricemart.functions.calendar import utc_date

    return responses.agg(F.max(utc_date("fetched_at"))).scalar()


def seed_catalog(
    hits: DataFrame,
    as_of: dt.date | Column,
    per_term: int = 20,
    default_category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """The seven-column catalog from search hits: one row per kept SKU."""
    kept = dedup_sku(valid_products(top_per_term(hits, per_term)))
    shaped = with_defaults(with_hierarchy(kept, default_category), as_of)
    return shaped.select(
        "sku", "product_name", "brand", "category", "subcategory", "list_price", "first_seen"
    )
