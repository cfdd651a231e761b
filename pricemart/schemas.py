"""Declared schemas of the landed feeds and of the star-schema tables.

Every read uses one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# ---------------------------------------------------------------------------------------------
# Landed feeds
# ---------------------------------------------------------------------------------------------

CATALOG_FEED = _schema(
    ("line_seq", LongType(), False),
    ("file_name", StringType(), False),
    ("sku", StringType(), False),
    ("product_name", StringType(), True),
    ("brand", StringType(), True),
    ("category", StringType(), True),
    ("subcategory", StringType(), True),
    ("list_price", StringType(), True),
    ("first_seen", StringType(), True),
    ("landed_at", TimestampType(), False),
)

PRICE_SNAPSHOTS = _schema(
    ("snap_seq", LongType(), False),
    ("sku", StringType(), False),
    ("date_id", DateType(), False),
    ("price", MONEY, True),
    ("in_stock", BooleanType(), True),
    ("on_sale", BooleanType(), True),
    ("landed_at", TimestampType(), False),
)

SEARCH_RESPONSES = _schema(
    ("response_id", LongType(), False),
    ("term", StringType(), False),
    ("term_seq", LongType(), False),
    ("status", IntegerType(), True),
    ("body", StringType(), True),
    ("fetched_at", TimestampType(), False),
)

PRICE_RESPONSES = _schema(
    ("response_id", LongType(), False),
    ("sku", StringType(), False),
    ("date_id", DateType(), False),
    ("status", IntegerType(), True),
    ("body", StringType(), True),
    ("fetched_at", TimestampType(), False),
)

PROVIDER_RESPONSES = PRICE_RESPONSES

INGEST_RUNS = _schema(
    ("run_id", LongType(), False),
    ("run_date", DateType(), False),
    ("source_mode", StringType(), True),
    ("requested_at", TimestampType(), False),
)

FEEDS = {
    "catalog_feed": CATALOG_FEED,
    "price_snapshots": PRICE_SNAPSHOTS,
    "search_responses": SEARCH_RESPONSES,
    "price_responses": PRICE_RESPONSES,
    "provider_responses": PROVIDER_RESPONSES,
    "ingest_runs": INGEST_RUNS,
}

# Columns of a catalog file, in the order the catalog CSV is written.
CATALOG_CSV_COLUMNS = [
    "sku",
    "product_name",
    "brand",
    "category",
    "subcategory",
    "list_price",
    "first_seen",
]

# The common observation shape every source ends in. ``seq`` gives arrival order.
OBSERVATION = _schema(
    ("seq", LongType(), False),
    ("sku", StringType(), False),
    ("date_id", DateType(), False),
    ("price", MONEY, True),
    ("in_stock", BooleanType(), True),
    ("on_sale", BooleanType(), True),
)

# ---------------------------------------------------------------------------------------------
# Star schema
# ---------------------------------------------------------------------------------------------

DIM_BRAND = _schema(
    ("brand_id", LongType(), False),
    ("brand_name", StringType(), False),
    ("first_line_seq", LongType(), False),
)

DIM_CATEGORY = _schema(
    ("category_id", LongType(), False),
    ("category", StringType(), False),
    ("subcategory", StringType(), False),
    ("first_line_seq", LongType(), False),
)

DIM_PRODUCT = _schema(
    ("product_id", LongType(), False),
    ("sku", StringType(), False),
    ("product_name", StringType(), False),
    ("brand_id", LongType(), False),
    ("category_id", LongType(), False),
    ("list_price", MONEY, True),
    ("first_seen", DateType(), True),
    ("is_active", BooleanType(), False),
    ("first_line_seq", LongType(), False),
)

DIM_DATE = _schema(
    ("date_id", DateType(), False),
    ("day", IntegerType(), False),
    ("month", IntegerType(), False),
    ("month_name", StringType(), False),
    ("quarter", IntegerType(), False),
    ("year", IntegerType(), False),
    ("day_of_week", StringType(), False),
    ("is_weekend", BooleanType(), False),
)

# price_obs_id is the arrival sequence of the observation that became the fact, so it is
# unique without a sort and tells which of several observations was kept.
FACT_PRICE_HISTORY = _schema(
    ("price_obs_id", LongType(), False),
    ("product_id", LongType(), False),
    ("date_id", DateType(), False),
    ("price", MONEY, False),
    ("in_stock", BooleanType(), False),
    ("on_sale", BooleanType(), False),
)

STAR_TABLES = {
    "dim_brand": DIM_BRAND,
    "dim_category": DIM_CATEGORY,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_price_history": FACT_PRICE_HISTORY,
}

#: Totals of one day and group behind the reports, which can be added up.
REPORT_TOTALS = _schema(
    ("date_id", DateType(), False),
    ("report", StringType(), False),
    ("name", StringType(), False),
    ("subname", StringType(), False),
    ("n_facts", LongType(), False),
    ("sum_cents", LongType(), False),
    ("sum_squares", DecimalType(38, 0), False),
    ("min_price", MONEY, False),
    ("max_price", MONEY, False),
    ("n_on_sale", LongType(), False),
    ("n_out_of_stock", LongType(), False),
)
