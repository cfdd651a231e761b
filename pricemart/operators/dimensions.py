"""Catalog lines to the brand, category and product dimensions (insert-only).

Rules:

* A line is *accepted* when its list price, trimmed, is empty or reads as a number with two
  decimals. Any other text ('n/a', '1,299.00') sets the line aside; it then counts nowhere.
* Text is exact: case, inner and trailing spaces and Unicode are kept. A missing text field
  is the empty string, as it is in a landed CSV line.
* A product is the first accepted line of its SKU in arrival (``line_seq``) order. Later lines
  for a known SKU change nothing, but their brand and category pair still enter those
  dimensions, since brands and categories are inserted before the SKU is looked at.
* Surrogate ids are the ``line_seq`` of the line that introduced the member. They are unique,
  positive, grow in order of first appearance and never change when more lines are loaded,
  and computing them needs no global sort or single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.schemas import MONEY

TEXT_COLUMNS = ["product_name", "brand", "category", "subcategory"]


def parse_list_price(text: Column) -> tuple[Column, Column]:
    """(value, readable) for a list price text: trimmed, empty gives null."""
    trimmed = F.trim(text)
    empty = trimmed.isNull() | (trimmed == "")
    value = F.when(empty, F.lit(None).cast(MONEY)).otherwise(trimmed.try_cast(MONEY))
    return value, empty | value.isNotNull()


def split_catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) catalog lines.

    ``lines`` has ``line_seq, file_name, sku, product_name, brand, category, subcategory,
    list_price`` (text) and ``first_seen`` (text). Accepted lines carry ``list_price`` as
    decimal(10,2) and ``first_seen`` as a date; rejected ones keep the original text and a
    ``reason``.
    """
    value, readable = parse_list_price(F.col("list_price"))
    tagged = lines.withColumn("_price", value).withColumn("_readable", readable)
    accepted = tagged.filter(F.col("_readable")).select(
        "line_seq",
        "file_name",
        "sku",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_COLUMNS],
        F.col("_price").alias("list_price"),
        F.try_to_date(F.col("first_seen")).alias("first_seen"),
    )
    rejected = tagged.filter(~F.col("_readable")).select(
        "line_seq",
        "file_name",
        "sku",
        "list_price",
        F.lit("unreadable_list_price").alias("reason"),
    )
    return accepted, rejected


def accepted_catalog_lines(lines: DataFrame) -> DataFrame:
    return split_catalog_lines(lines)[0]


def new_brands(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Brands of ``accepted`` lines not yet in ``existing``: brand_id, brand_name, first_line_seq."""
    brands = accepted.groupBy(F.col("brand").alias("brand_name")).agg(
        F.min("line_seq").alias("first_line_seq")
    )
    if existing is not None:
        brands = brands.join(existing.select("brand_name"), "brand_name", "left_anti")
    return brands.select(
        F.col("first_line_seq").alias("brand_id"), "brand_name", "first_line_seq"
    )


def new_categories(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(category, subcategory) pairs not yet in ``existing``, with ids."""
    pairs = accepted.groupBy("category", "subcategory").agg(
        F.min("line_seq").alias("first_line_seq")
    )
    if existing is not None:
        pairs = pairs.join(
            existing.select("category", "subcategory"), ["category", "subcategory"], "left_anti"
        )
    return pairs.select(
        F.col("first_line_seq").alias("category_id"), "category", "subcategory", "first_line_seq"
    )


def first_line_per_sku(accepted: DataFrame) -> DataFrame:
    """The first accepted line of each SKU (a partial-aggregated min, safe under key skew)."""
    first = accepted.groupBy("sku").agg(
        F.min(
            F.struct(
                "line_seq",
                "product_name",
                "brand",
                "category",
                "subcategory",
                "list_price",
                "first_seen",
                "file_name",
            )
        ).alias("f")
    )
    return first.select("sku", "f.*")


def new_products(
    accepted: DataFrame,
    brands: DataFrame,
    categories: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """SKUs of ``accepted`` lines not yet in ``existing``, resolved to brand and category ids.

    ``brands`` and ``categories`` must already hold every brand and pair of ``accepted``.
    """
    first = first_line_per_sku(accepted)
    if existing is not None:
        first = first.join(existing.select("sku"), "sku", "left_anti")
    b = brands.select(F.col("brand_name").alias("brand"), "brand_id")
    c = categories.select("category", "subcategory", "category_id")
    return (
        first.join(b, "brand", "inner")
        .join(c, ["category", "subcategory"], "inner")
        .select(
            F.col("line_seq").alias("product_id"),
            "sku",
            "product_name",
            "brand_id",
            "category_id",
            "list_price",
            "first_seen",
            F.lit(True).alias("is_active"),
            F.col("line_seq").alias("first_line_seq"),
        )
    )


class CatalogDimensions:
    """The three catalog dimensions derived from catalog lines, lazily.

    ``existing_*`` are the current dimension tables when loading on top of earlier runs;
    the ``brands``/``categories``/``products`` properties are then the full tables after the
    load (existing rows unchanged plus new ones), and ``new_*`` only the rows to append.
    """

    def __init__(
        self,
        lines: DataFrame,
        existing_brands: DataFrame | None = None,
        existing_categories: DataFrame | None = None,
        existing_products: DataFrame | None = None,
    ):
        self.accepted, self.rejected = split_catalog_lines(lines)
        self.new_brands = new_brands(self.accepted, existing_brands)
        self.new_categories = new_categories(self.accepted, existing_categories)
        self.brands = (
            self.new_brands
            if existing_brands is None
            else existing_brands.select(*self.new_brands.columns).unionByName(self.new_brands)
        )
        self.categories = (
            self.new_categories
            if existing_categories is None
            else existing_categories.select(*self.new_categories.columns).unionByName(
                self.new_categories
            )
        )
        self.new_products = new_products(
            self.accepted, self.brands, self.categories, existing_products
        )
        self.products = (
            self.new_products
            if existing_products is None
            else existing_products.select(*self.new_products.columns).unionByName(
                self.new_products
            )
        )

    def product_view(self) -> DataFrame:
        """Every product with its brand and category text: the catalog as loaded."""
        return (
            self.products.join(self.brands.select("brand_id", "brand_name"), "brand_id")
            .join(self.categories.select("category_id", "category", "subcategory"), "category_id")
        )

    def row_counts(self) -> DataFrame:
        """(table_name, n_rows) of the three dimensions."""
        return (
            self.brands.agg(F.count("*").alias("n_rows"))
            .select(F.lit("dim_brand").alias("table_name"), "n_rows")
            .unionByName(
                self.categories.agg(F.count("*").alias("n_rows")).select(
                    F.lit("dim_category").alias("table_name"), "n_rows"
                )
            )
            .unionByName(
                self.products.agg(F.count("*").alias("n_rows")).select(
                    F.lit("dim_product").alias("table_name"), "n_rows"
                )
            )
        )
