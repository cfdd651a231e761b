"""The star schema as a lazy model over the raw feeds.

``StarModel`` derives the dimensions from catalog lines and the fact table from observations
(an empty warehouse loaded day by day), without writing anything. Reports read ``facts`` and
``wide`` from it; the on-disk warehouse in ``pricemart.plans.warehouse`` runs the same
operators and persists their results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.session import materialise
from pricemart.operators.dimensions import CatalogDimensions
from pricemart.operators.facts import DayLoad, date_rows, load_days, snapshot_observations
from pricemart.sources import feeds

WIDE_COLUMNS = [
    "date_id",
    "price",
    "in_stock",
    "on_sale",
    "sku",
    "product_name",
    "list_price",
    "brand_name",
    "category",
    "subcategory",
]


class StarModel:
    """Dimensions, facts and the wide table of one catalog feed and one observation feed."""

    def __init__(self, catalog_lines: DataFrame, observations: DataFrame):
        self.catalog_lines = catalog_lines
        self.observations = observations
        self._attributes: DataFrame | None = None
        self._facts_materialised: DataFrame | None = None

    @classmethod
    def from_feeds(cls, spark: SparkSession, root: str) -> "StarModel":
        """The model of the snapshot feed and catalog feed landed under ``root``."""
        return cls(
            feeds.catalog_feed(spark, root),
            snapshot_observations(feeds.price_snapshots(spark, root)),
        )

    @cached_property
    def dims(self) -> CatalogDimensions:
        return CatalogDimensions(self.catalog_lines)

    @property
    def products(self) -> DataFrame:
        return self.dims.products

    @property
    def brands(self) -> DataFrame:
        return self.dims.brands

    @property
    def categories(self) -> DataFrame:
        return self.dims.categories

    @cached_property
    def load(self) -> DayLoad:
        return load_days(self.observations, self.product_attributes())

    @property
    def facts(self) -> DataFrame:
        """price_obs_id, product_id, sku, date_id, price, in_stock, on_sale."""
        if self._facts_materialised is not None:
            return self._facts_materialised
        return self.load.facts

    @property
    def keyed_facts(self) -> DataFrame:
        """The facts with ``product_id`` alone: for reports that need no SKU, or join it later."""
        return self.facts.drop("sku")

    def materialise_facts(self) -> "StarModel":
        """Checkpoint the facts once, for jobs that feed several reports from them.

        The facts are at most one row per product and day, far smaller than a feed with
        replays and intra-day polling, so reading them back beats re-deriving them per report.
        """
        self._facts_materialised = materialise(self.load.facts)
        return self

    def of_latest_day(self) -> "StarModel":
        """The same catalog with the observations of the latest loaded day only.

        Finding the day reads three columns and writes nothing; the day itself is then a
        filter that reaches the scan.
        """
        known = self.observations.join(self.product_attributes().select("sku"), "sku", "left_semi")
        loaded = known.groupBy("date_id").agg(F.count_if(F.col("price").isNull()).alias("bad")).where("bad = 0")
        day = loaded.agg(F.max("date_id")).first()[0]
        latest = StarModel(self.catalog_lines, self.observations.where(F.col("date_id") == F.lit(day).cast("date")))
        latest._attributes = self._attributes
        return latest

    @property
    def dates(self) -> DataFrame:
        return date_rows(self.load.loaded_days)

    def product_attributes(self) -> DataFrame:
        """product_id with sku, name, list price, brand and category text.

        Derived from the catalog once and checkpointed: every report joins it, and without
        the checkpoint each join would re-derive the dimensions from the catalog lines.
        """
        if self._attributes is None:
            self._attributes = materialise(self._attribute_view())
        return self._attributes

    def _attribute_view(self) -> DataFrame:
        return self.dims.product_view().select(
            "product_id",
            "sku",
            "product_name",
            "list_price",
            "brand_id",
            "brand_name",
            "category_id",
            "category",
            "subcategory",
        )

    @property
    def wide(self) -> DataFrame:
        """Every fact joined to its product, brand and category (the analysts' wide table)."""
        attrs = self.product_attributes().drop("brand_id", "category_id")
        return self.keyed_facts.join(attrs, "product_id", "inner").select(*WIDE_COLUMNS)


class StoredStar(StarModel):
    """The same interface over star tables already loaded (e.g. read back from disk)."""

    def __init__(
        self,
        products: DataFrame,
        brands: DataFrame,
        categories: DataFrame,
        facts: DataFrame,
    ):
        self._products = products
        self._brands = brands
        self._categories = categories
        self._facts = facts
        self._attributes = None

    @property
    def products(self) -> DataFrame:
        return self._products

    @property
    def brands(self) -> DataFrame:
        return self._brands

    @property
    def categories(self) -> DataFrame:
        return self._categories

    @property
    def facts(self) -> DataFrame:
        return self._facts.join(self.product_attributes().select("product_id", "sku"), "product_id")

    @property
    def keyed_facts(self) -> DataFrame:
        return self._facts

    def _attribute_view(self) -> DataFrame:
        return (
            self._products.join(self._brands.select("brand_id", "brand_name"), "brand_id")
            .join(self._categories.select("category_id", "category", "subcategory"), "category_id")
            .select(
                "product_id",
                "sku",
                "product_name",
                "list_price",
                "brand_id",
                "brand_name",
                "category_id",
                "category",
                "subcategory",
            )
        )
