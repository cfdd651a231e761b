"""Observations whose SKU is a catalogued one but for padding and case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sku_key(sku: Column | str) -> Column:
    """A SKU without spaces, tabs and line breaks around it, in lower case."""
    return F.lower(F.trim(F.col(sku) if isinstance(sku, str) else sku, F.lit(" \t\r\n")))


def repairable_observations(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Observations of unknown SKUs that fit exactly one product, under that product's SKU.

    ``sent_sku`` keeps the SKU as it was sent. Where several products fit, none is chosen.
    """
    fits = products.groupBy(sku_key("sku").alias("_key")).agg(F.count("*").alias("_n"), F.min("sku").alias("_sku"))
    unknown = observations.join(products.select("sku"), "sku", "left_anti").withColumn("_key", sku_key("sku"))
    repaired = unknown.join(fits.where("_n = 1"), "_key").withColumn("sent_sku", F.col("sku")).withColumn("sku", F.col("_sku"))
    return repaired.select(*observations.columns, "sent_sku")
