"""Read the landed feed tables by their declared schemas.

A feed folder holds one Parquet dataset per feed (``<root>/<name>.parquet``). Reads never
infer a schema, so a drifting file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemart.schemas import FEEDS


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed feed, typed by its declared schema."""
    schema = FEEDS[name]
    return spark.read.schema(schema).parquet(feed_path(root, name))


def catalog_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "catalog_feed")


def price_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "price_snapshots")


def search_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "search_responses")


def price_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "price_responses")


def provider_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "provider_responses")


def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "ingest_runs")
