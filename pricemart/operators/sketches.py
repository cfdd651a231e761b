"""Approximate and heavy-hitter summaries of the feed.

All are single aggregations whose partial states merge across tasks (quantile summaries,
HyperLogLog++ registers, per-SKU counts), so they scale with partial aggregation and never
gather a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_price_quantiles(wide: DataFrame) -> DataFrame:
    """Per (category, subcategory): exact count and approximate p50, p90, p99 of price.

    Each quantile is an observed price whose rank is within n / 10,000 of the exact one.
    """
    q = F.percentile_approx(
        F.col("price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return wide.groupBy("category", "subcategory").agg(
        F.count("*").cast("bigint").alias("n"), q.alias("q")
    ).select(
        "category",
        "subcategory",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_products(snapshots: DataFrame) -> DataFrame:
    """Per day: exact row count and an HLL++ estimate of distinct SKU texts."""
    return snapshots.groupBy("date_id").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.approx_count_distinct("sku", DISTINCT_RSD).cast("double").alias("n_skus"),
    )


def heavy_hitter_skus(snapshots: DataFrame, threshold: float = 0.01) -> DataFrame:
    """SKUs holding at least ``threshold`` of all rows, with their row counts and share.

    Counts are exact: a per-SKU count partially aggregates map-side, so even a SKU with a
    third of the feed costs one row per task before the shuffle.
    """
    counts = snapshots.groupBy("sku").agg(F.count("*").alias("n_rows"))
    total = snapshots.agg(F.count("*")).scalar()
    return counts.where(F.col("n_rows") >= total * F.lit(threshold)).select(
        "sku",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") / total).cast("double").alias("share"),
    )
