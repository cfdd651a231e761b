"""Per-product time series over the facts: streaks, promotion episodes, price changes,
smoothing and gaps.

Each product has at most one fact per day, so every per-product window or group is bounded
by the number of days in the history, not by the feed's volume: a SKU polled thousands of
times a day still contributes one row per day here.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType, StringType, StructField, StructType

from pricemart.functions.numeric import HALF_EVEN, cents, round_ratio

def _by_product() -> Window:
    return Window.partitionBy("product_id").orderBy("date_id")


def _runs(days: DataFrame) -> DataFrame:
    """Label maximal runs of consecutive calendar days within each product.

    Consecutive days keep the same ``day_number - row_number`` value (gaps and islands).
    """
    return days.withColumn(
        "_run", F.unix_date("date_id") - F.row_number().over(_by_product())
    )


def stockout_streaks(facts: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days on which a product's fact is out of stock."""
    out = _runs(facts.where(~F.col("in_stock")).select("product_id", "sku", "date_id"))
    return out.groupBy("product_id", "sku", "_run").agg(
        F.min("date_id").alias("start_date"), F.max("date_id").alias("end_date")
    ).select(
        "sku",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("n_days"),
    )


def promo_episodes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days on sale, with the deepest cut against list price."""
    on = _runs(facts.where(F.col("on_sale")).select("product_id", "sku", "date_id", "price"))
    episodes = on.groupBy("product_id", "sku", "_run").agg(
        F.min("date_id").alias("start_date"),
        F.max("date_id").alias("end_date"),
        F.min("price").alias("min_price"),
    )
    with_list = episodes.join(products.select("product_id", "list_price"), "product_id")
    list_c = cents("list_price")
    return with_list.select(
        "sku",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("n_days"),
        "min_price",
        round_ratio((list_c - cents("min_price")) * 100, list_c, 1, HALF_EVEN).alias(
            "max_cut_pct"
        ),
    )


def price_change_events(facts: DataFrame) -> DataFrame:
    """Every fact whose price differs from the same product's previous fact."""
    prev = facts.select(
        "product_id",
        "sku",
        "date_id",
        "price",
        F.lag("date_id").over(_by_product()).alias("prev_date"),
        F.lag("price").over(_by_product()).alias("prev_price"),
    )
    return prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        "sku",
        "date_id",
        "prev_date",
        "prev_price",
        "price",
        (F.col("price") - F.col("prev_price")).cast(DecimalType(11, 2)).alias("change"),
        F.datediff("date_id", "prev_date").cast("int").alias("gap_days"),
    )


def observation_gaps(facts: DataFrame) -> DataFrame:
    """Per product: days without a fact between its first and last fact day."""
    gaps = facts.select(
        "product_id",
        "sku",
        "date_id",
        (F.datediff("date_id", F.lag("date_id").over(_by_product())) - 1).alias("_gap"),
    )
    per = gaps.groupBy("product_id", "sku").agg(
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
        F.count("*").alias("n_fact_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_days"),
    )
    return per.select(
        "sku",
        "first_date",
        "last_date",
        F.col("n_fact_days").cast("bigint").alias("n_fact_days"),
        (F.datediff("last_date", "first_date") + 1 - F.col("n_fact_days"))
        .cast("bigint")
        .alias("n_gap_days"),
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
    )


EWMA_SCHEMA = StructType(
    [
        StructField("sku", StringType()),
        StructField("date_id", DateType()),
        StructField("price", DecimalType(10, 2)),
        StructField("ewma", DoubleType()),
        StructField("n", IntegerType()),
    ]
)


def price_ewma(facts: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted mean of each product's price series, in date order.

    The recursion ``ewma = alpha * price + (1 - alpha) * previous`` has no closed form that
    stays finite over long series, so it runs in pandas: the facts are hash-partitioned by
    product and sorted by (product, day) within each partition, and every Arrow batch is
    smoothed with pandas' grouped ``ewm`` in one vectorised call. Only the last product of a
    batch can continue into the next one; its rows (at most one per fact day) are carried
    over, so no series is ever split.
    """
    ordered = (
        facts.select("product_id", "sku", "date_id", "price")
        .repartition("product_id")
        .sortWithinPartitions("product_id", "date_id")
    )

    def smooth(frame: pd.DataFrame) -> pd.DataFrame:
        values = frame["price"].astype(float)
        groups = frame["product_id"].to_numpy()
        ewma = (
            values.groupby(groups, sort=False)
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .reset_index(level=0, drop=True)
            .reindex(frame.index)
        )
        n = frame.groupby(groups, sort=False).cumcount() + 1
        return pd.DataFrame(
            {
                "sku": frame["sku"].to_numpy(),
                "date_id": frame["date_id"].to_numpy(),
                "price": frame["price"].to_numpy(),
                "ewma": ewma.to_numpy(),
                "n": n.to_numpy().astype("int32"),
            }
        )

    def run(batches):
        carry = None
        for batch in batches:
            frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if frame.empty:
                continue
            last = frame["product_id"].iloc[-1]
            done = frame["product_id"] != last
            carry = frame[~done].reset_index(drop=True)
            complete = frame[done].reset_index(drop=True)
            if not complete.empty:
                yield smooth(complete)
        if carry is not None and not carry.empty:
            yield smooth(carry)

    return ordered.mapInPandas(run, EWMA_SCHEMA)
