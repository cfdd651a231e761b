"""Price reviews: suspect prices, real promotion cuts and a matched-product price index.

All take the facts (one row per product and day), so every window or series holds at most one row
per day of one product. Medians and comparisons are exact, in integer cents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from pricemart.functions.numeric import HALF_EVEN, cents, round_ratio
from pricemart.operators.timeseries import promo_episodes

#: Days before a fact that make up the product's recent level.
LEVEL_DAYS = 28
#: A history needs so many facts to make a price suspect.
MIN_HISTORY = 7
#: Distance from the level, in median absolute deviations, beyond which a price is suspect.
MAX_SPREADS = 5
#: Days before a promotion in which the price it has to beat was asked.
PRIOR_DAYS = 30

_UNUSUAL = ArrayType(
    StructType()
    .add("day", IntegerType())
    .add("cents", LongType())
    .add("n_history", LongType())
    .add("level2", LongType())
    .add("spread4", LongType())
)


def _days_before(days: int, *keys: str) -> WindowSpec:
    """The facts of the same ``keys`` on the ``days`` calendar days before each fact."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("date_id")).rangeBetween(-days, -1)


def _twice_medians(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Two times the median of the ``counts`` smallest integers of each row, exactly."""
    ordered, row = np.sort(values, axis=1), np.arange(len(values))
    return ordered[row, np.maximum(counts - 1, 0) // 2] + ordered[row, counts // 2]


def unusual_prices(days: np.ndarray, prices: np.ndarray) -> list[tuple[int, int, int, int | None, int | None]]:
    """Prices at or below zero, or far from those of the 28 days before, in a series by day.

    Each with its day, the number of prices before it, twice their median, and four times the
    median distance from that.
    """
    first, end = np.searchsorted(days, days - LEVEL_DAYS), np.searchsorted(days, days)
    counts = end - first
    place = first[:, None] + np.arange(counts.max() + 1)
    # The last column is beyond every history, so that sorting leaves each row's own values first.
    beyond, last = place >= end[:, None], np.iinfo(np.int64).max // 4
    history = prices[np.minimum(place, len(prices) - 1)]
    level2 = _twice_medians(np.where(beyond, last, history), counts)
    spread4 = _twice_medians(np.where(beyond, last, np.abs(history * 2 - level2[:, None])), counts)
    far = np.abs(prices * 2 - level2) * 2 > spread4 * MAX_SPREADS
    found = np.flatnonzero((prices <= 0) | ((counts >= MIN_HISTORY) & far))
    columns = (values[found].tolist() for values in (days, prices, counts, level2, spread4))
    return [(day, price, n, *((level, spread) if n else (None, None))) for day, price, n, level, spread in zip(*columns)]


@F.pandas_udf(_UNUSUAL)
def _unusual(days: pd.Series, prices: pd.Series) -> pd.Series:
    names = _UNUSUAL.elementType.names
    return pd.Series([[dict(zip(names, row)) for row in unusual_prices(d.astype(np.int64), p)] for d, p in zip(days, prices)])


def suspect_prices(facts: DataFrame) -> DataFrame:
    """Facts priced at or below zero, or far from the product's recent level.

    The level is the median price of the product's facts with the same sale flag in the 28
    days before; the spread is the median distance from it.
    """
    fact = F.struct(F.unix_date("date_id").alias("day"), cents("price").alias("cents"))
    series = facts.groupBy("product_id", "sku", "on_sale").agg(F.array_sort(F.collect_list(fact)).alias("days"))
    return series.select("sku", "on_sale", F.inline(_unusual("days.day", "days.cents"))).select(
        "sku",
        F.date_from_unix_date("day").alias("date_id"),
        (F.col("cents").cast("decimal(10,0)") / 100).cast("decimal(10,2)").alias("price"),
        "on_sale",
        "n_history",
        (F.col("level2") / 200.0).alias("level"),
        (F.col("spread4") / 400.0).alias("spread"),
    )


def real_promo_cuts(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Each promotion's lowest price against the product's lowest price in the 30 days before it.

    The list price plays no part, so raising it before a promotion changes nothing.
    """
    prior = F.min("price").over(_days_before(PRIOR_DAYS, "product_id"))
    before = facts.select("sku", F.col("date_id").alias("start_date"), prior.alias("prior_low"))
    episodes = promo_episodes(facts, products).select("sku", "start_date", "end_date", "min_price")
    low, base = cents("min_price"), cents("prior_low")
    return episodes.join(before, ["sku", "start_date"]).select(
        "sku",
        "start_date",
        "end_date",
        "min_price",
        "prior_low",
        F.when(base > 0, round_ratio((base - low) * 100, base, 1, HALF_EVEN)).alias("real_cut_pct"),
        (F.col("min_price") < F.col("prior_low")).alias("is_real"),
    )


def matched_price_index(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly price index per subcategory, each product compared only with itself.

    A month's change is the geometric mean of its products' mean prices over those of the
    month before. Products missing in either month have no part in it.
    """
    month = F.trunc("date_id", "month")
    monthly = (
        facts.where(F.col("price") > 0)
        .groupBy("product_id", month.alias("month"))
        .agg((F.sum(cents("price")) / F.count("*")).alias("mean"))
    )
    own = Window.partitionBy("product_id").orderBy("month")
    follows = F.lag("month").over(own) == F.add_months("month", -1)
    change = F.when(follows, F.log(F.col("mean") / F.lag("mean").over(own)))
    pair = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("category", "subcategory")]
    changes = monthly.select("product_id", "month", change.alias("change"))
    per_month = (
        changes.join(products.select("product_id", *pair), "product_id")
        .groupBy("category", "subcategory", "month")
        .agg(F.count("change").alias("n_matched"), F.avg("change").alias("change"))
    )
    so_far = Window.partitionBy("category", "subcategory").orderBy("month")
    return per_month.select(
        "category",
        "subcategory",
        "month",
        "n_matched",
        (F.expm1("change") * 100).alias("change_pct"),
        (F.exp(F.coalesce(F.sum("change").over(so_far), F.lit(0.0))) * 100).alias("price_index"),
    )
