"""Next-observed-day forecasts of price and stock-out, learned from earlier days only.

Both models are a handful of aggregates over the facts before a cutoff, applied with
per-product lag windows (bounded by one row per fact day), so training and scoring are
ordinary distributed aggregations and joins.

* Price: the previous fact's price times the median price ratio observed in training for
  the same promotion transition (previous day on sale or not, this day on sale or not).
  Promotions move prices in steps, and the day's own flag says which step applies.
* Stock-out: the previous fact's state, ranked within each state by the product's own
  smoothed out-of-stock rate over all strictly earlier facts, with a prior learned from
  training. The previous state dominates the score, so the ranking refines, and never
  reorders, the naive "out yesterday, out today" rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _by_product() -> Window:
    return Window.partitionBy("product_id").orderBy("date_id")
def _before() -> Window:
    return _by_product().rowsBetween(Window.unboundedPreceding, -1)

DEFAULT_CUTOFF = dt.date(2026, 4, 1)


def _with_previous(facts: DataFrame) -> DataFrame:
    return facts.select(
        "product_id",
        "sku",
        "date_id",
        "price",
        "in_stock",
        "on_sale",
        F.lag("price").over(_by_product()).alias("prev_price"),
        F.lag("on_sale").over(_by_product()).alias("prev_on_sale"),
        F.lag("in_stock").over(_by_product()).alias("prev_in_stock"),
        F.count_if(~F.col("in_stock")).over(_before()).alias("n_out_before"),
        F.count("*").over(_before()).alias("n_before"),
    ).where(F.col("prev_price").isNotNull())


def price_forecast(facts: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """sku, date_id, predicted_price for facts on or after ``cutoff`` with an earlier fact."""
    prev = _with_previous(facts)
    start = F.lit(cutoff).cast("date")
    train = prev.where((F.col("date_id") < start) & (F.col("prev_price") != 0))
    ratios = train.groupBy("prev_on_sale", "on_sale").agg(
        F.percentile_approx(
            (F.col("price") / F.col("prev_price")).cast("double"), 0.5, 10_000
        ).alias("ratio")
    )
    scored = prev.where(F.col("date_id") >= start).join(
        ratios, ["prev_on_sale", "on_sale"], "left"
    )
    return scored.select(
        "sku",
        "date_id",
        (F.col("prev_price").cast("double") * F.coalesce(F.col("ratio"), F.lit(1.0))).alias(
            "predicted_price"
        ),
    )


def stockout_forecast(facts: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """sku, date_id, p_stockout in [0, 1] for facts on or after ``cutoff`` with an earlier fact."""
    prev = _with_previous(facts)
    start = F.lit(cutoff).cast("date")
    prior = facts.where(F.col("date_id") < start).agg(
        F.avg(F.when(F.col("in_stock"), 0.0).otherwise(1.0)).alias("p")
    )
    prior_rate = F.coalesce(prior.scalar(), F.lit(0.05))
    strength = F.lit(10.0)
    rate = (F.col("n_out_before") + strength * prior_rate) / (F.col("n_before") + strength)
    score = F.when(~F.col("prev_in_stock"), F.lit(0.6) + F.lit(0.4) * rate).otherwise(
        F.lit(0.4) * rate
    )
    return prev.where(F.col("date_id") >= start).select(
        "sku", "date_id", score.cast("double").alias("p_stockout")
    )
