"""Cut each product's regular price series into steady levels.

A level costs the sum of its prices' distances from their median, and each level after the
first costs the median of the whole series. Dynamic programming finds the cheapest cut exactly:
the median of a level is one of the series' own prices, so it keeps one cost for each of these
and goes through the series once, from its end. The work grows with the length of the series
times the number of its different prices, however long the levels are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pricemart.functions.numeric import cents


def lower_median(prices: Sequence[int]) -> int:
    return sorted(prices)[(len(prices) - 1) // 2]


def level_starts(prices: Sequence[int]) -> tuple[int, ...]:
    """Where the levels of the cheapest cut start.

    Of equally cheap cuts, the one with the fewest levels, then with the earliest starts.
    """
    series = np.asarray(prices, np.int64)
    length, unit = len(series), len(series) + 1
    centres = np.unique(series)
    # Costs are in units larger than any number of levels, which is added to them and breaks ties.
    step = lower_median(prices) * unit + 1
    # Whether a level around a centre may start at a price, and whether one may end before it.
    starts = np.empty((length, len(centres)), bool)
    ends = np.empty((length, len(centres)), bool)
    cost = np.zeros(len(centres), np.int64)
    for place in range(length - 1, -1, -1):
        cost += np.abs(centres - series[place]) * unit
        least = cost.min()
        np.equal(cost, least, out=starts[place])
        np.greater_equal(cost, least + step, out=ends[place])
        np.minimum(cost, least + step, out=cost)
    found = [0]
    while True:
        later = ends[found[-1] + 1 :, starts[found[-1]]].any(axis=1)
        if not later.any():
            return tuple(found)
        found.append(found[-1] + 1 + int(later.argmax()))


@F.pandas_udf(ArrayType(IntegerType()))
def _starts(series: pd.Series) -> pd.Series:
    return series.map(level_starts)


def price_levels(facts: DataFrame) -> DataFrame:
    """Each product's price levels, over facts that are not on sale and cost something.

    ``facts`` has one row per ``sku`` and ``date_id``, so a series is as long as the history has
    days. ``change_pct`` is the change from the level before, null for the first.
    """
    regular = facts.where(~F.col("on_sale") & (F.col("price") > 0)).select("sku", "date_id", cents("price").alias("cents"))
    series = regular.groupBy("sku").agg(F.array_sort(F.collect_list(F.struct("date_id", "cents"))).alias("days"))
    cut = series.withColumn("starts", _starts(F.col("days.cents")))
    levels = cut.select("sku", "days", "starts", F.posexplode("starts").alias("place", "start"))
    after = F.coalesce(F.get("starts", F.col("place") + 1), F.size("days"))
    levels = levels.select("sku", "place", F.slice("days", F.col("start") + 1, after - F.col("start")).alias("days"))
    levels = levels.select(
        "sku",
        (F.col("place") + 1).alias("level_no"),
        F.get("days", F.lit(0))["date_id"].alias("start_date"),
        F.element_at("days", -1)["date_id"].alias("end_date"),
        F.size("days").cast("long").alias("n_facts"),
        F.get(F.array_sort("days.cents"), F.expr("(size(days) - 1) div 2").cast("int")).alias("level_cents"),
    )
    before = F.lag("level_cents").over(Window.partitionBy("sku").orderBy("level_no"))
    return levels.withColumn("before", before).select(
        "sku",
        "level_no",
        "start_date",
        "end_date",
        "n_facts",
        (F.col("level_cents").cast("decimal(10,0)") / 100).cast("decimal(10,2)").alias("level_price"),
        ((F.col("level_cents") - F.col("before")) * 100.0 / F.col("before")).alias("change_pct"),
    )
