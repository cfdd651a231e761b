"""The feed's price of a product as it was known at a given moment.

Of all rows that had landed by then, the latest day counts, and the first write of that day.
Rows are divided by landing day. Each earlier day is summed up in one row per product, and
single rows are compared only within the moment's own day, so a product that is polled all the
time doesn't gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.calendar import utc_date


def price_as_of(moments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``feed_date`` and ``feed_price`` to each row of ``moments`` (``sku``, ``at``).

    Both are null where nothing had landed. Snapshots without a price don't count.
    """
    known = F.struct("date_id", (-F.col("snap_seq")).alias("order"), "price")
    landed = snapshots.where("price is not null").select("sku", F.col("landed_at").alias("at"), known.alias("known"))
    asked = moments.withColumn("_asked", F.struct(*moments.columns))
    rows = landed.unionByName(asked.select("sku", "at", "_asked"), allowMissingColumns=True).withColumn("_day", utc_date("at"))

    by_day = rows.groupBy("sku", "_day").agg(F.max("known").alias("known"), F.count("_asked").alias("_n"))
    earlier = Window.partitionBy("sku").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = by_day.select("sku", "_day", "_n", F.max("known").over(earlier).alias("before")).where("_n > 0").drop("_n")

    # Rows of the same instant have landed, so they count.
    so_far = Window.partitionBy("sku", "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    same_day = rows.withColumn("known", F.max("known").over(so_far)).where("_asked is not null")
    best = F.greatest("known", "before")
    return same_day.join(before, ["sku", "_day"]).select(
        "_asked.*", best["date_id"].alias("feed_date"), best["price"].alias("feed_price")
    )
