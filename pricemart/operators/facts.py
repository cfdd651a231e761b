"""Observations to daily price facts: resolve, validate, keep the first write, count.

A *batch* is one day's observations (or, for requested runs, one run). The load rules:

* An observation resolves when its SKU equals a product SKU exactly; others are skipped.
* A batch is rejected whole when any resolved observation of it has a null price: it adds
  neither facts nor its date row. Unknown SKUs with null prices do not reject anything.
* Otherwise the resolved observation with the lowest arrival ``seq`` per (product, day)
  becomes the fact unless that key already has one. Nothing is ever updated, so reruns and
  overlapping runs add nothing. Null flags become false; zero and negative prices are kept.

All of it runs on a per-(sku, day) *digest*: one partial-aggregated pass over the raw feed
that keeps the earliest observation and the counts each rule needs. A SKU polled thousands of
times a day therefore collapses map-side before any shuffle or join, however skewed the feed.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.calendar import calendar_columns
from pricemart.functions.numeric import cents
from pricemart.session import materialise


def snapshot_observations(snapshots: DataFrame) -> DataFrame:
    """The snapshot feed in the common observation shape (``seq`` = ``snap_seq``)."""
    return snapshots.select(
        F.col("snap_seq").alias("seq"), "sku", "date_id", "price", "in_stock", "on_sale"
    )


#: Stands for a missing price; more cents than a decimal(10,2) can hold.
_NO_PRICE = 10**10


def _packed_state() -> Column:
    """Price, ``in_stock`` and ``on_sale`` as one number; each flag is a digit, 2 if null."""
    in_stock, on_sale = (F.coalesce(F.col(c).cast("int"), F.lit(2)) for c in ("in_stock", "on_sale"))
    return F.coalesce(cents("price"), F.lit(_NO_PRICE)) * 9 + in_stock * 3 + on_sale


def _flag(digit: Column) -> Column:
    return F.when(digit < 2, digit == 1)


def _unpacked_state(state: Column) -> dict[str, Column]:
    """The columns that ``_packed_state`` was made of."""
    flags = F.pmod(state, F.lit(9))
    # Exact: a double holds these whole numbers, and 9 divides them.
    price = ((state - flags) / 9).cast("decimal(11,0)")
    return {
        "price": F.when(price != _NO_PRICE, (price * F.lit(Decimal("0.01"))).cast("decimal(10,2)")),
        "in_stock": _flag(F.floor(flags / 3)),
        "on_sale": _flag(flags % 3),
    }


def observation_digest(observations: DataFrame, batch_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (batch keys, sku, date_id).

    ``n_rows`` counts observations (replays included), ``n_null_price`` those without a price,
    and ``seq``, ``price``, ``in_stock``, ``on_sale`` are those of the earliest arrival. Every
    buffer is fixed-width, so this runs as a hash aggregate with a map-side partial step. Price
    and flags travel as one number, as a feed with few replays is shuffled nearly whole.
    """
    seq = F.col("seq")
    digest = observations.groupBy(*batch_keys, "sku", "date_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("price").isNull()).alias("n_null_price"),
        F.min(seq).alias("seq"),
        F.min_by(_packed_state(), seq).alias("state"),
    )
    return digest.withColumns(_unpacked_state(F.col("state"))).drop("state")


def resolve_digest(digest: DataFrame, products: DataFrame) -> DataFrame:
    """Digest rows tagged with ``product_id`` (null when the SKU is unknown)."""
    return digest.join(products.select("sku", "product_id"), "sku", "left")


def fact_rows(resolved: DataFrame) -> DataFrame:
    """Fact columns from resolved digest rows."""
    return resolved.select(
        F.col("seq").alias("price_obs_id"),
        "product_id",
        "sku",
        "date_id",
        "price",
        F.coalesce(F.col("in_stock"), F.lit(False)).alias("in_stock"),
        F.coalesce(F.col("on_sale"), F.lit(False)).alias("on_sale"),
    )


@dataclass
class DayLoad:
    """The outcome of loading observations day by day.

    ``facts`` are the rows to append (with ``sku`` for convenience), ``metrics`` one row per
    observed day (date_id, inserted, skipped, duplicates, rejected, the rows that lack a price,
    and the sum of prices and number on sale of what is inserted), and ``loaded_days`` the days
    whose batch was not rejected, which get a date row.
    """

    facts: DataFrame
    metrics: DataFrame
    loaded_days: DataFrame


def load_days(
    observations: DataFrame,
    products: DataFrame,
    existing_facts: DataFrame | None = None,
    materialise_digest: bool = False,
) -> DayLoad:
    """Load observations as one batch per ``date_id`` on top of ``existing_facts``.

    ``observations`` has the common shape (seq, sku, date_id, price, in_stock, on_sale);
    ``existing_facts`` needs (product_id, date_id). Existing keys count as duplicates.
    With ``materialise_digest`` the tagged digest is checkpointed once, so a caller that
    needs both the facts and the metrics aggregates the feed a single time.
    """
    keys = products.select("sku", "product_id")
    tagged = resolve_digest(observation_digest(observations), keys)
    # Rejected days come from the rows without a price only: a filter Parquet can push
    # down, so deciding rejection never needs a second full pass over the feed.
    bad_days = (
        observations.where(F.col("price").isNull())
        .join(keys.select("sku"), "sku", "left_semi")
        .select("date_id")
        .distinct()
        .withColumn("rejected", F.lit(True))
    )
    if existing_facts is not None:
        batch_days = tagged.select("date_id").distinct()
        known = (
            existing_facts.select("product_id", "date_id")
            .join(batch_days, "date_id", "left_semi")
            .withColumn("_exists", F.lit(True))
        )
        tagged = tagged.join(known, ["product_id", "date_id"], "left")
    else:
        tagged = tagged.withColumn("_exists", F.lit(False))
    resolved = F.col("product_id").isNotNull()
    if materialise_digest:
        tagged = materialise(tagged)
        # The digest knows them too, and is at hand. A calendar bounds their number.
        bad_days = tagged.where(resolved & (F.col("n_null_price") > 0)).select("date_id").distinct()
        bad_days = F.broadcast(bad_days.withColumn("rejected", F.lit(True)))
    fresh = resolved & F.col("_exists").isNull() if existing_facts is not None else resolved
    days = tagged.groupBy("date_id").agg(
        F.coalesce(F.sum(F.when(~resolved, F.col("n_rows"))), F.lit(0)).alias("skipped"),
        F.coalesce(F.sum(F.when(resolved, F.col("n_rows"))), F.lit(0)).alias("_resolved_rows"),
        F.count_if(fresh).alias("_fresh"),
        F.coalesce(F.sum(F.when(resolved, F.col("n_null_price"))), F.lit(0)).alias("n_null_price"),
        F.coalesce(F.sum(F.when(fresh, cents("price"))), F.lit(0)).alias("_cents"),
        F.count_if(fresh & F.col("on_sale")).alias("_on_sale"),
    ).join(bad_days, "date_id", "left")
    rejected = F.coalesce(F.col("rejected"), F.lit(False))
    metrics = days.select(
        "date_id",
        F.when(rejected, F.lit(0)).otherwise(F.col("_fresh")).cast("bigint").alias("inserted"),
        F.col("skipped").cast("bigint").alias("skipped"),
        F.when(rejected, F.lit(0))
        .otherwise(F.col("_resolved_rows") - F.col("_fresh"))
        .cast("bigint")
        .alias("duplicates"),
        rejected.alias("rejected"),
        F.col("n_null_price").cast("bigint").alias("n_null_price"),
        F.when(rejected, F.lit(0)).otherwise(F.col("_cents")).cast("bigint").alias("sum_cents"),
        F.when(rejected, F.lit(0)).otherwise(F.col("_on_sale")).cast("bigint").alias("n_on_sale"),
    )
    loaded_days = metrics.where(~F.col("rejected")).select("date_id")
    facts = fact_rows(tagged.where(fresh).join(bad_days.drop("rejected"), "date_id", "left_anti"))
    return DayLoad(facts=facts, metrics=metrics, loaded_days=loaded_days)


def date_rows(days: DataFrame, existing_dates: DataFrame | None = None) -> DataFrame:
    """``dim_date`` rows for the distinct ``date_id`` of ``days`` not yet in ``existing_dates``."""
    distinct = days.select("date_id").distinct()
    if existing_dates is not None:
        distinct = distinct.join(existing_dates.select("date_id"), "date_id", "left_anti")
    return distinct.select(*calendar_columns("date_id"))


def resolve_observations(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshot rows whose SKU equals a product SKU exactly, with the product's id and name."""
    return snapshots.join(
        products.select("sku", "product_id", "product_name"), "sku", "inner"
    ).select("snap_seq", "sku", "date_id", "price", "product_id", "product_name")


def unknown_observations(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshot rows whose SKU matches no product."""
    return snapshots.join(products.select("sku"), "sku", "left_anti")


def unknown_sku_counts(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Per day: rows skipped as unknown (replays count twice) and distinct unknown SKU texts.

    The distinct count comes from a (day, sku) pre-aggregation, so one very frequent unknown
    SKU never lands in a single task.
    """
    per_sku = (
        snapshots.groupBy("date_id", "sku")
        .agg(F.count("*").alias("n"))
        .join(products.select("sku"), "sku", "left_anti")
    )
    return per_sku.groupBy("date_id").agg(
        F.sum("n").cast("bigint").alias("n_skipped"), F.count("*").cast("bigint").alias("n_skus")
    )
