"""Observation sources by run mode, all ending in one declared shape.

A requested run names a day and a source mode:

* ``simulate``: the snapshot feed's rows of that day (``seq`` = ``snap_seq``);
* ``bestbuy``:  the retailer's per-SKU price responses of that day (``seq`` = ``response_id``);
* ``api``:      the generic provider's responses of that day (``seq`` = ``response_id``).

Modes match as exact text. Any other mode, or none, produces nothing and the run is listed as
failed. Runs are few (one per requested day), so the run table is joined to each source on
the day; the source side is never shuffled by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.sources import payloads

# Source modes exactly as requested runs name them.
MODES = ("simulate", "bestbuy", "api")

RUN_OBSERVATION_COLUMNS = ["run_id", "seq", "sku", "date_id", "price", "in_stock", "on_sale"]


def known_mode():
    return F.col("source_mode").isNotNull() & F.col("source_mode").isin(*MODES)


def failed_runs(runs: DataFrame) -> DataFrame:
    """Runs whose mode names no source: run_id, run_date, source_mode."""
    return runs.where(~known_mode()).select("run_id", "run_date", "source_mode")


def run_observations(
    runs: DataFrame,
    snapshots: DataFrame,
    price_responses: DataFrame,
    provider_responses: DataFrame,
) -> DataFrame:
    """One row per (run, source row) of every run with a known mode.

    Flags and prices pass through as the source gives them, nulls included; a day requested by
    several runs yields its rows once per run.
    """
    def for_mode(mode: str, source: DataFrame) -> DataFrame:
        chosen = runs.where(F.col("source_mode") == mode).select(
            "run_id", F.col("run_date").alias("date_id")
        )
        return chosen.join(source, "date_id", "inner").select(*RUN_OBSERVATION_COLUMNS)

    simulated = snapshots.select(
        F.col("snap_seq").alias("seq"), "sku", "date_id", "price", "in_stock", "on_sale"
    )
    retailer = payloads.price_observations(price_responses).withColumnRenamed("response_id", "seq")
    provider = payloads.provider_observations(provider_responses).withColumnRenamed(
        "response_id", "seq"
    )
    return (
        for_mode("simulate", simulated)
        .unionByName(for_mode("bestbuy", retailer))
        .unionByName(for_mode("api", provider))
    )


def day_observations(
    mode: str | None,
    run_date,
    snapshots: DataFrame,
    price_responses: DataFrame,
    provider_responses: DataFrame,
) -> DataFrame | None:
    """Observations of one day from the source ``mode`` names, or None for an unknown mode."""
    day = F.col("date_id") == F.lit(run_date).cast("date")
    if mode == "simulate":
        return snapshots.where(day).select(
            F.col("snap_seq").alias("seq"), "sku", "date_id", "price", "in_stock", "on_sale"
        )
    if mode == "bestbuy":
        return payloads.price_observations(price_responses.where(day)).withColumnRenamed(
            "response_id", "seq"
        )
    if mode == "api":
        return payloads.provider_observations(provider_responses.where(day)).withColumnRenamed(
            "response_id", "seq"
        )
    return None
