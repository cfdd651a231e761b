"""Requested runs, executed in ``run_id`` order, as one set-based job.

Each run loads one day from its mode's source. The outcome of a run depends on earlier runs
only through the fact keys they inserted, so the whole sequence is computed at once:

* a run with an unknown mode *fails* and writes nothing;
* a run with a resolved observation without a price is *rejected*: nothing of it is written,
  not even its date row;
* every other run is *loaded*: it adds its date row (even with no observations) and inserts
  each of its (product, day) keys that neither an existing fact nor an earlier loaded run
  holds; the earliest arrival within the run supplies the fact.

The winner of a key is the minimum ``run_id`` among loaded runs that carry it, found with a
partial-aggregated ``min`` per key, so no ordered loop over runs is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.operators.facts import fact_rows, observation_digest, resolve_digest
from pricemart.session import materialise
from pricemart.sources.observations import known_mode


@dataclass
class DispatchResult:
    outcomes: DataFrame  # run_id, run_date, outcome, inserted, skipped, duplicates
    facts: DataFrame  # fact rows to append
    loaded_dates: DataFrame  # date_id of every loaded run


def dispatch_runs(
    runs: DataFrame,
    run_obs: DataFrame,
    products: DataFrame,
    existing_facts: DataFrame | None = None,
) -> DispatchResult:
    # Outcomes, dates and facts all read the digest: it is computed once.
    tagged = materialise(resolve_digest(observation_digest(run_obs, ("run_id",)), products))
    resolved = F.col("product_id").isNotNull()
    per_run = tagged.groupBy("run_id").agg(
        F.coalesce(F.sum(F.when(~resolved, F.col("n_rows"))), F.lit(0)).alias("skipped"),
        F.coalesce(F.sum(F.when(resolved, F.col("n_rows"))), F.lit(0)).alias("resolved_rows"),
        F.coalesce(F.max(resolved & (F.col("n_null_price") > 0)), F.lit(False)).alias("bad"),
    )
    status = runs.select("run_id", "run_date", known_mode().alias("known")).join(
        per_run, "run_id", "left"
    )
    outcome = (
        F.when(~F.col("known"), F.lit("failed"))
        .when(F.coalesce(F.col("bad"), F.lit(False)), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    status = status.withColumn("outcome", outcome)
    loaded = status.where(F.col("outcome") == "loaded").select("run_id")

    candidates = tagged.where(resolved).join(loaded, "run_id", "left_semi")
    if existing_facts is not None:
        candidates = candidates.join(
            existing_facts.select("product_id", "date_id"), ["product_id", "date_id"], "left_anti"
        )
    run = F.col("run_id")
    winners = candidates.groupBy("product_id", "date_id").agg(
        F.min(run).alias("run_id"),
        *[F.min_by(c, run).alias(c) for c in ("sku", "seq", "price", "in_stock", "on_sale")],
    )
    inserted = winners.groupBy("run_id").agg(F.count("*").alias("inserted"))

    is_loaded = F.col("outcome") == "loaded"
    outcomes = status.join(inserted, "run_id", "left").select(
        "run_id",
        "run_date",
        "outcome",
        F.when(is_loaded, F.coalesce(F.col("inserted"), F.lit(0))).otherwise(0).cast("bigint").alias("inserted"),
        F.when(F.col("known"), F.coalesce(F.col("skipped"), F.lit(0))).otherwise(0).cast("bigint").alias("skipped"),
        F.when(
            is_loaded,
            F.coalesce(F.col("resolved_rows"), F.lit(0)) - F.coalesce(F.col("inserted"), F.lit(0)),
        )
        .otherwise(0)
        .cast("bigint")
        .alias("duplicates"),
    )
    loaded_dates = status.where(is_loaded).select(F.col("run_date").alias("date_id")).distinct()
    return DispatchResult(outcomes=outcomes, facts=fact_rows(winners), loaded_dates=loaded_dates)
