"""Alerts when a product goes out of stock and when it is back, while observations stream in.

The stream keeps three values per SKU: the latest day seen, whether the product was in stock,
and since when it is out. Late rows, of a day before the latest one seen, raise no alert. State
and alerts are written once per micro-batch with the checkpoint, so a restart neither repeats
nor loses an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricemart.schemas import PRICE_SNAPSHOTS

ALERTS = "snap_seq long, sku string, date_id date, alert string, outage_days int"
_FOUND = "snap_seq long, sku string, day int, alert string, outage_days int"
_STATE = "latest_day int, in_stock boolean, out_since int"


def sku_alerts(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The alerts of one SKU's new rows (``snap_seq``, ``day`` as a number, ``in_stock``)."""
    rows = pd.concat(batches).sort_values("snap_seq", kind="stable")
    seq, day, stocked = (rows[c].to_numpy() for c in ("snap_seq", "day", "in_stock"))
    latest, was_stocked, since = state.get if state.exists else (int(day[0]), None, None)
    on_time = day >= np.maximum.accumulate(np.concatenate([[latest], day]))[:-1]
    seq, day, stocked = seq[on_time], day[on_time], stocked[on_time].astype(bool)
    if not len(seq):
        return
    before = np.concatenate([[stocked[0] if was_stocked is None else was_stocked], stocked[:-1]])
    changed = stocked != before
    goes_out = ~stocked & changed
    goes_out[0] |= was_stocked is None and not stocked[0]
    # Days never fall, so the latest outage to begin is the one with the highest day.
    start = np.iinfo(np.int32).min if since is None else since
    out_since = np.maximum.accumulate(np.concatenate([[start], np.where(goes_out, day, start)]))[1:]
    state.update((int(day[-1]), bool(stocked[-1]), int(out_since[-1])))
    back = stocked[changed]
    length = pd.array((day - out_since)[changed], "Int32")
    length[~back] = pd.NA
    yield pd.DataFrame(
        {"snap_seq": seq[changed], "sku": key[0], "day": day[changed], "alert": np.where(back, "back", "out"), "outage_days": length}
    )


def start_stock_alerts(
    spark: SparkSession,
    landing_path: str,
    products: DataFrame,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
):
    """Watch the landed snapshots of catalogued SKUs; files must arrive in ``snap_seq`` order."""
    rows = spark.readStream.schema(PRICE_SNAPSHOTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_path)
    rows = rows.join(products.select("sku"), "sku", "left_semi").select(
        "snap_seq", "sku", F.unix_date("date_id").alias("day"), F.coalesce("in_stock", F.lit(False)).alias("in_stock")
    )
    found = rows.groupBy("sku").applyInPandasWithState(sku_alerts, _FOUND, _STATE, "append", GroupStateTimeout.NoTimeout)
    alerts = found.select("snap_seq", "sku", F.date_from_unix_date("day").alias("date_id"), "alert", "outage_days")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()


def stock_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Every alert raised so far."""
    return spark.read.schema(ALERTS).parquet(out_path)
