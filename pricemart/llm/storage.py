"""Intermediate tables in the cluster's shared folder, and joins that check sizes first."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.session import fresh_work_dir

#: The most rows of fixed width that a join may broadcast (about 50 MB in memory).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back.

    The written table survives lost executors, and later readers fetch only the columns
    they need.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame) -> bool:
    """Whether a stored table has few enough rows to broadcast them."""
    return df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is proven small.

    Larger tables stay unmarked, and the join shuffles as usual.
    """
    return F.broadcast(df) if is_small(df) else df


def smallest_hashes(df: DataFrame, rows: int, id_col: str, *further: str) -> pa.Table:
    """The ``rows`` rows with the smallest hashes of their ids; equal ids by ``further`` columns.

    Tasks first keep only hashes under a cutoff that follows from the number of rows, so that
    all of them together send about twice as many rows as are wanted, however many tasks there
    are. If repeated ids leave too few under the cutoff, all rows are searched.
    """
    total = df.count()
    place = F.xxhash64(id_col) / F.lit(2.0**64) + 0.5
    for part in (df.where(place * total <= 2 * rows), df):
        found = part.orderBy(F.xxhash64(id_col), id_col, *further).limit(rows).toArrow()
        if len(found) >= min(rows, total):
            break
    return found
