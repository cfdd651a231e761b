"""Sum arrays of counts over a whole table, with bounded memory in every task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricemart.llm.storage import stored

#: So many arrays are summed in one task at a time.
FAN_IN = 16


def summed_table(texts: DataFrame, count: Callable[[pa.Array], np.ndarray], size: int) -> DataFrame:
    """Sum ``count`` (an array of ``size`` integers) over all batches of a text column.

    Tasks return one array each. These are summed in rounds, and the last one stays in a
    stored table: a single row with the bytes of all sums, or none for a table without tasks.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch.column(0))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.frombuffer(row.as_buffer(), np.int64)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

    parts = stored(texts.mapInArrow(first, "counts binary"), "counts")
    n = parts.count()
    while n > 1:
        n = -(-n // FAN_IN)
        parts = stored(parts.repartition(n).mapInArrow(again, "counts binary"), "counts")
    return parts


def summed(texts: DataFrame, count: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """The sums of ``summed_table`` as an array on the driver."""
    row = summed_table(texts, count, size).first()
    return np.frombuffer(row[0], np.int64) if row else np.zeros(size, np.int64)
