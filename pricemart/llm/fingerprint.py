"""Fingerprints of texts from their most improbable byte windows.

How rare a window of bytes is follows from the corpus itself: every byte costs the bits that
an ideal entropy coder would spend on it after the byte before, and a window costs the sum.
A window that costs most among its neighbours is a feature. Features go into a chain of
Bloom filters, a new one whenever the last is full, so that a fingerprint grows with the
text and parts of texts can be found in one another.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.counts import summed
from pricemart.llm.words import mixed, text_runs

WINDOW = 16
#: A feature costs more bits than any window that starts within so many bytes of it.
REACH = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
PROBES = 5


def byte_costs(texts: DataFrame) -> np.ndarray:
    """Bits (times 1024) that each byte costs after each other byte, over all texts."""

    def count(column: pa.Array) -> np.ndarray:
        pairs = np.zeros(1 << 16, np.int64)
        for _, data, _ in text_runs(column):
            wide = data.astype(np.int64)
            pairs += np.bincount(wide[:-1] * 256 + wide[1:], minlength=1 << 16)
        return pairs

    pairs = summed(texts, count, 1 << 16)
    pairs = pairs.reshape(256, 256) + 0.01
    return (-1024 * np.log2(pairs / pairs.sum(axis=1, keepdims=True))).astype(np.int32).ravel()


def features(data: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Hashes of a text's features, in text order, each once. ``data``: its bytes."""
    n = len(data)
    if n <= WINDOW:
        if not n:
            return np.zeros(0, np.uint64)
        at, data = np.zeros(1, np.int64), np.concatenate([data, np.zeros(WINDOW - n, np.uint8)])
    else:
        wide = data.astype(np.int32)
        spent = np.zeros(n, np.int64)
        np.cumsum(costs[wide[:-1] * 256 + wide[1:]], out=spent[1:])
        rare = np.full(n - WINDOW + 1 + 2 * REACH, -1, np.int64)
        rare[REACH:-REACH] = spent[WINDOW - 1 :] - spent[: n - WINDOW + 1]
        most = rare
        for step in (1, 2, 4):  # the largest of REACH values from each place on
            most = np.maximum(most[:-step], most[step:])
        own = rare[REACH:-REACH]
        at = np.flatnonzero((own > most[: len(own)]) & (own >= most[REACH + 1 : REACH + 1 + len(own)]))
        if not len(at):
            at = np.array([int(own.argmax())])
    parts = data[at[:, None] + np.arange(WINDOW)].view(np.uint64)
    hashes = np.full(len(at), n if n <= WINDOW else 0, np.uint64)
    for i in range(parts.shape[1]):
        hashes = mixed(hashes + parts[:, i])
    _, first = np.unique(hashes, return_index=True)
    return hashes[np.sort(first)]


def bloom_chain(hashes: np.ndarray) -> np.ndarray:
    """Put features into filters: one row of packed bits for each filter."""
    count = -(-len(hashes) // FILTER_FEATURES)
    bits = np.zeros(count * FILTER_BITS, np.uint8)
    base = np.arange(len(hashes)) // FILTER_FEATURES * FILTER_BITS
    for i in range(PROBES):
        bits[base + ((hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
    return np.packbits(bits).reshape(count, FILTER_BITS // 8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much of the shorter fingerprint is in the other, from 0 to 1.

    Each filter counts as far as its best match shares more bits than chance explains, and
    in proportion to its bits. Two empty fingerprints are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    own, other = np.bitwise_count(a).sum(axis=1, dtype=np.int64), np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    found = 0.0
    for row, bits in zip(a, own):
        chance = bits * other / FILTER_BITS
        chance += 3 * np.sqrt(chance)
        most = np.minimum(bits, other)
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        rate = np.where(shared == most, 1.0, (shared - chance) / np.maximum(most - chance, 1))
        rate = rate * most / np.maximum(bits, np.minimum(other, bits))
        found += bits * min(1.0, max(0.0, float(rate.max())))
    return float(found / own.sum())


def as_text(chain: np.ndarray) -> str:
    """The number of filters and their bits."""
    return f"{len(chain)}:{base64.b64encode(chain.tobytes()).decode()}"


def next_to_each_other(docs: DataFrame) -> DataFrame:
    """Deal out documents (``id``, ``text``) so that each is followed by the next one.

    Ids are cut into ranges of about equal size, one range sorted in one task. The first
    document of the next range, or of the first range after the last, ends each range with
    ``lent`` true. Only one id for each range passes through the driver.
    """
    spark = docs.sparkSession
    order = F.coalesce("id", F.lit(-(2**63)))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("place", order)
    cuts = sorted(set(docs.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(cuts), place.to_numpy(), side="right"))

    ids = docs.select("place").withColumn("range", range_of("place"))
    firsts = sorted((r["range"], r["first"]) for r in ids.groupBy("range").agg(F.min("place").alias("first")).collect())
    owners = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lent = docs.where(F.col("place").isin(list(owners)))
    lender = F.coalesce(*[F.when(F.col("place") == first, F.lit(owner)) for first, owner in owners.items()], F.lit(0))
    dealt = docs.withColumn("range", range_of("place")).withColumn("lent", F.lit(False))
    if owners:
        dealt = dealt.unionByName(lent.withColumn("range", lender.cast("int")).withColumn("lent", F.lit(True)))
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "lent", "place", "text").drop("place")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and an edited copy, and measure how alike they stay.

    The edited copy ends with the beginning of the next document (ascending id; the first
    follows the last) in place of its own second half. Returns the id, ``n_chars``,
    ``edited_sha256``, both fingerprints as text, ``near_edited`` and ``near_next``: likeness
    to the edited copy and to the next document.

    Null texts count as empty. Null ids come before all others, equal ids in order of their
    texts; a lone document follows itself. Further columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    costs = docs.sparkSession.sparkContext.broadcast(byte_costs(docs.select("text")))

    def digest(text: str) -> tuple[bytes, np.ndarray]:
        data = text.encode()
        return data, bloom_chain(features(np.frombuffer(data, np.uint8), costs.value))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before = None
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                for key, text, dealt, lent in zip(*(part.column(i).to_pylist() for i in range(4))):
                    now = (key, text, digest(text)[1], dealt)
                    if before is not None and before[3] == dealt:
                        yield before, now
                    before = None if lent else now

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (key, text, chain, _), (_, following, next_chain, _) in pairs(batches):
            half = len(text) // 2
            data, edited = digest(text[: len(text) - half] + following[:half])
            rows.append((key, len(text), hashlib.sha256(data).hexdigest(), as_text(chain), as_text(edited), likeness(chain, edited), likeness(chain, next_chain)))
            if len(rows) == 1000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    out = next_to_each_other(docs).mapInArrow(
        compare,
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return out.withColumnRenamed("id", id_col)
