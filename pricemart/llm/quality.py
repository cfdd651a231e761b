"""Text quality scores from histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.storage import smallest_hashes, stored
from pricemart.llm.words import mixed, shingle_hashes, text_runs, word_hashes

#: What the trees see of a text; shares are of its bytes unless they name something else.
STATISTICS = [
    "log_bytes", "lower", "upper", "digits", "punctuation", "other_symbols", "white", "beyond_ascii",
    "bytes_per_word", "distinct_words", "top_word", "distinct_word_triples", "distinct_lines", "words_per_line",
    "punctuation_runs", "byte_entropy",
]

_KIND = np.zeros(256, np.uint8)
_KIND[97:123] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[ord(c) for c in ".,;:!?'\"-()"]] = 4
_KIND[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 5
_KIND[[32, 9, 10, 11, 12, 13]] = 6
_KIND[128:] = 7


def statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text of a column. Empty texts give zeros."""
    out = []
    for _, data, bounds in text_runs(column):
        n = np.diff(bounds)
        kind = _KIND[data]
        table = np.zeros((len(n), len(STATISTICS)))
        table[:, 0] = np.log1p(n)

        def share(mask: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
            return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(n, 1)

        for k in range(1, 8):
            table[:, k] = share(kind == k)
        mark = (kind == 4) | (kind == 5)
        mark[1:] &= mark[:-1].copy()
        table[:, 14] = share(mark)
        words, ends = word_hashes(data, bounds)
        breaks = np.flatnonzero(data == 10)
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            if a == b:
                continue
            own = np.sort(words[a:b])
            steps = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
            triples = np.sort(shingle_hashes(words[a:b], 3))
            table[i, 8] = n[i] / (b - a)
            table[i, 9] = (len(steps) - 1) / (b - a)
            table[i, 10] = np.diff(steps).max() / (b - a)
            table[i, 11] = (1 + np.count_nonzero(triples[1:] != triples[:-1])) / len(triples)
            first, last = np.searchsorted(breaks, bounds[i : i + 2])
            table[i, 13] = (b - a) / (last - first + 1)
            table[i, 12] = 1.0
            if last > first:
                text = data[bounds[i] : bounds[i + 1]]
                starts = np.concatenate([[0], breaks[first:last] - bounds[i] + 1])
                starts = starts[starts < len(text)]
                place = np.arange(len(text)) - np.repeat(starts, np.diff(starts, append=len(text)))
                lines = np.add.reduceat(mixed(text.astype(np.uint64) + place.astype(np.uint64) * np.uint64(256)), starts)
                table[i, 12] = len(np.unique(lines)) / len(starts)
            counts = np.bincount(data[bounds[i] : bounds[i + 1]], minlength=256)
            rate = counts[counts > 0] / n[i]
            table[i, 15] = -(rate * np.log2(rate)).sum()
        out.append(table)
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


class BoostedTrees:
    """Complete binary trees in flat arrays: every row walks all trees by array indexing."""

    def __init__(self, trees: int = 120, depth: int = 4, bins: int = 64, rate: float = 0.1, smoothing: float = 5.0):
        self.trees, self.depth, self.bins, self.rate, self.smoothing = trees, depth, bins, rate, smoothing

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn labels 0 and 1. Splits are chosen on histograms of gradients."""
        n, width = x.shape
        edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, self.bins + 1)[1:-1])) for j in range(width)]
        binned = np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)])
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        inner = 2**self.depth - 1
        self.column = np.zeros((self.trees, inner), np.int64)
        self.limit = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        sums = np.full(n, self.base)
        offset = np.arange(width) * self.bins
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-sums))
            slope, weight = y - p, p * (1 - p)
            node = np.zeros(n, np.int64)
            for level in range(self.depth):
                count = 2**level
                cell = ((node * width * self.bins)[:, None] + offset + binned).ravel()
                size = count * width * self.bins
                g, h = (np.bincount(cell, np.repeat(v, width), size).reshape(count, width, self.bins).cumsum(axis=2) for v in (slope, weight))
                all_g, all_h = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + self.smoothing) + (all_g - g) ** 2 / (all_h - h + self.smoothing) - all_g**2 / (all_h + self.smoothing)
                gain[:, :, -1] = 0
                best = gain.reshape(count, -1).argmax(axis=1)
                at = count - 1 + np.arange(count)
                split = np.full(count, self.bins)
                for i, b in enumerate(best):
                    j, k = divmod(int(b), self.bins)
                    if gain[i, j, k] > 1e-6 and k < len(edges[j]):
                        self.column[t, at[i]], self.limit[t, at[i]], split[i] = j, edges[j][k], k
                node = 2 * node + (binned[np.arange(n), self.column[t, at[node]]] > split[node])
            g, h = np.bincount(node, slope, inner + 1), np.bincount(node, weight, inner + 1)
            self.leaf[t] = self.rate * g / (h + self.smoothing)
            sums += self.leaf[t, node]
        return self

    def fit_constant(self, share: float) -> BoostedTrees:
        """Give every row the same probability."""
        share = np.clip(share, 1e-9, 1 - 1e-9)
        self.base = float(np.log(share / (1 - share)))
        self.column = self.limit = self.leaf = np.zeros((0, 1))
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        sums, rows = np.full(len(x), self.base), np.arange(len(x))
        for column, limit, leaf in zip(self.column, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, column[node]] > limit[node])
            sums += leaf[node - len(column)]
        return 1 / (1 + np.exp(-sums))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = 0.3,
    sample_rows: int = 50_000,
) -> DataFrame:
    """Score every document's quality with trees learned from labelled ones.

    ``held_out`` is a condition on columns of ``docs``; documents that meet it are never
    learned from. At most ``sample_rows`` labelled documents, chosen by a hash of their ids,
    are learned from on the driver, as rows of statistics. Returns the id, ``held_out``,
    ``score`` (probability of label 1) and ``predicted`` (1 if the score reaches
    ``threshold``).

    Null texts count as empty, and empty texts are scored like others. Null labels are not
    learned from. Without two different labels to learn from, every score is the one label,
    or 0.5 if there is none. Further columns of both tables are ignored.
    """
    names = ["id", "held_out", "x"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = statistics(batch.column(2))
            ends = pa.array(np.arange(len(table) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, pa.array(table.ravel()))], names)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    known = stored(texts.mapInArrow(measure, "id long, held_out boolean, x array<double>"), "text-statistics")
    marks = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("y"))
    train = known.where("not held_out").join(marks.where("y is not null"), "id")
    rows = smallest_hashes(train.select("id", "y", "x"), sample_rows, "id", "y")
    y = rows.column("y").to_numpy()
    if len(y) and y.min() < y.max():
        x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(len(y), -1)
        model = BoostedTrees().fit(x, y)
    else:
        model = BoostedTrees(trees=0).fit_constant(float(y[0]) if len(y) else 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.column(2).flatten().to_numpy().reshape(len(batch), -1)
            found = model.predict(table)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found), pa.array((found >= threshold).astype(np.int32))], [id_col, "held_out", "score", "predicted"])

    return known.mapInArrow(score, f"`{id_col}` long, held_out boolean, score double, predicted int")
