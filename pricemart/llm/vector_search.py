"""Approximate nearest neighbours by inner product, through a tree of k-means clusters.

The tree is learned from a sample, but every vector is put in its leaf. A query walks down
the tree best bin first: a priority queue holds the branches not taken, and the most
promising one comes next. How many leaves each query visits is calibrated on the sample: it
grows until the wanted recall is reached there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.storage import smallest_hashes, stored

BRANCHES = 8
#: Vectors and queries of a leaf are compared in blocks of so many.
BLOCK = 2048


class KMeansTree:
    """Each inner node splits its part of the sample into clusters."""

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 5):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node, or -1 - leaf
        self.leaves = 0
        self._random = np.random.default_rng(seed)
        self.root = self._grow(sample, leaf_size)

    def _grow(self, points: np.ndarray, leaf_size: int) -> int:
        if len(points) > leaf_size:
            centres = points[self._random.choice(len(points), BRANCHES, replace=False)]
            for _ in range(12):
                own = self._nearest(points, centres)
                centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(BRANCHES)])
            own = self._nearest(points, centres)
            used = [i for i in range(BRANCHES) if (own == i).any()]
            if len(used) > 1:
                at = len(self.centres)
                self.centres.append(centres[used])
                self.children.append([])
                self.children[at] = [self._grow(points[own == i], leaf_size) for i in used]
                return at
        self.leaves += 1
        return -self.leaves

    @staticmethod
    def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf (from 0) of each point."""
        node = np.full(len(points), self.root)
        while (inner := np.unique(node[node >= 0])).size:
            for at in inner:
                rows = np.flatnonzero(node == at)
                node[rows] = np.array(self.children[at])[self._nearest(points[rows], self.centres[at])]
        return -1 - node

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising branch first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                near = -(self.centres[node] @ query)
                order = np.argsort(near, kind="stable")
                for i in order[1:]:
                    heapq.heappush(queue, (float(near[i]), self.children[node][i]))
                node = self.children[node][order[0]]
            yield -1 - node


def calibrated_visits(tree: KMeansTree, sample: np.ndarray, nearest: int, recall: float) -> int:
    """The fewest leaves that give ``recall`` on 200 vectors of the sample."""
    queries = sample[:: max(1, len(sample) // 200)][:200]
    wanted = np.argsort(-(queries @ sample.T), axis=1, kind="stable")[:, :nearest]
    leaf, needed = tree.leaf_of(sample), []
    for query, best in zip(queries, wanted):
        place = {x: i for i, x in enumerate(tree.walk(query))}
        needed += [place[x] + 1 for x in leaf[best]]
    return int(np.sort(needed)[min(len(needed) - 1, int(recall * len(needed)))]) if needed else 1


def nearest_by_inner_product(
    vectors: DataFrame,
    query_every: int = 20,
    nearest: int = 20,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the vectors with the largest inner products for every ``query_every``-th id.

    Returns ``query_id``, ``rank`` (from 1), the id found and ``score``, the inner product in
    double precision; equal scores rank by id. A query doesn't find itself. If there are
    fewer candidates than ``nearest``, all are returned, as far as visited leaves hold them.

    The tree is built on the driver from ``sample_rows`` vectors at most, those with the
    smallest hashes of their ids. Vectors that are null or zero, or hold nulls, infinities or
    NaN, take no part, nor do those with null ids or of another length than most of the
    sample. Further columns are ignored.
    """
    x = F.col("x")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x")).where(
        F.col("id").isNotNull()
        & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(x, lambda v: v != 0)
    )
    found = smallest_hashes(usable, sample_rows, "id").column("x").combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    width = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    sample = found.filter(pa.array(sizes == width)).flatten().to_numpy().reshape(-1, max(width, 1))
    tree = KMeansTree(sample, max(50, len(sample) // 150))
    visits = calibrated_visits(tree, sample, nearest, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(matrix(batch.column(1))) if len(batch) else []
            yield pa.record_batch([pa.array(leaf, pa.int32()), *batch.columns], ["leaf", "id", "x"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(matrix(batch.column(1)) if len(batch) else []):
                leaves = [leaf for leaf, _ in zip(shared.value.walk(query), range(visits))]
                same = batch.slice(row, 1).take(pa.array([0] * len(leaves)))
                yield pa.record_batch([pa.array(leaves, pa.int32()), *same.columns], ["leaf", "id", "x"])

    def blocks(df: DataFrame, name: str) -> DataFrame:
        """Rows of a leaf in blocks; hashing ids deals out leaves of any size evenly."""
        sizes = df.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        df = df.join(sizes, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        return df.groupBy("leaf", "part").agg(F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("x")).alias(name)).drop("part")

    kind = "leaf int, id long, x array<double>"
    usable = usable.where(F.size("x") == width)
    placed = stored(usable.mapInArrow(place, kind), "placed-vectors")
    asked = stored(usable.where(F.col("id") % query_every == 0).mapInArrow(visit, kind), "leaf-visits")
    pairs = blocks(placed, "found").join(blocks(asked, "asked"), "leaf")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found_ids, found, asked_ids, asked = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in names)
                found, asked = found.reshape(len(found_ids), -1), asked.reshape(len(asked_ids), -1)
                out = []
                for query_id, query, rough in zip(asked_ids, asked, asked @ found.T):
                    rough[found_ids == query_id] = -np.inf
                    limit = np.partition(rough, -nearest)[-nearest] if len(rough) > nearest else -np.inf
                    near = np.flatnonzero((rough >= limit - 1e-9 * max(1.0, abs(limit))) & (rough > -np.inf))
                    exact = (found[near] * query).sum(axis=1)
                    order = np.lexsort((found_ids[near], -exact))[:nearest]
                    out.append((np.full(len(order), query_id), found_ids[near][order], exact[order]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    names = ["found_ids", "found", "asked_ids", "asked"]
    scored = pairs.select(*names).mapInArrow(best, "query_id long, id long, score double")
    first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id")))
    found = scored.groupBy("query_id").agg(F.slice(first, 1, nearest).alias("all"))
    found = found.select("query_id", F.posexplode("all").alias("place", "hit"))
    return found.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.below")).alias("score"))
