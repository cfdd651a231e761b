"""Exact near-duplicate groups: a metric-space join under Jaccard distance.

Two texts link when the Jaccard similarity of their word-shingle sets reaches a threshold.
The join divides the metric space in three stages:

1. Pivots are single shingles. A text is nearest to the pivots it contains, and the rarest
   one is its home region. A partner within the threshold lacks at most a known share of a
   text's shingles, so the text is also copied to that many next regions, and every
   linked pair meets in at least one region. Shingles are ordered by the frequency of their
   rarest word in the whole corpus, so that common passages make no regions.
2. Each region joins around a central document. All members are compared with it. A member
   that doesn't reach its component may link only with members whose distance to the
   centre differs by no more than the threshold distance: the triangle inequality rules out
   all others.
3. Texts with such possible partners are divided once more, into regions of the shingles that
   are rarest among them, and join there under the same windows.

The similarity of every remaining pair is counted on the whole sets, so links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.components import connected_components
from pricemart.llm.counts import summed_table
from pricemart.llm.storage import small_side, stored
from pricemart.llm.words import mixed, rows_of_longs, shingle_hashes, text_runs, word_hashes

#: Words are counted in so many cells, whatever the size of the corpus.
CELLS = 1 << 20
#: Bytes of text to hash at a time, which takes about 30 times as much memory for a moment.
RUN_BYTES = 1 << 18
#: Rows of the table that tells most pivots of a single text, 64 bits each.
BIT_ROWS = 1 << 20
#: Pairs must share so many near pivots, or all that a very short text has to share.
COMMON = 4


def word_levels(texts: DataFrame) -> np.ndarray:
    """How common each word is in all texts: 3 steps for each doubling, by hashed word.

    A task turns the counts into levels, so that the driver gets a byte for each cell.
    """

    def count(column: pa.Array) -> np.ndarray:
        cells = np.zeros(CELLS, np.int64)
        for _, data, bounds in text_runs(column, RUN_BYTES):
            words, _ = word_hashes(data, bounds)
            np.add.at(cells, (words % np.uint64(CELLS)).astype(np.int64), 1)
        return cells

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                total = np.frombuffer(row.as_buffer(), np.int64)
                levels = np.minimum(3 * np.log2(total + 1.0), 127).astype(np.uint8)
                yield pa.record_batch([pa.array([levels.tobytes()], pa.binary())], ["levels"])

    row = summed_table(texts, count, CELLS).mapInArrow(level, "levels binary").first()
    return np.frombuffer(row[0], np.uint8) if row else np.zeros(CELLS, np.uint8)


def _ordered_sets(column: pa.Array, levels: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, rarest first; the level stands in the top byte."""
    for _, data, bounds in text_runs(column, RUN_BYTES):
        words, ends = word_hashes(data, bounds)
        level = levels[words % np.uint64(CELLS)].astype(np.uint64)
        for a, b in zip(ends[:-1], ends[1:]):
            keys = shingle_hashes(words[a:b], k) >> np.uint64(8)
            if len(keys):
                wide = min(k, int(b - a))
                rarest = np.minimum.reduce([level[a + i : a + i + len(keys)] for i in range(wide)])
                keys |= rarest << np.uint64(56)
                keys.sort()
                keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
            yield keys


def _mostly_in(near: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows of ``near`` whose pivot may be in ``regions``, so that few others are shuffled.

    Each pivot sets one bit in a table of ``BIT_ROWS`` rows, whatever the size of the corpus.
    """
    row = F.expr(f"shiftright(pivot & {BIT_ROWS * 64 - 1}, 6)")
    bit = F.expr("shiftleft(1L, int(pivot & 63))")
    bits = regions.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    found = near.withColumn("row", row).join(F.broadcast(bits), "row")
    return found.where(F.col("bits").bitwiseAND(bit) != 0).drop("row", "bits")


def jaccard_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold_percent: int = 80,
) -> DataFrame:
    """Group documents by chains of near-duplicate links.

    Returns one row per input row: the id, ``n_shingles`` (size of its set), ``component_id``
    (smallest id reachable through links, its own included) and ``n_compared_links`` (links of its set
    to other sets that the join had to compare; at least one in each group of unequal sets).

    A text with fewer words than a shingle is one shingle. Null texts and texts without words
    have empty sets and link with nothing. Rows with a null id are returned with a null
    component. Further columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    levels = spark.sparkContext.broadcast(word_levels(texts.select("text")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, folds, nearest = [], [], [], []
            for keys in _ordered_sets(batch.column(1), levels.value, shingle_words):
                n = len(keys)
                needed = -(-threshold_percent * n // 100)
                reach = n - needed + min(COMMON, needed)
                sizes.append(n)
                sums.append(int(mixed(keys).sum(dtype=np.uint64).astype(np.int64)))
                folds.append(int(np.bitwise_xor.reduce(mixed(keys + np.uint64(1))).astype(np.int64)) if n else 0)
                nearest.append(keys[:reach].copy())  # A view would keep every whole set of the batch.
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(folds, pa.int64()), rows_of_longs(nearest)],
                ["id", "n", "sum", "fold", "pivots"],
            )

    sets = stored(texts.mapInArrow(windows, "id long, n long, sum long, fold long, pivots array<long>"), "shingle-windows")

    # Equal sets count as one: the one with the smallest id stands for all.
    same = ["n", "sum", "fold"]
    named = sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    copied = named.where("copies > 1").select(*same, "node")
    later = sets.select("id", *same).join(copied, same).where("id <> node").select("id").distinct()
    heads = sets.where("n > 0 and id is not null").join(small_side(stored(later, "equal-sets")), "id", "left_anti")

    needed = F.ceil(F.col("n") * threshold_percent / 100 - 1e-6).cast("int")
    reach = F.col("n").cast("int") - needed + 1
    near = heads.select("id", "n", F.posexplode(F.slice("pivots", F.lit(1), reach)).alias("place", "pivot"))
    regions = stored(near.groupBy("pivot").agg(F.count("*").alias("members")).where("members > 1"), "shared-pivots")
    members = _mostly_in(near, regions).join(regions, "pivot")
    # At the first pivot in common, a partner lacks all that stand before it, and maybe no other:
    # a pivot that is near to one text only may stand beyond the window of the next.
    met = F.sum("members").over(Window.partitionBy("id"))
    members = stored(members.select("pivot", "id", "n", met.alias("met"), F.col("place").alias("lacked")), "near-members")
    # The centre of a region is the member that meets most others, in all of its regions.
    centres = members.groupBy("pivot").agg(F.count("*").alias("members"), F.max(F.struct("met", "id")).alias("c"))
    centres = centres.where("members > 1").select("pivot", F.col("c.id").alias("centre"))
    members = stored(members.drop("met").join(centres, "pivot"), "regions")

    def least_shared(n_a: Column, n_b: Column) -> Column:
        """How many shingles linked sets of these sizes have in common."""
        return F.ceil((n_a + n_b) * threshold_percent / (100 + threshold_percent) - 1e-6)

    def lacking(own: str, other: str) -> Column:
        """How many of its own near pivots the other's list, which is in order, would name."""
        return F.size(F.filter(F.array_except(own, other), lambda pivot: pivot <= F.element_at(other, -1)))

    def shortlisted(pairs: DataFrame) -> DataFrame:
        """Pairs (``a``, ``b``) with enough near pivots in common."""
        own = heads.select("id", "n", "pivots")
        both = pairs.join(own.toDF("a", "n_a", "x"), "a").join(own.toDF("b", "n_b", "y"), "b")
        needed = F.ceil(F.least("n_a", "n_b") * threshold_percent / 100 - 1e-6)
        enough = F.size(F.array_intersect("x", "y")) >= F.least(F.lit(COMMON), needed)
        possible = F.least(F.col("n_a") - lacking("x", "y"), F.col("n_b") - lacking("y", "x"))
        possible = possible >= least_shared(F.col("n_a"), F.col("n_b"))
        return both.where(enough).where(possible).select("a", "b").distinct()

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in enumerate(batched(_ordered_sets(batch.column(1), levels.value, shingle_words), 500)):
                yield pa.record_batch([batch.column(0).slice(500 * i, len(part)), rows_of_longs(list(part))], ["id", "shingles"])

    def sets_of(ids: DataFrame) -> DataFrame:
        """The whole shingle sets of some texts."""
        some = texts.join(small_side(ids), "id", "left_semi")
        return stored(some.mapInArrow(whole_sets, "id long, shingles array<long>"), "shingle-sets")

    def compared(pairs: DataFrame, whole: DataFrame) -> DataFrame:
        """Jaccard parts of each pair (``a``, ``b``): sizes of intersection and union."""
        both = pairs.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
        shared = F.size(F.array_intersect("x", "y")).cast("long")
        both = both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
        return both.select("a", "b", "shared", (F.col("total") - F.col("shared")).alias("united"))

    linked = F.col("shared") * 100 >= F.col("united") * threshold_percent
    to_centre = members.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    to_centre = stored(shortlisted(to_centre), "centre-pairs")
    met_texts = stored(to_centre.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-texts")
    around = stored(compared(to_centre, sets_of(met_texts)), "to-centre")
    first = around.where(linked).select("a", "b")
    groups = connected_components(first)

    # Members outside the centre's component, against members within the triangle window.
    distance = around.select(F.col("a").alias("id"), F.col("b").alias("centre"), (1 - F.col("shared") / F.col("united")).alias("far"))
    placed = members.join(distance, ["id", "centre"], "left")
    placed = placed.join(groups.withColumnRenamed("node", "id").withColumnRenamed("component", "own"), "id", "left")
    placed = placed.join(groups.select(F.col("node").alias("centre"), F.col("component").alias("main")), "centre", "left")
    placed = stored(placed.select("pivot", "lacked", "id", "n", "centre", "far", F.coalesce("own", "id").alias("own"), F.coalesce("main", "centre").alias("main")), "placed")
    placed = placed.withColumn("most", F.col("n") - F.col("lacked"))
    columns = ["id", "n", "far", "own", "most"]
    stray = placed.where("own <> main").select("pivot", *[F.col(c).alias(f"{c}_a") for c in columns])
    other = placed.where("id <> centre").select("pivot", *[F.col(c).alias(f"{c}_b") for c in columns])
    width = 1 - threshold_percent / 100 + 1e-9
    possible = (
        (stray["pivot"] == other["pivot"])
        & (F.col("own_a") != F.col("own_b"))
        & F.coalesce(F.abs(F.col("far_a") - F.col("far_b")) <= width, F.lit(True))
        & (F.least("most_a", "most_b") >= least_shared(F.col("n_a"), F.col("n_b")))
    )
    open_ids = stray.join(other, possible, "left_semi").select(F.col("id_a").alias("id"))
    open_ids = open_ids.union(other.join(stray, possible, "left_semi").select("id_b")).distinct()
    open_ids = stored(open_ids, "boundary-texts")

    # Texts with a possible partner are divided anew, by the exact counts of all their shingles
    # among themselves. What sets a text apart from its group then comes first.
    whole = sets_of(open_ids)
    shingles = whole.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("pivot"))
    common = shingles.groupBy("pivot").agg(F.count("*").alias("members")).where("members > 1")
    ranked = Window.partitionBy("id").orderBy("members", "pivot")
    lone = F.col("n") - F.count("*").over(Window.partitionBy("id"))
    inner = shingles.join(common, "pivot").select("pivot", "id", "n", (F.row_number().over(ranked) - 1 + lone).alias("lacked"))
    inner = inner.where(F.col("lacked") < reach).withColumn("most", F.col("n") - F.col("lacked"))
    traits = placed.groupBy("id").agg(
        F.first("own").alias("own"),
        F.max(F.expr("own <> main")).alias("stray"),
        F.min_by("centre", "far").alias("centre"),
        F.min("far").alias("far"),
    )
    inner = stored(inner.join(traits, "id"), "inner-regions")
    columns = ["id", "n", "most", "own", "centre", "far"]
    stray = inner.where("stray").select("pivot", *[F.col(c).alias(f"{c}_a") for c in columns])
    other = inner.select("pivot", *[F.col(c).alias(f"{c}_b") for c in columns])
    outside = (F.col("centre_a") == F.col("centre_b")) & (F.abs(F.col("far_a") - F.col("far_b")) > width)
    rest = stray.join(other, "pivot").where(
        (F.col("own_a") != F.col("own_b"))
        & ~F.coalesce(outside, F.lit(False))
        & (F.least("most_a", "most_b") >= least_shared(F.col("n_a"), F.col("n_b")))
    )
    rest = stored(rest.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct(), "boundary-pairs")
    links = stored(first.unionByName(compared(rest, whole).where(linked).select("a", "b")).distinct(), "near-links")

    groups = connected_components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_compared_links"))
    named = named.join(groups, "node", "left").join(degree, "node", "left")
    named = named.select(*same, F.coalesce("component", "node").alias("component"), F.coalesce("n_compared_links", F.lit(0)).alias("n_compared_links"))
    out = sets.select("id", *same).join(named, same, "left")
    own = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component"))
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), own).alias("component_id"),
        F.coalesce("n_compared_links", F.lit(0)).alias("n_compared_links"),
    )
