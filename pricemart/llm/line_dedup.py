"""Remove repeated lines across documents, also those that differ by a few edits.

A line may differ by one insertion, deletion or replacement, and by one more each time its
length doubles. With ``k`` edits allowed, a line is cut into ``k + 1`` segments, half of them
counted from its start and half from its end. One half of a similar line has fewer edits than
segments, so some segment of it is whole, with as many edits before it as segments. It has moved by no
more characters than that, and is looked up at these places. Segments have one size for all
lines of a band of lengths; lines just above a band are looked up there too. One edit changes
the counts of letters by two at most, which rules out most lines that share a common passage
and nothing else. Pairs found are verified by banded edit distance. All of this runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.storage import is_small, small_side, stored

#: Bands for each doubling of the length.
BANDS = 4

#: Letters counted to tell lines apart that share a segment only; any letters give right results.
LETTERS = "abcdehilnorstuwy"


def allowed_edits(n: Column, min_chars: int) -> Column:
    """One edit from ``min_chars`` characters on, and one more for each doubling."""
    return F.length(F.bin(F.floor(n / min_chars)))


def _band(n: Column, min_chars: int) -> Column:
    """The least length in the band of lines of ``n`` characters."""
    base = F.lit(min_chars) * F.pow(F.lit(2), allowed_edits(n, min_chars) - 1)
    return (base + F.ceil(F.floor((n - base) * BANDS / base) * base / BANDS)).cast("int")


def _letter_counts(line: Column) -> Column:
    """How often each of LETTERS stands in a line, modulo 16, in four bits for each."""
    counts = F.lit(0).cast("long")
    for letter in LETTERS:
        count = F.length(line) - F.length(F.replace(line, F.lit(letter)))
        counts = F.shiftleft(counts, 4).bitwiseOR(count.bitwiseAND(F.lit(15)).cast("long"))
    return counts


def _changed_letters(x: Column, y: Column) -> Column:
    """The least sum of differences between letter counts that two lines can have."""

    def apart(i: int) -> Column:
        one, other = (F.shiftrightunsigned(counts, 4 * i).bitwiseAND(F.lit(15)) for counts in (x, y))
        return F.least(F.abs(one - other), 16 - F.abs(one - other))

    return sum((apart(i) for i in range(len(LETTERS))), F.lit(0))


def _places(lines: DataFrame, min_chars: int) -> DataFrame:
    """One row for each place where a line and a similar one may share a segment.

    ``own`` marks the segments that the line itself is cut into. The others are places to
    which a segment of a similar line may have moved.
    """
    n, own, band, edits, i, shift = (F.col(c) for c in ("n", "own_band", "band", "edits", "i", "shift"))
    lines = lines.where(n >= min_chars).withColumns({"own_band": _band(n, min_chars), "letters": _letter_counts(F.col("line"))})
    just_above = (own > min_chars) & (n - allowed_edits(own - 1, min_chars) < own)
    bands = F.when(just_above, F.array(own, _band(own - 1, min_chars))).otherwise(F.array(own))
    lines = lines.withColumn("band", F.explode(bands)).withColumn("edits", allowed_edits(band, min_chars))
    left = F.floor((edits + 2) / 2).cast("int")
    far = F.when(i < left, i).otherwise(i - left)
    lines = lines.withColumn("i", F.explode(F.sequence(F.lit(0), edits))).withColumn("shift", F.explode(F.sequence(-far, far)))
    size = F.floor(band / (edits + 1)).cast("int")
    start = F.when(i < left, i * size).otherwise(n - (i - left + 1) * size) + shift
    key = F.xxhash64(band, i, F.substring("line", start + 1, size))
    return lines.select(key.alias("key"), "id", "line_no", "n", "letters", ((shift == 0) & (band == own)).alias("own"))


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("n", F.length("line")).where(F.col("line").rlike("\\S"))


def repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Find every line that equals an earlier line or is a few edits away from one.

    ``docs`` has ``id`` and ``text``. Earlier means a smaller id, or a smaller line number in
    the same document. Returns ``id`` and ``line_no`` (from 0). Lines of fewer than
    ``min_chars`` characters (4 at least) are repeats only of equal lines, and blank lines
    never. The shorter line of a pair decides how many edits are allowed.
    """
    if min_chars < 4:
        raise ValueError("min_chars must be 4 at least")
    lines = _lines(docs).select("id", "line_no", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    lines = stored(lines, "line-hashes")
    firsts = lines.groupBy("h", "g").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("copies"))
    again = firsts.where("copies > 1").select("h", "g", "first")
    copies = lines.join(again, ["h", "g"]).where(F.struct("id", "line_no") != F.col("first"))
    copies = stored(copies.select("id", "line_no"), "line-copies")

    # Only the first of equal lines is compared with other lines. Both sides of the join are
    # the same rows, so they are shuffled once.
    places = _places(_lines(docs).join(small_side(copies), ["id", "line_no"], "left_anti"), min_chars)
    x, y = places.alias("x"), places.alias("y")
    at = {side: F.struct(F.col(f"{side}.id").alias("id"), F.col(f"{side}.line_no").alias("line_no")) for side in "xy"}
    most = allowed_edits(F.least("x.n", "y.n"), min_chars)
    close = (F.abs(F.col("x.n") - F.col("y.n")) <= most) & (_changed_letters(F.col("x.letters"), F.col("y.letters")) <= 2 * most)
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.own") | F.col("y.own")) & (at["x"] < at["y"]) & close)
    pairs = stored(pairs.select(at["x"].alias("a"), at["y"].alias("b")).distinct(), "line-pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("at")).distinct().select("at.*")
    wanted = small_side(stored(wanted, "line-places"))
    texts = docs.join(small_side(stored(wanted.select("id").distinct(), "line-documents")), "id", "left_semi")
    texts = _lines(texts).join(wanted, ["id", "line_no"], "left_semi")
    texts = stored(texts.select(F.struct("id", "line_no").alias("at"), "line"), "line-texts")
    near = pairs.join(texts.select(F.col("at").alias("a"), F.col("line").alias("x")), "a")
    near = near.join(texts.select(F.col("at").alias("b"), F.col("line").alias("y")), "b")
    near = near.withColumn("edits", allowed_edits(F.least(F.length("x"), F.length("y")), min_chars))
    near = near.where(F.expr("levenshtein(x, y, edits) >= 0")).select("b.*").distinct()
    return copies.unionByName(near)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20) -> DataFrame:
    """Take repeated lines out of all documents; the first of each kind stays.

    Returns all columns of ``docs`` with the text changed, and ``lines_dropped``. Texts in
    which nothing repeats stay as they are, nulls included. Rows with a null id are neither
    compared nor changed. Rows with the same id count as one document: they must be equal,
    and lose the same lines. A column of ``docs`` named ``lines_dropped`` is replaced.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    repeats = stored(repeated_lines(texts, min_chars), "repeats")
    gone = repeats.groupBy("id").agg(F.collect_set("line_no").alias("gone"))
    gone = F.broadcast(gone) if is_small(repeats) else gone
    joined = docs.select(F.struct("*").alias("doc")).join(gone, F.col(f"doc.{id_col}") == F.col("id"), "left")
    text = F.col(f"doc.{text_col}")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != "lines_dropped"}
    columns[text_col] = F.when(F.col("gone").isNull(), text).otherwise(rest)
    return joined.select(*[v.alias(c) for c, v in columns.items()], F.coalesce(F.size("gone"), F.lit(0)).alias("lines_dropped"))
