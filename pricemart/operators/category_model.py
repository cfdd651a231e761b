"""Predict a search hit's category pair from its name and maker.

A naive Bayes classifier: the words of hits with a category path vote for their pairs. Each
hit is judged without its own path, by taking its own counts off those of all hits, so one
model serves all hits. Words and pairs are counted and joined as tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.operators.catalog import hierarchy

#: How often each word is taken to stand in each pair's hits before any is seen.
PRIOR = 0.1


def hit_words(*texts: str) -> Column:
    """The different words of a hit, and each two in a row."""
    text = F.lower(F.concat_ws(" ", *texts))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    nexts = F.slice(words, 2, F.size(words))
    pairs = F.filter(F.zip_with(words, nexts, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    return F.array_distinct(F.concat(words, pairs))


def predict_categories(hits: DataFrame) -> DataFrame:
    """sku, labelled, and the likeliest category and subcategory of each hit.

    ``hits`` has one row per ``sku``, with ``name``, ``manufacturer``, ``term`` and
    ``category_names``. Only pairs of other hits with a path are predicted: those that share a
    word with the hit, and the two most frequent ones. Ties go to the last pair in order. With
    fewer than two hits with a path there are no rows.
    """
    named = F.exists("category_names", lambda n: n.isNotNull() & (n != ""))
    category, subcategory = hierarchy(F.col("category_names"), F.col("term"))
    labelled = F.coalesce(named, F.lit(False))
    pair = F.when(labelled, F.struct(category.alias("category"), subcategory.alias("subcategory")))
    hits = hits.select("sku", labelled.alias("labelled"), pair.alias("own"), hit_words("name", "manufacturer").alias("words"))
    known = hits.where("labelled").withColumnRenamed("own", "pair")

    pairs = known.groupBy("pair").agg(F.count("*").alias("n_hits"), F.sum(F.size("words")).alias("n_words"))
    words = known.select("pair", F.explode("words").alias("word"))
    counts = words.groupBy("word", "pair").agg(F.count("*").alias("n"))
    vocabulary = words.agg(F.count_distinct("word")).scalar()
    frequent = [row["pair"] for row in pairs.orderBy(F.desc("n_hits"), "pair").limit(2).collect()]
    if not frequent:
        return hits.where(F.lit(False)).select("sku", "labelled", "own.*")

    is_own = F.col("pair").eqNullSafe(F.col("own")).cast("int")
    votes = hits.select("sku", "own", F.explode("words").alias("word")).join(counts, "word")
    votes = votes.select("sku", "pair", F.log((F.col("n") - is_own + PRIOR) / PRIOR).alias("vote"))
    always = F.explode(F.array(*[F.struct(F.lit(p["category"]).alias("category"), F.lit(p["subcategory"]).alias("subcategory")) for p in frequent]))
    votes = votes.unionByName(hits.select("sku", always.alias("pair"), F.lit(0.0).alias("vote")))
    votes = votes.groupBy("sku", "pair").agg(F.sum("vote").alias("votes"))

    judged = votes.join(hits.select("sku", "labelled", "own", F.size("words").alias("size")), "sku").join(pairs, "pair")
    others, other_words = F.col("n_hits") - is_own, F.col("n_words") - is_own * F.col("size")
    score = F.col("votes") + F.log(others) - F.col("size") * F.log(other_words + PRIOR * vocabulary)
    best = judged.where(others > 0).groupBy("sku", "labelled").agg(F.max(F.struct(score.alias("score"), "pair")).alias("best"))
    return best.select("sku", "labelled", "best.pair.*")
