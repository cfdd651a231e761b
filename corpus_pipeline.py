"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that its predecessor kept and returns those that it keeps,
with the columns of ``documents``; the last returns the packed sequences' segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.jaccard_join import jaccard_groups
from pricemart.llm.jobs import mix_by_source, pack_with
from pricemart.llm.language_id import identify_languages, learn_languages
from pricemart.llm.line_dedup import drop_repeated_lines
from pricemart.llm.storage import small_side, stored


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, and name the language of all others by their text."""
    found = identify_languages(docs, learn_languages(docs)).where("known")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand in an earlier place, and documents of which nothing is left."""
    rest = drop_repeated_lines(docs).where("lines_dropped = 0 or trim(text) <> ''")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(small_side(stored(groups, "near-copies")), "doc_id", "left_anti").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance languages and sources; a document taken twice has two rows."""
    return mix_by_source(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_with(docs)


STAGES = [
    ("language", in_known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_copies", one_of_each_group),
    ("source_mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
