"""Ready-to-run jobs over a folder of corpus tables, each taking ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.disclosure import personal_data_report
from pricemart.llm.fingerprint import fingerprint_edits
from pricemart.llm.html_text import extract_articles
from pricemart.llm.jaccard_join import jaccard_groups
from pricemart.llm.language_id import identify_languages, learn_languages
from pricemart.llm.line_dedup import drop_repeated_lines
from pricemart.llm.mixture import mix_sources
from pricemart.llm.packing import pack_documents
from pricemart.llm.quality import quality_scores
from pricemart.llm.token_alignment import alignment_summary
from pricemart.llm.vector_search import nearest_by_inner_product

#: English gets half of all tokens of a domain, every other language an equal share of the rest.
MIX_WEIGHTS = {(None, "en"): 3.0}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of one another (85 % of their four-word shingles)?"""
    return jaccard_groups(table(spark, root, "documents"), shingle_words=4, threshold_percent=85)


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How well does each document's fingerprint survive the replacement of half its text?"""
    return fingerprint_edits(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Which 20 vectors have the largest inner products with every 20th one?"""
    return nearest_by_inner_product(table(spark, root, "embeddings"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """What is the main text of each web page?"""
    return extract_articles(table(spark, root, "pages").select("page_id", "url", "html"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """In which language is each document? A third of them, by hash, is never learned from."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    field = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), field)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good is each document? A fifth of them, by hash, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return quality_scores(table(spark, root, "documents"), table(spark, root, "labels"), held_out)


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that stand in an earlier place of the corpus."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Mix documents by domain (the letters of a source's name), language and source."""
    tree = {"domain": F.regexp_extract("source", "^[A-Za-z]+", 0), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, tree, MIX_WEIGHTS)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents make up a mixture with balanced languages and sources, how often?"""
    mixed = mix_by_source(table(spark, root, "documents"))
    return mixed.select("doc_id", "lang", "source", "tokens", "epoch")


def pack_with(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents by the word tokenizer in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return pack_documents(docs, file.read())


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where does each piece of each document stand in training sequences of 2048 tokens?"""
    return pack_with(table(spark, root, "documents")).drop("ids")


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How do the tokens of a byte-level and of a piece tokenizer fit together in each document?"""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return alignment_summary(table(spark, root, "documents"), tokenizer_json, file.read())


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where do documents hold personal data, or words that would disclose it?"""
    return personal_data_report(table(spark, root, "documents"))
