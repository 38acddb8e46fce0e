"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes ``(spark, root)``, where ``root`` holds one ``<name>.parquet`` per
table, and returns one row per document, page, query hit or piece. Long texts
are returned as digests; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (bpe, exact_dedup, language, line_dedup, main_text, near_copies, packing, sharding,
                           top_products, toxicity, url_reputation)
from cartwheel.llm.text import held_out
from cartwheel.sources.tables import read_table

#: Url rules agreed for the web crawl: hosts with their subdomains, and a path prefix.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def tokenizer_path() -> str:
    """The vocabulary with word ends, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which copy of every document stays, comparing whole texts without A-Z case."""
    return exact_dedup.copy_groups(read_table(spark, root, "documents"))


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents hold."""
    kept = line_dedup.drop_common_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by url rule or host reputation."""
    return url_reputation.judge_pages(read_table(spark, root, "pages"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    return language.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity_model(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    return bpe.encode(read_table(spark, root, "documents"), tokenizer_path(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path())


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal bytes, with equal texts in the same shard."""
    placed = sharding.assign_shards(read_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others.

    Components count in whole 64ths. A vector with a missing or non-finite
    component takes no part.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    vectors = (read_table(spark, root, "embeddings").select("vec_id", value.alias("value"))
               .where(~F.exists("value", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
               .select("vec_id", F.transform("value", lambda x: F.floor(x * 64)).alias("vector")))
    return top_products.top_products(vectors, F.col("vec_id") % 20 == 0)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return near_copies.near_copies(read_table(spark, root, "documents"), words=4, percent=85)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page, without menus, adverts and comments."""
    return main_text.extract_main_text(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
