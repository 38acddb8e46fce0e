"""Turning crawled documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the stage before
it kept. Its result is written as Parquet and read again, so a later failure
doesn't repeat it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.lineage import ensure_checkpoint_dir
from cartwheel.llm import language, line_dedup, near_copies, packing, toxicity
from cartwheel.llm.jobs import tokenizer_path
from cartwheel.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter or in none of the labelled languages."""
    return language.in_known_language(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model of the labelled ones calls toxic."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("predicted") == 0).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line that ten or more documents share in one of them.

    A document of which nothing remains goes.
    """
    kept = line_dedup.drop_common_lines(docs, keep_one=True).where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    firsts = near_copies.near_copies(docs).where(F.col("doc_id") == F.col("component_id"))
    return docs.join(firsts.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", known_languages),
    ("toxicity", not_toxic),
    ("lines", own_lines),
    ("near copies", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
