"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    """One row per text, numbered from 0, with the columns of the stored table."""
    rows = [(i, text, lang, "made up", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
