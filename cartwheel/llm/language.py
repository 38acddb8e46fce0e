"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of distinct
byte n-grams, of all lengths in ``GRAM_LENGTHS``, that both contain, divided by
the geometric mean of their own numbers. Kernel ridge regression on it, one
language against the rest, is fitted in the space spanned by a few hundred
landmark texts (Nyström approximation).

A text's n-grams are marked in a row of ``BUCKETS`` places. The kernel with all
landmarks is then a matrix product, and since the regression is linear in the
kernel, landmarks and coefficients are multiplied once after fitting. Scoring
is one product of a block of rows with a small matrix.

The best score tells whether a text is in any of the languages at all. What a
text can reach depends on how many n-grams it has, so the limit does too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.sampling import sample_per_label
from cartwheel.llm.text import held_out

GRAM_LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 15
BLOCK_ROWS = 64

#: Lower-cases A-Z and blanks out the other ASCII characters, which belong to no language.
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def gram_presence(texts: list[str], out: np.ndarray) -> None:
    """Mark the n-grams of each text in its row of ``out``."""
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer(f" {text} ".encode(errors="replace").translate(FOLD), np.uint8).astype(np.uint32)
        gram = data
        for n in range(1, max(GRAM_LENGTHS) + 1):
            if n > 1:
                gram = (gram[:-1] << np.uint32(8)) | data[n - 1:]
            if n in GRAM_LENGTHS:
                row[((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(17)] = 1


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds one column per language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One row per text: how well each language fits, 1 for its typical text.

        Also returns each text's size, the binary logarithm of its number of n-grams.
        """
        found = np.empty((len(texts), len(self.languages)), np.float32)
        sizes = np.empty(len(texts), np.int32)
        for start in range(0, len(texts), BLOCK_ROWS):
            block = texts[start:start + BLOCK_ROWS]
            marks = np.zeros((len(block), BUCKETS), np.float32)
            gram_presence(block, marks)
            present = marks.sum(1, keepdims=True)
            found[start:start + BLOCK_ROWS] = marks @ self.weights / np.sqrt(present)
            sizes[start:start + BLOCK_ROWS] = np.log2(present[:, 0])
        return found, sizes


def _unit_rows(buckets: pd.Series) -> np.ndarray:
    """A row of length 1 per text, from the numbers of its n-gram buckets."""
    rows = np.zeros((len(buckets), BUCKETS), np.float32)
    for row, marked in zip(rows, buckets, strict=True):
        row[marked] = len(marked) ** -0.5
    return rows


def fit_language_model(labelled: DataFrame, per_language: int = 300, landmarks_per_language: int = 60,
                       ridge: float = 0.1) -> LanguageModel:
    """Fit on ``labelled`` rows of ``doc_id``, ``text`` and ``lang``.

    Only about ``per_language`` texts of each language reach the driver, as the
    numbers of their distinct n-gram buckets. Of these,
    ``landmarks_per_language`` become landmarks. Null texts and languages are
    ignored. Without labelled rows the model knows no language.
    """
    def buckets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text in part["text"]:
                marks = np.zeros((1, BUCKETS), np.uint8)
                gram_presence([text], marks)
                rows.append(np.flatnonzero(marks[0]).astype(np.int32))
            yield pd.DataFrame({"doc_id": part["doc_id"], "lang": part["lang"], "buckets": rows})

    texts = labelled.where(F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sample = (sample_per_label(texts, "lang", "doc_id", per_language)
              .mapInPandas(buckets, "doc_id long, lang string, buckets array<int>").toArrow().to_pandas()
              .sort_values("doc_id", kind="stable"))
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    is_landmark = (sample.groupby("lang").cumcount() < landmarks_per_language).to_numpy()
    landmarks = sample["buckets"][is_landmark]
    # Only two blocks of texts at a time have all their places, to spare the driver's memory.
    kernel = np.empty((len(sample), len(landmarks)))
    for left in range(0, len(landmarks), BLOCK_ROWS):
        block = _unit_rows(landmarks.iloc[left:left + BLOCK_ROWS]).T
        for top in range(0, len(sample), BLOCK_ROWS):
            kernel[top:top + BLOCK_ROWS, left:left + BLOCK_ROWS] = (
                _unit_rows(sample["buckets"].iloc[top:top + BLOCK_ROWS]) @ block)
    targets = (sample["lang"].to_numpy()[:, None] == np.array(languages)).astype(np.float64)
    coefficients = np.linalg.lstsq(
        kernel.T @ kernel + ridge * kernel[is_landmark], kernel.T @ targets, rcond=None)[0]
    weights = np.zeros((BUCKETS, len(languages)))
    for marked, own in zip(landmarks, coefficients, strict=True):
        weights[marked] += np.float32(len(marked) ** -0.5) * own
    return LanguageModel(languages, weights.astype(np.float32))


def has_letter(text: str) -> Column:
    """Whether the column ``text`` has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if the model knows no language. Ties go to the language that sorts
    first. Input columns of the two names are replaced.
    """
    return _identified(docs, model).drop("_size")


def _identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns of ``identify_languages`` and each text's ``_size``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, size int")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        scores, sizes = model.scores(texts.tolist())
        return pd.DataFrame({"lang_pred": np.array(model.languages, object)[scores.argmax(1)],
                             "score": scores.max(1).clip(0, 1).astype(float), "size": sizes})

    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "_size": F.lit(0)})
    readable = has_letter("text")
    return (docs.withColumn("_found", predict(F.when(readable, F.col("text")).otherwise("")))
            .withColumns({"lang_pred": F.when(readable, F.col("_found.lang_pred")).otherwise("und"),
                          "score": F.when(readable, F.col("_found.score")).otherwise(0.0),
                          "_size": F.col("_found.size")}).drop("_found"))


def lowest_scores(labelled: DataFrame, model: LanguageModel) -> dict[tuple[str, int], float]:
    """The score that a text of each language and size must reach to be in that language.

    ``labelled`` has ``text`` and ``lang`` of documents that the model didn't
    learn from; all of them count. The limit is half their median score, which
    other languages rarely reach, but never above what 999 of 1,000 of them reach.
    """
    texts = labelled.where(F.col("lang").isNotNull()).select("lang", "text")
    return {(r["lang"], r["_size"]): min(r["reached"][0], r["reached"][1] / 2)
            for r in _reached_scores(_identified(texts, model)).collect() if r["reached"]}


def _reached_scores(found: DataFrame) -> DataFrame:
    """What 999 of 1,000 and what half of the rightly identified texts reach, by language and size.

    The condition stands in the aggregate, because Spark would score every text
    a second time to filter the rows first.
    """
    right = F.when(F.col("lang") == F.col("lang_pred"), F.col("score"))
    return found.groupBy("lang", "_size").agg(F.percentile_approx(right, [0.001, 0.5]).alias("reached"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """Keep the documents written in one of the languages that ``lang`` names.

    The languages are learned from ``docs`` itself. A document goes if it has no
    letter or scores below the limit of its best language. Sizes that no
    held-out document had take the limit of the next smaller one, or none. If
    ``lang`` is always null, every document with a letter stays.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    apart = held_out(F.col("doc_id"))
    limits = lowest_scores(docs.where(apart), fit_language_model(docs.where(~apart)))
    passes = F.lit(True)
    for (lang, size), limit in sorted(limits.items()):
        # Larger sizes come later and so decide first.
        passes = F.when((F.col("lang_pred") == lang) & (F.col("_size") >= size), F.col("score") >= limit).otherwise(passes)
    return _identified(docs, model).where((F.col("lang_pred") != "und") & passes).select(*docs.columns)
