"""Toxicity scores that don't depend on which group a text mentions.

A logistic regression on the presence of words and word stems learns from
labelled documents. Stems catch inflected and compounded insults.
If insults often stand beside the name of a group, such a model comes to
dislike the name itself. So each training text that mentions a group is also
taken with the name swapped for another of the same kind, or for a neutral
word, and the fit is penalised for every change of the score between the two.
Neutral mentions then score like any other text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from math import erfc, exp, sqrt
from statistics import NormalDist
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.sampling import sample_per_label

#: Words for groups of people by kind. The last of each row is the neutral word.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "religious"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "believers"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "adult"),
    ("black", "white", "asian", "african", "arab", "latino", "european", "local"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "people"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "person"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge", "menschen"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "réfugiés", "gens"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "refugiados", "personas"),
)

#: Lengths of word beginnings that count as features of their own.
STEM_BYTES = (4, 5, 6, 7, 8)

#: Lower-cases A-Z and blanks out digits, punctuation and control characters.
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str) -> set[bytes]:
    """Distinct words of a text in UTF-8, A-Z lower-cased."""
    return set(text.encode(errors="replace").translate(FOLD).split())


def features(word: bytes) -> list[int]:
    """CRC-32 of a word, and of each longer word's beginnings, marked as such."""
    return [crc32(word), *(crc32(word[:n] + b"-") for n in STEM_BYTES if n < len(word))]


#: Training texts and features that are made numbers at once.
BLOCK_ROWS = 500
BLOCK_FEATURES = 512


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of an empty text, and what each feature adds."""

    base: float
    weights: dict[int, float]

    def scores(self, texts: Iterable[str]) -> Iterator[float]:
        known = lru_cache(1 << 18)(lambda word: [f for f in features(word) if f in self.weights])
        for text in texts:
            found = set(chain.from_iterable(map(known, words(text))))
            yield 1 / (1 + exp(-max(-30.0, min(30.0, self.base + sum(self.weights[f] for f in sorted(found))))))


def _swaps(ids: set[int]) -> Iterator[tuple[set[int], set[int]]]:
    """For each group word of a text, the features that go and come with every stand-in."""
    for kind in IDENTITY_TERMS:
        terms = [set(features(term.encode())) for term in kind]
        for term in (t for t in terms if t <= ids):
            yield from ((term - other, other - term - ids) for other in terms if not other <= ids)


def _telling_features(ids: pd.Series, toxic: np.ndarray, most: int, false_share: float = 0.05) -> list[list[int]]:
    """Features that toxic texts hold more often than by chance (chi-square), strongest first.

    Words of harmless texts don't count, or a text without any known word would look toxic.

    The limit follows from the number of features and of texts: about
    ``false_share`` of the chosen ones are there by chance (Benjamini-Hochberg).
    Features that exactly the same texts hold come as one group.
    """
    marks = np.random.default_rng(1).integers(1 << 50, size=len(ids))  # their sum tells sets of texts apart
    found = pd.DataFrame({"size": [], "sum": [], "texts": []}, index=pd.Index([], dtype=np.int64), dtype=np.int64)
    for start in range(0, len(ids), BLOCK_ROWS):
        rows = slice(start, start + BLOCK_ROWS)
        held = ids.iloc[rows].str.len()
        flat = pd.DataFrame({"feature": np.concatenate(ids.iloc[rows].to_list()).astype(np.int64, copy=False),
                             "toxic": np.repeat(toxic[rows] == 1, held), "texts": np.repeat(marks[rows], held)})
        counts = flat.groupby("feature").agg(size=("toxic", "size"), sum=("toxic", "sum"), texts=("texts", "sum"))
        found = pd.concat([found, counts]).groupby(level=0).sum()
    n, share, features_seen = len(toxic), toxic.mean(), len(found)
    expected = found["size"] * share
    spread = expected * (1 - share) * (1 - found["size"] / n) + 1e-9
    found["chi"] = (found["sum"] - expected) ** 2 / spread
    # No feature passes below the value that chance alone exceeds with this probability.
    found = found[found["chi"] >= NormalDist().inv_cdf(1 - false_share / 2) ** 2 * (1 - 1e-9)]
    found = found.sort_values("chi", ascending=False, kind="stable")
    chance = np.array([erfc(sqrt(chi / 2)) for chi in found["chi"]])
    passed = np.flatnonzero(chance <= false_share * np.arange(1, len(found) + 1) / features_seen)
    found = found.head(passed[-1] + 1 if len(passed) else 0)
    found = found[found["sum"] > found["size"] * share]
    return [list(group) for group in found.groupby("texts", sort=False).groups.values()][:most]


def _solve(curve: list[np.ndarray], slope: np.ndarray, strips: list[slice]) -> np.ndarray:
    """Solve the positive definite system ``curve`` for ``slope`` by block elimination.

    The matrix comes as strips of rows, each from its own diagonal block to the
    right, and is overwritten. So the driver holds half of it, where NumPy's
    solver needs it whole and a copy.
    """
    found = slope.copy()
    for i, (own, strip) in enumerate(zip(strips, curve, strict=True)):
        size = len(strip)
        solved = np.linalg.solve(strip[:, :size], np.column_stack([strip[:, size:], found[own]]))
        for below, rest in zip(strips[i + 1:], curve[i + 1:], strict=True):
            factor = strip[:, below.start - own.start:below.stop - own.start].T
            rest -= factor @ solved[:, below.start - own.stop:-1]
            found[below] -= factor @ solved[:, -1]
        strip[:, size:], found[own] = solved[:, :-1], solved[:, -1]
    for own, strip in zip(reversed(strips), reversed(curve), strict=True):
        found[own] -= strip[:, len(strip):] @ found[own.stop:]
    return found


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 3000, max_features: int = 3000,
                       ridge: float = 1e-5, fairness: float = 10.0) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Only about ``per_label`` documents of each label are read for the fit, and
    reach the driver as the numbers of their distinct features. Null texts and
    labels are ignored. If all labels agree, every text gets that label.
    Without labels, no text is toxic. ``max_features`` bounds the driver's
    memory; features that the same texts hold count once.
    """
    def ids_of(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[["doc_id", "toxic"]].assign(
                ids=[list(set(chain.from_iterable(map(features, words(t))))) for t in part["text"]])

    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    sample = (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
              .join(F.broadcast(sample_per_label(labels, "toxic", "doc_id", per_label)), "doc_id")
              .mapInPandas(ids_of, "doc_id long, toxic int, ids array<long>").toArrow().to_pandas()
              .sort_values("doc_id", kind="stable"))
    if sample["toxic"].nunique() < 2:
        return ToxicityModel(30.0 if (sample["toxic"] == 1).any() else -30.0, {})
    toxic = sample["toxic"].to_numpy(float)
    named = {crc32(term.encode()) for kind in IDENTITY_TERMS for term in kind}
    seen = set().union(*map(named.intersection, sample["ids"]))
    terms = {f for kind in IDENTITY_TERMS if any(crc32(term.encode()) in seen for term in kind)
             for term in kind for f in features(term.encode())}
    telling = [[f for f in group if f not in terms] for group in _telling_features(sample["ids"], toxic, max_features)]
    chosen = [*([term] for term in sorted(terms)), *filter(None, telling)]
    place = {word: i for i, group in enumerate(chosen) for word in group}
    # One column of this height is penalised like a column of ones for each feature of the group.
    height = np.sqrt([len(group) for group in chosen])

    # Kept as one byte a mark and only made numbers in blocks of rows, to spare the driver's memory.
    present = np.zeros((len(sample), len(chosen) + 1), bool)
    present[:, -1] = True
    swapped = np.zeros((len(terms), len(terms)))  # penalty for what swaps of group words change
    for row, ids in zip(present, sample["ids"], strict=True):
        row[[place[i] for i in ids if i in place]] = True
        for gone, come in _swaps({i for i in ids if i in terms}):
            places = [place[f] for f in (*gone, *come)]
            signs = np.array([-1] * len(gone) + [1] * len(come))
            swapped[np.ix_(places, places)] += np.outer(signs, signs)
    swapped *= fairness / len(sample)
    ridges = ridge * np.array([1.0] * len(chosen) + [1e-3])
    del sample

    # A rare label weighs more than its share, so that it isn't explained away, but less than the
    # common one, which texts without any telling word then get.
    odds = np.sqrt(toxic.mean() / (1 - toxic.mean()))
    weight = np.where(toxic == 1, odds / toxic.sum(), 1 / (1 - toxic).sum()) / (1 + odds)
    w = np.zeros(len(chosen) + 1)
    strips = [slice(i, min(i + BLOCK_FEATURES, len(w))) for i in range(0, len(w), BLOCK_FEATURES)]
    for _ in range(60):  # Newton steps
        slope = ridges * w
        slope[:len(terms)] += swapped @ w[:len(terms)]
        curve = [np.zeros((own.stop - own.start, len(w) - own.start)) for own in strips]
        for own, strip in zip(strips, curve, strict=True):
            strip[np.diag_indices(len(strip))] += ridges[own]
            part = swapped[own, own.start:]
            strip[:len(part), :part.shape[1]] += part
        for start in range(0, len(present), BLOCK_ROWS):
            rows = slice(start, start + BLOCK_ROWS)
            block = present[rows] * np.append(height, 1.0)
            p = 1 / (1 + np.exp(-np.clip(block @ w, -30, 30)))
            slope += block.T @ (weight[rows] * (p - toxic[rows]))
            block *= np.sqrt(weight[rows] * p * (1 - p))[:, None]
            for own, strip in zip(strips, curve, strict=True):
                strip += block[:, own].T @ block[:, own.start:]
        step = _solve(curve, slope, strips)
        w -= step / max(1.0, np.abs(step).max() / 3)
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel(float(w[-1]), {word: float(w[i] / height[i]) for word, i in place.items()
                                        if abs(w[i]) > 1e-9})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) from the whole ``text``.

    A null text is scored like an empty one. Repeated words count once. Input
    columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(list(shared.value.scores(texts)), dtype=float)

    return (docs.drop("score", "predicted").withColumn("score", predict(F.coalesce("text", F.lit(""))))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
