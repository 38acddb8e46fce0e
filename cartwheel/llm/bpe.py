"""Byte-pair encoding and decoding of whole corpora with a tokenizer file.

A vocabulary splits text into words first and encodes each by itself, so equal
words always give equal ids. Encoding therefore works on distinct words: texts
are split at blanks, each distinct word is encoded once, and its ids go to all
its positions. A frequent-items sketch over the corpus finds the words that
every task would meet; they are encoded once for all tasks and broadcast, a
table of at most ``COMMON_WORDS`` rows. A worker encodes the other words when
it first meets them and keeps them for its next tasks.

Decoding joins every id with its piece in the vocabulary, whose size is fixed.

The tokenizer must drop white space, lower-case letters and keep runs of them
whole, as vocabularies with word ends do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

COMMON_WORDS = 50_000

#: A worker forgets its words beyond so many, which bounds its memory.
MOST_WORDS = 600_000

#: Letters below this are Latin and have one composed form.
LATIN_END = "\u0250"

#: Byte-level vocabularies write bytes that aren't printable as the characters from 256 on.
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

#: Rows of ids and texts that leave a task at a time.
BLOCK_ROWS = 500


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids by a table of distinct words."""

    def __init__(self, tokenizer: str) -> None:
        """``tokenizer`` is the content of the tokenizer file."""
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        found = (text or "").encode().split()
        new = set(found).difference(self.known)
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = set(found)
        for word in new:
            self.known[word] = self._encode_word(word)
        return b"".join([self.known[word] for word in found])

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        lower = text.lower()
        stem, mark = (lower[:-1], lower[-1]) if lower[-1] in ".,!?:;" else (lower, "")
        if stem.isalpha() and (stem.isascii() or max(stem) < LATIN_END):  # Nothing to normalise, and known where to split.
            if not stem.isascii():
                stem = stem.encode().decode("latin-1").translate(BYTE_SIGNS)
            parts = (stem, mark) if mark else (stem,)
            ids = [token.id for part in parts for token in self.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(1)
def worker_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker, with the words of its earlier tasks."""
    return WordEncoder(tokenizer)


def share_tokenizer(docs: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer file's content, so that executors need no copy."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def common_words(docs: DataFrame, tokenizer: str) -> dict[bytes, bytes]:
    """The most frequent words of ``docs`` with their ids."""
    top = docs.select(F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("word")).agg(
        F.expr(f"approx_top_k(word, {COMMON_WORDS}, {4 * COMMON_WORDS})").alias("top")).first()["top"]
    encoder = WordEncoder(tokenizer)
    for word, _ in top:
        encoder.encode(word)
    return encoder.known


def pieces(tokenizer: str) -> list[str]:
    """The vocabulary's pieces, special tokens included, in the order of their ids."""
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True)
    found = [""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        found[number] = piece
    return found


def _joined(piece_of: list[str], ids: Iterable[int]) -> str:
    return " ".join([piece_of[i] for i in ids])


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """The token ids of every whole ``text``, without special tokens, as ``doc_id`` and ``ids``.

    With ``decoded``, a column of this name also holds the ids decoded again,
    to compare with the text. Null and empty texts have no ids.
    """
    tokenizer = share_tokenizer(docs, tokenizer_path)
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs, tokenizer.value))
    piece_of = docs.sparkSession.sparkContext.broadcast(pieces(tokenizer.value) if decoded else [])

    def to_ids(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer.value)
        encoder.known.update(common.value)
        for part in parts:
            for start in range(0, len(part), BLOCK_ROWS):
                block = part[start:start + BLOCK_ROWS]
                ids = [np.frombuffer(encoder.encode(text), "<i4") for text in block["text"]]
                found = pd.DataFrame({"doc_id": block["doc_id"].to_numpy(), "ids": ids})
                yield found.assign(decoded=[_joined(piece_of.value, row.tolist()) for row in ids]) if decoded else found

    return docs.select("doc_id", "text").mapInPandas(
        to_ids, "doc_id long, ids array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the pieces of ``ids`` joined by spaces.

    This is what the tokenizer's own decoding gives for a vocabulary without a
    decoder. Null ids and empty lists of them give the empty text. An input
    column ``decoded`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        piece_of = encoded.sparkSession.sparkContext.broadcast(pieces(file.read()))

    @F.pandas_udf("string")
    def to_text(rows: pd.Series) -> pd.Series:
        return pd.Series([_joined(piece_of.value, () if ids is None else ids.tolist()) for ids in rows], dtype=object)

    return encoded.withColumn("decoded", to_text("ids"))
