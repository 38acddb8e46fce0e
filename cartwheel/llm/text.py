"""Column expressions on text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    Text without other characters takes the faster built-in ``lower``, which
    gives the same result there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fixed fifth of the documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
