"""Strict, vectorised parsing of text fields from raw extracts.

Every parser returns a typed Column that is NULL both for an empty field and
for text that does not parse; ``field_parses`` tells the two apart. Numbers and
dates are read after trimming surrounding white space; text fields are kept
exactly as given. Nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGES = r"^\s+|\s+$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def trimmed(raw: Column) -> Column:
    return F.regexp_replace(raw, _EDGES, "")


def is_empty(raw: Column) -> Column:
    """True for a NULL field or one that is empty after trimming."""
    return raw.isNull() | (trimmed(raw) == F.lit(""))


def parse_integer(raw: Column, type_name: str = "bigint") -> Column:
    t = trimmed(raw)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def parse_date(raw: Column) -> Column:
    t = trimmed(raw)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_amount(raw: Column, precision: int = 10, scale: int = 2) -> Column:
    t = trimmed(raw)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_text(raw: Column) -> Column:
    """Text as given; an empty field becomes NULL."""
    return F.when(raw != F.lit(""), raw)


def field_parses(raw: Column, parsed: Column) -> Column:
    """A field parses when it is empty or its parsed value is not NULL."""
    return is_empty(raw) | parsed.isNotNull()
