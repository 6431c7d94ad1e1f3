"""Column expressions over words: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order (NULL text: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def utf8_bytes(text: Column) -> Column:
    """Length in UTF-8 bytes (NULL text: 0)."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
