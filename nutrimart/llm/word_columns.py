"""Splitting text columns into words with built-in functions.

``split`` is several times faster than extracting all matches of a word pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column, separators: str = BLANKS) -> Column:
    """The non-empty parts of a text between matches of ``separators``; none for a null."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), separators), "")
