"""Words of a text as SQL expressions: runs of characters that are not ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """The words as an array; empty for a text that is NULL or has none."""
    return F.filter(F.split(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), SPACE + "+"),
                    lambda w: w != "")


def pieces(text: str | Column) -> Column:
    """The words as an array, each with the white space before it, so that joining them gives the
    text back (up to white space at its end)."""
    return F.regexp_extract_all(text, F.lit(f"{SPACE}*{WORD}"), F.lit(0))
