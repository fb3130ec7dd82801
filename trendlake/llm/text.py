"""Word expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The ASCII white space that separates words: space, tab, line breaks, vertical tab, form feed.
SPACES = " \t\n\x0b\x0c\r"


def trimmed(text: Column) -> Column:
    """The text without white space at its ends; NULL gives the empty string."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))


def words(text: Column) -> Column:
    """The words of a text as an array; NULL, empty and blank texts have none."""
    body = trimmed(text)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, r"[ \t-\r]+"))


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL, empty and blank texts have none."""
    body = trimmed(text)
    return F.when(body == "", F.lit(0)).otherwise(F.size(F.split(body, r"[ \t-\r]+"))).cast("long")
