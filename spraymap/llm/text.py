"""Helpers that the operators share: texts and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def whole_text(text: Column | str) -> Column:
    """The text, with null taken as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text``: its longest runs without a character of BLANKS."""
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
