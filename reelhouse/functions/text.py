"""Text column expressions: missing-value tokens, trimming and the title join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values the feed uses for "missing", matched exactly (case matters).
NULL_TOKENS = ["", "NULL", "null"]


def null_tokens(c: Column, tokens: list[str] | None = None) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text unchanged."""
    return F.when(~c.isin(tokens or NULL_TOKENS), c)


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.btrim(c, F.lit(" "))


def title_key(c: Column) -> Column:
    """Join key of a title: space-trimmed, full Unicode upper case (so ß becomes SS).

    Inner spaces, tabs and punctuation stay, so a doubled inner space or a trailing tab
    gives a different key.
    """
    return F.upper(trim_spaces(c))
