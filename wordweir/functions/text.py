"""Expressions for decoding message bytes and tokenizing values into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordweir.functions import ColumnOrName, column


def split_words(value: ColumnOrName) -> Column:
    """Split a value into words on spaces (U+0020), dropping trailing empty tokens.

    Leading and interior empty tokens count as words. ``''`` yields one empty word, a space-only string
    yields an empty array, and null stays null. Other whitespace, case and punctuation are preserved.
    """
    text = column(value)
    trimmed = F.rtrim(text)
    is_only_spaces = (trimmed == "") & (text != "")
    return F.when(is_only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def word_total(value: ColumnOrName) -> Column:
    """Return the number of words in a value, or 0 for null."""
    return F.coalesce(F.array_size(split_words(value)), F.lit(0)).cast("long")


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with one U+FFFD. Never fails."""
    return F.make_valid_utf8(column(data).cast("string"))


def is_malformed_utf8(data: ColumnOrName) -> Column:
    """Check whether the bytes contain invalid UTF-8. Return false for null."""
    return F.coalesce(~F.is_valid_utf8(column(data).cast("string")), F.lit(False))
