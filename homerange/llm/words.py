"""Word arrays as native column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, functions as F

#: ASCII white space: space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: Every ASCII character that is neither a digit nor a letter.
ASCII_NON_ALNUM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Some non-ASCII character that `lower` might change.
UNSAFE_TO_LOWER = r"[^\x00-\x7F\p{Ll}]"


def split_words(text: Column, separators: str = SPACES) -> Column:
    """Words between runs of `separators`; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only.

    `lower` is many times faster than a character map and gives the same result unless the text has
    other characters with a lower-case form.
    """
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike(UNSAFE_TO_LOWER), mapped).otherwise(F.lower(text))
