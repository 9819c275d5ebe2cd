"""Text comparisons and lengths as the store defines them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fold_key(col: Column) -> Column:
    """Comparison key that ignores case and trailing spaces (leading spaces still count)."""
    return F.lower(F.rtrim(col))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts two."""
    return (F.octet_length(F.encode(col, "UTF-16LE")) / 2).cast("int")


def has_text(col: Column) -> Column:
    """True when the text holds a character that is not white space (NULL gives false)."""
    return F.coalesce(F.regexp_like(col, F.lit(r"(?U)\S")), F.lit(False))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)
