"""Text clean-up shared by every extracted field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.urls import trim_unicode

__all__ = ["trim_unicode", "clean_inner", "normalize", "starts_lowercase"]


def clean_inner(col: Column) -> Column:
    """Delete CR and LF without adding a space, then collapse runs of U+0020 to one."""
    return F.regexp_replace(F.regexp_replace(col, r"[\r\n]", ""), " {2,}", " ")


def normalize(col: Column) -> Column:
    """Trim Unicode White_Space, delete CR/LF, collapse space runs; tabs and NBSP stay.

    Most texts need none of it, which a look at their ends and for a few characters tells.
    """
    trimmed = F.when(F.concat(F.left(col, F.lit(1)), F.right(col, F.lit(1))).rlike(r"(?U)\s"), trim_unicode(col)).otherwise(col)
    return F.when(col.contains("\n") | col.contains("\r") | col.contains("  "), clean_inner(trimmed)).otherwise(trimmed)


def starts_lowercase(col: Column) -> Column:
    """True when the first character is a lower-case letter in Unicode terms."""
    return col.rlike(r"^\p{IsLowercase}")
