"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim all surrounding white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """NULL, or nothing but white space."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def code_key(c) -> Column:
    """Product-code join key: trimmed and upper-cased; blank codes become NULL."""
    k = F.upper(strip_ws(c))
    return F.when(k != "", k)


def contains_ci(c, text: str) -> Column:
    """Literal, case-insensitive substring test (no wildcards); NULL never matches."""
    return F.coalesce(F.lower(col_(c)).contains(F.lit(text.lower())), F.lit(False))
