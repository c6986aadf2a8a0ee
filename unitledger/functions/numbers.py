"""Number parsing for quantities, amounts and report cells.

Text goes through an anchored numeric pattern and then a decimal cast, which
avoids the lenient string-to-double cast ('1d' reads as 1.0 there).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, strip_ws

PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"
SCI_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
WHOLE_OR_ZERO_FRACTION = r"^[+-]?\d+(\.0*)?$"

MONEY = "decimal(18,4)"
WIDE = "decimal(38,10)"
FINE = "decimal(38,18)"


def amount(c) -> Column:
    """Amount text with '$' and ',' removed, as decimal(18,4); NULL when not numeric."""
    s = F.regexp_replace(strip_ws(c), r"[$,]", "")
    return F.when(s.rlike(SCI_NUMBER), s.try_cast(MONEY))


def whole(c) -> Column:
    """Quantity text as a whole number; '100.0' gives 100, fractions and junk give NULL."""
    a = F.regexp_replace(strip_ws(c), r"[$,]", "")
    d = F.when(a.rlike(SCI_NUMBER), a.try_cast(WIDE))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def number(c) -> Column:
    """Trimmed text as a double: decimal or exponent form, 'inf'/'infinity' with sign; 'nan' and other text give NULL."""
    s = strip_ws(c)
    low = F.lower(s)
    return (
        F.when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(s.rlike(SCI_NUMBER), s.try_cast("double"))
    )


def amount_key(c) -> tuple[Column, Column]:
    """(comparison key, amount): equal amounts get equal keys, e.g. '20' and '$20.00' give '20.0'."""
    s = F.regexp_replace(strip_ws(c), r"[$,]", "")
    is_number = s.rlike(PLAIN_NUMBER)
    digits = F.regexp_replace(s, "^[+-]", "")
    before = F.regexp_replace(F.substring_index(digits, ".", 1), "^0+", "")
    after = F.when(digits.contains("."), F.regexp_replace(F.substring_index(digits, ".", -1), "0+$", "")).otherwise("")
    sign = F.when(s.startswith("-") & (F.concat(before, after) != ""), "-").otherwise("")
    canon = F.concat(sign, F.when(before == "", "0").otherwise(before), F.lit("."), F.when(after == "", "0").otherwise(after))
    return F.when(is_number, canon).otherwise(s), F.when(is_number, s.try_cast(MONEY))


def opening_qty(c) -> Column:
    """Opening stock quantity: whole number, number with a zero fraction, or {"opening_balance": N}."""
    s = strip_ws(c)
    nested = F.get_json_object(s, "$.opening_balance")
    direct = F.when(s.rlike(WHOLE_OR_ZERO_FRACTION), s.try_cast(WIDE).try_cast("bigint"))
    inner = strip_ws(nested)
    unwrapped = F.when(inner.rlike(WHOLE_OR_ZERO_FRACTION), inner.try_cast(WIDE).try_cast("bigint"))
    return F.when(s.startswith("{"), unwrapped).otherwise(direct)


def cell_norm(c) -> Column:
    """Report cell text for comparison: blanks and 'nan' give '', numbers lose commas and
    become whole digits or two places (half to even), other text is trimmed."""
    raw = col_(c)
    s = strip_ws(raw)
    t = F.regexp_replace(s, ",", "")
    low = F.lower(t)
    d = F.when(t.rlike(SCI_NUMBER), t.try_cast(FINE))
    whole_text = d.cast("decimal(38,0)").cast("string")
    # Numbers too large for that many places: their digits, from 38 on those of the double.
    large = F.coalesce(t.try_cast("decimal(38,0)").cast("string"), F.regexp_replace(F.format_number(t.try_cast("double"), 0), ",", ""))
    frac_text = F.bround(d, 2).cast("decimal(38,2)").cast("string")
    return (
        F.when(raw.isNull() | (s == "") | (F.lower(s) == "nan"), F.lit(""))
        .when(low.isin("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity", "nan"), F.lit(""))
        .when(d.isNotNull() & (d == F.floor(d)), whole_text)
        .when(d.isNotNull(), frac_text)
        .when(t.rlike(SCI_NUMBER) & (F.abs(t.try_cast("double")) < float("inf")), large)
        .when(t.rlike(SCI_NUMBER), F.lit(""))
        .otherwise(s)
    )
