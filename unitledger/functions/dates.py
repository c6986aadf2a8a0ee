"""Date text parsing.

Ledger and sheet dates arrive as text in several layouts. Every parser here
validates the layout with an anchored pattern first and then parses with a
``try_`` function, so junk gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, strip_ws

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MDY4 = r"^\d{1,2}/\d{1,2}/\d{4}$"
MDY2 = r"^\d{1,2}/\d{1,2}/\d{2}$"
MDY2_DASH = r"^\d{1,2}-\d{1,2}-\d{2}$"
MDY4_DASH = r"^\d{1,2}-\d{1,2}-\d{4}$"
LOOSE_MDY = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{2,4})$"
EXCEL_DAY = r"^\d+$"
BULLETIN_DATE = r"^([A-Za-z]+)\.(\d{1,2})\.(\d{4})$"

# Month abbreviations, January to December, for bulletin dates like "June.08.2026".
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Spreadsheet day numbers count from this date; serial 61 is 1900-03-01.
EXCEL_EPOCH = "1899-12-30"
EXCEL_MIN_SERIAL = 61


def make_date_or_null(year, month, day) -> Column:
    """A real calendar date from parts, NULL when the parts name no date."""
    text = F.format_string("%04d-%02d-%02d", col_(year), col_(month), col_(day))
    ok = (col_(year) >= 1) & (col_(year) <= 9999) & (col_(month) >= 1) & (col_(month) <= 12)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def iso_date(s) -> Column:
    s = col_(s)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def iso_time_date(s) -> Column:
    s = col_(s)
    return F.when(s.rlike(ISO_TIME), F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))))


def mdy4_date(s) -> Column:
    s = col_(s)
    return F.when(s.rlike(MDY4), F.try_to_date(s, "M/d/yyyy"))


def _two_digit_year(yy) -> Column:
    """Two-digit years 69-99 are 19xx, 00-68 are 20xx."""
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)


def mdy2_date(s, sep: str = "/") -> Column:
    s = col_(s)
    pattern = MDY2 if sep == "/" else MDY2_DASH
    parts = F.split(s, sep)
    yy = parts.getItem(2).try_cast("int")
    return F.when(
        s.rlike(pattern),
        make_date_or_null(_two_digit_year(yy), parts.getItem(0).try_cast("int"), parts.getItem(1).try_cast("int")),
    )


#: 9999-12-31 as a spreadsheet day number.
EXCEL_LAST_DAY = 2_958_465


def mdy4_dash_date(s) -> Column:
    s = col_(s)
    return F.when(s.rlike(MDY4_DASH), F.try_to_date(s, "M-d-yyyy"))


def excel_day_date(s) -> Column:
    """Spreadsheet day number (61 or more) to a date."""
    s = col_(s)
    n = F.when(s.rlike(EXCEL_DAY), s.try_cast("int"))
    return F.when(n.between(EXCEL_MIN_SERIAL, EXCEL_LAST_DAY), F.date_add(F.lit(EXCEL_EPOCH).cast("date"), n))


def promo_date(c) -> Column:
    """Stored promotion date: 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DD' or 'M/D/YYYY', trimmed, else NULL."""
    s = strip_ws(c)
    return F.coalesce(iso_time_date(s), iso_date(s), mdy4_date(s))


def ledger_date(c) -> Column:
    """Ledger date written 'YYYY-MM-DD' or 'M/D/YYYY' only."""
    s = strip_ws(c)
    return F.coalesce(iso_date(s), mdy4_date(s))


def sheet_date_text(c) -> Column:
    """Data-sheet date cell as 'YYYY-MM-DD' when it is a date or spreadsheet day number; other text kept."""
    s = strip_ws(c)
    d = F.coalesce(iso_date(s), iso_time_date(s), mdy4_date(s), excel_day_date(s))
    return F.when(d.isNotNull(), F.date_format(d, "yyyy-MM-dd")).otherwise(s)


def grid_start_date(c) -> Column:
    """Promotion grid start cell: the four text layouts or a spreadsheet day number."""
    s = strip_ws(c)
    return F.coalesce(iso_time_date(s), iso_date(s), mdy4_date(s), mdy2_date(s, "/"), excel_day_date(s))


def normalized_date(c) -> tuple[Column, Column]:
    """(sortable text key, typed date) of a date text, trying the known layouts in order.

    A value that fits no layout but looks like month/day/year keeps a
    'Y-MM-DD' key built from its parts even when it is no real date.
    """
    s = strip_ws(c)
    d = F.coalesce(
        iso_time_date(s), mdy4_date(s), iso_date(s), mdy2_date(s, "/"), mdy2_date(s, "-"), mdy4_dash_date(s)
    )
    m = F.regexp_extract(s, LOOSE_MDY, 1).try_cast("int")
    dd = F.regexp_extract(s, LOOSE_MDY, 2).try_cast("int")
    y = F.regexp_extract(s, LOOSE_MDY, 3).try_cast("int")
    y = F.when(y < 100, y + 2000).otherwise(y)
    loose = s.rlike(LOOSE_MDY)
    loose_key = F.format_string("%d-%02d-%02d", y, m, dd)
    key = (
        F.when(s == "", F.lit(""))
        .when(d.isNotNull(), F.date_format(d, "yyyy-MM-dd"))
        .when(loose, loose_key)
        .otherwise(s)
    )
    date = F.when(s == "", None).when(d.isNotNull(), d).when(loose, make_date_or_null(y, m, dd))
    return key, date


def month_number(token) -> Column:
    """1-12 from a month name's first three letters, ignoring case; NULL otherwise."""
    t = F.lower(F.substring(col_(token), 1, 3))
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), t).cast("int")


def bulletin_date(c) -> Column:
    """'June.08.2026' or 'Sept.05.2026' to a date; the whole value must have that shape."""
    c = col_(c)
    mon = month_number(F.regexp_extract(c, BULLETIN_DATE, 1))
    day = F.regexp_extract(c, BULLETIN_DATE, 2).try_cast("int")
    year = F.regexp_extract(c, BULLETIN_DATE, 3).try_cast("int")
    return F.when(c.rlike(BULLETIN_DATE) & (mon > 0), make_date_or_null(year, mon, day))
