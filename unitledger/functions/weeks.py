"""ISO week labels such as ``Y2026W24`` and their arithmetic.

Labels are ISO week-numbering year and week, so week 53 exists in long years
(2026 has one). A label's sortable key is ``year * 100 + week``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

LABEL_PATTERN = r"^Y(\d{4})W(\d+)$"
CANONICAL_PATTERN = r"^Y(\d{4})W(\d{2})$"


def week_label(d) -> Column:
    """ISO label of a date column."""
    d = col_(d)
    return F.format_string("Y%dW%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def week_key(label) -> Column:
    """``year*100 + week`` parsed from the whole label, else 0."""
    c = col_(label)
    year = F.regexp_extract(c, LABEL_PATTERN, 1).try_cast("int")
    week = F.regexp_extract(c, LABEL_PATTERN, 2).try_cast("int")
    key = (year * 100 + week).try_cast("int")
    return F.when(c.rlike(LABEL_PATTERN), F.coalesce(key, F.lit(0))).otherwise(F.lit(0))


def week_monday(label) -> Column:
    """Monday of the ISO week a label names (NULL for malformed labels)."""
    c = col_(label)
    year = F.regexp_extract(c, LABEL_PATTERN, 1).try_cast("int")
    week = F.regexp_extract(c, LABEL_PATTERN, 2).try_cast("int")
    ok = c.rlike(LABEL_PATTERN) & (week >= 1) & (week <= 53)
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday = F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - 1) * 7)
    return F.when(ok, monday)


def ledger_monday(label) -> Column:
    """Monday of the week that a ledger label names, with one or two digits for the week; NULL if there is no such week."""
    c = col_(label)
    d = week_monday(c)
    padded = F.regexp_replace(c, r"W(\d)$", "W0$1")
    return F.when(week_label(d) == padded, d)


def is_real_week(label) -> Column:
    """Label is canonical (two-digit week) and names a week that exists."""
    c = col_(label)
    return F.coalesce(c.rlike(CANONICAL_PATTERN) & (week_label(week_monday(c)) == c), F.lit(False))


def shift_week(label, weeks) -> Column:
    """Label of the ISO week ``weeks`` later (negative for earlier)."""
    return week_label(F.date_add(week_monday(label), col_(weeks) * 7 if not isinstance(weeks, int) else F.lit(weeks * 7)))


# Parameters arrive as Python strings, so week lists for a fixed report week
# are folded into constants before the plan is built.

def py_monday(label: str) -> dt.date:
    year, week = int(label[1:5]), int(label[6:])
    return dt.date.fromisocalendar(year, week, 1)


def py_label(d: dt.date) -> str:
    y, w, _ = d.isocalendar()
    return f"Y{y}W{w:02d}"


def py_week_key(label: str) -> int:
    import re

    m = re.fullmatch(LABEL_PATTERN, label)
    return int(m.group(1)) * 100 + int(m.group(2)) if m else 0


def py_shift(label: str, weeks: int) -> str:
    return py_label(py_monday(label) + dt.timedelta(days=7 * weeks))


def py_trailing(label: str, n: int) -> list[str]:
    """The n weeks ending with ``label``, oldest first."""
    return [py_shift(label, -k) for k in range(n - 1, -1, -1)]


def py_weeks_until(start: str | None, end: str) -> list[str]:
    """The weeks from ``start`` up to but excluding ``end``; none if ``start`` names no week."""
    year, week = divmod(py_week_key(start or ""), 100)
    if not 1 <= week <= 53:
        return []
    first = dt.date.fromisocalendar(year, 1, 1) + dt.timedelta(weeks=week - 1)
    return [py_label(first + dt.timedelta(weeks=k)) for k in range((py_monday(end) - first).days // 7)]


def py_year_weeks(year: int) -> list[str]:
    last = dt.date(year, 12, 28).isocalendar()[1]
    return [f"Y{year}W{w:02d}" for w in range(1, last + 1)]
