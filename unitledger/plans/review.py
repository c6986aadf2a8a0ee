"""The weekly review loop: published report vs edited sheet, an approval queue and cell overrides.

Edits are detected by normalising both sides' text, queued unless the same edit
is still pending, and approved edits become cell overrides that the next report
applies last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import cell_norm
from .summary import ON_HAND, REPORT_HEADERS, RM_TAB, SM_TAB, TAB_COLUMNS, apply_overrides

# Report columns the review compares, by the header the edited sheet shows.
REVIEW_COLUMNS = {
    "INHAND": "inhand",
    "PURCHASE": "purchase",
    "ACTUAL SALE": "actual_sale",
    "BALANCE": "balance",
    "REPORTED ON HAND": "reported_on_hand",
    "WOS": "weeks_of_supply",
    "LAST WEEK SALE": "last_week_sale",
}

#: Columns that reviewers do not edit: they follow from others, or from the day.
NOT_REVIEWED = {"TYPE", "ADJUSTED CHECK", "PROMO DATE CHECK", "PROMO ENDING (DAYS)"}
#: Per tab, the report column behind each header that is compared. Special-market columns are edited on their own tab.
COMPARED = {
    RM_TAB: {h: c for h, c in TAB_COLUMNS[RM_TAB].items() if h not in NOT_REVIEWED and not h.startswith("SM ")},
    SM_TAB: {h: c for h, c in TAB_COLUMNS[SM_TAB].items() if h not in NOT_REVIEWED},
}
EDIT_KEYS = ["week_no", "tab_name", "model", "column_name", "sheet_value"]
#: The columns of the report by the header under which their changes are listed.
LISTED = {h: c for c, h in REPORT_HEADERS.items() if c not in ("model", *ON_HAND.values())} | ON_HAND


def edited_sheet(cell_overrides: DataFrame, w: str, tab: str = RM_TAB) -> DataFrame:
    """(model, column_name, value): newest saved text per cell of one week and tab."""
    return newest_texts(cell_overrides.where((F.col("week_no") == w) & (F.col("tab_name") == tab)))


def newest_texts(saves: DataFrame) -> DataFrame:
    return saves.groupBy("model", "column_name").agg(
        F.max_by("override_value", F.struct("updated_at", F.col("override_value").isNotNull(), "override_value")).alias("value")
    )


def report_cells(summary: DataFrame, columns: dict[str, str] = REVIEW_COLUMNS) -> DataFrame:
    """(model, column_name, value) of the computed report, numbers as text."""
    types = dict(summary.dtypes)
    cells = []
    for header, c in columns.items():
        v = F.col(c).cast("string")
        if types[c] in ("double", "float"):
            v = F.when(F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf"))), F.lit("")).otherwise(v)
        cells.append(F.struct(F.lit(header).alias("column_name"), v.alias("value")))
    return summary.select("model", F.explode(F.array(*cells)).alias("c")).select("model", "c.column_name", "c.value")


def cell_diff(sheet: DataFrame, computed: DataFrame) -> DataFrame:
    """Cells present on both sides whose normalised text differs."""
    s = sheet.select("model", "column_name", cell_norm(F.col("value")).alias("sheet_value"))
    c = computed.select("model", "column_name", cell_norm(F.col("value")).alias("computed_value"))
    return s.join(c, ["model", "column_name"]).where(F.col("sheet_value") != F.col("computed_value"))


def edited_cells(saved: DataFrame, report: DataFrame) -> DataFrame:
    """(tab_name, model, column_name, sheet_value, computed_value): cells of both tabs that saved texts change.

    For each cell, the newest text in ``saved`` is compared with the report before reviews.
    """
    found = [
        cell_diff(newest_texts(saved.where(F.col("tab_name") == tab)), report_cells(report, columns)).withColumn("tab_name", F.lit(tab))
        for tab, columns in COMPARED.items()
    ]
    return found[0].unionByName(found[1]).select("tab_name", "model", "column_name", "sheet_value", "computed_value")


def queue_edits(diffs: DataFrame, queue: DataFrame, w: str, detected_at: dt.datetime) -> DataFrame:
    """New queue rows for edited cells of week w, without those that already wait with the same value; decided edits may return."""
    still = queue.where(F.col("status") == "pending").select(*EDIT_KEYS)
    fresh = diffs.withColumn("week_no", F.lit(w)).join(still, EDIT_KEYS, "left_anti")
    return fresh.select(
        F.md5(F.concat_ws("|", "week_no", "tab_name", "model", "column_name", "sheet_value", F.lit(detected_at.isoformat()))).alias("edit_id"),
        "week_no", "tab_name", "model", "column_name", "sheet_value", "computed_value",
        F.lit("pending").alias("status"), F.lit(detected_at).cast("timestamp").alias("detected_at"),
        F.lit(None).cast("string").alias("decided_by"), F.lit(None).cast("timestamp").alias("decided_at"),
    )


def pending_edits(queue: DataFrame, w: str) -> DataFrame:
    """A week's undecided edits, oldest first."""
    return queue.where((F.col("week_no") == w) & (F.col("status") == "pending")).orderBy("detected_at", "edit_id")


def resolve_edits(queue: DataFrame, decisions: DataFrame, decided_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply (edit_id, approve, decided_by) decisions; returns (queue after decisions, new cell override saves)."""
    d = decisions.select("edit_id", "approve", F.col("decided_by").alias("_by"))
    j = queue.join(d, "edit_id", "left")
    decide = (F.col("status") == "pending") & F.col("approve").isNotNull()
    status = F.when(decide, F.when(F.col("approve"), "approved").otherwise("rejected")).otherwise(F.col("status"))
    after = j.select(
        "edit_id", "week_no", "tab_name", "model", "column_name", "sheet_value", "computed_value", status.alias("status"),
        "detected_at", F.when(decide, F.col("_by")).otherwise(F.col("decided_by")).alias("decided_by"),
        F.when(decide, F.lit(decided_at).cast("timestamp")).otherwise(F.col("decided_at")).alias("decided_at"),
    )
    saves = j.where(decide & F.col("approve")).select(
        "week_no", "model", "tab_name", "column_name", F.col("sheet_value").alias("override_value"),
        F.col("_by").alias("updated_by"), F.lit(decided_at).cast("timestamp").alias("updated_at"),
    )
    return after, saves


def approved_saves(queue: DataFrame) -> DataFrame:
    """Approved edits as saved cell values, by whoever decided them."""
    return queue.where("status = 'approved'").select(
        "week_no", "model", "tab_name", "column_name", F.col("sheet_value").alias("override_value"),
        F.col("decided_by").alias("updated_by"), F.coalesce("decided_at", "detected_at").alias("updated_at"),
    )


def changed_cells(report: DataFrame, before: DataFrame, after: DataFrame, w: str) -> tuple[DataFrame, DataFrame]:
    """(model, column_name, old_value, new_value) of the cells that differ between two states of the overrides, and the report with the later one.

    ``report`` is week w's report before reviews; only its cells are patched twice.
    """
    now = apply_overrides(report, after, w)
    cells = cell_diff(report_cells(apply_overrides(report, before, w), LISTED), report_cells(now, LISTED))
    return cells.select("model", "column_name", F.col("sheet_value").alias("old_value"), F.col("computed_value").alias("new_value")), now


def compact_cell_overrides(cell_overrides: DataFrame) -> DataFrame:
    """One current text per (week, model, tab, column): newest save, ties by larger text, NULL last."""
    keys = ["week_no", "model", "tab_name", "column_name"]
    order = F.struct("updated_at", F.col("override_value").isNotNull(), "override_value")
    picked = cell_overrides.groupBy(*keys).agg(F.max_by(F.struct("override_value", "updated_by", "updated_at"), order).alias("o"))
    return picked.select(*keys, "o.override_value", "o.updated_by", "o.updated_at")


def compact_inventory_overrides(overrides: DataFrame) -> DataFrame:
    """One current reported on-hand per (week, model): newest save, ties by larger value, NULL last."""
    order = F.struct("updated_at", F.col("reported_on_hand").isNotNull(), "reported_on_hand")
    picked = overrides.groupBy("week_no", "model").agg(
        F.max_by(F.struct("reported_on_hand", "updated_by", "updated_at"), order).alias("o")
    )
    return picked.select("week_no", "model", "o.reported_on_hand", "o.updated_by", "o.updated_at")


# Equivalent DuckDB SQL for the override compaction, used by the tests.

UPSERT_INVENTORY_OVERRIDE_SQL = """SELECT week_no, model, reported_on_hand, updated_by, timezone('UTC', updated_at) AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY week_no, model
    ORDER BY updated_at DESC, reported_on_hand DESC NULLS LAST) AS rn FROM inventory_overrides) WHERE rn = 1"""

UPSERT_CELL_OVERRIDE_SQL = """SELECT week_no, model, tab_name, column_name, override_value, updated_by, timezone('UTC', updated_at) AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY week_no, model, tab_name, column_name
    ORDER BY updated_at DESC, override_value DESC NULLS LAST) AS rn FROM cell_overrides) WHERE rn = 1"""

LATEST_OVERRIDES_SQL = """WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY week_no, model, tab_name, column_name
    ORDER BY updated_at DESC, (override_value IS NOT NULL) DESC, override_value DESC) AS rn
  FROM cell_overrides),
v AS (
  SELECT week_no, model, tab_name, column_name, updated_by, updated_at,
    CASE WHEN regexp_replace(override_value, '^\\s+|\\s+$', '', 'g') <> ''
         THEN regexp_replace(override_value, '^\\s+|\\s+$', '', 'g') END AS value
  FROM p WHERE rn = 1),
n AS (
  SELECT *, CASE WHEN regexp_full_match(replace(value, ',', ''), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                 THEN TRY_CAST(replace(value, ',', '') AS DOUBLE) END AS num FROM v)
SELECT week_no, model, tab_name, column_name, value, CASE WHEN isfinite(num) THEN num END AS value_num,
       coalesce(isfinite(num), false) AS is_number, updated_by, timezone('UTC', updated_at) AS updated_at
FROM n"""
