"""Invoice ingest: uploaded workbooks to ledger rows, with a duplicate gate.

Many batches are processed at once. A batch is held whole when any of its
serials is already known; lines repeated inside a batch are never appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import sheet_date_text
from ..functions.text import strip_ws
from ..functions.weeks import week_key
from ..sources.workbooks import GRID_MIN_HEADER_CELLS, data_sheet_cells, grid_header_widths, grid_rows, invoice_lines

LEDGER_COLUMNS = ["so_no", "billing_no", "sku", "serial", "serial2", "po_no", "week_no", "purchase_date"]
WEEK_LABEL = r"^(Y\d{4}W\d+)"


def po_enrich(rows: DataFrame) -> DataFrame:
    """(batch_id, delivery_no, po_no): the PO of each delivery's last listing in the batch's data sheet."""
    d = data_sheet_cells(rows).where(F.col("has_delivery") & F.col("has_po"))
    d = d.select("batch_id", "row_no", strip_ws("delivery_cell").alias("delivery_no"), strip_ws("po_cell").alias("po_no"))
    d = d.where((F.col("delivery_no") != "") & (F.col("po_no") != ""))
    return d.groupBy("batch_id", "delivery_no").agg(F.max_by("po_no", "row_no").alias("po_no"))


def batch_header(rows: DataFrame) -> DataFrame:
    """(batch_id, week_no, purchase_date): the cell with the latest week label and the first non-empty date of each data sheet.

    A week cell begins with its label; what follows it is kept.
    """
    d = data_sheet_cells(rows)
    wk = strip_ws("week_cell")
    valid = wk.rlike(WEEK_LABEL)
    dt = strip_ws("date_cell")
    has_date = dt.isNotNull() & (dt != "")
    found = d.groupBy("batch_id").agg(
        F.max_by(F.when(valid, wk), F.when(valid, F.struct(week_key(F.regexp_extract(wk, WEEK_LABEL, 1)), -F.col("row_no")))).alias("week_no"),
        F.min_by(F.when(has_date, sheet_date_text(dt)), F.when(has_date, F.col("row_no"))).alias("purchase_date"),
    )
    sheets = rows.where(F.col("sheet") == "DATA").select("batch_id").distinct()
    return sheets.join(found, "batch_id", "left")


def sheet_dates(rows: DataFrame) -> DataFrame:
    d = data_sheet_cells(rows).where(F.col("has_date"))
    raw = F.col("date_cell")
    d = d.where(raw.isNotNull() & (strip_ws(raw) != ""))
    return d.select("batch_id", "row_no", raw.alias("raw"), sheet_date_text(raw).alias("value"))


def conform_invoice(rows: DataFrame) -> DataFrame:
    """Invoice lines as ledger rows: PO by delivery, batch week and date ('' when absent)."""
    lines = invoice_lines(rows).withColumn("delivery_no", strip_ws("delivery"))
    j = lines.join(po_enrich(rows), ["batch_id", "delivery_no"], "left").join(batch_header(rows), "batch_id", "left")
    return j.select(
        "batch_id", "row_no", "so_no", "billing_no", "sku", strip_ws("serial").alias("serial"), "serial2", "po_no",
        F.coalesce("week_no", F.lit("")).alias("week_no"), F.coalesce("purchase_date", F.lit("")).alias("purchase_date"),
    )


def ingest_metrics(staged: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Lines, lines with a PO and lines without, per invoice batch (batches without lines give zeros)."""
    counts = staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("po_no").alias("with_po"),
        F.count_if(F.col("po_no").isNull()).alias("without_po"),
    )
    if rows is None:
        return counts
    sheets = rows.where(F.col("sheet") == "IMEI").select("batch_id").distinct()
    j = sheets.join(counts, "batch_id", "left")
    return j.select("batch_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "with_po", "without_po")])


def duplicate_check(staged: DataFrame, registry: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each line's known_rows (registry plus ledger rows with its serial) and status DUPLICATE, REPEAT or NEW."""
    uploaded = staged.select("serial").where("serial != ''").distinct()
    known = (
        registry.select("serial").unionByName(receipts.select("serial"))
        .join(uploaded, "serial", "left_semi")
        .groupBy("serial").agg(F.count(F.lit(1)).alias("known_rows"))
    )
    blank = F.col("serial").isNull() | (F.col("serial") == "")
    j = staged.join(known, "serial", "left")
    first = F.row_number().over(Window.partitionBy("batch_id", "serial").orderBy("row_no"))
    j = j.withColumn("_first", first)
    known_rows = F.when(blank, F.lit(0)).otherwise(F.coalesce("known_rows", F.lit(0))).cast("bigint")
    status = F.when(known_rows > 0, "DUPLICATE").when(~blank & (F.col("_first") > 1), "REPEAT").otherwise("NEW")
    return j.select(*staged.columns, known_rows.alias("known_rows"), status.alias("status"))


def held_batches(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") == "DUPLICATE").select("batch_id").distinct()


def insert_new_receipts(checked: DataFrame, force: bool = False) -> DataFrame:
    """NEW lines of batches without DUPLICATE lines (or of every batch when forced)."""
    new = checked.where(F.col("status") == "NEW")
    if not force:
        new = new.join(held_batches(checked), "batch_id", "left_anti")
    return new.select("batch_id", "row_no", *LEDGER_COLUMNS)


class GridHeaderError(ValueError):
    """A promotion grid's header row has fewer cells than the grid's columns."""


def ingest_grid(rows: DataFrame) -> DataFrame:
    """Promotion grids read by position; fails when a sheet's header row is too short."""
    bad = grid_header_widths(rows).where(F.col("header_cells") < GRID_MIN_HEADER_CELLS).limit(1).collect()
    if bad:
        raise GridHeaderError(
            f"promotion grid {bad[0]['batch_id']} has {bad[0]['header_cells']} header cells, needs {GRID_MIN_HEADER_CELLS}"
        )
    return grid_rows(rows)
