"""Invoice ingest hand cases and laws (all workbook cells are made up for the tests)."""

from tests.helpers import ledger
from unitledger import jobs
from unitledger.operators import ingest
from unitledger.sources.tables import Ledger

IMEI_HEADER = ["SO_NO", "BILLING_NO", "MATL", "EIN", "DUAL_IMEI_NO", "SELA_DO"]


def workbook(batch, lines, data_rows, data_header=("ODO#", "DEPOT", "PO #", "WEEK NO", "DATE")):
    rows = [(batch, "IMEI", 0, IMEI_HEADER)]
    rows += [(batch, "IMEI", i + 1, ["SO", "BI", "VX-A1", serial, None, do]) for i, (serial, do) in enumerate(lines)]
    rows += [(batch, "DATA", 0, list(data_header))]
    rows += [(batch, "DATA", i + 1, list(r)) for i, r in enumerate(data_rows)]
    return rows


def test_po_last_listing_wins_and_header(spark, tmp_path):
    data = [("D1", "X", "POA", "Y2026W23", "46181"), (" D1 ", "X", "POB", "Y2026W24", None), ("D2", "X", "", "Y2026W5", "")]
    base, _ = ledger(spark, tmp_path, workbook_rows=workbook("B1", [(" S1 ", "D1"), ("S2", "D2")], data))
    po = {(r.batch_id, r.delivery_no): r.po_no for r in jobs.po_enrich(spark, base).collect()}
    assert po == {("B1", "D1"): "POB"}
    head = jobs.batch_header(spark, base).first()
    assert (head.week_no, head.purchase_date) == ("Y2026W24", "2026-06-08")
    lines = {r.serial: (r.po_no, r.week_no) for r in jobs.conform_invoice(spark, base).collect()}
    assert lines == {"S1": ("POB", "Y2026W24"), "S2": (None, "Y2026W24")}


def test_week_cells_may_go_on_after_the_label(spark, tmp_path):
    data = [("D1", "X", "P", "Y2026W9", ""), ("D1", "X", "P", " Y2026W24 (late)", ""), ("D1", "X", "P", "week Y2026W30", "")]
    base, _ = ledger(spark, tmp_path, workbook_rows=workbook("B1", [("S1", "D1")], data))
    assert jobs.batch_header(spark, base).first().week_no == "Y2026W24 (late)"


def test_duplicate_gate_holds_whole_batch(spark, tmp_path):
    rows = workbook("B1", [("S1", "D1"), ("S2", "D1"), ("S3", "D1")], [("D1", "X", "P", "Y2026W24", "")])
    rows += workbook("B2", [("S4", "D1"), ("S4", "D1"), ("", "D1")], [("D1", "X", "P", "Y2026W24", "")])
    registry = [("S2", "P", "VX-A1", "Y2026W01", "2026-01-01")]
    base, t = ledger(spark, tmp_path, workbook_rows=rows, registry=registry)
    status = {(r.batch_id, r.row_no): (r.status, r.known_rows) for r in jobs.duplicate_check(spark, base).collect()}
    assert status[("B1", 2)] == ("DUPLICATE", 1)
    assert status[("B2", 2)] == ("REPEAT", 0) and status[("B2", 3)] == ("NEW", 0)
    loaded = jobs.insert_new_receipts(spark, base).collect()
    assert sorted((r.batch_id, r.serial) for r in loaded) == [("B2", ""), ("B2", "S4")]
    forced = jobs.insert_new_receipts(spark, base, force=True).collect()
    assert sorted(r.serial for r in forced if r.batch_id == "B1") == ["S1", "S3"]


def test_repeated_ingest_adds_nothing(spark, tmp_path):
    rows = workbook("B1", [("S1", "D1"), ("S2", "D1")], [("D1", "X", "P", "Y2026W24", "2026-06-10")])
    base, t = ledger(spark, tmp_path, workbook_rows=rows)
    first = jobs.receipt_ingest(spark, base)
    assert first.count() == 2
    receipts = t.receipts.unionByName(first.select(*ingest.LEDGER_COLUMNS))
    checked = ingest.duplicate_check(ingest.conform_invoice(t.workbook_rows), t.registry, receipts)
    assert ingest.insert_new_receipts(checked).count() == 0


def test_grid_rejects_short_header(spark, tmp_path):
    import pytest

    rows = [("G1", "PROMO", 0, ["TRACKER"]), ("G1", "PROMO", 1, ["A", "B"]), ("G1", "PROMO", 2, ["x"])]
    base, _ = ledger(spark, tmp_path, workbook_rows=rows)
    with pytest.raises(ingest.GridHeaderError):
        jobs.ingest_grid(spark, base)


def test_grid_rows_blank_and_short(spark, tmp_path):
    header = ["MODEL", "NO", "ERP", "CODE", "START", "WEEK", "END", "WEEK", "QTY", "PU", "TOTAL"]
    rows = [("G1", "PROMO", 0, ["T"]), ("G1", "PROMO", 1, header), ("G1", "PROMO", 2, ["A", "P1", "", "VX-A1"]),
            ("G1", "PROMO", 3, ["", None, ""]), ("G1", "PROMO", 4, header + ["extra", "x"])]
    base, t = ledger(spark, tmp_path, workbook_rows=rows)
    got = {r.row_no: r for r in jobs.ingest_grid(spark, base).collect()}
    assert sorted(got) == [2, 4]
    assert got[2].erp_sku is None and got[2].total is None
    assert Ledger(spark, base).workbook_rows.count() == 5


def test_sheets_without_rows_still_report(spark, tmp_path):
    rows = [("B9", "IMEI", 0, IMEI_HEADER), ("B9", "DATA", 0, ["ODO#", "PO", "WEEK", "DATE"])]
    base, _ = ledger(spark, tmp_path, workbook_rows=rows)
    assert [(r.batch_id, r.week_no, r.purchase_date) for r in jobs.batch_header(spark, base).collect()] == [("B9", None, None)]
    assert [(r.batch_id, r.lines, r.with_po, r.without_po) for r in jobs.ingest_metrics(spark, base).collect()] == [("B9", 0, 0, 0)]
