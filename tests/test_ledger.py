"""Rows that jobs add to the ledger count for later jobs. All rows here are made up for the tests."""

import pytest

from tests.helpers import AT, ledger, promo, receipt, sale
from tests.test_ingest import workbook
from unitledger import jobs
from unitledger.operators import catalog, stock
from unitledger.sources.store import RunStore, published
from unitledger.sources.tables import SCHEMAS, Ledger

GRID = ["MODEL", "NO", "ERP", "CODE", "START", "WEEK", "END", "WEEK", "QTY", "PU", "TOTAL"]


@pytest.fixture
def kept_ledger(spark, tmp_path):
    spark.conf.set("unitledger.ledger.dir", str(tmp_path / "added"))
    yield
    spark.conf.unset("unitledger.ledger.dir")


def test_second_ingest_appends_nothing(spark, tmp_path, kept_ledger):
    rows = workbook("B1", [("S1", "D1"), ("S2", "D1")], [("D1", "X", "P", "Y2026W24", "")])
    base, _ = ledger(spark, tmp_path, workbook_rows=rows)
    assert jobs.receipt_ingest(spark, base).count() == 2
    assert sorted(r.serial for r in Ledger(spark, base).receipts.collect()) == ["S1", "S2"]
    assert jobs.receipt_ingest(spark, base).count() == 0
    assert jobs.insert_new_receipts(spark, base).count() == 0


@pytest.mark.parametrize("job", [jobs.promo_sheet_sync, jobs.promo_backfill])
def test_grid_rows_are_stored_whole_and_once(spark, tmp_path, kept_ledger, job):
    line = ["Summer", "P1", "E1", "VX-A1", "2026-06-01", "Y2026W23", "2026-06-30", "Y2026W27", "5", "10.00", "50.00"]
    base, _ = ledger(spark, tmp_path, workbook_rows=[("G1", "PROMO", 1, GRID), ("G1", "PROMO", 2, line)])
    assert job(spark, base).count() == 1
    stored = Ledger(spark, base).promotions.first()
    assert (stored.title, stored.end_date, stored.per_unit, stored.total_value, stored.row_no) == ("Summer", "2026-06-30", "10.00", "50.00", 1)
    assert stored.upload_id
    assert job(spark, base).count() == 0


def test_published_report_has_one_name(spark, tmp_path):
    base, _ = ledger(spark, tmp_path)
    for _ in range(2):
        jobs.publish_report(spark, base)
    assert published(spark, "reports/weekly_stock_summary_Y2026W24").count() == 4


def log_row(upload_id, reverted):
    return (f"L-{upload_id}", upload_id, AT, "promotion_data", "P1", "T", "VX-A1", "INSERT", None, "5", None, None, reverted, None)


def test_a_new_version_takes_the_place_of_all_rows(spark, tmp_path, kept_ledger):
    base, t = ledger(spark, tmp_path, promotions=[promo(i, "P1", "VX-A1", "2026-06-01", "2026-06-30", "5") for i in range(4)])
    store = RunStore(spark)
    store.extend(t.promotions.limit(1), "promotions")
    assert Ledger(spark, base).promotions.count() == 5
    store.replace(Ledger(spark, base).promotions.where("row_no < 2"), "promotions")
    kept = Ledger(spark, base).promotions.count()
    assert kept < 5
    (tmp_path / "added" / "promotions" / "version=99999999999999999999").mkdir()  # a write that never finished
    store.extend(t.promotions.limit(1), "promotions")
    assert Ledger(spark, base).promotions.count() == kept + 1


def test_undone_uploads_stay_undone(spark, tmp_path, kept_ledger):
    rows = [promo(1, "P1", "VX-A1", "2026-06-01", "2026-06-30", "5", upload_id="U1"), promo(2, "P2", "VX-A1", "2026-06-01", "2026-06-30", "5", upload_id=None)]
    base, _ = ledger(spark, tmp_path, promotions=rows, promo_log=[log_row("U1", True), log_row("U2", False)])
    assert [r.row_no for r in jobs.revert_upload(spark, base).collect()] == [2]
    assert [r.row_no for r in jobs.all_promos(spark, base).collect()] == [2]
    log = {r.upload_id: r for r in Ledger(spark, base).promo_log.collect()}
    assert log["U1"].reverted_at and not log["U2"].reverted_at


BULLETIN = "Reference Number: P5\nPromotion Title: May Offer USD\nDate Sent: May.02.2026\n{}"


def test_promotions_are_brought_up_to_date_once(spark, tmp_path, kept_ledger):
    rows = [promo(1, "P1", "vx-a1 ", "2026-06-01", "TBD", "5.0", upload_id="U1"), promo(2, "P2", "VX-A1", "6/1/2026", "2026-06-30", "1,000", upload_id="U9")]
    # bulletins and grid lines made up for the test; the update of VX-T1 names a promotion that only the grid brings
    bulletins = [("B1", BULLETIN.format("PHONE VX-B1 May.01.2026 May.31.2026 12.50 40"), []), ("B2", BULLETIN.replace("P5", "P7").format("VX-T1 = 30"), []), ("B3", "no reference", [])]
    grid = [("G1", "PROMO", 0, GRID), ("G1", "PROMO", 1, GRID)]
    grid += [("G1", "PROMO", 2, ["June Special Market", "P7", "E4", "VX-T1", "46181", "Y2026W24", "6/30/26", "Y2026W27", "12.5", "$1,000.00", "x"]),
             ("G1", "PROMO", 3, ["T", "P1", None, "VX-A1", "2026-06-01", None, None, None, "5", None, None])]
    base, _ = ledger(spark, tmp_path, promotions=rows, bulletins=bulletins, workbook_rows=grid, promo_log=[log_row("U9", True)])
    got = {(r.origin, r.origin_id, r.origin_no): r for r in jobs.promotion_ledger(spark, base).collect()}
    assert set(got) == {("STORED", "", 1), ("BULLETIN", "B1", 3), ("GRID", "G1", 2)}
    stored, told, listed = (got[k] for k in sorted(got, key=lambda k: ("SBG".index(k[0][0]))))
    assert (stored.code, stored.start_date.isoformat(), stored.end_date, stored.qty) == ("VX-A1", "2026-06-01", None, 5)
    assert (told.promo_no, told.qty, float(told.total_value), told.market, told.erp_sku) == ("P5", 40, 500.0, "RM", None)
    assert (listed.market, listed.start_date.isoformat(), listed.end_date.isoformat(), listed.qty) == ("SM", "2026-06-08", "2026-06-30", None)
    assert (float(listed.per_unit), listed.total_value, listed.claimed_qty, listed.erp_sku) == (1000.0, None, None, "E4")
    again = jobs.promotion_ledger(spark, base).collect()
    values = lambda r: tuple(r)[3:]
    assert {r.origin for r in again} == {"STORED"} and sorted(map(values, again), key=repr) == sorted(map(values, got.values()), key=repr)


def test_estimates_read_only_weeks_with_new_rows(spark, tmp_path, kept_ledger):
    got = [receipt(f"S{i % 900}", "VX-A1" if i % 3 else "VX-A2", ["Y2026W01", "Y2026W02", None][i % 7 % 3]) for i in range(2000)]
    base, _ = ledger(spark, tmp_path, receipts=got)
    first = jobs.lifetime_serials_approx(spark, base).first().serials_est
    assert abs(first - 900) < 30
    before = {(r.sku, r.week_no): bytes(r.sketch) for r in Ledger(spark, base).serial_sketches.collect()}
    late = spark.createDataFrame([receipt(f"N{i}", "VX-A1", w) for i in range(300) for w in ("Y2026W02", "Y2026W03")], SCHEMAS["receipts"])
    RunStore(spark).extend(late, "receipts")
    second = jobs.lifetime_serials_approx(spark, base).first().serials_est
    kept = Ledger(spark, base)
    after = {(r.sku, r.week_no): bytes(r.sketch) for r in kept.serial_sketches.collect()}
    assert {k for k in after if after[k] != before.get(k)} == {("VX-A1", "Y2026W02"), ("VX-A1", "Y2026W03")}
    anew = stock.serial_sketches(kept.receipts, kept.serial_sketches.limit(0))
    assert second == stock.lifetime_serials_approx(anew, catalog.code_map(kept.model_codes)).first().serials_est and abs(second - 1200) < 40


def test_arranged_facts_hold_the_same_rows(spark, tmp_path, kept_ledger):
    got = [receipt(f"S{i}", "VX-A1", ["Y2026W01", "Y2026W02", None, ""][i % 4]) for i in range(400)]
    base, t = ledger(spark, tmp_path, receipts=got, unit_sales=[sale("S1", "VX-A1", "Y2026W02")])
    loaded = t.receipts
    found = {(r.table_name, r.week_no): r.n_rows for r in jobs.arrange_facts(spark, base).collect()}
    assert found == {("receipts", w): 100 for w in ("Y2026W01", "Y2026W02", None, "")} | {("unit_sales", "Y2026W02"): 1}
    now = Ledger(spark, base).receipts
    assert now.inputFiles() != loaded.inputFiles() and now.exceptAll(loaded).count() == 0 and loaded.exceptAll(now).count() == 0
