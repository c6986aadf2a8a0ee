"""Promotion picks, totals, allocation and bulletin hand cases (all rows are made up for the tests)."""

import datetime as dt

from tests.helpers import ledger, promo
from unitledger import jobs

AS_OF = dt.date(2026, 6, 12)


def test_best_pick_ties_and_totals(spark, tmp_path):
    rows = [
        promo(1, "P2", "VX-A1", "2026-06-01 00:00:00", "2026-06-30 00:00:00", "100"),
        promo(2, "P1", "VX-A1", "2026-06-01 00:00:00", "2026-06-30 00:00:00", "100"),
        promo(3, "P1", "vx-a2 ", "6/1/2026", "6/30/2026", "150.0"),
        promo(4, "P9", "VX-A1", "2026-01-01", "2026-12-31", "5", promo_type="P"),
        promo(5, "P8", "VX-B1", "2026-01-01", "2026-02-01", "7", market="SM", per_unit="$1,250.00"),
    ]
    base, _ = ledger(spark, tmp_path, promotions=rows)
    best = {(r.model, r.market): r for r in jobs.best_promo(spark, base).collect()}
    assert best[("ALPHA 4+64GB", "RM")].promo_no == "P1"
    assert best[("ALPHA 4+64GB", "RM")].status == "ACTIVE"
    assert best[("BETA 8+128GB", "SM")].status == "EXPIRED"
    totals = {(r.model, r.market): r.qty_on_promotion for r in jobs.promo_totals(spark, base).collect()}
    assert totals[("ALPHA 4+64GB", "RM")] == 250
    pp = jobs.price_protection(spark, base).first()
    assert (pp.model, pp.promo_no, pp.pp_claimable_qty) == ("ALPHA 4+64GB", "P9", 5)
    typed = {r.row_no: r for r in jobs.all_promos(spark, base).collect()}
    assert typed[5].per_unit == 1250 and typed[5].promo_type is None and typed[4].is_pp


def test_family_allocation(spark, tmp_path):
    rows = [promo(1, "P1", "GRP-ALPHA/BETA", "2026-06-01", "2026-06-30", "100"),
            promo(2, "P1", "GRP-TAB", "2026-06-01", "2026-06-30", "2"),
            promo(3, "P1", "GRP-NONE", "2026-06-01", "2026-06-30", "9"),
            promo(4, "P1", "VX-B1", "2026-06-01", "2026-06-30", "1,200")]
    base, _ = ledger(spark, tmp_path, promotions=rows)
    got = sorted((r.row_no, r.code, r.qty) for r in jobs.allocate_family_qty(spark, base).collect())
    assert got == [(1, "VX-A1", 34), (1, "VX-A2", 33), (1, "VX-B1", 33),
                   (2, "VX-T1", 1), (2, "VX-T2", 1), (3, "GRP-NONE", 9), (4, "VX-B1", 1200)]
    for row_no, total in [(1, 100), (2, 2)]:
        assert sum(q for r, _, q in got if r == row_no) == total


# A bulletin in the vendor's layout, made up for the tests.
BULLETIN = """Reference Number : : REF0001
Promotion Title : : June Special Market Offer USD
Date Sent : June.05.2026
SMART PHONE FAM-A June.08.2026 June.14.2026 20.00 100
"""


def test_bulletin_text_rows_and_append(spark, tmp_path):
    delta = BULLETIN.replace("SMART PHONE FAM-A June.08.2026 June.14.2026 20.00 100", "FAM-A = 150\nFAM-A = 160")
    docs = [("D1", BULLETIN, []), ("D2", delta, []), ("D3", "no labels here", []),
            ("D4", "Reference Number: REF9\nnothing", [["x"]])]
    base, t = ledger(spark, tmp_path, bulletins=docs)
    heads = {r.doc_id: r for r in jobs.bulletin_headers(spark, base).collect()}
    assert heads["D1"].reference_no == "REF0001" and heads["D1"].title == "June Special Market Offer"
    assert heads["D1"].market == "SM" and heads["D1"].sent_date == dt.date(2026, 6, 5)
    rows = jobs.bulletin_rows(spark, base).collect()
    assert [(r.doc_id, r.pos, r.source, r.code, r.qty, r.per_unit) for r in rows] == [("D1", 3, "text", "FAM-A", 100, 20.0)]
    assert [(r.doc_id, r.code, r.qty) for r in jobs.bulletin_deltas(spark, base).collect()] == [("D2", "FAM-A", 160)]
    assert sorted((r.doc_id, r.reason) for r in jobs.bulletin_rejects(spark, base).collect()) == [
        ("D3", "NO_REFERENCE"), ("D4", "NO_DATA")]
    app = jobs.append_promo_versions(spark, base).collect()
    assert len(app) == 1
    r = app[0]
    assert (r.market, r.title, float(r.total_value), r.start_week, r.end_week) == (
        "SM", "June Special Market Offer", 2000.0, "Y2026W24", "Y2026W24")


def test_classify_against_stored_versions(spark, tmp_path):
    stored = [promo(1, "REF1", "VX-A1", "2026-06-01", "2026-06-30", "100"),
              promo(2, "REF1", "VX-B1", "2026-06-01", "2026-06-30", "100")]
    text = "Reference Number: REF1\nPromotion Title: Offer\nDate Sent: June.01.2026\n"
    lines = ["P VX-A1 June.08.2026 June.14.2026 25.00 100", "P VX-B1 June.08.2026 June.14.2026 20.00 150",
             "P VX-T1 June.08.2026 June.14.2026 20.00 5"]
    base, t = ledger(spark, tmp_path, promotions=stored, bulletins=[("D1", text + "\n".join(lines), [])])
    got = {r.code: (r["class"], r.prior_qty) for r in jobs.classify_promo_rows(spark, base).collect()}
    assert got == {"VX-A1": ("DUPLICATE", 100), "VX-B1": ("NEW_VERSION", 100), "VX-T1": ("NEW", None)}


def _t(spark, base):
    from unitledger.sources.tables import Ledger

    return Ledger(spark, base)


def test_resolve_deltas_market_choice(spark, tmp_path):
    stored = [promo(1, "REF1", "VX-A1", "2026-06-01", "2026-06-30", "100", market="RM"),
              promo(2, "REF1", "VX-B1", "2026-06-01", "2026-06-30", "100", market="SM")]
    text = "Reference Number: REF1\nPromotion Title: X\nVX-A1 = 150\nvx-b1 = 20\n"
    base, _ = ledger(spark, tmp_path, promotions=stored, bulletins=[("D1", text, [])])
    got = {r.code: (r.market, r.matched) for r in jobs.resolve_deltas(spark, base).collect()}
    assert got == {"VX-A1": ("RM", True), "vx-b1": ("RM", False)}
