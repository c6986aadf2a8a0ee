"""Family, bundle and signal hand cases (all rows are made up for the tests)."""

import datetime as dt

from tests.helpers import ledger, promo, sale
from unitledger import jobs


def test_family_members_and_siblings(spark, tmp_path):
    rows = [promo(1, "P1", " grp-tab/alpha ", "2026-06-01", "2026-06-30", "9"), promo(2, "P1", "GRP-NONE", "2026-06-01", "2026-06-30", "1")]
    base, _ = ledger(spark, tmp_path, promotions=rows)
    members = sorted((r.family_code, r.member_rank, r.member_sku) for r in jobs.family_members(spark, base).collect())
    assert members == [("GRP-TAB/ALPHA", 1, "VX-A1"), ("GRP-TAB/ALPHA", 2, "VX-A2"), ("GRP-TAB/ALPHA", 3, "VX-T1"),
                       ("GRP-TAB/ALPHA", 4, "VX-T2")]
    sib = {(r.sku, r.sibling_sku) for r in jobs.family_siblings(spark, base).collect()}
    assert ("VX-T1", "VX-T2") in sib and ("VX-T2", "VX-T1") not in sib and ("VX-B1", "VX-B1") in sib


def test_coverage_gaps_first_code_wins(spark, tmp_path):
    text = "Reference Number: R1\n" + "\n".join(
        ["P VX-A2 June.08.2026 June.14.2026 20.00 5", "P VX-T1 June.08.2026 June.14.2026 20.00 5",
         "P VX-ZZ June.08.2026 June.14.2026 20.00 5"])
    base, _ = ledger(spark, tmp_path, bulletins=[("D1", text, [])])
    gaps = sorted((r.missing_sku, r.via_code) for r in jobs.coverage_gaps(spark, base).collect())
    assert gaps == [("VX-A1", "VX-A2"), ("VX-T2", "VX-T1")]


def test_bundle_match_and_check(spark, tmp_path):
    bundles = [("beta 8+128GB + W5", "BAND", 2, 1, "RM", 2), ("XALPHA 4+1", "TAB S1 8+256GB kit", None, None, "RM", 1),
               ("ALPHA 4+64GB BOX", "x", 1, 3, "RM", 5)]
    sales = [sale(f"S{i}", "VX-B1", "Y2026W24") for i in range(2)]
    base, _ = ledger(spark, tmp_path, bundles=bundles, unit_sales=sales)
    got = {r.model: (r.role, r.combo_qty, r.combo_check) for r in jobs.combo_match(spark, base).collect()}
    assert got["BETA 8+128GB"] == ("MASTER", 2, "OK")
    assert got["ALPHA 4+64GB"] == ("MASTER", None, "CHECK")
    assert got["TAB S1 8+256GB"] == ("CHILD", None, None)
    assert "TABX 2" not in got


def test_signals_and_recent(spark, tmp_path):
    rows = [
        promo(1, "R1", "VX-A1", "2026-07-01", "2026-06-30", "10", per_unit="10"),
        promo(2, "S1", "VX-A1", "2026-06-01", "2026-06-20", "10", market="SM", per_unit="12"),
        promo(3, "R2", "VX-B1", "2026-05-01", "2026-06-01", "10", start_week="Y2026W18", end_week="Y2026W22"),
        promo(4, "PP", "VX-T1", "2026-01-01", "2026-02-01", "3", promo_type="P"),
    ]
    bundles = [("X", "alpha 4+64GB", 1, 1, "RM", 1)]
    base, _ = ledger(spark, tmp_path, promotions=rows, bundles=bundles)
    sig = {r.model: r for r in jobs.promo_signals(spark, base).collect()}
    a = sig["ALPHA 4+64GB"]
    assert (a.promo_status, a.upcoming, a.date_check, a.take_sm, a.source, a.ending_days) == (
        "ACTIVE", "YES", "YES", "YES", "Bundle (Combo)", 18)
    assert sig["BETA 8+128GB"].source == "—" and sig["BETA 8+128GB"].promo_status == "EXPIRED"
    assert sig["TAB S1 8+256GB"].source == "Price Protection" and sig["TAB S1 8+256GB"].promo_status == ""
    recent = {r.model: r.recent for r in jobs.recent_promo(spark, base).collect()}
    assert recent == {"ALPHA 4+64GB": "NO", "BETA 8+128GB": "YES", "TAB S1 8+256GB": "NO", "TABX 2": "NO"}


def test_prior_promotion_pick(spark, tmp_path):
    rows = [promo(1, "OLD1", "VX-A1", "2026-01-01", "2026-03-01", "1", per_unit="5"),
            promo(2, "OLD2", "vx-a1", "2026-01-01", "2026-05-01", "1", per_unit="$7.50"),
            promo(3, "NEW", "VX-A1", "2026-01-01", "2026-12-01", "1"),
            promo(4, "OLD3", "VX-A1", "2026-01-01", "TBD", "1")]
    text = "Reference Number: NEW\nP VX-A1 May.10.2026 June.14.2026 7.50 5\n"
    base, _ = ledger(spark, tmp_path, promotions=rows, bulletins=[("D1", text, [])])
    prior = jobs.latest_prior_promo(spark, base).first()
    assert (prior.prior_promo_no, prior.prior_end, prior.prior_per_unit) == ("OLD2", dt.date(2026, 5, 1), "$7.50")
    ch = jobs.promo_changes(spark, base).first()
    assert (ch.gap_days, ch.is_extension, ch.is_price_change) == (9, True, False)
