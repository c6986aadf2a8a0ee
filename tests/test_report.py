"""The weekly report's alerts, views and display texts, and jobs around it, worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from tests.conftest import rows
from tests.helpers import ledger, promo, receipt, sale
from unitledger import jobs
from unitledger.plans import summary
from unitledger.sources.store import RunStore

ACTIVE = {"promo_status": "ACTIVE", "remaining_qty": 50, "value_per_unit": 5.0}
#: What a report row holds, and the alert rules that it fires.
ALERTS = [
    ({}, []),
    ({"upcoming_promo": "YES"}, [1]),
    ({"promo_ending_days": 0}, [2]),
    ({"promo_ending_days": 7, "remaining_qty": 1}, [2, 10]),
    ({"promo_ending_days": 8, "remaining_qty": 1}, []),
    ({"promo_ending_days": -1, "remaining_qty": 1}, []),
    ({"child_combo_model": "C"}, [3]),
    ({"master_combo_model": "M", "child_combo_model": ""}, [4]),
    (ACTIVE, [5]),
    ({"promo_date_check": "YES"}, [6]),
    ({"pp_claimable_qty": 1}, [7]),
    ({"pp_claimable_qty": 0}, []),
    ({"sale_check": "CHECK"}, [8]),
    ({**ACTIVE, "remaining_qty": None}, [5, 9]),
    ({**ACTIVE, "remaining_qty": 0, "promo_ending_days": 3, "onhand_below_remaining": 4}, [2, 5, 9]),
    ({**ACTIVE, "promo_ending_days": 3, "onhand_below_remaining": 4}, [2, 5, 10]),
    ({**ACTIVE, "onhand_below_remaining": 4}, [5, 17]),
    ({"recent_promo": "YES"}, [11]),
    ({"adjusted_check": "CHK MODEL SALES"}, [12]),
    ({"adjusted_check": "CHK SKU SALE"}, [13]),
    ({"combo_check": "CHECK"}, [14]),
    ({**ACTIVE, "value_per_unit": None}, [5, 15]),
    ({**ACTIVE, "value_per_unit": 0.0}, [5, 15]),
    ({**ACTIVE, "promotion_source": "Sell-Thru"}, [5, 16]),
    ({"promotion_source": "Sell-Thru"}, []),
    ({"take_sm": "YES"}, [18]),
]
NUMBERS = {"promo_ending_days": "int", "remaining_qty": "long", "onhand_below_remaining": "long", "pp_claimable_qty": "long", "value_per_unit": "double"}


def test_each_alert_rule_fires_when_it_should(spark):
    columns = ["model", *sorted({c for values, _ in ALERTS for c in values} | {"promo_end"})]
    schema = ", ".join(f"{c} {NUMBERS.get(c, 'string')}" for c in columns)
    report = spark.createDataFrame([tuple({"model": f"M{i:02d}", **values}.get(c) for c in columns) for i, (values, _) in enumerate(ALERTS)], schema)
    fired = summary.alert_flags(report).collect()
    for i, (values, rules) in enumerate(ALERTS):
        assert sorted(r.rule for r in fired if r.model == f"M{i:02d}") == rules, values
    assert {r.rule for r in fired} == set(range(1, 19)) and {(r.rule, r.column) for r in fired} >= {(2, "promo_ending_days"), (18, "take_sm")}


def test_market_views_split_the_report(spark):
    report = spark.createDataFrame([tuple(f"{c} value" for c in summary.REPORT_COLUMNS)], ", ".join(f"{c} string" for c in summary.REPORT_COLUMNS))
    regular, special = summary.market_views(report)
    assert len(regular.columns) == 43 and not [c for c in regular.columns if c.startswith("sm_")]
    shown = special.first().asDict()
    assert len(shown) == 16 and shown["promo_no"] == "sm_promo_no value" and shown["value_per_unit"] == "sm_per_unit value" and shown["balance"] == "balance value"


def test_display_texts(spark):
    stock = spark.createDataFrame([("M1", 5, 3, 2, 9), ("M2", -1, -1, 0, 0)], "model string, available long, balance long, actual_sale long, four_week_sale long")
    best = spark.createDataFrame([("M1", "RM", 1250.5, dt.date(2026, 6, 8)), ("M2", "SM", 3.0, dt.date(2026, 6, 9))], "model string, market string, per_unit double, end_date date")
    assert rows(summary.format_fields(stock, best)) == [("M1", "5 / 3 / 3 / 2 / 9", "$1,250.50", "06-08-26"), ("M2", "-1 / -1 / -1 / 0 / 0", None, None)]


def test_one_sale_per_serial_and_week(spark, tmp_path):
    sales = [sale("S1", "A", "W1", feed="actual_sales", date="2026-01-01"), sale("S1", "B", "W1", date="2026-01-03"), sale("S1", "C", "W1", date="2026-01-02"),
             sale("S1", "D", "W2"), sale("S2", None, "W1"), sale(None, "E", "W1"), sale(None, "F", "W1")]
    base, _ = ledger(spark, tmp_path, unit_sales=sales + sales)
    assert rows(jobs.dedupe_sales(spark, base), "serial", "week_no", "sku") == [("S1", "W1", "C"), ("S1", "W2", "D"), ("S2", "W1", None), (None, "W1", "E")]


def test_daily_movements(spark, tmp_path):
    got = [receipt("S1", "VX-A1", "W", date="2026-03-01"), receipt("S1", "VX-A1", "W", date="3/1/2026"), receipt("S2", "ZZ", "W", date="2026-03-02"), receipt("S3", "VX-A1", "W", date="2026-02-28")]
    sold = [sale("S1", "VX-A1", "W", date="2026-03-02"), sale("S1", "VX-A1", "W", feed="actual_sales", date="2026-03-05"), sale("S4", "N/A", "W", date="2026-03-02"), sale("S5", "E1", "W", date="junk")]
    base, _ = ledger(spark, tmp_path, receipts=got, unit_sales=sold)
    assert rows(jobs.daily_movement_report(spark, base)) == [
        (dt.date(2026, 3, 1), "ALPHA 4+64GB", 2, 0), (dt.date(2026, 3, 2), "(unmapped)", 1, 0), (dt.date(2026, 3, 2), "ALPHA 4+64GB", 0, 1)]


def test_estimated_serials_are_close(spark, tmp_path):
    got = [receipt(f"S{i % 2000}", "VX-A1" if i % 2 else "VX-A2", "W") for i in range(4000)] + [receipt("X", "ZZ", "W")]
    base, _ = ledger(spark, tmp_path, receipts=got)
    (model, n), = rows(jobs.lifetime_serials_approx(spark, base))
    assert model == "ALPHA 4+64GB" and n == pytest.approx(2000, rel=0.05)


def test_csv_exports_read_back(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    table = spark.createDataFrame([("S1", ' padded "name", Ltd ', 1), ("S2", None, 2), ("S3", "", 3)], "serial string, customer string, n long")
    files = spark.read.option("header", True).option("escape", "\\").csv(store.write_csv(table, "out"))
    assert files.columns == table.columns and rows(files, "serial", "customer", "n") == [("S1", ' padded "name", Ltd ', "1"), ("S2", None, "2"), ("S3", None, "3")]


def test_bulletins_are_appended_logged_and_labelled(spark, tmp_path):
    stored = [promo(1, "P1", "VX-A1", "2026-04-01", "2026-04-30", "10", per_unit="12.5"), promo(2, "P5", "VX-B1", "2026-05-01", "2026-05-31", "7", per_unit="5"),
              promo(3, "P2", "VX-T1", "2026-01-01", "2026-01-31", "7", per_unit="5")]
    head = "Reference Number: {}\nPromotion Title: May Offer USD\nDate Sent: May.02.2026\n"  # bulletins made up for the test
    lines = ["PHONE VX-A1 May.01.2026 May.31.2026 12.50 40", "PHONE VX-B1 May.01.2026 May.31.2026 5.00 9", "PHONE VX-T1 May.01.2026 May.31.2026 6.00 1", "PHONES GRP-ALPHA May.01.2026 May.31.2026 2.00 5"]
    bulletins = [("B1", head.format("P5") + "\n".join(lines), []), ("B2", "nothing here", []), ("B3", head.format("P5") + "VX-B1 = 11\nVX-NONE = 3", [])]
    base, _ = ledger(spark, tmp_path, promotions=stored, bulletins=bulletins)
    log = rows(jobs.promo_audit_log(spark, base), "doc_id", "pos", "action", "old_qty", "new_qty")
    assert log == [("B1", 3, "INSERT", None, 40), ("B1", 4, "UPDATE", 7, 9), ("B1", 5, "INSERT", None, 1), ("B1", 6, "INSERT", None, 5)]
    labels = rows(jobs.annotate_promo_feed(spark, base), "pos", "code", "qty", "label")
    assert labels == [(3, "VX-A1", 40, "EXTENSION"), (4, "VX-B1", 9, "NEW_SKU"), (5, "VX-T1", 1, "PRICE_CHANGE"), (6, "VX-A1", 3, "NEW_SKU"), (6, "VX-A2", 2, "NEW_SKU")]
    taken = rows(jobs.bulletin_intake(spark, base), "doc_id", "pos", "code", "qty")
    assert taken == [("B1", 3, "VX-A1", 40), ("B1", 4, "VX-B1", 9), ("B1", 5, "VX-T1", 1), ("B1", 6, "GRP-ALPHA", 5), ("B3", 1000001, "VX-B1", 11)]
