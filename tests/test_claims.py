"""Claims, price protection, sell-through and repaired sales, worked out by hand. All rows are made up for the tests."""

import datetime as dt

from tests.conftest import most_rows, rows
from tests.helpers import ledger, promo, receipt, sale
from unitledger import jobs


def test_units_count_for_every_promotion_they_fit(spark, tmp_path):
    promotions = [
        promo(1, "P1", "VX-A1", "2026-06-01", "2026-06-10", "9", claimed="9"),
        promo(2, "P1", "vx-a1 ", "2026-06-01", "2026-06-10", "2", claimed="3"),  # the newer version counts
        promo(3, "P2", "GRP-ALPHA", "2026-06-05", "2999-12-31", "100", market="SM"),
        promo(4, "P3", "VX-A1", "2026-06-01", "2026-06-10", "5", promo_type="P"),
        promo(5, "P4", "VX-B1", "TBD", "2026-06-10", "5"),
        promo(6, "P5", "VX-B1", "2026-06-01", "2026-06-30", "5"),
        promo(7, "P6", "GRP-NONE", "2026-06-01", "2026-06-30", "5"),
    ]
    sales = [
        sale("S1", "VX-A1", "W", date="2026-06-01"), sale("S1", "VX-A1", "W", date="2026-06-01"), sale("S1", "VX-A1", "W", feed="actual_sales", date="2026-06-09"),
        sale("S2", "E1", "W", date=" 2026-06-10 "), sale("S3", "vx-a2", "W", date="2026-06-10"), sale("S4", "VX-A1", "W", date="2026-06-11"),
        sale("S5", "VX-A1", "W", date="2026-06-07"), sale("S5", "VX-A2", "W", date="2026-06-07"),  # under two codes of one family
        sale("S6", "VX-A1", "W", date="junk"), sale("S7", "N/A", "W"), sale(None, "VX-A1", "W"), sale("S8", "VX-A1", "W", date="2026-02-30"),
    ]
    base, _ = ledger(spark, tmp_path, promotions=promotions, unit_sales=sales)
    got = {r.promo_no: (r.qty, r.sold, r.claimable_qty, float(r.claimable_value), r.open_qty) for r in jobs.promo_claims(spark, base).collect()}
    assert got == {"P1": (2, 3, 2, 20.0, -1), "P2": (100, 4, 4, 40.0, 4), "P5": (5, 0, 0, 0.0, 0), "P6": (5, 0, 0, 0.0, 0)}
    empty, _ = ledger(spark, tmp_path / "no_sales", promotions=promotions)
    assert {r.sold for r in jobs.promo_claims(spark, empty).collect()} == {0}


def test_protection_covers_units_in_stock_when_it_begins(spark, tmp_path):
    promotions = [promo(1, "P1", "GRP-ALPHA", "2026-06-10", None, "3", promo_type="P"), promo(2, "P2", "VX-A1", "2026-06-10", None, "3")]
    receipts = [receipt(s, sku, "W", date=d) for s, sku, d in [
        ("S1", "VX-A1", "2026-06-01"), ("S1", "VX-A2", "6/2/2026"), ("S2", "vx-a1", "6/9/2026"), ("S3", "VX-A1", "2026-06-10"), ("S4", "VX-A1", ""),
        ("S5", "VX-A2", "2026-05-01"), ("S6", "VX-A1", "2026-05-01"), ("S7", "VX-B1", "2026-05-01"), ("S8", "VX-A1", "2026-05-01")]]
    sales = [sale("S5", "VX-A2", "W", date="2026-06-09"), sale("S2", "VX-A1", "W", date="2026-06-10"), sale("S6", "VX-A1", "W", date="junk"), sale("S8", "N/A", "W", date="2026-05-02")]
    base, _ = ledger(spark, tmp_path, promotions=promotions, receipts=receipts, unit_sales=sales)
    assert rows(jobs.protected_stock(spark, base)) == [("P1", "GRP-ALPHA", dt.date(2026, 6, 10), 3, 3, 1, 0)]


def test_many_protections_of_one_code_do_not_multiply_its_stock(spark, tmp_path):
    n, begin = 100, dt.date(2026, 1, 10)

    def day(i):
        return begin + dt.timedelta(days=i)

    came = [(f"S{i}", "VX-A1", day(i)) for i in range(n)] + [(f"S{i}", "VX-A2", day(i - 5 if i % 2 else i + 5)) for i in range(0, n, 3)]
    left = {f"S{i}": day(i + 7 if i % 4 else i - 2) for i in range(0, n, 2)}
    asked = [(f"P{i}", "GRP-ALPHA" if i % 2 else "VX-A2", day(i)) for i in range(n)]
    base, _ = ledger(
        spark, tmp_path, promotions=[promo(i, p, code, str(d), None, "3", promo_type="P") for i, (p, code, d) in enumerate(asked)],
        receipts=[receipt(s, sku, "W", date=str(d)) for s, sku, d in came], unit_sales=[sale(s, "VX-A1", "W", date=str(d)) for s, d in left.items()],
    )

    def in_stock(code, start):
        return len({s for s, sku, d in came if code in (sku, "GRP-ALPHA") and d < start and left.get(s, start) >= start})

    stock = jobs.protected_stock(spark, base)
    assert {r.promo_no: r.in_stock for r in stock.collect()} == {p: in_stock(code, d) for p, code, d in asked}
    assert most_rows(stock) < 5 * n


def test_sell_through_counts_weeks_over_the_year_end(spark, tmp_path):
    receipts = [receipt(s, sku, w) for s, sku, w in [
        ("S1", "VX-A1", "Y2026W52"), ("S1", "VX-A1", "Y2027W02"), ("S2", "VX-A1", "Y2026W52"), ("S3", "VX-A1", "Y2026W52"), ("S4", "VX-A1", "Y2026W52"),
        ("S5", "VX-B1", "Y2026W5"), ("S6", "ZZ", "Y2025W53"), ("S7", None, None), ("S5", "VX-B1", "Y2026W05")]]
    sales = [sale("S1", "VX-A1", "Y2027W02"), sale("S2", "VX-A1", "Y2027W03"), sale("S3", "VX-A1", "Y2026W51"), sale("S5", "VX-B1", "later"), sale("S6", "ZZ", "Y2026W24")]
    base, _ = ledger(spark, tmp_path, receipts=receipts, unit_sales=sales)
    got = rows(jobs.sell_through(spark, base))
    # 2026 has a week 53: from week 52 to week 2 are three weeks, to week 3 four
    assert got == sorted([("Y2026W52", "ALPHA 4+64GB", 4, 3, 1, 1, 1, 2), ("Y2026W05", "BETA 8+128GB", 1, 1, 0, 0, 0, 0), ("", "(unmapped)", 2, 1, 1, 0, 0, 0)], key=repr)
    assert all(r[2] == r[3] + r[4] for r in got)


def test_sale_days_are_recovered_from_other_rows(spark, tmp_path):
    sales = [
        sale("S1", "VX-A1", "Y2026W20", date="junk"), sale("S1", "E1", "Y2026W24", feed="actual_sales", date="2026-06-10"), sale("S1", "E1", "Y2026W25", feed="actual_sales", date="2026-06-16"),
        sale("S2", "VX-A1", "Y2026W20", date="?"), sale("S3", "zz", "Y2026W24", date="2026-06-10"), sale("S3", "VX-A1", "Y2026W24", feed="actual_sales", date="2026-06-01"),
        sale("S4", "N/A", "Y2026W24"), sale(None, "VX-A1", "Y2026W24"),
    ]
    base, _ = ledger(spark, tmp_path, unit_sales=sales + sales)
    day = dt.date(2026, 6, 10)
    assert rows(jobs.sales_repair(spark, base), "serial", "model", "sale_day", "day_source", "week_no", "week_differs", "model_differs") == [
        ("S1", "ALPHA 4+64GB", day, "RECOVERED", "Y2026W24", True, False),
        ("S2", "ALPHA 4+64GB", None, "NONE", "Y2026W20", False, False),
        ("S3", None, day, "OWN", "Y2026W24", False, True),
    ]
