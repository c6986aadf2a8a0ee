"""Builders for small ledgers. All rows here are made up for the tests."""

import datetime as dt

from unitledger.sources.tables import Ledger, write_ledger

CATALOGUE = [
    ("ALPHA 4+64GB", "SMART PHONE", "E1", "VX-A1", 1),
    ("ALPHA 4+64GB", "SMART PHONE", "E2", "VX-A2", 2),
    ("BETA 8+128GB", None, "E3", "VX-B1", 3),
    ("TAB S1 8+256GB", "TABLET", "E4", "VX-T1", 4),
    ("TABX 2", "TABLET", "", "VX-T2", 5),
]


def ledger(spark, tmp_path, **tables):
    base = str(tmp_path / "ledger")
    tables.setdefault("model_codes", CATALOGUE)
    write_ledger(spark, base, tables)
    return base, Ledger(spark, base)


def sale(serial, sku, week, feed="sales", date="2026-06-10", invoice="I1", customer="C"):
    return (feed, serial, sku, invoice, customer, "N1", "CR1", week, date)


def receipt(serial, sku, week, po="PO1", date="2026-06-10"):
    return ("S1", "B1", sku, serial, None, po, week, date)


def promo(row_no, promo_no, code, start, end, qty, market="RM", per_unit="10.0", promo_type=None, upload_id="U1",
          claimed="0", remaining=None, start_week=None, end_week=None, title="T"):
    return (market, title, "SMART PHONE", promo_no, code, None, start, start_week, end, end_week, qty, per_unit,
            None, claimed, "0", remaining if remaining is not None else qty, None, None, promo_type, upload_id, row_no)


AT = dt.datetime(2026, 6, 1, 12, 0)
