"""Streams stopped and restarted, or fed in another order, end with the same tables.
All workbook cells and sales rows here are made up for the tests."""

import os

from pyspark.sql import functions as F

from tests.helpers import ledger, sale
from tests.test_ingest import workbook
from unitledger import jobs
from unitledger.operators.sales import sold_units
from unitledger.sources.store import RunStore
from unitledger.sources.tables import SCHEMAS
from unitledger.streaming.receipts import appended_lines, start_receipt_stream
from unitledger.streaming.sales import current_parts, current_sold_units, start_sales_stream


def _files(spark, folder, parts, schema, first=0):
    for i, rows in enumerate(parts, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_receipt_stream_restarts_and_sequential_batches(spark, tmp_path):
    data = [("D1", "X", "P", "Y2026W24", "")]
    b1 = workbook("B1", [("S1", "D1"), ("S2", "D1")], data)
    b2 = workbook("B2", [("S2", "D1"), ("S3", "D1")], data)
    b3 = workbook("B3", [("S4", "D1"), ("S4", "D1")], data)
    b4 = workbook("B4", [("S9", "D1")], data)
    base, t = ledger(spark, tmp_path, registry=[("S9", "P", "VX-A1", "Y2026W01", "2026-01-01")])
    src = str(tmp_path / "incoming")
    os.makedirs(src)
    _files(spark, src, [b1, b2], SCHEMAS["workbook_rows"])
    store = RunStore(spark)
    sink, ck = store.table("sink"), store.table("ck")
    start_receipt_stream(spark, src + "/*", sink, ck, max_files_per_trigger=1).awaitTermination()
    _files(spark, src, [b3, b4], SCHEMAS["workbook_rows"], first=2)
    start_receipt_stream(spark, src + "/*", sink, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted((r.batch_id, r.serial) for r in appended_lines(spark, sink, t.registry, t.receipts).collect())
    assert got == [("B1", "S1"), ("B1", "S2"), ("B3", "S4")]
    start_receipt_stream(spark, src + "/*", sink, ck).awaitTermination()
    assert sorted((r.batch_id, r.serial) for r in appended_lines(spark, sink, t.registry, t.receipts).collect()) == got


def test_batch_split_over_files_is_judged_whole(spark, tmp_path):
    data = [("D1", "X", "P", "Y2026W24", "")]
    whole = workbook("B1", [("S1", "D1"), ("S2", "D1")], data) + workbook("B2", [("S3", "D1"), ("S9", "D1")], data)
    base, t = ledger(spark, tmp_path, workbook_rows=whole, registry=[("S9", "P", "VX-A1", "Y2026W01", "2026-01-01")])
    expected = sorted(jobs.insert_new_receipts(spark, base).collect())
    assert [r.serial for r in expected] == ["S1", "S2"]
    src = str(tmp_path / "incoming")
    store = RunStore(spark)
    sink, ck = store.table("sink"), store.table("ck")
    for i, rows in enumerate([whole[::2], whole[1::2]]):  # stopped between the files
        _files(spark, src, [rows], SCHEMAS["workbook_rows"], first=i)
        start_receipt_stream(spark, src + "/*", sink, ck).awaitTermination()
    assert sorted(appended_lines(spark, sink, t.registry, t.receipts).collect()) == expected


def test_sales_stream_order_and_restart(spark, tmp_path):
    rows = [sale("A", "VX-A1", "Y2026W20", feed="actual_sales", date="2026-05-12"),
            sale("A", "VX-A1", "Y2026W21", feed="sales", date="2026-05-20"),
            sale("A", "E1", "Y2026W21", feed="sales", date="2026-05-19"),
            sale(None, "E1", "Y2026W22"), sale(None, "E2", "Y2026W22", invoice="I0"),
            sale("B", "N/A", "Y2026W22"), sale("C", None, "Y2026W22"), sale("D", "E3", "Y2026W23"),
            sale("D", "E3", "Y2026W23")]
    schema = SCHEMAS["unit_sales"]
    expected = sorted(sold_units(spark.createDataFrame(rows, schema)).collect(), key=repr)
    for order in (rows, list(reversed(rows))):
        src = tmp_path / f"src{id(order)}"
        _files(spark, str(src), [order[:3], order[3:6], order[6:]], schema)
        store = RunStore(spark)
        sink, ck = store.table("sink"), store.table("ck")
        start_sales_stream(spark, str(src) + "/*", sink, ck, max_files_per_trigger=1).awaitTermination()
        start_sales_stream(spark, str(src) + "/*", sink, ck).awaitTermination()
        got = sorted(current_sold_units(spark, sink).collect(), key=repr)
        assert got == expected
    assert {r.serial for r in expected} == {"A", None, "D"}
    assert [r.sku for r in expected if r.serial == "A"] == ["E1"]


def test_folded_batches_are_not_read_again(spark, tmp_path):
    rows = [sale(f"S{i % 5}", f"V{i}", "Y2026W20", date=f"2026-05-{28 - i}") for i in range(10)]
    src, store = str(tmp_path / "src"), RunStore(spark)
    sink, ck = store.table("sink"), store.table("ck")
    for i, row in enumerate(rows):  # a restart before each file
        _files(spark, src, [[row]], SCHEMAS["unit_sales"], first=i)
        start_sales_stream(spark, src + "/*", sink, ck, fold_every=4).awaitTermination()
    assert [p.rpartition("/attempt=")[0].rpartition("/")[2] for p in current_parts(spark, sink)] == ["whole=000000000007", "epoch=000000000008", "epoch=000000000009"]
    assert sorted((r.serial, r.sku) for r in current_sold_units(spark, sink).collect()) == [(f"S{i}", f"V{i + 5}") for i in range(5)]


def test_gate_in_order_matches_one_by_one(spark):
    from unitledger.streaming.receipts import gate_in_order

    cols = ["so_no", "billing_no", "sku", "serial2", "po_no", "week_no", "purchase_date"]
    # batches share serials in a chain: B1 appends X, so B2 (X, Y) is held, so B3 may append Y, so B4 (Y) is held
    plan = {"B0": ["K"], "B1": ["X"], "B2": ["X", "Y"], "B3": ["Y", "Z"], "B4": ["Y"], "B5": ["Z", "W"], "B6": ["W"]}
    rows = [(b, i + 1, s) for b, serials in plan.items() for i, s in enumerate(serials)]
    lines = spark.createDataFrame(rows, "batch_id string, row_no long, serial string")
    for c in cols:
        lines = lines.withColumn(c, F.lit(None).cast("string"))
    known = spark.createDataFrame([("K",)], "serial string")
    appended, held = gate_in_order(lines, known)
    expected_held, seen = set(), {"K"}
    for b, serials in plan.items():
        if any(s in seen for s in serials):
            expected_held.add(b)
        else:
            seen.update(serials)
    assert {r.batch_id for r in held.collect()} == expected_held
    assert sorted((r.batch_id, r.serial) for r in appended.collect()) == sorted(
        (b, s) for b, serials in plan.items() if b not in expected_held for s in serials)
