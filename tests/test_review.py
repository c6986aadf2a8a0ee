"""Review loop hand cases (all saved cells are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import ledger, receipt
from unitledger import jobs
from unitledger.plans import review
from unitledger.sources.store import kept_changes, published
from unitledger.sources.tables import SCHEMAS, Ledger

AT = dt.datetime(2026, 6, 12, 9, 0)


def test_report_compared_with_itself_has_no_diffs(spark):
    summary = spark.createDataFrame(
        [("M1", 1, 2, 3, 4, 5, float("inf"), 6), ("M2", 0, 0, 0, 0, 0, 2.5, 0)],
        "model string, inhand long, purchase long, actual_sale long, balance long, reported_on_hand long, "
        "weeks_of_supply double, last_week_sale long",
    )
    cells = review.report_cells(summary)
    assert review.cell_diff(cells, cells).count() == 0
    is_m2_wos = (F.col("column_name") == "WOS") & (F.col("model") == "M2")
    sheet = cells.withColumn("value", F.when(is_m2_wos, F.lit("2.50")).otherwise(F.col("value")))
    assert review.cell_diff(sheet, cells).count() == 0
    edited = cells.withColumn("value", F.when(F.col("column_name") == "INHAND", F.lit("1,000")).otherwise(F.col("value")))
    assert sorted((r.model, r.sheet_value) for r in review.cell_diff(edited, cells).collect()) == [("M1", "1000"), ("M2", "1000")]


def test_queue_skips_pending_and_requeues_rejected(spark):
    diffs = spark.createDataFrame(
        [("FINAL SUMMARY", "M1", "INHAND", "9", "1")], "tab_name string, model string, column_name string, sheet_value string, computed_value string"
    )
    empty = spark.createDataFrame([], SCHEMAS["edit_queue"])
    q1 = review.queue_edits(diffs, empty, "W", AT)
    assert q1.count() == 1
    assert review.queue_edits(diffs, q1, "W", AT.replace(hour=10)).count() == 0
    decisions = q1.select("edit_id", F.lit(False).alias("approve"), F.lit("me").alias("decided_by"))
    after, saves = review.resolve_edits(q1, decisions, AT)
    assert after.first().status == "rejected" and saves.count() == 0
    assert review.queue_edits(diffs, after, "W", AT.replace(hour=11)).count() == 1
    approve = q1.select("edit_id", F.lit(True).alias("approve"), F.lit("me").alias("decided_by"))
    _, saves = review.resolve_edits(q1, approve, AT)
    assert [(r.model, r.column_name, r.override_value) for r in saves.collect()] == [("M1", "INHAND", "9")]


def test_compaction_is_idempotent(spark):
    rows = [("W", "M", 5, "a", AT), ("W", "M", 7, "b", AT), ("W", "M", None, "c", AT), ("W", "N", 1, "a", AT)]
    df = spark.createDataFrame(rows, "week_no string, model string, reported_on_hand long, updated_by string, updated_at timestamp")
    once = review.compact_inventory_overrides(df)
    assert sorted((r.model, r.reported_on_hand) for r in once.collect()) == [("M", 7), ("N", 1)]
    twice = review.compact_inventory_overrides(df.unionByName(once))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_apply_overrides_rules(spark):
    from unitledger.plans.summary import apply_overrides

    report = spark.createDataFrame(
        [("M1", 10, 1.5, "", None, 5), ("M2", 20, 2.5, "CHECK", "P1", 6)],
        "model string, inhand long, weeks_of_supply double, sale_check string, sm_promo_no string, purchase long",
    )
    t0 = dt.datetime(2026, 6, 10, 8, 0)
    # saved review values, made up for the test
    saves = [
        ("W", "M1", "FINAL SUMMARY", "INHAND", "1,200", "a", t0),
        ("W", "M1", "FINAL SUMMARY", "WOS", "abc", "a", t0),
        ("W", "M1", "FINAL SUMMARY", "SALE/IMEI CHECK", "looked", "a", t0),
        ("W", "M2", "FINAL SUMMARY", "INHAND", "", "a", t0),
        ("W", "M2", "SM SUMMARY", "PROMO NUMBER", "SM-9", "a", t0),
        ("W", "M2", "FINAL SUMMARY", "PURCHASE", "7", "a", t0),
        ("W", "M2", "SM SUMMARY", "PURCHASE", "8", "b", t0.replace(hour=9)),
        ("W", "M2", "FINAL SUMMARY", "NO SUCH COLUMN", "1", "a", t0),
        ("X", "M1", "FINAL SUMMARY", "INHAND", "99", "a", t0),
    ]
    ov = spark.createDataFrame(saves, "week_no string, model string, tab_name string, column_name string, "
                                      "override_value string, updated_by string, updated_at timestamp")
    got = {r.model: r for r in apply_overrides(report, ov, "W").collect()}
    assert (got["M1"].inhand, got["M1"].weeks_of_supply, got["M1"].sale_check) == (1200, 1.5, "looked")
    assert got["M2"].inhand is None and got["M2"].sm_promo_no == "SM-9"
    assert got["M2"].purchase == 7


def test_reviewed_on_hand_and_whole_numbers(spark):
    from unitledger.plans.summary import apply_overrides, unapplied_overrides

    report = spark.createDataFrame([("M1", 10, 5, 1.5)], "model string, reported_on_hand long, purchase long, weeks_of_supply double")
    # saved review values, made up for the test
    saves = [("W", "M1", "FINAL SUMMARY", "REPORTED ON HAND", "1,200.0", "a", AT), ("W", "M1", "FINAL SUMMARY", "PURCHASE", "12.5", "a", AT),
             ("W", "M1", "FINAL SUMMARY", "WOS", "", "a", AT), ("W", "M1", "FINAL SUMMARY", "COLOUR", "red", "a", AT),
             ("W", "M7", "FINAL SUMMARY", "PURCHASE", "3", "a", AT)]
    ov = spark.createDataFrame(saves, "week_no string, model string, tab_name string, column_name string, "
                                      "override_value string, updated_by string, updated_at timestamp")
    assert tuple(apply_overrides(report, ov, "W").first()) == ("M1", 1200, 5, None)
    left = {(r.model, r.column_name): r.reason for r in unapplied_overrides(report, ov, "W").collect()}
    assert left == {("M1", "PURCHASE"): "WRONG_TYPE", ("M1", "COLOUR"): "UNKNOWN_COLUMN", ("M7", "PURCHASE"): "UNKNOWN_MODEL"}


W = jobs.REPORT_WEEK


def edit(edit_id, column, value, status, model="BETA 8+128GB", tab="FINAL SUMMARY", at=AT, by="ann"):
    return (edit_id, W, tab, model, column, value, "0", status, at, None if status == "pending" else by, None if status == "pending" else at)


def test_waiting_edits_are_not_queued_again_and_exempt_columns_are_not_compared(spark, tmp_path):
    cells = [("INHAND", "7"), ("PURCHASE", "8"), ("TYPE", "WATCH"), ("ADJUSTED CHECK", "x"), ("PROMO ENDING (DAYS)", "3"), ("SM PROMO NUMBER", "P"), ("WOS", " ")]
    saves = [(W, "BETA 8+128GB", "FINAL SUMMARY", c, v, "ann", AT) for c, v in cells]
    saves += [("Y2026W20", "BETA 8+128GB", "SM SUMMARY", "PROMO NUMBER", "P9", "ann", AT), (W, "UNKNOWN", "FINAL SUMMARY", "INHAND", "5", "ann", AT)]
    queue = [edit("e1", "INHAND", "7", "pending"), edit("e2", "PURCHASE", "8", "rejected")]
    base, _ = ledger(spark, tmp_path, cell_overrides=saves, edit_queue=queue)
    with kept_changes(spark):
        assert [(r.column_name, r.sheet_value) for r in jobs.queue_edits(spark, base).collect()] == [("PURCHASE", "8")]
        assert jobs.queue_edits(spark, base).count() == 0
        assert [tuple(r) for r in jobs.sheet_review(spark, base).collect()] == [("SM SUMMARY", "BETA 8+128GB", "PROMO NUMBER", "P9", "")]
        assert jobs.sheet_review(spark, base).count() == 0
        assert {r.edit_id for r in jobs.pending_edits(spark, base).collect()} >= {"e1"} and jobs.pending_edits(spark, base).count() == 3
    assert jobs.pending_edits(spark, base).count() == 1  # the tables themselves never change


def test_approvals_reach_later_reports(spark, tmp_path):
    late, early = AT.replace(hour=20), AT.replace(hour=1)
    saves = [(W, "BETA 8+128GB", "FINAL SUMMARY", "BALANCE", "50", "bob", AT)]
    queue = [edit("e1", "INHAND", "7", "approved", at=late), edit("e2", "BALANCE", "51", "approved", at=early), edit("e3", "WOS", "3", "rejected"),
             edit("e4", "PROMO NUMBER", "P9", "approved", tab="SM SUMMARY"), edit("e5", "PURCHASE", "9", "pending")]
    base, _ = ledger(spark, tmp_path, cell_overrides=saves, edit_queue=queue, receipts=[receipt("S1", "VX-B1", W)])
    with kept_changes(spark):
        changed = sorted(tuple(r) for r in jobs.review_close(spark, base).collect())
        assert changed == [("BETA 8+128GB", "INHAND", "0", "7"), ("BETA 8+128GB", "SM PROMO NUMBER", "", "P9")]
        assert jobs.review_close(spark, base).count() == 0 and Ledger(spark, base).cell_overrides.count() == 4
        row = jobs.weekly_summary(spark, base).where("model = 'BETA 8+128GB'").first()
        assert (row.inhand, row.balance, row.purchase, row.sm_promo_no) == (7, 50, 1, "P9")
        assert published(spark, f"reports/weekly_summary_{W}").where("inhand = '7'").count() == 1
        decisions = spark.createDataFrame([("e5", True, "cy")], "edit_id string, approve boolean, decided_by string")
        assert jobs.decide_edits(spark, base, decisions, late).where("status = 'pending'").count() == 0
        assert jobs.weekly_summary(spark, base).where("model = 'BETA 8+128GB'").first().purchase == 9
