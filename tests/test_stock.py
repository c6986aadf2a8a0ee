"""Roll-forward, sales and adjustment hand cases (all rows are made up for the tests)."""

from pyspark.sql import functions as F

from tests.conftest import rows
from tests.helpers import AT, ledger, receipt, sale
from unitledger import jobs
from unitledger.operators import stock


def by_model(df, col):
    return {r["model"]: r[col] for r in df.collect()}


def test_negative_balance_from_heavy_sales(spark, tmp_path):
    weeks = [f"Y2026W{w}" for w in range(17, 23)]
    recs = [receipt(f"R{i}", "VX-A1", weeks[i % 6]) for i in range(250)]
    sales = [sale(f"S{i}", "E1", weeks[i % 6]) for i in range(895)]
    base, _ = ledger(spark, tmp_path, receipts=recs, unit_sales=sales, opening_stock=[("Y2026W16", "E1", "VX-A1", "300")])
    roll = jobs.stock_rollforward(spark, base, "Y2026W24")
    assert by_model(roll, "balance")["ALPHA 4+64GB"] == -345
    assert by_model(roll, "baseline_week")["ALPHA 4+64GB"] == "Y2026W16"


def test_baseline_week_counts_and_missing_opening(spark, tmp_path):
    sales = [sale("S1", "VX-B1", "Y2026W16")]
    sales += [sale(f"T{i}", "VX-B1", "Y2026W20") for i in range(12)]
    sales += [sale(f"U{i}", "E3", "Y2026W22") for i in range(5)]
    base, _ = ledger(spark, tmp_path, unit_sales=sales, opening_stock=[("Y2026W16", "E1", "VX-A1", "5")])
    roll = jobs.stock_rollforward(spark, base, "Y2026W24")
    assert by_model(roll, "balance")["BETA 8+128GB"] == -18
    assert by_model(roll, "inhand")["ALPHA 4+64GB"] == 5


def test_report_week_before_every_snapshot(spark, tmp_path):
    base, _ = ledger(spark, tmp_path, opening_stock=[("Y2026W16", "E1", "VX-A1", "50")],
                     receipts=[receipt("R1", "VX-A1", "Y2026W10")])
    roll = jobs.stock_rollforward(spark, base, "Y2026W10")
    assert by_model(roll, "inhand")["ALPHA 4+64GB"] == 0
    assert by_model(roll, "purchase")["ALPHA 4+64GB"] == 1
    assert by_model(roll, "baseline_week")["ALPHA 4+64GB"] is None


def test_same_unit_in_both_feeds_counts_once(spark, tmp_path):
    sales = [sale("S1", "VX-A1", "Y2026W24"), sale("S1", "E1", "Y2026W24", feed="actual_sales")]
    base, _ = ledger(spark, tmp_path, unit_sales=sales)
    ws = jobs.weekly_sales(spark, base).collect()
    assert [(r.model, r.actual_sale) for r in ws] == [("ALPHA 4+64GB", 1)]
    mm = jobs.sale_mismatch(spark, base).first()
    assert (mm.raw_rows, mm.dedup_rows, mm.flag) == (2, 1, "CHECK")


def test_inventory_adjustment_cases(spark):
    roll = spark.createDataFrame(
        [("M0", 10, 5, 15), ("M12", 10, 5, 15), ("M20", 10, 5, 15)], "model string, inhand long, purchase long, available long"
    )
    ov = spark.createDataFrame(
        [("W", "M12", 11, "a", AT), ("W", "M12", 12, "b", AT.replace(hour=13)), ("W", "M20", 20, "c", AT),
         ("W", "M20", None, "d", AT.replace(hour=14))],
        "week_no string, model string, reported_on_hand long, updated_by string, updated_at timestamp",
    )
    got = {r.model: (r.adjusted, r.adjusted_check) for r in stock.inventory_adjustment(roll, ov, "W").collect()}
    assert got == {"M0": (5, ""), "M12": (3, "CHK MODEL SALES"), "M20": (-5, "CHK SKU SALE")}


def test_history_matches_single_weeks(spark, tmp_path):
    recs = [receipt(f"R{i}", "VX-A1", f"Y2026W{10 + i % 30:02d}") for i in range(60)] + [receipt("R1", "VX-A2", "Y2026W12")]
    sales = [sale(f"R{i}", "E1" if i % 2 else "VX-B1", f"Y2026W{12 + i % 30:02d}", feed="sales" if i % 3 else "actual_sales",
                  date=f"2026-0{1 + i % 9}-1{i % 9}") for i in range(40)]
    sales += [sale("R3", "VX-T1", "Y2026W11", feed="actual_sales")]
    opening = [("Y2026W01", "E1", "VX-A1", "9"), ("Y2026W20", None, "vx-b1 ", '{"opening_balance": 4}')]
    base, _ = ledger(spark, tmp_path, receipts=recs, unit_sales=sales, opening_stock=opening)
    hist = jobs.stock_summary_history(spark, base).cache()
    for w in ["Y2026W01", "Y2026W13", "Y2026W20", "Y2026W21", "Y2026W35", "Y2026W53"]:
        one = jobs.stock_rollforward(spark, base, w).select("model", "inhand", "purchase", "actual_sale", "balance")
        h = hist.where(F.col("week_no") == w).drop("week_no")
        assert sorted(one.collect()) == sorted(h.collect()), w


def test_fused_summary_agrees_with_single_measures(spark, data_root):
    import os

    base = os.path.join(data_root, "sf0.01")
    w = "Y2026W24"
    summary = {r.model: r for r in jobs.stock_summary(spark, base, w).collect()}
    roll = {r.model: r for r in jobs.stock_rollforward(spark, base, w).collect()}
    vel = {r.model: r for r in jobs.sales_velocity(spark, base, w).collect()}
    adj = {r.model: r for r in jobs.inventory_adjustment(spark, base, w).collect()}
    imei = {r.model: r.imei_count for r in jobs.lifetime_serials(spark, base).collect()}
    flags = {r.model: r.flag for r in jobs.sale_mismatch(spark, base).where(F.col("week_no") == w).collect()}
    assert set(summary) == set(roll)
    for m, s in summary.items():
        assert (s.inhand, s.purchase, s.actual_sale, s.available, s.balance) == (
            roll[m].inhand, roll[m].purchase, roll[m].actual_sale, roll[m].available, roll[m].balance)
        assert (s.last_week_sale, s.four_week_sale, s.weeks_of_supply) == (
            vel[m].last_week_sale, vel[m].four_week_sale, vel[m].weeks_of_supply)
        assert (s.reported_on_hand, s.adjusted, s.adjusted_check) == (
            adj[m].reported_on_hand, adj[m].adjusted, adj[m].adjusted_check)
        assert s.imei_count == imei.get(m, 0)
        assert s.sale_check == flags.get(m, "")


def test_orphans_take_the_sku_of_their_first_sale(spark, tmp_path):
    sales = [
        sale("S1", "VX-A1", "W1", feed="actual_sales", date="2026-01-01"), sale("S1", "VX-A2", "W2", date=None), sale("S1", "VX-B1", "W3", date="2026-06-10", invoice=None),
        sale("S1", "VX-T1", "W4", date="2026-06-10", invoice="I2"), sale("S2", "VX-T1", "W1"), sale("S3", "VX-T1", "W1"), sale("S4", "N/A", "W1"),
        sale(None, "VX-T1", "W1"), sale(None, "VX-T1", "W1"), sale("s2", "VX-T1", "W1"),
    ]
    base, _ = ledger(spark, tmp_path, unit_sales=sales, receipts=[receipt("S2", "E", "W"), receipt(None, "E", "W")], registry=[("S3", "P", "E", "W", "2026-01-01"), (None, "P", "E", "W", "2026-01-01")])
    assert rows(jobs.orphan_serials(spark, base)) == sorted([("S1", "sales", "VX-T1", "W4"), (None, "sales", "VX-T1", "W1"), ("s2", "sales", "VX-T1", "W1")], key=repr)
    assert rows(jobs.orphans_by_sku(spark, base)) == [("VX-T1", 3, 1)]
