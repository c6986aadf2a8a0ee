"""Hand cases for the cleansing expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from unitledger.functions import dates, numbers, weeks
from unitledger.functions.text import code_key, strip_ws


def one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalized_dates(spark):
    vals = ["6/8/2026", "06-08-26", "2026-06-08 00:00:00", "6/8/69", "ACME", "13/45/2026", "  ", "2026-06-08", "6-8-2026"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    key, date = dates.normalized_date(F.col("v"))
    got = {r[0]: (r[1], r[2]) for r in df.select("v", key, date).collect()}
    d = dt.date(2026, 6, 8)
    assert got["6/8/2026"] == ("2026-06-08", d)
    assert got["06-08-26"] == ("2026-06-08", d)
    assert got["2026-06-08 00:00:00"] == ("2026-06-08", d)
    assert got["6/8/69"] == ("1969-06-08", dt.date(1969, 6, 8))
    assert got["ACME"] == ("ACME", None)
    assert got["13/45/2026"] == ("2026-13-45", None)
    assert got["  "] == ("", None)
    assert got["6-8-2026"] == ("2026-06-08", d)


def test_promo_and_sheet_dates(spark):
    assert one(spark, ["2026-06-08 00:00:00", " 6/8/2026 ", "2026-02-30", "TBD", None], dates.promo_date) == [
        dt.date(2026, 6, 8), dt.date(2026, 6, 8), None, None, None]
    assert one(spark, ["46181", "60", "2026-06-08 00:00:00", "soon"], dates.sheet_date_text) == [
        "2026-06-08", "60", "2026-06-08", "soon"]
    assert one(spark, ["June.08.2026", "Sept.05.2026", "jun.31.2026", "Foo.01.2026"], dates.bulletin_date) == [
        dt.date(2026, 6, 8), dt.date(2026, 9, 5), None, None]


def test_cell_norm(spark):
    vals = ["1,200.0", "3.14159", "NaN", " abc ", None, "", "-7", "inf", "2.675"]
    assert one(spark, vals, numbers.cell_norm) == ["1200", "3.14", "", "abc", "", "", "-7", "", "2.68"]


def test_amounts_and_numbers(spark):
    def key(c):
        return numbers.amount_key(c)[0]

    assert one(spark, ["20", "20.00", "$1,250.50", "", "TBD", "-0"], key) == ["20.0", "20.0", "1250.5", "", "TBD", "0.0"]
    assert one(spark, ["1e3", "nan", "-Infinity", "$5", "1d", " 7 "], numbers.number) == [1000.0, None, float("-inf"), None, None, 7.0]
    assert one(spark, ["100.0", "1,200", "12.5", "TBD"], numbers.whole) == [100, 1200, None, None]
    assert one(spark, ['{"opening_balance": 12}', "12.0", "n/a", " 7 ", "12.5"], numbers.opening_qty) == [12, 12, None, 7, None]


def test_week_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 29),), (dt.date(2027, 1, 1),)], "d date")
    assert [r[0] for r in df.select(weeks.week_label("d")).collect()] == ["Y2026W01", "Y2026W53"]
    assert one(spark, ["Y2026W24", "Y2026W5", "junk", "Y2026W24 "], weeks.week_key) == [202624, 202605, 0, 0]
    assert one(spark, ["Y2027W01"], lambda c: weeks.shift_week(c, -1)) == ["Y2026W53"]
    assert one(spark, ["Y2026W53", "Y2025W53", "Y2026W5"], weeks.is_real_week) == [True, False, False]
    assert weeks.py_shift("Y2027W01", -1) == "Y2026W53"
    assert weeks.py_trailing("Y2027W02", 4) == ["Y2026W52", "Y2026W53", "Y2027W01", "Y2027W02"]


def test_codes(spark):
    assert one(spark, ["  vx-a1\t", "", None, "E1"], code_key) == ["VX-A1", None, None, "E1"]
    assert one(spark, ["\t x \n"], strip_ws) == ["x"]


@pytest.mark.parametrize("balance,n,expected", [(10, 8, 5.0), (0, 0, None), (-3, 0, float("inf")), (7, 3, 9.3)])
def test_weeks_of_supply(spark, balance, n, expected):
    from unitledger.operators.stock import weeks_of_supply

    df = spark.createDataFrame([(balance, n)], "b long, n long")
    assert df.select(weeks_of_supply(F.col("b"), F.col("n"))).first()[0] == expected


def test_command_line_runner(spark, data_root, tmp_path):
    import os

    from unitledger.__main__ import job_names, main, parse_value

    assert "weekly_summary" in job_names() and "closing_overview" in job_names()
    assert parse_value("2026-06-12") == dt.date(2026, 6, 12) and parse_value("4") == 4 and parse_value("Y2026W24") == "Y2026W24"
    out = str(tmp_path / "closing")
    main(["closing_overview", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() == 1
