"""Keyed changes and read-only queries (all rows are made up for the tests)."""

import datetime as dt

import pytest

from unitledger.functions.numbers import amount_key, cell_norm
from unitledger.operators.changes import apply_change
from unitledger.plans.adhoc import NotReadOnly, run_select

AT = dt.datetime(2026, 6, 12, 9, 0)


def change(spark, changes):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    state, log = apply_change(table, spark.createDataFrame(changes, "action string, id long, v string"), ["id"], "x", AT, "test")
    return sorted(map(tuple, state.collect())), log.first()


def test_rows_without_a_change_stay(spark):
    assert change(spark, [("UPDATE", 2, "B")])[0] == [(1, "a"), (2, "B"), (3, "c")]
    assert change(spark, [("delete", 2, None)])[0] == [(1, "a"), (3, "c")]
    state, log = change(spark, [("MERGE", 2, "B"), ("MERGE", 4, "d")])
    assert state == [(1, "a"), (2, "B"), (3, "c"), (4, "d")] and log.affected_rows == 2


@pytest.mark.parametrize("changes", [[("UPDATE", 2, "x"), ("UPDATE", 2, "y")], [("UPDATE", 2, "x"), ("DELETE", 3, None)], [("DROP", 2, "x")]])
def test_ambiguous_changes_are_rejected(spark, changes):
    state, log = change(spark, changes)
    assert state == [(1, "a"), (2, "b"), (3, "c")] and log.status == "ERROR" and log.error


def test_only_queries_run(spark, tmp_path):
    class NoTables:
        def __getattr__(self, name):
            return spark.range(1)

    assert run_select(spark, NoTables(), "SELECT ';' AS x -- note").first().x == ";"
    assert run_select(spark, NoTables(), "WITH t AS (SELECT 1 AS x) SELECT x FROM t;").first().x == 1
    for text in (f"WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT * FROM t", "DROP VIEW receipts", "SELECT 1; SELECT 2"):
        with pytest.raises(NotReadOnly):
            run_select(spark, NoTables(), text)
    assert not (tmp_path / "out").exists()


def test_numbers_keep_all_digits(spark):
    df = spark.createDataFrame([("0.125000000000001",), ("1e30",), ("-0.0",), ("$1,250.50",), ("007",)], "s string")
    keys = [r[0] for r in df.select(amount_key("s")[0]).collect()]
    assert keys == ["0.125000000000001", "1e30", "0.0", "1250.5", "7.0"]
    assert [r[0] for r in df.select(cell_norm("s")).collect()][:2] == ["0.13", "1" + "0" * 30]
