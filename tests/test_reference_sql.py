"""Jobs compared with DuckDB statements of the same results, on the generated tables and on the odd copy."""

import math
import os

import duckdb
import pytest

from unitledger import jobs
from unitledger.sources.tables import TABLES
from unitledger.sql_reference import reference_sql


def _norm(v):
    import datetime as _dt

    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted([tuple(_norm(x) for x in r) for r in rows], key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_duckdb(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = _sorted(con.execute(reference_sql()[name]).fetchall())
    got = _sorted(tuple(r) for r in getattr(jobs, name)(spark, base).collect())
    assert got == expected
