"""Laws over generated ledgers. All generated rows are made up for the tests."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from unitledger.operators import reconcile
from unitledger.operators.sales import sold_units
from unitledger.sources.tables import SCHEMAS

serials = st.sampled_from(["S1", "S2", "S3", "S4", "S5", None])
skus = st.sampled_from(["VX-A1", "E1", "N/A", None])
feeds = st.sampled_from(["sales", "actual_sales"])
weeks = st.sampled_from(["Y2026W20", "Y2026W21"])

receipt_rows = st.lists(st.tuples(st.just("S"), st.just("B"), skus, serials.filter(lambda s: s is not None),
                                  st.none(), st.sampled_from(["P1", "", None, " "]), weeks, st.just("2026-05-20")),
                        max_size=12)
sale_rows = st.lists(st.tuples(feeds, serials, skus, st.sampled_from(["I1", "I2"]), st.just("C"), st.just("N"),
                               st.just("R"), weeks, st.sampled_from(["2026-05-20", "2026-05-19", None])), max_size=12)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(receipt_rows, sale_rows, st.lists(serials.filter(lambda s: s is not None), max_size=3))
def test_received_is_sold_plus_in_hand(spark, rec, sal, reg):
    r = spark.createDataFrame(rec, SCHEMAS["receipts"])
    s = spark.createDataFrame(sal, SCHEMAS["unit_sales"])
    g = spark.createDataFrame([(x, "P", "VX-A1", "Y2026W01", "2026-01-01") for x in reg], SCHEMAS["registry"])
    o = reconcile.closing_overview(r, g, s).first()
    assert o.received == o.sold + o.in_hand == len(rec)
    po = reconcile.po_traceability(r, s).collect()
    assert sum(x.received for x in po) == o.received and sum(x.sold for x in po) == o.sold
    assert sum(x.orphans for x in reconcile.orphans_by_sku(r, g, s).collect()) == o.orphans


@FAST
@given(sale_rows)
def test_sold_units_ignore_repeats_and_partitioning(spark, sal):
    s = spark.createDataFrame(sal, SCHEMAS["unit_sales"])
    once = sorted(sold_units(s).collect(), key=repr)
    twice = sorted(sold_units(s.unionByName(s).repartition(3)).collect(), key=repr)
    assert once == twice
    assert len(once) == len({row[1] for row in sal if row[2] not in (None, "N/A")})
