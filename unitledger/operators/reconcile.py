"""Stock reconciliation: received vs sold vs in hand, orphans, per-PO and per-serial traces.

Serials compare exactly as stored. Receipt counts are rows, so a serial
received twice and sold counts twice as sold. Every operator groups by serial
or PO with partial aggregation; the blank PO, which can hold a quarter of all
receipts, is only ever a group key of a combining aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import contains_ci, is_blank
from .sales import FULL_ORDER, SHORT_ORDER, is_sale, sold_serials, sold_units, survivor_order

BLANK_PO = "(blank)"


def po_label():
    return F.when(is_blank("po_no"), F.lit(BLANK_PO)).otherwise(F.col("po_no"))


def closing_overview(receipts: DataFrame, registry: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """One row: received, blank_po, sold, in_hand, orphans, duplicated_serials."""
    per_serial = receipts.groupBy("serial").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_blank("po_no")).alias("blank")
    )
    reg = registry.select("serial").distinct().withColumn("in_reg", F.lit(True))
    j = per_serial.join(sold_serials(unit_sales), "serial", "full").join(reg, "serial", "left")
    received = F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")
    sold = F.coalesce(F.sum(F.when(F.col("is_sold"), F.col("rows"))), F.lit(0)).cast("bigint")
    out = j.agg(
        received.alias("received"),
        F.coalesce(F.sum("blank"), F.lit(0)).cast("bigint").alias("blank_po"),
        sold.alias("sold"),
        F.count_if(F.col("is_sold") & F.col("rows").isNull() & F.col("in_reg").isNull()).alias("orphans"),
        F.count_if(F.col("rows") >= 2).alias("duplicated_serials"),
    )
    return out.select(
        "received", "blank_po", "sold", (F.col("received") - F.col("sold")).alias("in_hand"), "orphans",
        "duplicated_serials",
    )


def duplicate_serials(receipts: DataFrame) -> DataFrame:
    """Serials with two or more receipt rows, their PO count and week span."""
    return (
        receipts.groupBy("serial")
        .agg(
            F.count(F.lit(1)).alias("receipt_rows"),
            F.count_distinct("po_no").alias("distinct_po"),
            F.min("week_no").alias("first_week"),
            F.max("week_no").alias("last_week"),
        )
        .where(F.col("receipt_rows") >= 2)
    )


def orphan_sales(receipts: DataFrame, registry: DataFrame, unit_sales: DataFrame, order: list[str]) -> DataFrame:
    """Sold serials in neither receipts nor registry, with the feed and the ``order`` columns of their first sale.

    Sales and known serials are grouped together, not joined: both are reduced before they
    move, so that neither the NULL serial nor any other frequent one meets in one task.
    """
    sales = unit_sales.where(is_sale()).select("serial", "feed", *order, F.lit(False).alias("known"))
    known = receipts.select("serial").unionByName(registry.select("serial")).where("serial is not null")
    seen = sales.unionByName(known.withColumn("known", F.lit(True)), allowMissingColumns=True)
    first = F.min(F.when(~F.col("known"), survivor_order(order))).alias("first")
    return seen.groupBy("serial").agg(first, F.bool_or("known").alias("known")).where("not known").select("serial", *[F.col(f"first.{c}") for c in ("feed", *order)])


def orphan_serials(receipts: DataFrame, registry: DataFrame, unit_sales: DataFrame, q: str = "") -> DataFrame:
    """Sold serials in neither receipts nor registry, with their surviving sale's feed, SKU and week."""
    orphans = orphan_sales(receipts, registry, unit_sales, FULL_ORDER).select("serial", "feed", "sku", "week_no")
    q = (q or "").strip()
    if q:
        orphans = orphans.where(contains_ci("sku", q))
    return orphans


def orphans_by_sku(receipts: DataFrame, registry: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Orphan serials per SKU, ranked largest first.

    The rank window runs over the per-SKU aggregate, whose size is bounded by
    the number of SKUs, not by the facts.
    """
    counts = orphan_sales(receipts, registry, unit_sales, SHORT_ORDER).groupBy("sku").agg(F.count(F.lit(1)).alias("orphans"))
    w = Window.orderBy(F.desc("orphans"), F.asc("sku"))
    return counts.select("sku", "orphans", F.row_number().over(w).cast("int").alias("rank"))


def po_traceability(receipts: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Per PO: received, sold, in hand, smallest SKU and week."""
    j = receipts.join(sold_serials(unit_sales), "serial", "left")
    out = j.groupBy(po_label().alias("po_no")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("is_sold")).alias("sold"),
        F.min("sku").alias("sample_sku"),
        F.min("week_no").alias("sample_week"),
    )
    return out.select(
        "po_no", "received", "sold", (F.col("received") - F.col("sold")).alias("in_hand"), "sample_sku",
        "sample_week",
    )


def po_detail(receipts: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Every receipt row under its PO with sale status and the closing sale's week and customer."""
    sold = sold_units(unit_sales).select(
        "serial", F.col("week_no").alias("sale_week"), "customer", F.lit(True).alias("is_sold")
    )
    j = receipts.join(sold, "serial", "left")
    return j.select(
        po_label().alias("po_no"),
        "serial",
        "sku",
        "week_no",
        F.when(F.col("is_sold"), "SOLD").otherwise("IN_HAND").alias("status"),
        "sale_week",
        "customer",
    )


def serial_trace(receipts: DataFrame, registry: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Lifecycle status of every distinct non-NULL serial seen anywhere."""
    rec = receipts.where(F.col("serial").isNotNull()).groupBy("serial").agg(F.count(F.lit(1)).alias("receipt_rows"))
    reg = registry.where(F.col("serial").isNotNull()).select("serial").distinct().withColumn("in_registry", F.lit(True))
    sal = (
        unit_sales.where(F.col("serial").isNotNull())
        .groupBy("serial")
        .agg(F.bool_or(is_sale()).alias("sold"))
    )
    j = rec.join(reg, "serial", "full").join(sal, "serial", "full")
    rows = F.coalesce("receipt_rows", F.lit(0)).cast("bigint")
    in_reg = F.coalesce("in_registry", F.lit(False))
    sold = F.coalesce("sold", F.lit(False))
    status = (
        F.when(sold & (rows == 0) & ~in_reg, "ORPHAN")
        .when(in_reg & (rows == 0) & sold, "REGISTRY_ONLY_SOLD")
        .when(in_reg & (rows == 0), "REGISTRY_ONLY_IN_HAND")
        .when(sold, "SOLD")
        .when(rows > 0, "IN_HAND")
        .otherwise("NOT_SOLD_NO_RECEIPT")
    )
    return j.select("serial", rows.alias("receipt_rows"), in_reg.alias("in_registry"), sold.alias("sold"),
                    status.alias("status"))


def sku_search(receipts: DataFrame, unit_sales: DataFrame, q: str) -> DataFrame:
    """Rows of the ledger and both feeds whose SKU contains q (literal, any case)."""
    q = (q or "").strip()
    rec = receipts.where(contains_ci("sku", q)).select(
        F.lit("receipts").alias("source"), "serial", "sku", "week_no", F.col("purchase_date").alias("date")
    )
    sal = unit_sales.where(contains_ci("sku", q)).select(
        F.col("feed").alias("source"), "serial", "sku", "week_no", F.col("sale_date").alias("date")
    )
    return rec.unionByName(sal)


def serial_search(requests: DataFrame, receipts: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Every stored row of the ledger and both feeds whose serial equals a requested serial."""
    wanted = requests.select("serial").distinct()
    rec = receipts.join(wanted, "serial", "left_semi").select(
        "serial", F.lit("receipts").alias("source"), "sku", "week_no", F.col("purchase_date").alias("date")
    )
    sal = unit_sales.join(wanted, "serial", "left_semi").select(
        "serial", F.col("feed").alias("source"), "sku", "week_no", F.col("sale_date").alias("date")
    )
    return rec.unionByName(sal)


def only_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted serials that the rows have. The rows are filtered where they lie as long as few serials are wanted."""
    return rows.select("serial").join(wanted, "serial", "left_semi").distinct()


def search_coverage(requests: DataFrame, receipts: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """searched, in_receipts, in_sales, not_found over distinct requested serials."""
    wanted = requests.select("serial").distinct()
    in_rec = only_of(receipts, wanted).withColumn("r", F.lit(True))
    in_sal = only_of(unit_sales, wanted).withColumn("s", F.lit(True))
    j = wanted.join(in_rec, "serial", "left").join(in_sal, "serial", "left")
    return j.agg(
        F.count(F.lit(1)).alias("searched"),
        F.count_if(F.col("r")).alias("in_receipts"),
        F.count_if(F.col("s")).alias("in_sales"),
        F.count_if(F.col("r").isNull() & F.col("s").isNull()).alias("not_found"),
    )


def missing_serials(requests: DataFrame, receipts: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Request occurrences whose serial is in neither the ledger nor any feed; repeats stay repeated."""
    wanted = requests.select("serial").distinct()
    known = only_of(receipts, wanted).unionByName(only_of(unit_sales, wanted))
    return requests.join(known, "serial", "left_anti").select("batch_id", "row_no", "serial")


def feed_overlap(unit_sales: DataFrame) -> DataFrame:
    """Per week: distinct serials in each feed, in both, and the overlap share."""
    per = unit_sales.groupBy("week_no", "serial").agg(
        F.bool_or(F.col("feed") == "sales").alias("in_s"), F.bool_or(F.col("feed") == "actual_sales").alias("in_a")
    )
    nn = F.col("serial").isNotNull()
    out = per.groupBy("week_no").agg(
        F.count_if(nn & F.col("in_s")).alias("sales_serials"),
        F.count_if(nn & F.col("in_a")).alias("actual_serials"),
        F.count_if(nn & F.col("in_s") & F.col("in_a")).alias("both"),
        F.count_if(nn & (F.col("in_s") | F.col("in_a"))).alias("either"),
    )
    pct = F.when(F.col("either") > 0, F.lit(100.0) * F.col("both") / F.col("either"))
    return out.select("week_no", "sales_serials", "actual_serials", "both", pct.alias("overlap_pct"))


# Equivalent DuckDB SQL (tables as views under their names) stating the same results, used by the tests.

SOLD_SERIALS_CTE = """sold AS (SELECT DISTINCT serial FROM unit_sales WHERE sku IS NOT NULL AND sku <> 'N/A')"""

SURVIVING_SALE_CTE = """survivor AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY serial
      ORDER BY CASE feed WHEN 'sales' THEN 0 WHEN 'actual_sales' THEN 1 ELSE 2 END, feed,
               sale_date NULLS LAST, invoice_no NULLS LAST, sku NULLS LAST, customer NULLS LAST,
               cust_no NULLS LAST, cargo_release NULLS LAST, week_no NULLS LAST) AS rn
    FROM unit_sales WHERE sku IS NOT NULL AND sku <> 'N/A')
  WHERE rn = 1)"""

SOLD_UNITS_SQL = f"""WITH {SURVIVING_SALE_CTE}
SELECT serial, feed, sku, invoice_no, customer, cust_no, cargo_release, week_no, sale_date FROM survivor"""

CLOSING_OVERVIEW_SQL = f"""WITH {SOLD_SERIALS_CTE},
counts AS (
  SELECT
    (SELECT count(*) FROM receipts) AS received,
    (SELECT count(*) FROM receipts WHERE po_no IS NULL OR regexp_full_match(po_no, '\\s*')) AS blank_po,
    (SELECT count(*) FROM receipts r WHERE EXISTS (SELECT 1 FROM sold s WHERE s.serial = r.serial)) AS sold,
    (SELECT count(*) FROM sold s
      WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.serial = s.serial)
        AND NOT EXISTS (SELECT 1 FROM registry g WHERE g.serial = s.serial)) AS orphans,
    (SELECT count(*) FROM (SELECT serial FROM receipts GROUP BY serial HAVING count(*) >= 2)) AS duplicated_serials)
SELECT received, blank_po, sold, received - sold AS in_hand, orphans, duplicated_serials FROM counts"""

DUPLICATE_SERIALS_SQL = """SELECT serial, count(*) AS receipt_rows, count(DISTINCT po_no) AS distinct_po,
       min(week_no) AS first_week, max(week_no) AS last_week
FROM receipts GROUP BY serial HAVING count(*) >= 2"""

ORPHAN_SERIALS_SQL = f"""WITH {SURVIVING_SALE_CTE}
SELECT serial, feed, sku, week_no FROM survivor s
WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.serial = s.serial)
  AND NOT EXISTS (SELECT 1 FROM registry g WHERE g.serial = s.serial)"""

ORPHANS_BY_SKU_SQL = f"""WITH orphans AS ({ORPHAN_SERIALS_SQL}),
counts AS (SELECT sku, count(*) AS orphans FROM orphans GROUP BY sku)
SELECT sku, orphans, CAST(row_number() OVER (ORDER BY orphans DESC, sku ASC) AS INTEGER) AS rank FROM counts"""

PO_TRACEABILITY_SQL = f"""WITH {SOLD_SERIALS_CTE}
SELECT CASE WHEN po_no IS NULL OR regexp_full_match(po_no, '\\s*') THEN '(blank)' ELSE po_no END AS po_no,
       count(*) AS received, count(s.serial) AS sold, count(*) - count(s.serial) AS in_hand,
       min(r.sku) AS sample_sku, min(r.week_no) AS sample_week
FROM receipts r LEFT JOIN sold s ON r.serial = s.serial
GROUP BY 1"""

PO_DETAIL_SQL = f"""WITH {SURVIVING_SALE_CTE}
SELECT CASE WHEN r.po_no IS NULL OR regexp_full_match(r.po_no, '\\s*') THEN '(blank)' ELSE r.po_no END AS po_no,
       r.serial, r.sku, r.week_no,
       CASE WHEN s.serial IS NOT NULL THEN 'SOLD' ELSE 'IN_HAND' END AS status,
       s.week_no AS sale_week, s.customer
FROM receipts r LEFT JOIN survivor s ON r.serial = s.serial"""

SERIAL_TRACE_SQL = """WITH ids AS (
  SELECT serial FROM receipts UNION SELECT serial FROM registry UNION SELECT serial FROM unit_sales),
rec AS (SELECT serial, count(*) AS n FROM receipts GROUP BY serial),
reg AS (SELECT DISTINCT serial FROM registry),
sal AS (SELECT serial, bool_or(sku IS NOT NULL AND sku <> 'N/A') AS sold FROM unit_sales GROUP BY serial),
j AS (
  SELECT i.serial, coalesce(rec.n, 0) AS receipt_rows, reg.serial IS NOT NULL AS in_registry,
         coalesce(sal.sold, false) AS sold
  FROM ids i LEFT JOIN rec USING (serial) LEFT JOIN reg USING (serial) LEFT JOIN sal USING (serial)
  WHERE i.serial IS NOT NULL)
SELECT serial, receipt_rows, in_registry, sold,
  CASE WHEN sold AND receipt_rows = 0 AND NOT in_registry THEN 'ORPHAN'
       WHEN in_registry AND receipt_rows = 0 AND sold THEN 'REGISTRY_ONLY_SOLD'
       WHEN in_registry AND receipt_rows = 0 THEN 'REGISTRY_ONLY_IN_HAND'
       WHEN sold THEN 'SOLD'
       WHEN receipt_rows > 0 THEN 'IN_HAND'
       ELSE 'NOT_SOLD_NO_RECEIPT' END AS status
FROM j"""

SKU_SEARCH_SQL = """SELECT 'receipts' AS source, serial, sku, week_no, purchase_date AS date FROM receipts
WHERE contains(lower(sku), 'vx-bw1')
UNION ALL
SELECT feed AS source, serial, sku, week_no, sale_date AS date FROM unit_sales
WHERE contains(lower(sku), 'vx-bw1')"""

FEED_OVERLAP_SQL = """WITH per AS (
  SELECT week_no, serial, bool_or(feed = 'sales') AS in_s, bool_or(feed = 'actual_sales') AS in_a
  FROM unit_sales GROUP BY week_no, serial),
agg AS (
  SELECT week_no,
    count(*) FILTER (WHERE serial IS NOT NULL AND in_s) AS sales_serials,
    count(*) FILTER (WHERE serial IS NOT NULL AND in_a) AS actual_serials,
    count(*) FILTER (WHERE serial IS NOT NULL AND in_s AND in_a) AS both_,
    count(*) FILTER (WHERE serial IS NOT NULL AND (in_s OR in_a)) AS either
  FROM per GROUP BY week_no)
SELECT week_no, sales_serials, actual_serials, both_ AS "both",
       CASE WHEN either > 0 THEN 100.0 * both_ / either END AS overlap_pct
FROM agg"""


def customer_key(c: str = "customer"):
    """Customer name for grouping: trimmed, inner white space collapsed, upper-cased."""
    return F.upper(F.regexp_replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), r"\s+", " "))


def customer_sales(unit_sales: DataFrame) -> DataFrame:
    """Units (distinct serials) and invoices per normalised customer and week, with the customer's
    share of the week's units.

    A customer holding a tenth of all rows is a hot group key; the distinct counts
    are planned over (customer, serial) and (customer, invoice), so the hot
    customer's rows still spread over many tasks before the final count.
    """
    sales = unit_sales.where(is_sale() & F.col("serial").isNotNull()).withColumn("customer_key", customer_key())
    per = sales.groupBy("week_no", "customer_key").agg(
        F.count_distinct("serial").alias("units"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.min("customer").alias("sample_name"),
    )
    week_units = sales.groupBy("week_no").agg(F.count_distinct("serial").alias("week_units"))
    j = per.join(week_units, "week_no")
    return j.select("week_no", "customer_key", "sample_name", "units", "invoices",
                    (F.col("units") / F.col("week_units")).alias("unit_share"))


CUSTOMER_SALES_SQL = """WITH s AS (
  SELECT week_no, serial, invoice_no, customer,
         upper(regexp_replace(regexp_replace(customer, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS customer_key
  FROM unit_sales WHERE sku IS NOT NULL AND sku <> 'N/A' AND serial IS NOT NULL),
per AS (SELECT week_no, customer_key, min(customer) AS sample_name, count(DISTINCT serial) AS units,
               count(DISTINCT invoice_no) AS invoices FROM s GROUP BY week_no, customer_key),
wk AS (SELECT week_no, count(DISTINCT serial) AS week_units FROM s GROUP BY week_no)
SELECT p.week_no, p.customer_key, p.sample_name, p.units, p.invoices, p.units / w.week_units AS unit_share
FROM per p JOIN wk w USING (week_no)"""
