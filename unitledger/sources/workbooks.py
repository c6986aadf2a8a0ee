"""Uploaded spreadsheet cells, one row per sheet row: ``(batch_id, sheet, row_no, cells)``.

Row 0 is the header. Columns of invoice sheets are found by exact header;
columns of data sheets by alias, where the first alias contained in a header
(ignoring case) wins at its lowest position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws

# Header aliases of a data sheet per role, in priority order.
DATA_ALIASES = {
    "delivery": ["ODO#", "ODO", "SELA_DO", "DO#"],
    "po": ["PO #", "PO#", "PO_NO", "PO"],
    "week": ["WEEK_NO", "WEEK NO", "WEEK"],
    "date": ["PurchaseDate", "PURCHASE DATE", "DATE"],
}

# Invoice sheet columns that become ledger columns.
INVOICE_COLUMNS = {
    "so_no": "SO_NO",
    "billing_no": "BILLING_NO",
    "sku": "MATL",
    "serial": "EIN",
    "serial2": "DUAL_IMEI_NO",
    "delivery": "SELA_DO",
}

# Promotion grid cells A to K after two header rows.
GRID_COLUMNS = [
    "title", "promo_no", "erp_sku", "vendor_sku", "start", "start_week",
    "end", "end_week", "qty", "per_unit", "total",
]
GRID_MIN_HEADER_CELLS = 11
GRID_BLANK_SPAN = 12


def sheet_rows(rows: DataFrame, sheet: str) -> DataFrame:
    return rows.where(F.col("sheet") == sheet)


def cell(cells: Column, pos: Column) -> Column:
    """0-based cell, NULL past the end of a short row."""
    return F.try_element_at(cells, (pos + 1).cast("int"))


def resolve_columns(rows: DataFrame) -> DataFrame:
    """Per data sheet and role: the header chosen by alias priority, its 0-based position."""
    headers = sheet_rows(rows, "DATA").where(F.col("row_no") == 0).dropDuplicates(["batch_id"])
    cells = headers.select("batch_id", F.posexplode("cells").alias("position", "header"))
    cells = cells.withColumn("header", F.coalesce("header", F.lit("")))
    alias_rows = [(role, prio, alias) for role, aliases in DATA_ALIASES.items() for prio, alias in enumerate(aliases)]
    aliases = rows.sparkSession.createDataFrame(alias_rows, "role string, priority int, alias string")
    hits = cells.join(F.broadcast(aliases), F.upper("header").contains(F.upper("alias")))
    best = hits.groupBy("batch_id", "role").agg(
        F.min_by(F.struct("position", "header"), F.struct("priority", "position")).alias("b")
    )
    return best.select("batch_id", "role", F.col("b.position").cast("int").alias("position"), "b.header")


def data_sheet_cells(rows: DataFrame) -> DataFrame:
    """DATA rows (row_no >= 1) with their delivery, po, week and date cells (NULL where the role is absent)."""
    cols = resolve_columns(rows).groupBy("batch_id").pivot("role", list(DATA_ALIASES)).agg(F.first("position"))
    data = sheet_rows(rows, "DATA").where(F.col("row_no") >= 1).dropDuplicates(["batch_id", "row_no"])
    data = data.join(cols, "batch_id", "left")
    return data.select(
        "batch_id",
        "row_no",
        *[cell(F.col("cells"), F.col(role)).alias(f"{role}_cell") for role in DATA_ALIASES],
        *[F.col(role).isNotNull().alias(f"has_{role}") for role in DATA_ALIASES],
    )


def invoice_lines(rows: DataFrame) -> DataFrame:
    """IMEI sheet lines (row_no >= 1) with cells picked by exact trimmed header; missing cells NULL."""
    headers = sheet_rows(rows, "IMEI").where(F.col("row_no") == 0).dropDuplicates(["batch_id"])
    pos = headers.select(
        "batch_id",
        *[
            F.array_position(F.transform("cells", lambda x: strip_ws(x)), F.lit(h)).alias(f"{name}_idx")
            for name, h in INVOICE_COLUMNS.items()
        ],
    )
    lines = sheet_rows(rows, "IMEI").where(F.col("row_no") >= 1).dropDuplicates(["batch_id", "row_no"])
    lines = lines.join(pos, "batch_id")
    return lines.select(
        "batch_id",
        "row_no",
        *[
            F.when(F.col(f"{name}_idx") > 0, F.try_element_at("cells", F.col(f"{name}_idx").cast("int"))).alias(name)
            for name in INVOICE_COLUMNS
        ],
    )


def serial_requests(rows: DataFrame) -> DataFrame:
    """Every non-blank serial cell of invoice sheets, trimmed: (batch_id, row_no, serial)."""
    lines = invoice_lines(rows)
    return lines.select("batch_id", "row_no", strip_ws("serial").alias("serial")).where(
        F.col("serial").isNotNull() & (F.col("serial") != "")
    )


def grid_rows(rows: DataFrame) -> DataFrame:
    """PROMO sheet rows from row_no 2 with cells A-K by position, '' as NULL, blank rows dropped."""
    body = sheet_rows(rows, "PROMO").where(F.col("row_no") >= 2).dropDuplicates(["batch_id", "sheet", "row_no"])
    named = [F.nullif(cell(F.col("cells"), F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(GRID_COLUMNS)]
    span = F.slice(F.col("cells"), 1, GRID_BLANK_SPAN)
    filled = F.exists(span, lambda x: x.isNotNull() & (x != ""))
    return body.where(filled).select("batch_id", "row_no", *named)


def grid_header_widths(rows: DataFrame) -> DataFrame:
    """Cell count of the second header row of every PROMO sheet."""
    return (
        sheet_rows(rows, "PROMO")
        .where(F.col("row_no") == 1)
        .groupBy("batch_id")
        .agg(F.min(F.size("cells")).alias("header_cells"))
    )


# Equivalent DuckDB SQL over workbook_rows, used by the tests.

_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

REQUESTS_CTE = f"""hdr AS (
  SELECT DISTINCT batch_id, list_position(list_transform(cells, lambda x: {_TRIM.format('x')}), 'EIN') AS p
  FROM workbook_rows WHERE sheet = 'IMEI' AND row_no = 0),
lines AS (SELECT DISTINCT batch_id, row_no, cells FROM workbook_rows WHERE sheet = 'IMEI' AND row_no >= 1),
req AS (
  SELECT l.batch_id, l.row_no, {_TRIM.format('l.cells[h.p]')} AS serial
  FROM lines l JOIN hdr h USING (batch_id) WHERE h.p > 0 AND h.p <= len(l.cells)),
requests AS (SELECT * FROM req WHERE serial IS NOT NULL AND serial <> '')"""

MISSING_SERIALS_SQL = f"""WITH {REQUESTS_CTE}
SELECT batch_id, row_no, serial FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM receipts x WHERE x.serial = r.serial)
  AND NOT EXISTS (SELECT 1 FROM unit_sales s WHERE s.serial = r.serial)"""

SEARCH_COVERAGE_SQL = f"""WITH {REQUESTS_CTE},
d AS (SELECT DISTINCT serial FROM requests),
f AS (SELECT serial,
        EXISTS (SELECT 1 FROM receipts x WHERE x.serial = d.serial) AS r,
        EXISTS (SELECT 1 FROM unit_sales s WHERE s.serial = d.serial) AS s
      FROM d)
SELECT count(*) AS searched, count(*) FILTER (WHERE r) AS in_receipts, count(*) FILTER (WHERE s) AS in_sales,
       count(*) FILTER (WHERE NOT r AND NOT s) AS not_found FROM f"""

SERIAL_SEARCH_SQL = f"""WITH {REQUESTS_CTE},
d AS (SELECT DISTINCT serial FROM requests)
SELECT x.serial, 'receipts' AS source, x.sku, x.week_no, x.purchase_date AS date FROM receipts x JOIN d USING (serial)
UNION ALL
SELECT s.serial, s.feed AS source, s.sku, s.week_no, s.sale_date AS date FROM unit_sales s JOIN d USING (serial)"""

_ALIASES = ", ".join(
    f"('{role}', {prio}, '{alias}')" for role, aliases in DATA_ALIASES.items() for prio, alias in enumerate(aliases)
)

RESOLVE_COLUMNS_CTE = f"""dh AS (SELECT DISTINCT batch_id, cells FROM workbook_rows WHERE sheet = 'DATA' AND row_no = 0),
hc AS (SELECT batch_id, generate_subscripts(cells, 1) - 1 AS position, coalesce(unnest(cells), '') AS header FROM dh),
aliases(role, priority, alias) AS (VALUES {_ALIASES}),
hits AS (
  SELECT hc.batch_id, a.role, hc.position, hc.header,
         row_number() OVER (PARTITION BY hc.batch_id, a.role ORDER BY a.priority, hc.position) AS rn
  FROM hc JOIN aliases a ON contains(upper(hc.header), upper(a.alias))),
resolved AS (SELECT batch_id, role, CAST(position AS INTEGER) AS position, header FROM hits WHERE rn = 1)"""

RESOLVE_COLUMNS_SQL = f"""WITH {RESOLVE_COLUMNS_CTE}
SELECT batch_id, role, position, header FROM resolved"""

PO_ENRICH_SQL = f"""WITH {RESOLVE_COLUMNS_CTE},
d AS (SELECT DISTINCT batch_id, row_no, cells FROM workbook_rows WHERE sheet = 'DATA' AND row_no >= 1),
pos AS (
  SELECT batch_id, max(position) FILTER (WHERE role = 'delivery') AS dp, max(position) FILTER (WHERE role = 'po') AS pp
  FROM resolved GROUP BY batch_id),
pairs AS (
  SELECT d.batch_id, d.row_no, {_TRIM.format('d.cells[pos.dp + 1]')} AS delivery_no, {_TRIM.format('d.cells[pos.pp + 1]')} AS po_no
  FROM d JOIN pos USING (batch_id) WHERE pos.dp IS NOT NULL AND pos.pp IS NOT NULL)
SELECT batch_id, delivery_no, arg_max(po_no, row_no) AS po_no FROM pairs
WHERE delivery_no IS NOT NULL AND delivery_no <> '' AND po_no IS NOT NULL AND po_no <> ''
GROUP BY batch_id, delivery_no"""


def _sheet_date_sql(t: str) -> str:
    """DuckDB form of a data-sheet date cell as 'YYYY-MM-DD' (dates and day numbers), else the text."""
    d = (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{1,7}}') AND TRY_CAST({t} AS INTEGER) >= 61 THEN DATE '1899-12-30' + TRY_CAST({t} AS INTEGER) END"
    )
    return f"coalesce(strftime({d}, '%Y-%m-%d'), {t})"


_ENRICH_CTE = """enrich_pos AS (
  SELECT batch_id, max(position) FILTER (WHERE role = 'delivery') AS dp, max(position) FILTER (WHERE role = 'po') AS pp
  FROM resolved GROUP BY batch_id),
enrich_pairs AS (
  SELECT d.batch_id, d.row_no, {dl} AS delivery_no, {pl} AS po_no
  FROM drows d JOIN enrich_pos p USING (batch_id) WHERE p.dp IS NOT NULL AND p.pp IS NOT NULL),
enrich AS (
  SELECT batch_id, delivery_no, arg_max(po_no, row_no) AS po_no FROM enrich_pairs
  WHERE delivery_no IS NOT NULL AND delivery_no <> '' AND po_no IS NOT NULL AND po_no <> ''
  GROUP BY batch_id, delivery_no),""".format(dl=_TRIM.format("d.cells[p.dp + 1]"), pl=_TRIM.format("d.cells[p.pp + 1]"))

INTAKE_CTE = f"""{RESOLVE_COLUMNS_CTE},
dpos AS (
  SELECT batch_id, max(position) FILTER (WHERE role = 'week') AS wp, max(position) FILTER (WHERE role = 'date') AS tp
  FROM resolved GROUP BY batch_id),
drows AS (SELECT DISTINCT batch_id, row_no, cells FROM workbook_rows WHERE sheet = 'DATA' AND row_no >= 1),
dcells AS (
  SELECT d.batch_id, d.row_no, {_TRIM.format('d.cells[p.wp + 1]')} AS wk, {_TRIM.format('d.cells[p.tp + 1]')} AS dt
  FROM drows d JOIN dpos p USING (batch_id)),
hdr AS (
  SELECT s.batch_id,
    arg_max(c.wk, (TRY_CAST(substr(c.wk, 2, 4) AS BIGINT) * 100 + TRY_CAST(regexp_extract(c.wk, '^Y\\d{{4}}W(\\d+)', 1) AS BIGINT), -c.row_no))
      FILTER (WHERE regexp_matches(c.wk, '^Y\\d{{4}}W\\d+')) AS week_no,
    arg_min({_sheet_date_sql('c.dt')}, c.row_no) FILTER (WHERE c.dt IS NOT NULL AND c.dt <> '') AS purchase_date
  FROM (SELECT DISTINCT batch_id FROM workbook_rows WHERE sheet = 'DATA') s LEFT JOIN dcells c USING (batch_id)
  GROUP BY s.batch_id),
ih AS (SELECT DISTINCT batch_id, list_transform(cells, lambda x: {_TRIM.format('x')}) AS h
       FROM workbook_rows WHERE sheet = 'IMEI' AND row_no = 0),
il AS (SELECT DISTINCT batch_id, row_no, cells FROM workbook_rows WHERE sheet = 'IMEI' AND row_no >= 1),
lines AS (
  SELECT l.batch_id, l.row_no,
    l.cells[list_position(h, 'SO_NO')] AS so_no, l.cells[list_position(h, 'BILLING_NO')] AS billing_no,
    l.cells[list_position(h, 'MATL')] AS sku, {_TRIM.format("l.cells[list_position(h, 'EIN')]")} AS serial,
    l.cells[list_position(h, 'DUAL_IMEI_NO')] AS serial2, {_TRIM.format("l.cells[list_position(h, 'SELA_DO')]")} AS delivery
  FROM il l JOIN ih USING (batch_id)),
{_ENRICH_CTE}
staged AS (
  SELECT l.batch_id, l.row_no, l.so_no, l.billing_no, l.sku, l.serial, l.serial2, e.po_no,
         coalesce(h.week_no, '') AS week_no, coalesce(h.purchase_date, '') AS purchase_date
  FROM lines l LEFT JOIN enrich e ON e.batch_id = l.batch_id AND e.delivery_no = l.delivery
  LEFT JOIN hdr h ON h.batch_id = l.batch_id),
known AS (SELECT serial, count(*) AS n FROM (SELECT serial FROM registry UNION ALL SELECT serial FROM receipts) GROUP BY serial),
checked AS (
  SELECT s.*, CASE WHEN s.serial IS NULL OR s.serial = '' THEN 0 ELSE coalesce(k.n, 0) END AS known_rows,
    row_number() OVER (PARTITION BY s.batch_id, s.serial ORDER BY s.row_no) AS occurrence
  FROM staged s LEFT JOIN known k ON k.serial = s.serial),
status AS (
  SELECT *, CASE WHEN known_rows > 0 THEN 'DUPLICATE'
                 WHEN serial IS NOT NULL AND serial <> '' AND occurrence > 1 THEN 'REPEAT' ELSE 'NEW' END AS status
  FROM checked)"""


BATCH_HEADER_SQL = f"WITH {INTAKE_CTE}\nSELECT batch_id, week_no, purchase_date FROM hdr"
CONFORM_INVOICE_SQL = (
    f"WITH {INTAKE_CTE}\nSELECT batch_id, row_no, so_no, billing_no, sku, serial, serial2, po_no, week_no, purchase_date FROM staged"
)
DUPLICATE_CHECK_SQL = f"WITH {INTAKE_CTE}\nSELECT batch_id, row_no, serial, known_rows, status FROM status"
INSERT_NEW_RECEIPTS_SQL = f"""WITH {INTAKE_CTE}
SELECT batch_id, row_no, so_no, billing_no, sku, serial, serial2, po_no, week_no, purchase_date FROM status
WHERE status = 'NEW' AND batch_id NOT IN (SELECT batch_id FROM status WHERE status = 'DUPLICATE')"""
INGEST_METRICS_SQL = f"""WITH {INTAKE_CTE}
SELECT b.batch_id, count(s.row_no) AS lines, count(s.po_no) AS with_po, count(s.row_no) - count(s.po_no) AS without_po
FROM (SELECT DISTINCT batch_id FROM workbook_rows WHERE sheet = 'IMEI') b LEFT JOIN staged s USING (batch_id)
GROUP BY b.batch_id"""

SHEET_DATES_SQL = f"""WITH {RESOLVE_COLUMNS_CTE},
dp AS (SELECT batch_id, max(position) FILTER (WHERE role = 'date') AS tp FROM resolved GROUP BY batch_id),
d AS (SELECT DISTINCT batch_id, row_no, cells FROM workbook_rows WHERE sheet = 'DATA' AND row_no >= 1),
c AS (SELECT d.batch_id, d.row_no, d.cells[dp.tp + 1] AS raw FROM d JOIN dp USING (batch_id) WHERE dp.tp IS NOT NULL)
SELECT batch_id, row_no, raw, {_sheet_date_sql(_TRIM.format('raw'))} AS value FROM c
WHERE raw IS NOT NULL AND {_TRIM.format('raw')} <> ''"""
