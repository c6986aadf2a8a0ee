"""Whole-table cleansing: every distinct raw text of a column to its normalised form.

Each job reduces to distinct values first (one shuffle, combined map-side), then
applies native column expressions, so the work is proportional to the number
of distinct texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ISO_DATE, ISO_TIME, MDY4, iso_date, ledger_date, normalized_date
from ..functions.numbers import amount_key, cell_norm, number, opening_qty
from ..functions.text import strip_ws
from ..functions.weeks import is_real_week, week_key, week_label, week_monday
from .catalog import code_map, map_codes
from .sales import is_sale


def distinct_values(*cols) -> DataFrame:
    """Union of several (DataFrame, column) pairs as one distinct ``raw`` column, NULL excluded."""
    out = None
    for df, c in cols:
        part = df.select(F.col(c).alias("raw")).where(F.col("raw").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def normalize_dates(receipts: DataFrame, promotions: DataFrame) -> DataFrame:
    vals = distinct_values((receipts, "purchase_date"), (promotions, "start_date"), (promotions, "end_date"))
    key, date = normalized_date(F.col("raw"))
    return vals.select("raw", key.alias("key"), date.alias("date"))


def normalize_amounts(promotions: DataFrame) -> DataFrame:
    vals = distinct_values(*[(promotions, c) for c in ("per_unit", "total_value", "claimed_value", "remaining_value")])
    key, amt = amount_key(F.col("raw"))
    return vals.select("raw", key.alias("key"), amt.alias("amount"))


def coerce_numbers(promotions: DataFrame) -> DataFrame:
    vals = distinct_values(*[(promotions, c) for c in ("qty", "per_unit", "claimed_qty", "remaining_qty")])
    return vals.select("raw", number(F.col("raw")).alias("value"))


def normalize_cells(cell_overrides: DataFrame) -> DataFrame:
    vals = cell_overrides.select(F.col("override_value").alias("raw")).distinct()
    return vals.select("raw", cell_norm(F.col("raw")).alias("norm"))


def flatten_opening(opening: DataFrame) -> DataFrame:
    vals = distinct_values((opening, "qty"))
    return vals.select("raw", opening_qty(F.col("raw")).alias("qty"))


def label_weeks(unit_sales: DataFrame) -> DataFrame:
    vals = unit_sales.select(F.col("sale_date")).where(F.col("sale_date").isNotNull()).distinct()
    d = iso_date(strip_ws("sale_date"))
    out = vals.select("sale_date", d.alias("date")).where(F.col("date").isNotNull())
    out = out.withColumn("week_no", week_label("date"))
    return out.withColumn("week_key", week_key("week_no"))


def week_ranges(receipts: DataFrame, n: int = 4) -> DataFrame:
    """For every real report week, itself and the n-1 weeks before it (ISO, week 53 included)."""
    weeks = receipts.select("week_no").distinct().where(is_real_week("week_no"))
    out = weeks.select("week_no", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("offset"))
    prior = week_label(F.date_sub(week_monday("week_no"), F.col("offset") * 7))
    return out.select("week_no", F.col("offset").cast("int").alias("offset"), prior.alias("prior_week"))


def report_weeks(receipts: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Distinct week labels of the ledger and the primary sales feed, newest first (rank over distinct weeks)."""
    from pyspark.sql import Window

    weeks = (
        receipts.select("week_no")
        .unionByName(unit_sales.where(F.col("feed") == "sales").select("week_no"))
        .where(F.col("week_no").isNotNull())
        .distinct()
        .withColumn("week_key", week_key("week_no"))
    )
    w = Window.orderBy(F.desc("week_key"), F.desc("week_no"))
    return weeks.withColumn("rank", F.row_number().over(w).cast("int"))


def date_format_class(c) -> F.Column:
    s = strip_ws(c)
    from ..functions.dates import iso_time_date, mdy4_date

    return (
        F.when(F.col(c).isNull() | (s == ""), "BLANK")
        .when(s.rlike(ISO_DATE) & iso_date(s).isNotNull(), "ISO")
        .when(s.rlike(MDY4) & mdy4_date(s).isNotNull(), "MDY")
        .when(s.rlike(ISO_TIME) & iso_time_date(s).isNotNull(), "ISO_TIME")
        .when(s.rlike(r"^\d{1,6}$"), "EXCEL")
        .otherwise("OTHER")
    )


def date_quality_profile(receipts: DataFrame, unit_sales: DataFrame) -> DataFrame:
    """Rows per source and date layout, with the share of the source's rows."""
    from pyspark.sql import Window

    rec = receipts.select(F.lit("receipts").alias("source"), date_format_class("purchase_date").alias("format"))
    sal = unit_sales.select(F.col("feed").alias("source"), date_format_class("sale_date").alias("format"))
    counts = rec.unionByName(sal).groupBy("source", "format").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("rows") / total)


def daily_movement_report(receipts, unit_sales, models, start, end) -> DataFrame:
    """Daily purchases (rows) and first-day sales (distinct serials) per model over a date range."""
    cmap = code_map(models)
    unmapped = F.lit("(unmapped)")
    rd = ledger_date("purchase_date")
    rec = receipts.select("sku", rd.alias("day")).where(F.col("day").between(F.lit(start), F.lit(end)))
    rec = rec.groupBy("day", "sku").agg(F.count(F.lit(1)).alias("n"))
    rec = map_codes(rec, "sku", cmap).withColumn("model", F.coalesce("model", unmapped))
    purchased = rec.groupBy("day", "model").agg(F.sum("n").cast("bigint").alias("purchased"))
    sd = iso_date(strip_ws("sale_date"))
    sales = unit_sales.where(is_sale() & F.col("serial").isNotNull()).select("serial", "sku", sd.alias("day"))
    sales = sales.where(F.col("day").between(F.lit(start), F.lit(end)))
    first_day = sales.groupBy("serial").agg(F.min("day").alias("day"))
    on_first = sales.join(first_day, ["serial", "day"])
    on_first = map_codes(on_first, "sku", cmap).withColumn("model", F.coalesce("model", unmapped))
    sold = on_first.groupBy("day", "model").agg(F.count_distinct("serial").alias("sold"))
    j = purchased.join(sold, ["day", "model"], "full")
    out = j.select(
        "day", "model", F.coalesce("purchased", F.lit(0)).cast("bigint").alias("purchased"),
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
    )
    return out.where((F.col("purchased") > 0) | (F.col("sold") > 0))



# Equivalent DuckDB SQL for week labels, used by the tests.

_KEY_SQL = (
    "CASE WHEN regexp_full_match(week_no, 'Y\\d{4}W\\d+') THEN "
    "CAST(regexp_extract(week_no, '^Y(\\d{4})W(\\d+)$', 1) AS INTEGER) * 100 + "
    "CAST(regexp_extract(week_no, '^Y(\\d{4})W(\\d+)$', 2) AS INTEGER) ELSE 0 END"
)

REPORT_WEEKS_SQL = f"""WITH w AS (
  SELECT week_no FROM receipts WHERE week_no IS NOT NULL
  UNION SELECT week_no FROM unit_sales WHERE feed = 'sales' AND week_no IS NOT NULL)
SELECT week_no, {_KEY_SQL} AS week_key,
       CAST(row_number() OVER (ORDER BY {_KEY_SQL} DESC, week_no DESC) AS INTEGER) AS rank
FROM w"""

LABEL_WEEKS_SQL = """WITH d AS (
  SELECT DISTINCT sale_date, regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g') AS t FROM unit_sales WHERE sale_date IS NOT NULL),
p AS (SELECT sale_date, CAST(try_strptime(t, '%Y-%m-%d') AS DATE) AS date FROM d WHERE regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}'))
SELECT sale_date, date, strftime(date, 'Y%GW%V') AS week_no,
       CAST(strftime(date, '%G') AS INTEGER) * 100 + CAST(strftime(date, '%V') AS INTEGER) AS week_key
FROM p WHERE date IS NOT NULL"""

WEEK_RANGES_SQL = """WITH w AS (
  SELECT DISTINCT week_no FROM receipts WHERE regexp_full_match(week_no, 'Y\\d{4}W\\d{2}')),
m AS (
  SELECT week_no, CAST(date_trunc('week', make_date(CAST(substr(week_no, 2, 4) AS INTEGER), 1, 4))
           + INTERVAL 7 DAY * (CAST(substr(week_no, 7, 2) AS INTEGER) - 1) AS DATE) AS monday
  FROM w WHERE CAST(substr(week_no, 7, 2) AS INTEGER) BETWEEN 1 AND 53),
real AS (SELECT * FROM m WHERE strftime(monday, 'Y%GW%V') = week_no)
SELECT week_no, CAST(o AS INTEGER) AS "offset", strftime(monday - INTERVAL 7 DAY * o, 'Y%GW%V') AS prior_week
FROM real, range(0, 4) t(o)"""

_FORMAT_SQL = """CASE WHEN v IS NULL OR t = '' THEN 'BLANK'
  WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL THEN 'ISO'
  WHEN regexp_full_match(t, '\\d{1,2}/\\d{1,2}/\\d{4}') AND try_strptime(t, '%m/%d/%Y') IS NOT NULL THEN 'MDY'
  WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'ISO_TIME'
  WHEN regexp_full_match(t, '\\d{1,6}') THEN 'EXCEL' ELSE 'OTHER' END"""

DATE_QUALITY_PROFILE_SQL = f"""WITH v AS (
  SELECT 'receipts' AS source, purchase_date AS v FROM receipts
  UNION ALL SELECT feed AS source, sale_date AS v FROM unit_sales),
t AS (SELECT source, v, regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS t FROM v),
c AS (SELECT source, {_FORMAT_SQL} AS format FROM t),
n AS (SELECT source, format, count(*) AS rows FROM c GROUP BY source, format)
SELECT source, format, rows, rows / sum(rows) OVER (PARTITION BY source) AS share FROM n"""

COERCE_NUMBERS_SQL = """WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT qty AS raw FROM promotions UNION ALL SELECT per_unit FROM promotions
    UNION ALL SELECT claimed_qty FROM promotions UNION ALL SELECT remaining_qty FROM promotions)
  WHERE raw IS NOT NULL),
t AS (SELECT raw, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS t FROM v)
SELECT raw,
  CASE WHEN lower(t) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
       WHEN lower(t) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
       WHEN regexp_full_match(t, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(t AS DOUBLE) END AS value
FROM t"""

NORMALIZE_AMOUNTS_SQL = """WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT per_unit AS raw FROM promotions UNION ALL SELECT total_value FROM promotions
    UNION ALL SELECT claimed_value FROM promotions UNION ALL SELECT remaining_value FROM promotions)
  WHERE raw IS NOT NULL),
t AS (SELECT raw, regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '[$,]', '', 'g') AS s FROM v),
d AS (SELECT raw, s, CASE WHEN regexp_full_match(s, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST(s AS DECIMAL(38,10)) END AS d FROM t),
c AS (SELECT raw, s, d, CAST(d AS VARCHAR) AS plain FROM d)
SELECT raw,
  CASE WHEN s = '' THEN ''
       WHEN d IS NOT NULL THEN CASE WHEN NOT contains(plain, '.') THEN plain || '.0'
                                    WHEN ends_with(rtrim(plain, '0'), '.') THEN rtrim(plain, '0') || '0'
                                    ELSE rtrim(plain, '0') END
       ELSE s END AS key,
  CAST(d AS DECIMAL(18,4)) AS amount
FROM c"""
