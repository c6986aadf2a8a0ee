"""Promotion claims checked against the units behind them.

Sales and receipts are first reduced to how many units share the same codes and days.
Those counts, not the units, meet the promotions. Sales periods meet them by code and week, so
that a code that runs in many promotions is compared only with those of the week. Stock is
added up by code and day, and each price protection looks up one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import normalized_date
from ..functions.text import code_key
from .catalog import FAMILY_CODE
from .promo_feed import family_members_of
from .promotions import SUM_MONEY, parsed_promotions
from .sales import is_sale, sale_day
from .stock import attach_scalar


def covered_codes(codes: DataFrame, models: DataFrame) -> DataFrame:
    """(code, covered): the code itself, or the members of a family code."""
    codes = codes.select("code").distinct()
    members = family_members_of(codes, models).select(F.col("family_code").alias("code"), F.col("member_sku").alias("covered"))
    return codes.where(~F.col("code").rlike(FAMILY_CODE)).select("code", F.col("code").alias("covered")).unionByName(members)


def with_accounting_codes(covered: DataFrame, models: DataFrame) -> DataFrame:
    """Covered vendor codes and every accounting code that the catalogue lists beside them."""
    pairs = models.select(code_key("vendor_sku").alias("covered"), code_key("erp_sku").alias("erp")).where("erp is not null").distinct()
    return covered.unionByName(covered.join(pairs, "covered").select("code", F.col("erp").alias("covered"))).distinct()


def newest_rows(rows: DataFrame, keys: list[str], needed: list[str]) -> DataFrame:
    """The row with the highest number for each key, where it has all the needed values."""
    newest = rows.where(" and ".join(f"{k} is not null" for k in keys)).groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "row_no").alias("p"))
    return newest.select(*keys, "p.*").where(" and ".join(f"{c} is not null" for c in needed))


def sold_by_day(unit_sales: DataFrame) -> DataFrame:
    """(codes, day, units): units first sold on a day, by the codes under which they were sold that day."""
    rows = unit_sales.where(is_sale() & F.col("serial").isNotNull()).select("serial", sale_day().alias("day"), code_key("sku").alias("code")).where("day is not null").distinct()
    first = F.min("day").over(Window.partitionBy("serial"))  # distinct rows: a unit has few, however often they repeat
    units = rows.withColumn("first", first).where("day = first").groupBy("serial", "day").agg(F.sort_array(F.collect_set("code")).alias("codes"))
    return units.groupBy("codes", "day").agg(F.count("*").alias("units"))


def weeks_of(start: Column, end: Column) -> Column:
    """Numbers of the weeks that a period touches."""
    return F.sequence(F.floor(F.unix_date(start) / 7), F.floor(F.unix_date(end) / 7))


def promo_claims(promotions: DataFrame, unit_sales: DataFrame, models: DataFrame) -> DataFrame:
    """Units sold in each promotion's period, what they allow to claim, and what is left open.

    A unit is sold once, on its earliest day, and counts for every promotion that covers it then.
    """
    rows = parsed_promotions(promotions).where(~F.col("is_pp")).select("market", "promo_no", "code", "row_no", "start_date", "end_date", "qty", "per_unit", "claimed_qty")
    keys = ["market", "promo_no", "code"]
    promos = newest_rows(rows, keys, ["start_date", "end_date", "qty"])
    sold = sold_by_day(unit_sales)
    covered = with_accounting_codes(covered_codes(promos, models), models)

    # Periods may be open-ended; beyond the days with sales there is nothing to count.
    span = attach_scalar(promos, sold.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    period = span.select(*keys, "start_date", "end_date", F.greatest("start_date", "first_day").alias("a"), F.least("end_date", "last_day").alias("b")).where("first_day is not null and a <= b")
    by_week = period.select(*keys, "start_date", "end_date", F.explode(weeks_of(F.col("a"), F.col("b"))).alias("week")).join(covered, "code")
    by_code = sold.select("codes", "day", "units", F.floor(F.unix_date("day") / 7).alias("week"), F.explode("codes").alias("covered"))
    met = by_week.join(by_code, ["covered", "week"]).where("day between start_date and end_date")
    once = met.groupBy(*keys, "codes", "day").agg(F.first("units").alias("units"))  # a unit may have been sold under two covered codes
    counts = once.groupBy(*keys).agg(F.sum("units").alias("sold"))

    sold_n = F.coalesce("sold", F.lit(0))
    claimable = F.least(sold_n, F.col("qty"))
    return promos.join(counts, keys, "left").select(
        *keys, "start_date", "end_date", "qty", sold_n.alias("sold"), claimable.alias("claimable_qty"),
        (claimable * F.col("per_unit")).cast(SUM_MONEY).alias("claimable_value"), "claimed_qty",
        (claimable - F.coalesce("claimed_qty", F.lit(0))).alias("open_qty"),
    )


def stock_changes(receipts: DataFrame, unit_sales: DataFrame, codes: DataFrame) -> DataFrame:
    """(covered, earlier, day, in_stock, undated): how the stock received under each covered code changes by day.

    A unit comes in on its first day under a code and leaves on its first day of sale. One that
    was sold on no known day counts as undated instead. ``earlier`` names the other covered
    codes under which the same units had come in before.
    """
    received_on = normalized_date("purchase_date")[1]
    rows = receipts.select("serial", code_key("sku").alias("covered"), "purchase_date").join(codes.select("covered").distinct(), "covered", "left_semi")
    first = rows.groupBy("serial", "covered").agg(F.min(received_on).alias("day")).where("day is not null")
    got = first.groupBy("serial").agg(F.sort_array(F.collect_list(F.struct("day", "covered"))).alias("got"))
    sold = unit_sales.where(is_sale()).groupBy("serial").agg(F.min(sale_day()).alias("sold_on"), F.lit(True).alias("is_sold"))
    units = got.join(sold, "serial", "left").select("got", "sold_on", F.coalesce("is_sold", F.lit(False)).alias("is_sold"), F.posexplode("got").alias("place", "own"))

    def change(day: Column, in_stock: Column, undated: Column) -> Column:
        return F.struct(day.alias("day"), in_stock.cast("bigint").alias("in_stock"), undated.cast("bigint").alias("undated"))

    undated = F.col("is_sold") & F.col("sold_on").isNull()
    comes = change(F.col("own.day"), ~undated, undated)
    leaves = change(F.greatest("own.day", "sold_on"), F.lit(-1), F.lit(0))
    changes = F.when(F.col("sold_on").isNull(), F.array(comes)).otherwise(F.array(comes, leaves))
    earlier = F.sort_array(F.transform(F.slice("got", 1, F.col("place")), lambda g: g.covered))
    return units.select("own.covered", earlier.alias("earlier"), F.inline(changes)).groupBy("covered", "earlier", "day").agg(F.sum("in_stock").alias("in_stock"), F.sum("undated").alias("undated"))


def protected_stock(promotions: DataFrame, receipts: DataFrame, unit_sales: DataFrame, models: DataFrame) -> DataFrame:
    """Units in stock when each price protection began, beside the quantity that may be claimed.

    The stock of a code is added up day by day once, however many protections ask for it.
    """
    keys = ["promo_no", "code"]
    rows = parsed_promotions(promotions).where("is_pp").select(*keys, "row_no", "start_date", "qty")
    protected = newest_rows(rows, keys, ["start_date", "qty"])
    covered = covered_codes(protected, models)
    changes = stock_changes(receipts, unit_sales, covered).join(covered, "covered")

    # A unit received under several members of a family comes in once, with the first of them.
    others = covered.select(F.col("code").alias("family"), F.col("covered").alias("member"))
    came_before = (F.when(F.size("earlier") > 0, F.col("code")) == F.col("family")) & F.array_contains("earlier", F.col("member"))
    once = changes.join(others, came_before, "left_anti").select("code", "day", "in_stock", "undated")

    asked = protected.select("code", F.col("start_date").alias("day"), F.lit(0).alias("in_stock"), F.lit(0).alias("undated")).distinct()
    days = once.unionByName(asked).groupBy("code", "day").agg(F.sum("in_stock").alias("in_stock"), F.sum("undated").alias("undated"))
    before = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    stock = days.select("code", F.col("day").alias("start_date"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("in_stock", "undated")])
    return protected.join(stock, ["code", "start_date"]).select(
        *keys, "start_date", F.col("qty").alias("claimable_qty"), "in_stock", "undated", (F.col("qty") - F.col("in_stock")).alias("excess_qty"),
    )


# Equivalent DuckDB SQL, used by the tests.

def _claims_sql() -> dict[str, str]:
    from .catalog import CODE_MAP_SELECT, trim_ws_sql
    from .promo_feed import FAMILY_SQL
    from .promotions import PROMOTIONS_SQL
    from .reconcile import SOLD_UNITS_SQL

    def code(c: str) -> str:
        return f"upper({trim_ws_sql(c)})"

    day = f"CASE WHEN regexp_full_match({trim_ws_sql('sale_date')}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({trim_ws_sql('sale_date')} AS DATE) END"
    text = trim_ws_sql("purchase_date")
    layouts = {
        r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}": "%Y-%m-%d %H:%M:%S", r"\d{1,2}/\d{1,2}/\d{4}": "%m/%d/%Y", r"\d{4}-\d{2}-\d{2}": "%Y-%m-%d",
        r"\d{1,2}/\d{1,2}/\d{2}": "%m/%d/%y", r"\d{1,2}-\d{1,2}-\d{2}": "%m-%d-%y", r"\d{1,2}-\d{1,2}-\d{4}": "%m-%d-%Y",
    }
    bought = "CASE " + " ".join(f"WHEN regexp_full_match({text}, '{shape}') THEN CAST(try_strptime({text}, '{layout}') AS DATE)" for shape, layout in layouts.items()) + " END"
    sales = f"sales AS (SELECT *, {day} AS day, {code('sku')} AS code FROM unit_sales WHERE sku IS NOT NULL AND sku <> 'N/A')"
    covers = f"""fam AS ({FAMILY_SQL['family_members']}),
direct AS (
  SELECT DISTINCT code, code AS covered FROM p WHERE NOT regexp_full_match(code, 'GRP-.+')
  UNION SELECT p.code, fam.member_sku FROM p JOIN fam ON fam.family_code = p.code)"""
    promo_claims = f"""WITH a AS ({PROMOTIONS_SQL['all_promos']}),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market, promo_no, code ORDER BY row_no DESC) AS rn FROM a WHERE NOT is_pp)
  WHERE rn = 1 AND promo_no IS NOT NULL AND code <> '' AND start_date IS NOT NULL AND end_date IS NOT NULL AND qty IS NOT NULL),
{covers},
covers AS (
  SELECT code, covered FROM direct
  UNION SELECT d.code, {code('m.erp_sku')} FROM direct d JOIN model_codes m ON {code('m.vendor_sku')} = d.covered WHERE {code('m.erp_sku')} <> ''),
{sales},
units AS (SELECT serial, day, code FROM sales s WHERE serial IS NOT NULL AND day = (SELECT min(day) FROM sales f WHERE f.serial = s.serial)),
n AS (
  SELECT p.market, p.promo_no, p.code, count(DISTINCT u.serial) AS sold
  FROM p JOIN covers c ON c.code = p.code JOIN units u ON u.code = c.covered AND u.day BETWEEN p.start_date AND p.end_date GROUP BY ALL)
SELECT p.market, p.promo_no, p.code, start_date, end_date, qty, coalesce(sold, 0) AS sold, least(coalesce(sold, 0), qty) AS claimable_qty,
  CAST(least(coalesce(sold, 0), qty) * per_unit AS DECIMAL(28,4)) AS claimable_value, claimed_qty,
  least(coalesce(sold, 0), qty) - coalesce(claimed_qty, 0) AS open_qty
FROM p LEFT JOIN n USING (market, promo_no, code)"""
    protected_stock = f"""WITH a AS ({PROMOTIONS_SQL['all_promos']}),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY promo_no, code ORDER BY row_no DESC) AS rn FROM a WHERE is_pp)
  WHERE rn = 1 AND promo_no IS NOT NULL AND code <> '' AND start_date IS NOT NULL AND qty IS NOT NULL),
{covers},
{sales},
sold AS (SELECT serial, min(day) AS sold_on FROM sales WHERE serial IS NOT NULL GROUP BY serial),
got AS (
  SELECT p.promo_no, p.code, p.start_date, r.serial, min(r.bought) AS bought
  FROM p JOIN direct d ON d.code = p.code JOIN (SELECT serial, {code('sku')} AS sku, {bought} AS bought FROM receipts) r ON r.sku = d.covered GROUP BY ALL),
n AS (
  SELECT promo_no, code, count(*) FILTER (s.serial IS NULL OR sold_on >= start_date) AS in_stock, count(*) FILTER (s.serial IS NOT NULL AND sold_on IS NULL) AS undated
  FROM got g LEFT JOIN sold s ON s.serial = g.serial WHERE bought < start_date GROUP BY ALL)
SELECT promo_no, code, start_date, qty AS claimable_qty, coalesce(in_stock, 0) AS in_stock, coalesce(undated, 0) AS undated, qty - coalesce(in_stock, 0) AS excess_qty
FROM p LEFT JOIN n USING (promo_no, code)"""
    sales_repair = f"""WITH base AS ({SOLD_UNITS_SQL}), c AS ({CODE_MAP_SELECT}),
{sales},
named AS (SELECT s.*, coalesce(c.model, s.code) AS said FROM sales s LEFT JOIN c USING (code)),
u AS (
  SELECT serial, min(day) AS first_day, list_sort(list(DISTINCT week_no) FILTER (feed = 'sales')) AS w1, list_sort(list(DISTINCT week_no) FILTER (feed = 'actual_sales')) AS w2,
    list_sort(list(DISTINCT said) FILTER (feed = 'sales')) AS m1, list_sort(list(DISTINCT said) FILTER (feed = 'actual_sales')) AS m2
  FROM named WHERE serial IS NOT NULL GROUP BY serial),
b AS (SELECT base.serial, c.model, base.week_no, {day} AS own FROM base LEFT JOIN c ON c.code = {code('base.sku')})
SELECT serial, model, coalesce(own, first_day) AS sale_day, CASE WHEN own IS NOT NULL THEN 'OWN' WHEN first_day IS NOT NULL THEN 'RECOVERED' ELSE 'NONE' END AS day_source,
  coalesce(strftime(coalesce(own, first_day), 'Y%GW%V'), week_no) AS week_no,
  coalesce(w1 <> w2, false) AS week_differs, coalesce(m1 <> m2, false) AS model_differs
FROM b JOIN u USING (serial)"""
    return {"promo_claims": promo_claims, "protected_stock": protected_stock, "sales_repair": sales_repair}


CLAIMS_SQL = _claims_sql()
