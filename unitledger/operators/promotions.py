"""Stored promotions of both markets: typed view, representative pick, totals and signals.

RM is the regular market and SM the special market; in RM, type 'P' marks
price protection. New versions of a promotion row are appended beside the old
ones, so totals sum every version of the chosen promotion. Per-model picks are
``min_by`` over a total order inside a grouped aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import promo_date
from ..functions.numbers import amount, whole
from ..functions.text import code_key
from ..functions.weeks import py_trailing
from .catalog import model_spine

SUM_MONEY = "decimal(28,4)"


def parsed_promotions(promotions: DataFrame, *others: str) -> DataFrame:
    """Every promotion row with parsed dates and amounts, its code and price-protection flag, and other columns as they are."""
    is_rm = F.col("market") == "RM"
    return promotions.select(
        "row_no",
        "market",
        "promo_no",
        "title",
        "product",
        code_key("vendor_sku").alias("code"),
        promo_date("start_date").alias("start_date"),
        promo_date("end_date").alias("end_date"),
        promo_date("sent_date").alias("sent_date"),
        whole("qty").alias("qty"),
        whole("claimed_qty").alias("claimed_qty"),
        whole("remaining_qty").alias("remaining_qty"),
        amount("per_unit").alias("per_unit"),
        amount("total_value").alias("total_value"),
        amount("claimed_value").alias("claimed_value"),
        amount("remaining_value").alias("remaining_value"),
        F.when(is_rm, F.col("promo_type")).alias("promo_type"),
        F.coalesce(is_rm & (F.col("promo_type") == "P"), F.lit(False)).alias("is_pp"),
        "start_week",
        "end_week",
        *others,
    )


def typed_promotions(promotions: DataFrame, cmap: DataFrame) -> DataFrame:
    """Every parsed promotion row with the model of its code."""
    return parsed_promotions(promotions).join(cmap, "code", "left")


ALL_PROMOS_COLUMNS = [
    "row_no", "market", "promo_no", "code", "model", "start_date", "end_date", "sent_date", "qty", "claimed_qty",
    "remaining_qty", "per_unit", "total_value", "claimed_value", "remaining_value", "promo_type", "is_pp",
]


def _desc_date(c: str) -> Column:
    return F.struct(F.col(c).isNull(), -F.unix_date(F.col(c)))


def pick_order() -> Column:
    """End date desc, start date desc, promo_no asc, row_no asc, NULLs last."""
    return F.struct(
        _desc_date("end_date"), _desc_date("start_date"), F.col("promo_no").isNull(), F.col("promo_no"), F.col("row_no")
    )


def candidates(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("model").isNotNull() & F.col("code").isNotNull() & ~F.col("is_pp"))


def best_promo(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """(model, market, promo_no, start_date, end_date, per_unit, status) of the representative promotion."""
    picked = candidates(typed).groupBy("model", "market").agg(
        F.min_by(F.struct("promo_no", "start_date", "end_date", "per_unit", "row_no"), pick_order()).alias("b"),
        F.max("end_date").alias("last_end"),
    )
    status = F.when(F.col("last_end") >= F.lit(as_of), "ACTIVE").otherwise("EXPIRED")
    return picked.select(
        "model", "market", "b.promo_no", "b.start_date", "b.end_date", "b.per_unit", status.alias("status"),
        F.col("b.row_no").alias("chosen_row"),
    )


def promo_totals(typed: DataFrame, best: DataFrame) -> DataFrame:
    """Quantities and claims summed over all versions of each chosen promotion (same number and end date)."""
    cand = candidates(typed).alias("c")
    chosen = best.select("model", "market", F.col("promo_no").alias("b_no"), F.col("end_date").alias("b_end")).alias("b")
    cond = (
        (F.col("c.model") == F.col("b.model"))
        & (F.col("c.market") == F.col("b.market"))
        & F.col("c.promo_no").eqNullSafe(F.col("b.b_no"))
        & (F.col("c.end_date") == F.col("b.b_end"))
    )
    j = chosen.join(cand, cond, "left")
    sums = j.groupBy(F.col("b.model").alias("model"), F.col("b.market").alias("market")).agg(
        F.coalesce(F.sum("c.qty"), F.lit(0)).cast("bigint").alias("qty_on_promotion"),
        F.coalesce(F.sum("c.remaining_qty"), F.lit(0)).cast("bigint").alias("remaining_qty"),
        F.coalesce(F.sum("c.claimed_qty"), F.lit(0)).cast("bigint").alias("claimed_qty"),
        F.coalesce(F.sum("c.claimed_value"), F.lit(0)).cast(SUM_MONEY).alias("claimed_value"),
    )
    return sums


def price_protection(typed: DataFrame) -> DataFrame:
    """Latest-ending price-protection row per model, values of that row alone."""
    pp = typed.where(F.col("is_pp") & F.col("model").isNotNull())
    picked = pp.groupBy("model").agg(
        F.min_by(
            F.struct("promo_no", "start_date", "end_date", "qty", "total_value", "claimed_qty", "claimed_value"),
            pick_order(),
        ).alias("p")
    )
    return picked.select(
        "model",
        "p.promo_no",
        F.col("p.start_date").alias("pp_start"),
        F.col("p.end_date").alias("pp_end"),
        F.col("p.qty").alias("pp_claimable_qty"),
        F.col("p.total_value").alias("pp_total_value"),
        F.col("p.claimed_qty").alias("pp_claimed_qty"),
        F.col("p.claimed_value").alias("pp_claimed_value"),
    )


def status_of(end: Column, as_of: dt.date) -> Column:
    return F.when(end.isNull(), "UNKNOWN").when(end >= F.lit(as_of), "ACTIVE").otherwise("EXPIRED")


def promo_detail(typed: DataFrame, as_of: dt.date) -> DataFrame:
    rows = typed.where(F.col("promo_no").isNotNull())
    return rows.select(
        "row_no", "market", "promo_no",
        F.coalesce("model", "title").alias("name"),
        "start_date", "end_date",
        status_of(F.col("end_date"), as_of).alias("status"),
        F.datediff(F.col("end_date"), F.lit(as_of)).cast("int").alias("days_left"),
        "qty", "per_unit", "total_value", "remaining_qty",
    )


def promo_list(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """One line per promotion and market: span, status of its most current row, SKUs and sums."""
    rows = typed.where(F.col("promo_no").isNotNull()).withColumn("status", status_of(F.col("end_date"), as_of))
    rank = F.when(F.col("status") == "ACTIVE", 0).when(F.col("status") == "UNKNOWN", 1).otherwise(2)
    order = F.struct(rank, _desc_date("end_date"), F.col("row_no"))
    out = rows.groupBy("promo_no", "market").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.min_by(F.struct("status", F.datediff(F.col("end_date"), F.lit(as_of)).cast("int").alias("d")), order).alias("s"),
        F.count_distinct("code").alias("skus"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast(SUM_MONEY).alias("total_value"),
        F.coalesce(F.sum("claimed_value"), F.lit(0)).cast(SUM_MONEY).alias("claimed_value"),
        F.coalesce(F.sum("remaining_value"), F.lit(0)).cast(SUM_MONEY).alias("remaining_value"),
    )
    return out.select(
        "promo_no", "market", "start_date", "end_date", F.col("s.status").alias("status"),
        F.col("s.d").alias("days_left"), "skus", "qty", "total_value", "claimed_value", "remaining_value",
    )


def filter_rows(df: DataFrame, pattern: str, columns: list[str]) -> DataFrame:
    """Rows where any of the columns matches a regular expression anywhere, ignoring case; NULL never matches."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).rlike("(?i)" + pattern), F.lit(False))
    return df.where(cond)


def filter_report(promo_list_df: DataFrame, pattern: str) -> DataFrame:
    """Promotion list rows whose number matches the pattern."""
    return filter_rows(promo_list_df, pattern, ["promo_no"]).select("promo_no", "market", "status", "end_date")


def split_promo_types(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(price protection rows, sell-through rows): RM type 'P' is price protection; anything else,
    NULL type included, is sell-through."""
    return typed.where(F.col("is_pp")), typed.where(~F.col("is_pp"))


def promo_order(df: DataFrame) -> DataFrame:
    """ACTIVE first, then UNKNOWN, then EXPIRED; later end dates first within each."""
    rank = F.when(F.col("status") == "ACTIVE", 0).when(F.col("status") == "UNKNOWN", 1).otherwise(2)
    return df.orderBy(rank, F.col("end_date").desc_nulls_last(), F.col("promo_no"))


def model_prefix_col(col: str = "model") -> Column:
    return F.lower(F.substring(F.col(col), 1, 6))


def _substrings(col: str, max_len: int = 6) -> Column:
    """All substrings of length 1..max_len of a lower-cased text (for 'contains' equi-joins)."""
    low = F.lower(F.col(col))
    starts = F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1)))
    lens = F.sequence(F.lit(1), F.lit(max_len))
    return F.array_distinct(
        F.flatten(F.transform(starts, lambda i: F.transform(lens, lambda n: F.substring(low, i, n))))
    )


def bundle_matches(models: DataFrame, bundles: DataFrame) -> DataFrame:
    """(model, role, bundle row) for every bundle whose master or child contains the model's first 6 characters.

    'Contains' becomes an equi-join on the bundle's substrings of up to 6 characters.
    """
    spine = model_spine(models).withColumn("p", model_prefix_col())
    roles = []
    for role, col in (("MASTER", "master_model"), ("CHILD", "child_model")):
        subs = bundles.select(F.explode(_substrings(col)).alias("p"), "row_no", "master_model", "child_model",
                              "qty_sale", "sale_to_show").withColumn("role", F.lit(role))
        roles.append(spine.join(subs, "p"))
    return roles[0].unionByName(roles[1])


def combo_pick(models: DataFrame, bundles: DataFrame) -> DataFrame:
    """Per model: the lowest-row bundle matching as master, else as child."""
    m = bundle_matches(models, bundles)
    role_rank = F.when(F.col("role") == "MASTER", 0).otherwise(1)
    picked = m.groupBy("model").agg(
        F.min_by(F.struct("role", "master_model", "child_model", "qty_sale", "sale_to_show"),
                 F.struct(role_rank, F.col("row_no"))).alias("b")
    )
    return picked.select(
        "model", F.col("b.role").alias("role"), F.col("b.master_model").alias("master_combo_model"),
        F.col("b.child_model").alias("child_combo_model"), F.col("b.qty_sale").alias("combo_qty"),
        F.col("b.sale_to_show").alias("sale_to_show"),
    )


def combo_check(sale: Column) -> Column:
    """Masters show 'OK' when the week's sales reach the display threshold, else 'CHECK'; children NULL."""
    return F.when(
        F.col("role") == "MASTER",
        F.when(F.col("sale_to_show").isNotNull() & (F.coalesce(sale, F.lit(0)) >= F.col("sale_to_show")), "OK").otherwise("CHECK"),
    )


def combo_match(models: DataFrame, bundles: DataFrame, week_sales: DataFrame) -> DataFrame:
    """First bundle (lowest row) matching a model as master, else as child, with the display check."""
    j = combo_pick(models, bundles).join(week_sales, "model", "left")
    return j.select(
        "model", "role", "master_combo_model", "child_combo_model", "combo_qty",
        combo_check(F.col("actual_sale")).alias("combo_check"),
    )


def promo_signals(models: DataFrame, typed: DataFrame, best: DataFrame, bundles: DataFrame, as_of: dt.date) -> DataFrame:
    """Per model: RM status, upcoming flag, days to end, date sanity, SM advantage, promotion source."""
    rm = best.where(F.col("market") == "RM").select(
        "model", F.col("status").alias("rm_status"), F.col("start_date").alias("rm_start"),
        F.col("end_date").alias("rm_end"), F.col("per_unit").alias("rm_pu"),
    )
    sm = best.where(F.col("market") == "SM").select("model", F.col("per_unit").alias("sm_pu"))
    per_model = typed.where(F.col("model").isNotNull()).groupBy("model").agg(
        F.bool_or(~F.col("is_pp") & (F.col("start_date") > F.lit(as_of))).alias("upcoming"),
        F.bool_or(F.col("is_pp")).alias("has_pp"),
    )
    child = (
        bundle_matches(models, bundles).where(F.col("role") == "CHILD").select("model").distinct()
        .withColumn("is_child", F.lit(True))
    )
    j = model_spine(models).join(rm, "model", "left").join(sm, "model", "left").join(per_model, "model", "left")
    j = j.join(child, "model", "left")
    active = F.col("rm_status") == "ACTIVE"
    source = (
        F.when(active & F.coalesce("is_child", F.lit(False)), "Bundle (Combo)")
        .when(active, "Sell-Thru")
        .when(F.coalesce("has_pp", F.lit(False)), "Price Protection")
        .otherwise("—")
    )
    return j.select(
        "model",
        F.coalesce("rm_status", F.lit("")).alias("promo_status"),
        F.when(F.coalesce("upcoming", F.lit(False)), "YES").otherwise("").alias("upcoming"),
        F.datediff("rm_end", F.lit(as_of)).cast("int").alias("ending_days"),
        F.when(F.coalesce(F.col("rm_start") > F.col("rm_end"), F.lit(False)), "YES").otherwise("").alias("date_check"),
        F.when(F.coalesce(F.col("sm_pu") > F.col("rm_pu"), F.lit(False)), "YES").otherwise("").alias("take_sm"),
        source.alias("source"),
    )


def recent_promo(models: DataFrame, typed: DataFrame, w: str, as_of: dt.date) -> DataFrame:
    """'YES' for models with no active RM promotion but any promotion touching the last 8 weeks."""
    weeks = py_trailing(w, 8)
    mapped = typed.where(F.col("model").isNotNull())
    flags = mapped.groupBy("model").agg(
        F.bool_or((F.col("market") == "RM") & ~F.col("is_pp") & (F.col("end_date") >= F.lit(as_of))).alias("active"),
        F.bool_or(F.col("start_week").isin(weeks) | F.col("end_week").isin(weeks)).alias("recent"),
    )
    j = model_spine(models).join(flags, "model", "left")
    yes = ~F.coalesce("active", F.lit(False)) & F.coalesce("recent", F.lit(False))
    return j.select("model", F.when(yes, "YES").otherwise("NO").alias("recent"))


def report_kpis(models: DataFrame, imei: DataFrame, plist: DataFrame) -> DataFrame:
    """models, total_serials, promotions, active, expired: one row built from three one-row aggregates."""
    a = models.agg(F.count_distinct("model").alias("models"))
    b = imei.agg(F.coalesce(F.sum("imei_count"), F.lit(0)).cast("bigint").alias("total_serials"))
    c = plist.agg(
        F.count(F.lit(1)).alias("promotions"),
        F.count_if(F.col("status") == "ACTIVE").alias("active"),
        F.count_if(F.col("status") == "EXPIRED").alias("expired"),
    )
    one = F.lit(True)
    return a.join(F.broadcast(b), one).join(F.broadcast(c), one)


# Equivalent DuckDB SQL for the promotion views, used by the tests (as_of 2026-06-12).

def _promotions_sql() -> dict[str, str]:
    from .catalog import CODE_MAP_CTE, CODE_MAP_SELECT, trim_ws_sql

    def pdate(c: str) -> str:
        t = trim_ws_sql(c)
        return (
            f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END"
        )

    def amt(c: str, typ: str = "DECIMAL(18,4)") -> str:
        t = f"regexp_replace({trim_ws_sql(c)}, '[$,]', '', 'g')"
        return f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS {typ}) END"

    def whole(c: str) -> str:
        d = amt(c, "DECIMAL(38,10)")
        return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END"

    typed = f"""{CODE_MAP_CTE},
typed AS (
  SELECT p.row_no, p.market, p.promo_no, p.title, upper({trim_ws_sql('p.vendor_sku')}) AS code, c.model,
    {pdate('p.start_date')} AS start_date, {pdate('p.end_date')} AS end_date, {pdate('p.sent_date')} AS sent_date,
    {whole('p.qty')} AS qty, {whole('p.claimed_qty')} AS claimed_qty, {whole('p.remaining_qty')} AS remaining_qty,
    {amt('p.per_unit')} AS per_unit, {amt('p.total_value')} AS total_value, {amt('p.claimed_value')} AS claimed_value,
    {amt('p.remaining_value')} AS remaining_value,
    CASE WHEN p.market = 'RM' THEN p.promo_type END AS promo_type, p.start_week, p.end_week,
    coalesce(p.market = 'RM' AND p.promo_type = 'P', false) AS is_pp
  FROM promotions p LEFT JOIN cmap c ON c.code = upper({trim_ws_sql('p.vendor_sku')})),
cand AS (SELECT * FROM typed WHERE model IS NOT NULL AND code IS NOT NULL AND NOT is_pp),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, market
    ORDER BY end_date DESC NULLS LAST, start_date DESC NULLS LAST, promo_no ASC NULLS LAST, row_no ASC) AS rn,
    max(end_date) OVER (PARTITION BY model, market) AS last_end
  FROM cand)"""
    all_promos = f"""WITH {typed}
SELECT row_no, market, promo_no, code, model, start_date, end_date, sent_date, qty, claimed_qty, remaining_qty,
       per_unit, total_value, claimed_value, remaining_value, promo_type, is_pp FROM typed"""
    best = f"""WITH {typed}
SELECT model, market, promo_no, start_date, end_date, per_unit,
       CASE WHEN last_end >= DATE '2026-06-12' THEN 'ACTIVE' ELSE 'EXPIRED' END AS status
FROM ranked WHERE rn = 1"""
    totals = f"""WITH {typed},
chosen AS (SELECT model, market, promo_no, end_date FROM ranked WHERE rn = 1)
SELECT ch.model, ch.market,
  CAST(coalesce(sum(c.qty), 0) AS BIGINT) AS qty_on_promotion, CAST(coalesce(sum(c.remaining_qty), 0) AS BIGINT) AS remaining_qty,
  CAST(coalesce(sum(c.claimed_qty), 0) AS BIGINT) AS claimed_qty, CAST(coalesce(sum(c.claimed_value), 0) AS DECIMAL(28,4)) AS claimed_value
FROM chosen ch LEFT JOIN cand c ON c.model = ch.model AND c.market = ch.market
  AND c.promo_no IS NOT DISTINCT FROM ch.promo_no AND c.end_date = ch.end_date
GROUP BY ch.model, ch.market"""
    pp = f"""WITH {typed},
r AS (SELECT *, row_number() OVER (PARTITION BY model
        ORDER BY end_date DESC NULLS LAST, start_date DESC NULLS LAST, promo_no ASC NULLS LAST, row_no ASC) AS rn
      FROM typed WHERE is_pp AND model IS NOT NULL)
SELECT model, promo_no, start_date AS pp_start, end_date AS pp_end, qty AS pp_claimable_qty, total_value AS pp_total_value,
       claimed_qty AS pp_claimed_qty, claimed_value AS pp_claimed_value FROM r WHERE rn = 1"""
    status = "CASE WHEN end_date IS NULL THEN 'UNKNOWN' WHEN end_date >= DATE '2026-06-12' THEN 'ACTIVE' ELSE 'EXPIRED' END"
    detail = f"""WITH {typed}
SELECT row_no, market, promo_no, coalesce(model, title) AS name, start_date, end_date, {status} AS status,
       CAST(end_date - DATE '2026-06-12' AS INTEGER) AS days_left, qty, per_unit, total_value, remaining_qty
FROM typed WHERE promo_no IS NOT NULL"""
    plist = f"""WITH {typed},
s AS (SELECT *, {status} AS status, CAST(end_date - DATE '2026-06-12' AS INTEGER) AS days_left FROM typed WHERE promo_no IS NOT NULL),
first_row AS (
  SELECT promo_no, market, status, days_left FROM (
    SELECT *, row_number() OVER (PARTITION BY promo_no, market ORDER BY
      CASE status WHEN 'ACTIVE' THEN 0 WHEN 'UNKNOWN' THEN 1 ELSE 2 END, end_date DESC NULLS LAST, row_no) AS rn FROM s)
  WHERE rn = 1),
agg AS (
  SELECT promo_no, market, min(start_date) AS start_date, max(end_date) AS end_date, count(DISTINCT code) AS skus,
    CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty, CAST(coalesce(sum(total_value), 0) AS DECIMAL(28,4)) AS total_value,
    CAST(coalesce(sum(claimed_value), 0) AS DECIMAL(28,4)) AS claimed_value,
    CAST(coalesce(sum(remaining_value), 0) AS DECIMAL(28,4)) AS remaining_value
  FROM s GROUP BY promo_no, market)
SELECT a.promo_no, a.market, a.start_date, a.end_date, f.status, f.days_left, a.skus, a.qty, a.total_value,
       a.claimed_value, a.remaining_value
FROM agg a JOIN first_row f USING (promo_no, market)"""
    filtered = f"""WITH p AS ({plist})
SELECT promo_no, market, status, end_date FROM p WHERE regexp_matches(promo_no, '(?i)rf0.0*1$')"""
    weeks8 = ", ".join(f"'{x}'" for x in py_trailing("Y2026W24", 8))
    recent = f"""WITH {typed},
flags AS (
  SELECT model, bool_or(market = 'RM' AND NOT is_pp AND end_date >= DATE '2026-06-12') AS active,
         bool_or(start_week IN ({weeks8}) OR end_week IN ({weeks8})) AS recent
  FROM typed WHERE model IS NOT NULL GROUP BY model),
spine AS (SELECT DISTINCT model FROM model_codes)
SELECT s.model, CASE WHEN NOT coalesce(f.active, false) AND coalesce(f.recent, false) THEN 'YES' ELSE 'NO' END AS recent
FROM spine s LEFT JOIN flags f USING (model)"""
    kpis = f"""WITH p AS ({plist}),
serials AS (
  SELECT sum(n) AS total FROM (
    SELECT sku, count(DISTINCT serial) AS n FROM receipts WHERE sku IS NOT NULL GROUP BY sku) per_sku
  JOIN ({CODE_MAP_SELECT}) cm ON upper({trim_ws_sql('per_sku.sku')}) = cm.code)
SELECT (SELECT count(DISTINCT model) FROM model_codes) AS models,
       CAST(coalesce((SELECT total FROM serials), 0) AS BIGINT) AS total_serials,
       (SELECT count(*) FROM p) AS promotions,
       (SELECT count(*) FROM p WHERE status = 'ACTIVE') AS active,
       (SELECT count(*) FROM p WHERE status = 'EXPIRED') AS expired"""
    return {
        "recent_promo": recent,
        "report_kpis": kpis,
        "filter_report": filtered,
        "all_promos": all_promos,
        "best_promo": best,
        "promo_totals": totals,
        "price_protection": pp,
        "promo_detail": detail,
        "promo_list": plist,
    }


PROMOTIONS_SQL = _promotions_sql()
