"""The weekly model report: stock, sales rate, promotions, bundles, price protection and checks.

One lazy plan: every fact source is reduced to model grain (stock, sales,
promotions, bundles) and left-joined onto the catalogue's model spine, then
reviewed cell values are patched in last. Columns are snake_case; the sheet
headers they publish under are in ``REPORT_HEADERS``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import number
from ..functions.text import strip_ws
from ..operators import promotions as promo
from ..operators import stock
from ..operators.catalog import code_map
from ..sources.store import shared

# Report columns in sheet order with the headers the reviewed sheet uses.
REPORT_HEADERS = {
    "model": "MODEL",
    "type": "TYPE",
    "inhand": "INHAND",
    "purchase": "PURCHASE",
    "available": "AVAIL. FOR SALE",
    "actual_sale": "ACTUAL SALE",
    "balance": "BALANCE",
    "stock_text": "MAX/REAL/MOST SALE/LAST WEEK SALE/BB",
    "reported_on_hand": "SHOW SAM INVENTORY",
    "adjusted": "ADJUSTED",
    "adjusted_check": "ADJUSTED CHECK",
    "sale_check": "SALE/IMEI CHECK",
    "imei_count": "IMEI COUNT",
    "last_week_sale": "LAST WEEK SALE",
    "four_week_sale": "LAST 3W+THIS SALE",
    "weeks_of_supply": "WOS",
    "promotion_source": "PROMOTION SOURCE",
    "promo_no": "PROMO NUMBER",
    "promo_status": "PROMO STATUS",
    "upcoming_promo": "UPCOMING PROMO",
    "promo_start": "PROMO START DATE",
    "promo_end": "PROMO END DATE",
    "promo_date_check": "PROMO DATE CHECK",
    "promo_ending_days": "PROMO ENDING (DAYS)",
    "recent_promo": "NO PROMO BUT HAD IN LAST 8W",
    "qty_on_promotion": "QTY ON PROMOTION",
    "remaining_qty": "REMAINING BAL QTY",
    "onhand_below_remaining": "ONHAND < PROMO REMAINING",
    "value_per_unit": "VALUE P/U",
    "rm_per_unit": "RM PROMO PER UNIT",
    "sm_per_unit": "SM PROMO PER UNIT",
    "take_sm": "TAKE SM PROMO",
    "claimed_qty": "CLAIMED QTY",
    "claimed_value": "CLAIMED VALUE",
    "sm_promo_no": "SM PROMO NUMBER",
    "sm_promo_status": "SM PROMO STATUS",
    "sm_promo_end": "SM PROMO END DATE",
    "sm_qty_on_promotion": "SM QTY ON PROMOTION",
    "sm_remaining_qty": "SM REMAINING BAL QTY",
    "sm_claimed_qty": "SM CLAIMED QTY",
    "sm_claimed_value": "SM CLAIMED VALUE",
    "master_combo_model": "MASTER COMBO MODEL",
    "child_combo_model": "CHILD COMBO MODEL",
    "combo_qty": "COMBO QTY",
    "combo_check": "COMBO CHECK",
    "pp_start": "PP START DATE",
    "pp_end": "PP END DATE",
    "pp_claimable_qty": "PP CLAIMABLE QTY",
    "pp_total_value": "PP TOTAL VALUE",
    "pp_claimed_qty": "PP CLAIMED QTY",
    "pp_claimed_value": "PP CLAIMED VALUE",
}
REPORT_COLUMNS = list(REPORT_HEADERS)

# The special-market tab shows these SM columns under the regular-market headers.
SM_TAB_COLUMNS = {
    "sm_promo_no": "promo_no",
    "sm_promo_status": "promo_status",
    "sm_promo_end": "promo_end",
    "sm_qty_on_promotion": "qty_on_promotion",
    "sm_remaining_qty": "remaining_qty",
    "sm_per_unit": "value_per_unit",
    "sm_claimed_qty": "claimed_qty",
    "sm_claimed_value": "claimed_value",
}
SM_BASE_COLUMNS = ["model", "type", "inhand", "available", "actual_sale", "balance", "reported_on_hand", "weeks_of_supply"]
RM_TAB = "FINAL SUMMARY"
SM_TAB = "SM SUMMARY"
#: Another header under which sheets show the reported on-hand quantity.
ON_HAND = {"REPORTED ON HAND": "reported_on_hand"}
#: Per tab, the report column behind each header that can be reviewed.
TAB_COLUMNS = {
    RM_TAB: {header: c for c, header in REPORT_HEADERS.items() if c != "model"} | ON_HAND,
    SM_TAB: {REPORT_HEADERS[c]: c for c in SM_BASE_COLUMNS if c != "model"} | ON_HAND
    | {REPORT_HEADERS[shown]: c for c, shown in SM_TAB_COLUMNS.items()},
}


def stock_text() -> Column:
    parts = ["available", "balance", "balance", "actual_sale", "four_week_sale"]
    return F.concat_ws(" / ", *[F.col(p).cast("string") for p in parts])


def build_summary(t, w: str, as_of: dt.date, apply_reviews: bool = True) -> DataFrame:
    """The 51-column report for week w; ``t`` is a :class:`~unitledger.sources.tables.Ledger`."""
    from ..operators.catalog import bounded, catalogue_is_small

    small = catalogue_is_small(t.model_codes)
    cmap = shared(code_map(t.model_codes))
    base = stock.stock_measures(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, t.inventory_overrides, w, cmap, small)
    typed = shared(promo.typed_promotions(t.promotions, bounded(cmap, small)))
    best = shared(promo.best_promo(typed, as_of))
    totals = promo.promo_totals(typed, best)
    signals = promo.promo_signals(t.model_codes, typed, best, t.bundles, as_of)
    recent = promo.recent_promo(t.model_codes, typed, w, as_of)
    pp = promo.price_protection(typed).drop("promo_no")
    combo = promo.combo_pick(t.model_codes, t.bundles)

    def market(m: str, prefix: str) -> DataFrame:
        b = best.where(F.col("market") == m).select(
            "model",
            F.col("promo_no").alias(f"{prefix}promo_no"),
            F.col("status").alias(f"{prefix}status"),
            F.col("start_date").alias(f"{prefix}start"),
            F.col("end_date").alias(f"{prefix}end"),
            F.col("per_unit").alias(f"{prefix}per_unit"),
        )
        s = totals.where(F.col("market") == m).select(
            "model", *[F.col(c).alias(prefix + c) for c in ("qty_on_promotion", "remaining_qty", "claimed_qty", "claimed_value")]
        )
        return b.join(s, "model", "left")

    j = base
    for part in (market("RM", "rm_"), market("SM", "sm_"), signals, recent, combo, pp):
        j = j.join(bounded(part, small), "model", "left")
    below = F.col("rm_remaining_qty") - F.col("reported_on_hand")
    out = j.select(
        "model", "type", "inhand", "purchase", "available", "actual_sale", "balance",
        stock_text().alias("stock_text"),
        "reported_on_hand", "adjusted", "adjusted_check", "sale_check", "imei_count", "last_week_sale",
        "four_week_sale", "weeks_of_supply",
        F.col("source").alias("promotion_source"),
        F.col("rm_promo_no").alias("promo_no"),
        F.col("promo_status"),
        F.col("upcoming").alias("upcoming_promo"),
        F.col("rm_start").alias("promo_start"),
        F.col("rm_end").alias("promo_end"),
        F.col("date_check").alias("promo_date_check"),
        F.col("ending_days").alias("promo_ending_days"),
        F.col("recent").alias("recent_promo"),
        F.col("rm_qty_on_promotion").alias("qty_on_promotion"),
        F.col("rm_remaining_qty").alias("remaining_qty"),
        F.when(below > 0, below).alias("onhand_below_remaining"),
        F.col("rm_per_unit").alias("value_per_unit"),
        F.col("rm_per_unit"),
        F.col("sm_per_unit"),
        F.col("take_sm"),
        F.col("rm_claimed_qty").alias("claimed_qty"),
        F.col("rm_claimed_value").alias("claimed_value"),
        F.col("sm_promo_no"),
        F.col("sm_status").alias("sm_promo_status"),
        F.col("sm_end").alias("sm_promo_end"),
        "sm_qty_on_promotion", "sm_remaining_qty", "sm_claimed_qty", "sm_claimed_value",
        "master_combo_model", "child_combo_model", "combo_qty",
        promo.combo_check(F.col("actual_sale")).alias("combo_check"),
        "pp_start", "pp_end", "pp_claimable_qty", "pp_total_value", "pp_claimed_qty", "pp_claimed_value",
    )
    if apply_reviews:
        out = apply_overrides(out, t.cell_overrides, w)
    return out


def latest_overrides(cell_overrides: DataFrame) -> DataFrame:
    """Newest saved value per (week, model, tab, column), with its number when numeric."""
    keys = ["week_no", "model", "tab_name", "column_name"]
    picked = cell_overrides.groupBy(*keys).agg(
        F.max_by(F.struct("override_value", "updated_by", "updated_at"),
                 F.struct("updated_at", F.col("override_value").isNotNull(), "override_value")).alias("o")
    )
    value = F.when(strip_ws("o.override_value") != "", strip_ws("o.override_value"))
    num = number(F.regexp_replace(value, ",", ""))
    num = F.when(~F.isnan(num) & (F.abs(num) != F.lit(float("inf"))), num)
    return picked.select(
        *keys, value.alias("value"), num.alias("value_num"), num.isNotNull().alias("is_number"),
        F.col("o.updated_by").alias("updated_by"), F.col("o.updated_at").alias("updated_at"),
    )


def _targets(spark: SparkSession) -> DataFrame:
    """(tab_name, column_name, target): the report column behind every header."""
    rows = [(tab, header, c) for tab, headers in TAB_COLUMNS.items() for header, c in headers.items()]
    return spark.createDataFrame(rows, "tab_name string, column_name string, target string")


def cell_value(kind: str, text: str) -> str:
    """SQL for a reviewed text as a value of a column's type, NULL if it is none: 1,200 and 1200.0 are whole numbers."""
    plain = f"replace({text}, ',', '')"
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        n = f"try_cast({plain} AS DECIMAL(38,10))"
        return f"CASE WHEN {n} = floor({n}) THEN try_cast({n} AS {kind}) END"
    return f"try_cast({plain} AS {kind})"


def override_targets(cell_overrides: DataFrame, w: str) -> DataFrame:
    """(model, column, value): reviewed cells of week w mapped to report columns; the newest save wins across tabs, then the larger text."""
    rows = latest_overrides(cell_overrides.where(F.col("week_no") == w))
    j = rows.join(F.broadcast(_targets(rows.sparkSession)), ["tab_name", "column_name"])
    return j.groupBy("model", "target").agg(F.max_by("value", F.struct("updated_at", F.col("value").isNotNull(), "value")).alias("value"))


def apply_overrides(report: DataFrame, cell_overrides: DataFrame, w: str) -> DataFrame:
    """Patch report cells with reviewed values: text columns take the text, numeric columns take
    the value as their type, blank clears the cell. :func:`unapplied_overrides` lists what does not fit.

    The patch is one projection of SQL expressions, built in a single call.
    """
    targets = override_targets(cell_overrides, w)
    per_model = targets.groupBy("model").agg(F.map_from_entries(F.collect_list(F.struct("target", "value"))).alias("_ov"))
    j = report.join(per_model, "model", "left")
    exprs = []
    for c, typ in report.dtypes:
        if c == "model":
            exprs.append("model")
            continue
        has = f"coalesce(map_contains_key(_ov, '{c}'), false)"
        v = f"_ov['{c}']"
        if typ == "string":
            exprs.append(f"CASE WHEN {has} THEN {v} ELSE `{c}` END AS `{c}`")
        else:
            cast = cell_value(typ, v)
            exprs.append(
                f"CASE WHEN {has} AND {v} IS NULL THEN CAST(NULL AS {typ}) "
                f"WHEN {has} AND {cast} IS NOT NULL THEN {cast} ELSE `{c}` END AS `{c}`"
            )
    return j.selectExpr(*exprs)


def unapplied_overrides(report: DataFrame, cell_overrides: DataFrame, w: str) -> DataFrame:
    """Reviewed cells of week w that the report cannot take: unknown model, unknown column, or a text that does not fit."""
    cells = latest_overrides(cell_overrides.where(F.col("week_no") == w))
    cells = cells.join(F.broadcast(_targets(cells.sparkSession)), ["tab_name", "column_name"], "left")
    cells = cells.join(report.select("model", F.lit(True).alias("listed")).distinct(), "model", "left")
    columns: dict[str, list[str]] = {}
    for c, kind in report.dtypes:
        columns.setdefault(kind, []).append(c)
    fits = F.col("value").isNull()
    for kind, names in columns.items():
        fits = fits | (F.col("target").isin(names) & F.expr(cell_value(kind, "value")).isNotNull())
    reason = F.when(F.col("listed").isNull(), "UNKNOWN_MODEL").when(F.col("target").isNull(), "UNKNOWN_COLUMN").when(~fits, "WRONG_TYPE")
    found = cells.select("model", "tab_name", "column_name", "value", reason.alias("reason"), "updated_by", "updated_at")
    return found.where("reason is not null")


def market_views(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(regular-market view without SM columns, special-market view under regular headers)."""
    rm = report.select(*[c for c in report.columns if not c.startswith("sm_")])
    sm = report.select(*SM_BASE_COLUMNS, *[F.col(k).alias(v) for k, v in SM_TAB_COLUMNS.items()])
    return rm, sm


# Alert rules over the report, by number, with the column each one marks.
ALERT_RULES = {
    1: ("upcoming_promo", "upcoming promotion"),
    2: ("promo_ending_days", "promotion ends within 7 days"),
    3: ("child_combo_model", "bundle child model"),
    4: ("master_combo_model", "bundle master model"),
    5: ("model", "regular promotion active"),
    6: ("promo_end", "promotion starts after it ends"),
    7: ("pp_claimable_qty", "price protection claimable"),
    8: ("sale_check", "raw and deduplicated sales differ"),
    9: ("remaining_qty", "active promotion with no remaining quantity"),
    10: ("remaining_qty", "promotion ending with quantity remaining"),
    11: ("recent_promo", "no promotion now but one in the last 8 weeks"),
    12: ("adjusted_check", "check model sales"),
    13: ("adjusted_check", "check SKU sales"),
    14: ("combo_check", "bundle sales below display threshold"),
    15: ("value_per_unit", "active promotion without unit value"),
    16: ("promotion_source", "active sell-through promotion"),
    17: ("onhand_below_remaining", "on-hand below promotion remaining"),
    18: ("take_sm", "special-market unit value beats regular"),
}


def alert_conditions() -> dict[int, Column]:
    def yes(c):
        return F.coalesce(c, F.lit(False))

    days = F.col("promo_ending_days")
    ending = yes(days.between(0, 7))
    active = yes(F.col("promo_status") == "ACTIVE")
    rem = F.col("remaining_qty")
    r9 = active & (rem.isNull() | yes(rem <= 0))
    r10 = ~r9 & ending & yes(rem > 0)
    return {
        1: yes(F.col("upcoming_promo") == "YES"),
        2: ending,
        3: yes(F.col("child_combo_model") != ""),
        4: yes(F.col("master_combo_model") != ""),
        5: active,
        6: yes(F.col("promo_date_check") == "YES"),
        7: yes(F.col("pp_claimable_qty") > 0),
        8: yes(F.col("sale_check") == "CHECK"),
        9: r9,
        10: r10,
        17: ~r9 & ~r10 & F.col("onhand_below_remaining").isNotNull(),
        11: yes(F.col("recent_promo") == "YES"),
        12: yes(F.col("adjusted_check") == "CHK MODEL SALES"),
        13: yes(F.col("adjusted_check") == "CHK SKU SALE"),
        14: yes(F.col("combo_check") == "CHECK"),
        15: active & (F.col("value_per_unit").isNull() | yes(F.col("value_per_unit") <= 0)),
        16: active & yes(F.col("promotion_source") == "Sell-Thru"),
        18: yes(F.col("take_sm") == "YES"),
    }


def alert_flags(report: DataFrame) -> DataFrame:
    """One row per model and fired rule: (model, rule, column, alert)."""
    conds = alert_conditions()
    fired = F.array_compact(
        F.array(*[
            F.when(conds[n], F.struct(F.lit(n).alias("rule"), F.lit(ALERT_RULES[n][0]).alias("column"),
                                      F.lit(ALERT_RULES[n][1]).alias("alert")))
            for n in sorted(conds)
        ])
    )
    return report.select("model", F.explode(fired).alias("a")).select("model", "a.rule", "a.column", "a.alert")


def as_text(c: str, dtype: str) -> Column:
    """Publishable text: integers in plain digits, one-decimal ratios, blanks for NULL/NaN/infinity."""
    col = F.col(c)
    if dtype == "string":
        return col
    if dtype in ("double", "float"):
        bad = col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
        return F.when(bad, F.lit("")).otherwise(F.format_string("%.1f", col))
    return F.coalesce(col.cast("string"), F.lit(""))


def publish_frame(report: DataFrame, w: str) -> DataFrame:
    types = dict(report.dtypes)
    return report.select(F.lit(w).alias("week_no"), *[as_text(c, types[c]).alias(c) for c in report.columns])


def format_fields(summary: DataFrame, best: DataFrame) -> DataFrame:
    """Display strings: the five-part stock string, '$1,250.00' unit values and 'MM-DD-YY' end dates."""
    rm = best.where(F.col("market") == "RM").select("model", "per_unit", "end_date")
    j = summary.join(rm, "model", "left")
    return j.select(
        "model",
        stock_text().alias("stock_text"),
        F.when(F.col("per_unit").isNotNull(), F.concat(F.lit("$"), F.format_number(F.col("per_unit").cast("double"), 2))).alias("unit_text"),
        F.date_format("end_date", "MM-dd-yy").alias("end_text"),
    )
