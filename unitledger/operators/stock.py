"""Weekly stock measures per catalogue model.

Stock at the start of report week ``w`` is the latest opening snapshot ``b``
at or before ``w``, plus distinct serials received and minus units sold (once
per serial) over the ISO weeks ``b <= week < w``. Facts are reduced to their
raw SKU first and mapped to models afterwards, so the catalogue join sees
aggregates, not rows. The snapshot week is looked up first, so that the weeks
``[b, w)`` too become ``isin`` filters, which reach the Parquet scan and leave
out the partitions of all other weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import opening_qty
from ..functions.weeks import py_monday, py_shift, py_trailing, py_week_key, py_weeks_until, week_key, week_monday
from ..sources.store import shared
from .catalog import bounded, code_map, map_codes, model_spine, model_types
from .sales import SHORT_ORDER, survivors


def baseline(opening: DataFrame, w: str) -> str | None:
    """The snapshot week with the greatest key not above w's, None if there is none; read at once."""
    weeks = opening.select("week_no").distinct().withColumn("k", week_key("week_no")).where(F.col("k") <= py_week_key(w))
    return weeks.agg(F.max_by("week_no", F.struct("k", "week_no"))).first()[0]


def opening_by_model(opening: DataFrame, cmap: DataFrame, b: str | None) -> DataFrame:
    """(model, baseline_week, opening): snapshot rows of week b mapped by vendor code, else accounting code."""
    rows = opening.where(F.col("week_no") == F.lit(b)).select(F.col("week_no").alias("baseline_week"), "vendor_sku", "erp_sku", "qty")
    rows = map_codes(rows, "vendor_sku", cmap, "m1")
    rows = map_codes(rows, "erp_sku", cmap, "m2")
    rows = rows.withColumn("model", F.coalesce("m1", "m2")).where(F.col("model").isNotNull())
    return rows.groupBy("model", "baseline_week").agg(
        F.coalesce(F.sum(opening_qty("qty")), F.lit(0)).cast("bigint").alias("opening")
    )


def count_rows_by_model(df: DataFrame, cmap: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Rows per model (and keys), counted per raw SKU before the catalogue join."""
    per_sku = df.groupBy(*keys, "sku").agg(F.count(F.lit(1)).alias("_n"))
    mapped = map_codes(per_sku, "sku", cmap).where(F.col("model").isNotNull())
    return mapped.groupBy(*keys, "model").agg(F.sum("_n").cast("bigint").alias(out))


def distinct_serials_by_model(df: DataFrame, cmap: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Distinct serials per raw SKU, summed over the SKUs of each model."""
    per_sku = df.where(F.col("sku").isNotNull()).groupBy(*keys, "sku").agg(F.count_distinct("serial").alias("_n"))
    mapped = map_codes(per_sku, "sku", cmap).where(F.col("model").isNotNull())
    return mapped.groupBy(*keys, "model").agg(F.sum("_n").cast("bigint").alias(out))


def units_sold_by_model(sales: DataFrame, cmap: DataFrame, dedupe_keys: list[str], keys: list[str], out: str) -> DataFrame:
    """Survivor rows per dedupe key, mapped by the survivor's SKU and counted per model."""
    cols = list(dict.fromkeys(dedupe_keys + ["feed", "sku", *SHORT_ORDER]))
    kept = survivors(sales, dedupe_keys, cols)
    return count_rows_by_model(kept, cmap, keys, out)


def weekly_purchases(receipts: DataFrame, cmap: DataFrame) -> DataFrame:
    return count_rows_by_model(receipts.where(F.col("week_no").isNotNull()), cmap, ["week_no"], "purchase")


def weekly_sales(unit_sales: DataFrame, cmap: DataFrame) -> DataFrame:
    out = units_sold_by_model(unit_sales, cmap, ["week_no", "serial"], ["week_no"], "actual_sale")
    return out.where(F.col("actual_sale") > 0)


def lifetime_serials(receipts: DataFrame, cmap: DataFrame) -> DataFrame:
    return distinct_serials_by_model(receipts, cmap, [], "imei_count")


#: 2^14 registers: estimates are off by 0.8% on average.
SKETCH_SIZE = 14
#: Up to so many weeks are named in a filter that reaches the scan.
MOST_NAMED_WEEKS = 1000


def serial_sketches(receipts: DataFrame, kept: DataFrame) -> DataFrame:
    """(sku, week_no, n, sketch): a mergeable sketch of the serials received per SKU and week.

    Kept sketches stay as long as their SKU and week still has as many rows; serials are read
    only for the weeks in which that has changed.
    """
    rows = receipts.where("sku is not null").select("sku", F.coalesce("week_no", F.lit("")).alias("week_no"), "serial", F.col("week_no").alias("raw"))
    counts = rows.groupBy("sku", "week_no").agg(F.count("*").alias("n"))
    still = kept.join(counts, ["sku", "week_no", "n"], "left_semi")
    changed = counts.join(kept, ["sku", "week_no", "n"], "left_anti").select("sku", "week_no")
    weeks = [r.week_no for r in changed.select("week_no").distinct().limit(MOST_NAMED_WEEKS + 1).collect()]
    if len(weeks) <= MOST_NAMED_WEEKS:
        rows = rows.where(F.col("raw").isin(weeks) | F.lit("" in weeks) & F.col("raw").isNull())
    fresh = rows.join(changed, ["sku", "week_no"], "left_semi").groupBy("sku", "week_no").agg(F.count("*").alias("n"), F.hll_sketch_agg("serial", F.lit(SKETCH_SIZE)).alias("sketch"))
    return still.select("sku", "week_no", "n", "sketch").unionByName(fresh)


def lifetime_serials_approx(sketches: DataFrame, cmap: DataFrame) -> DataFrame:
    """Estimated distinct serials per model, all its SKUs and weeks together."""
    mapped = map_codes(sketches, "sku", cmap).where(F.col("model").isNotNull())
    return mapped.groupBy("model").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("serials_est"))


def sale_mismatch(unit_sales: DataFrame, cmap: DataFrame) -> DataFrame:
    """Model-weeks whose raw sale rows differ from the deduplicated count."""
    raw = count_rows_by_model(unit_sales, cmap, ["week_no"], "raw_rows")
    dedup = units_sold_by_model(unit_sales, cmap, ["week_no", "serial"], ["week_no"], "dedup_rows")
    j = raw.join(dedup, ["week_no", "model"], "left").where(F.col("raw_rows") > 0)
    dedup_rows = F.coalesce("dedup_rows", F.lit(0)).cast("bigint")
    return j.select(
        "week_no", "model", "raw_rows", dedup_rows.alias("dedup_rows"),
        F.when(F.col("raw_rows") != dedup_rows, "CHECK").otherwise("").alias("flag"),
    )


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (exactly one row by construction) to every row.

    The one-row side is broadcast, so the fact side is neither shuffled nor multiplied.
    """
    return df.join(F.broadcast(one_row), F.lit(True), "left")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def stock_rollforward(receipts, unit_sales, models, opening, w: str, cmap: DataFrame | None = None) -> DataFrame:
    """(model, baseline_week, inhand, purchase, actual_sale, available, balance) for report week w."""
    cmap = cmap if cmap is not None else code_map(models)
    b = baseline(opening, w)
    r = F.col("week_no").isin(py_weeks_until(b, w))
    opening_m = opening_by_model(opening, cmap, b).drop("baseline_week")
    rec_r = distinct_serials_by_model(receipts.where(r), cmap, [], "rec_r")
    sold_r = units_sold_by_model(unit_sales.where(r), cmap, ["serial"], [], "sold_r")
    purchase = count_rows_by_model(receipts.where(F.col("week_no") == w), cmap, [], "purchase")
    actual = units_sold_by_model(unit_sales.where(F.col("week_no") == w), cmap, ["serial"], [], "actual_sale")
    j = model_spine(models).withColumn("baseline_week", F.lit(b).cast("string"))
    j = j.join(opening_m, "model", "left").join(rec_r, "model", "left").join(sold_r, "model", "left")
    j = j.join(purchase, "model", "left").join(actual, "model", "left")
    opening_v = F.coalesce("opening", F.lit(0))
    inhand = (
        F.when(F.col("baseline_week").isNull(), F.lit(0))
        .when(F.col("baseline_week") == w, opening_v)
        .otherwise(opening_v + F.coalesce("rec_r", F.lit(0)) - F.coalesce("sold_r", F.lit(0)))
        .cast("bigint")
    )
    j = j.select("model", "baseline_week", inhand.alias("inhand"), _zero("purchase"), _zero("actual_sale"))
    j = j.withColumn("available", F.col("inhand") + F.col("purchase"))
    return j.withColumn("balance", F.col("available") - F.col("actual_sale"))


def weeks_of_supply(balance: Column, n: Column) -> Column:
    """round(balance / (n / 4), 1) computed from integers; no sales gives NULL at zero balance, else +infinity."""
    wos = F.floor((F.lit(80) * balance + n) / (F.lit(2) * n)) / F.lit(10.0)
    return F.when(n == 0, F.when(balance == 0, F.lit(None).cast("double")).otherwise(F.lit(float("inf")))).otherwise(
        wos.cast("double")
    )


def sales_velocity(receipts, unit_sales, models, opening, w: str, cmap=None, roll: DataFrame | None = None) -> DataFrame:
    """(model, last_week_sale, four_week_sale, weeks_of_supply) for report week w."""
    cmap = cmap if cmap is not None else code_map(models)
    roll = roll if roll is not None else stock_rollforward(receipts, unit_sales, models, opening, w, cmap)
    last = units_sold_by_model(unit_sales.where(F.col("week_no") == py_shift(w, -1)), cmap, ["serial"], [], "last_week_sale")
    four = units_sold_by_model(
        unit_sales.where(F.col("week_no").isin(py_trailing(w, 4))), cmap, ["serial", "week_no"], [], "four_week_sale"
    )
    j = roll.select("model", "balance").join(last, "model", "left").join(four, "model", "left")
    j = j.select("model", "balance", _zero("last_week_sale"), _zero("four_week_sale"))
    return j.select(
        "model", "last_week_sale", "four_week_sale",
        weeks_of_supply(F.col("balance"), F.col("four_week_sale")).alias("weeks_of_supply"),
    )


def latest_inventory_override(overrides: DataFrame, w: str) -> DataFrame:
    """(model, override): the newest non-NULL reported on-hand saved for week w."""
    rows = overrides.where((F.col("week_no") == w) & F.col("reported_on_hand").isNotNull())
    return rows.groupBy("model").agg(
        F.max_by("reported_on_hand", F.struct("updated_at", "reported_on_hand")).alias("override")
    )


def inventory_adjustment(roll: DataFrame, overrides: DataFrame, w: str) -> DataFrame:
    """Reported on-hand (override, else computed), the adjustment against available stock and its flag."""
    j = roll.join(latest_inventory_override(overrides, w), "model", "left")
    reported = F.coalesce("override", "inhand").cast("bigint")
    j = j.withColumn("reported_on_hand", reported).withColumn("adjusted", F.col("available") - F.col("reported_on_hand"))
    check = (
        F.when(F.col("reported_on_hand") == F.col("inhand"), "")
        .when(F.col("adjusted") >= 0, "CHK MODEL SALES")
        .otherwise("CHK SKU SALE")
    )
    return j.withColumn("adjusted_check", check)


def stock_measures(receipts, unit_sales, models, opening, overrides, w: str, cmap: DataFrame, small: bool) -> DataFrame:
    """Every per-model stock measure of report week w in a few passes over the facts.

    Receipts are aggregated once per (sku, serial) for purchases, roll-range
    serials and lifetime serials; sales of the trailing four weeks are
    deduplicated once per (serial, week) for this week's, last week's and the
    four-week sales; the roll range is deduplicated per serial. Per-model
    results join the model spine as broadcasts when the catalogue is small.
    """
    b = baseline(opening, w)
    r = F.col("week_no").isin(py_weeks_until(b, w))
    weeks4 = py_trailing(w, 4)
    last_w = weeks4[-2]

    per_serial = receipts.where(F.col("sku").isNotNull()).groupBy("sku", "serial").agg(
        F.count_if(F.col("week_no") == w).alias("n_w"), F.bool_or(F.coalesce(r, F.lit(False))).alias("in_r")
    )
    per_sku = per_serial.groupBy("sku").agg(
        F.sum("n_w").alias("purchase"),
        F.count_if(F.col("in_r") & F.col("serial").isNotNull()).alias("rec_r"),
        F.count("serial").alias("imei_count"),
    )
    rec_m = map_codes(per_sku, "sku", bounded(cmap, small)).where(F.col("model").isNotNull()).groupBy("model").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("purchase", "rec_r", "imei_count")]
    )

    s4 = survivors(unit_sales.where(F.col("week_no").isin(weeks4)), ["serial", "week_no"], ["serial", "week_no", "feed", "sku", *SHORT_ORDER])
    s4 = map_codes(s4.select("week_no", "sku"), "sku", bounded(cmap, small)).where(F.col("model").isNotNull())
    sales_m = s4.groupBy("model").agg(
        F.count_if(F.col("week_no") == w).alias("actual_sale"),
        F.count_if(F.col("week_no") == last_w).alias("last_week_sale"),
        F.count(F.lit(1)).alias("four_week_sale"),
    )
    raw_m = count_rows_by_model(unit_sales.where(F.col("week_no") == w), bounded(cmap, small), [], "raw_rows")
    sold_r = units_sold_by_model(unit_sales.where(r), bounded(cmap, small), ["serial"], [], "sold_r")
    open_m = opening_by_model(opening, bounded(cmap, small), b).drop("baseline_week")
    ov = latest_inventory_override(overrides, w)
    types = model_types(models)

    j = model_spine(models).withColumn("baseline_week", F.lit(b).cast("string"))
    for part in (open_m, rec_m, sold_r, sales_m, raw_m, ov, types):
        j = j.join(bounded(part, small), "model", "left")
    opening_v = F.coalesce("opening", F.lit(0))
    inhand = (
        F.when(F.col("baseline_week").isNull(), F.lit(0))
        .when(F.col("baseline_week") == w, opening_v)
        .otherwise(opening_v + F.coalesce("rec_r", F.lit(0)) - F.coalesce("sold_r", F.lit(0)))
        .cast("bigint")
    )
    j = j.select(
        "model", "baseline_week", F.coalesce("model_type", F.lit("")).alias("type"), inhand.alias("inhand"),
        _zero("purchase"), _zero("actual_sale"), _zero("imei_count"), _zero("raw_rows"), _zero("last_week_sale"),
        _zero("four_week_sale"), "override",
    )
    j = j.withColumn("available", F.col("inhand") + F.col("purchase"))
    j = j.withColumn("balance", F.col("available") - F.col("actual_sale"))
    j = j.withColumn("reported_on_hand", F.coalesce("override", "inhand").cast("bigint"))
    j = j.withColumn("adjusted", F.col("available") - F.col("reported_on_hand"))
    check = (
        F.when(F.col("reported_on_hand") == F.col("inhand"), "")
        .when(F.col("adjusted") >= 0, "CHK MODEL SALES")
        .otherwise("CHK SKU SALE")
    )
    sale_check = F.when(F.col("raw_rows") == 0, "").when(F.col("raw_rows") != F.col("actual_sale"), "CHECK").otherwise("")
    return j.select(
        "model", "type", "inhand", "purchase", "actual_sale", "imei_count", "available", "balance",
        "reported_on_hand", "adjusted", check.alias("adjusted_check"), sale_check.alias("sale_check"),
        "last_week_sale", "four_week_sale",
        weeks_of_supply(F.col("balance"), F.col("four_week_sale")).alias("weeks_of_supply"),
    )


def stock_summary(receipts, unit_sales, models, opening, overrides, w: str) -> DataFrame:
    """The stock half of the weekly report, one row per catalogue model."""
    from .catalog import catalogue_is_small

    cmap = shared(code_map(models))
    return stock_measures(receipts, unit_sales, models, opening, overrides, w, cmap, catalogue_is_small(models))


def baseline_asof(receipts: DataFrame, unit_sales: DataFrame, opening: DataFrame) -> DataFrame:
    """As-of join: every report week to the latest snapshot week at or before it.

    Both sides are distinct week labels (a few hundred at most), unioned and
    ordered by key; the last snapshot seen so far is carried forward.
    """
    reports = (
        receipts.select("week_no").unionByName(unit_sales.select("week_no")).distinct()
        .withColumn("k", week_key("week_no")).where(F.col("k") != 0)
        .select("week_no", "k", F.lit(1).alias("side"))
    )
    snaps = (
        opening.select("week_no").distinct().withColumn("k", week_key("week_no"))
        .select(F.col("week_no"), "k", F.lit(0).alias("side"))
    )
    both = reports.unionByName(snaps).withColumn("snap", F.when(F.col("side") == 0, F.col("week_no")))
    w = Window.orderBy("k", "side", "week_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn("baseline_week", F.last("snap", ignorenulls=True).over(w)).where(F.col("side") == 1)
    since = (F.datediff(week_monday("week_no"), week_monday("baseline_week")) / 7).cast("int")
    return carried.select("week_no", "baseline_week", F.when(F.col("baseline_week").isNotNull(), since).alias("weeks_since"))


def week_segments(opening: DataFrame, labels: DataFrame) -> DataFrame:
    """(week_no, k, seg): each label's baseline snapshot week, the greatest snapshot key not above it.

    An as-of join over distinct labels (unioned with snapshot weeks and carried forward).
    """
    snaps = opening.select("week_no").distinct().withColumn("k", week_key("week_no")).select(
        "week_no", "k", F.lit(0).alias("side")
    )
    rows = labels.select("week_no").distinct().withColumn("k", week_key("week_no")).select("week_no", "k", F.lit(1).alias("side"))
    both = rows.unionByName(snaps).withColumn("snap", F.when(F.col("side") == 0, F.col("week_no")))
    w = Window.orderBy("k", "side", "week_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("seg", F.last("snap", ignorenulls=True).over(w)).where(F.col("side") == 1).select("week_no", "k", "seg")


def stock_history(receipts, unit_sales, models, opening, weeks: list[str]) -> DataFrame:
    """The roll-forward of :func:`stock_rollforward` for many report weeks in one plan.

    Each fact week belongs to one baseline segment. Within a segment a serial
    adds to every later week from its first receipt week (per SKU); a sold
    serial adds from its first sale week under its survivor's model, and moves
    when a later, better-ordered row changes the survivor. These changes are
    events summed per (segment, week, model) and expanded to the report weeks
    that follow them, so the work is one pass over the facts, not one per week.
    """
    spark = receipts.sparkSession
    cmap = shared(code_map(models))
    report = spark.createDataFrame([(w,) for w in weeks], "week_no string")

    def real(df: DataFrame) -> DataFrame:
        return df.where(is_real_week_col("week_no"))

    fact_weeks = real(receipts.select("week_no")).unionByName(real(unit_sales.select("week_no"))).distinct()
    segs = shared(week_segments(opening, fact_weeks.unionByName(report)).where(F.col("seg").isNotNull()))
    rep = F.broadcast(segs.join(report, "week_no").select(F.col("week_no").alias("w"), F.col("k").alias("wk"), F.col("seg")))
    fact_seg = segs.select(F.col("week_no").alias("x"), F.col("k").alias("xk"), "seg")

    rec = real(receipts).select("sku", "serial", F.col("week_no").alias("x")).join(fact_seg, "x")
    first_rec = rec.where(F.col("sku").isNotNull()).groupBy("seg", "sku", "serial").agg(F.min("xk").alias("xk"))
    rec_ev = first_rec.groupBy("seg", "xk", "sku").agg(F.count(F.lit(1)).alias("delta"))
    rec_ev = map_codes(rec_ev, "sku", cmap).where(F.col("model").isNotNull()).groupBy("seg", "xk", "model").agg(
        F.sum("delta").alias("rec_delta")
    )

    sales = real(unit_sales).withColumnRenamed("week_no", "x").join(fact_seg, "x")
    per_week = sales.groupBy("seg", "serial", "xk").agg(F.min_by("sku", survivor_order_short()).alias("sku"),
                                                       F.min(survivor_order_short()).alias("o"))
    run = Window.partitionBy("seg", "serial").orderBy("xk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_week = per_week.withColumn("best_sku", F.min_by("sku", "o").over(run))
    per_week = map_codes(per_week, "best_sku", cmap)
    prev = F.lag("model").over(Window.partitionBy("seg", "serial").orderBy("xk"))
    first = F.row_number().over(Window.partitionBy("seg", "serial").orderBy("xk")) == 1
    per_week = per_week.withColumn("prev_model", prev).withColumn("is_first", first)
    changed = per_week.where(F.col("is_first") | ~F.col("model").eqNullSafe(F.col("prev_model")))
    plus = changed.where(F.col("model").isNotNull()).select("seg", "xk", "model", F.lit(1).alias("d"))
    minus = changed.where(~F.col("is_first") & F.col("prev_model").isNotNull()).select(
        "seg", "xk", F.col("prev_model").alias("model"), F.lit(-1).alias("d")
    )
    sale_ev = plus.unionByName(minus).groupBy("seg", "xk", "model").agg(F.sum("d").alias("sale_delta"))

    ev = rec_ev.join(sale_ev, ["seg", "xk", "model"], "full")
    spread = ev.join(rep, "seg").where(F.col("xk") < F.col("wk"))
    moved = spread.groupBy("w", "model").agg(
        F.coalesce(F.sum("rec_delta"), F.lit(0)).alias("rec_r"), F.coalesce(F.sum("sale_delta"), F.lit(0)).alias("sold_r")
    ).withColumnRenamed("w", "week_no")

    openings = opening_by_segment(opening, cmap)
    base = report.join(segs.select("week_no", F.col("seg").alias("baseline_week")), "week_no", "left")
    spine = model_spine(models).select("model", F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week_no"))
    j = spine.join(F.broadcast(base), "week_no", "left").join(openings, ["baseline_week", "model"], "left")
    j = j.join(moved, ["week_no", "model"], "left")
    purchase = weekly_purchases(receipts.where(F.col("week_no").isin(weeks)), cmap)
    actual = weekly_sales(unit_sales.where(F.col("week_no").isin(weeks)), cmap)
    j = j.join(purchase, ["week_no", "model"], "left").join(actual, ["week_no", "model"], "left")
    opening_v = F.coalesce("opening", F.lit(0))
    inhand = (
        F.when(F.col("baseline_week").isNull(), F.lit(0))
        .when(F.col("baseline_week") == F.col("week_no"), opening_v)
        .otherwise(opening_v + F.coalesce("rec_r", F.lit(0)) - F.coalesce("sold_r", F.lit(0)))
        .cast("bigint")
    )
    out = j.select("week_no", "model", inhand.alias("inhand"), _zero("purchase"), _zero("actual_sale"))
    return out.withColumn("balance", F.col("inhand") + F.col("purchase") - F.col("actual_sale"))


def opening_by_segment(opening: DataFrame, cmap: DataFrame) -> DataFrame:
    """(baseline_week, model, opening) for every snapshot week."""
    rows = map_codes(opening.select("week_no", "vendor_sku", "erp_sku", "qty"), "vendor_sku", cmap, "m1")
    rows = map_codes(rows, "erp_sku", cmap, "m2").withColumn("model", F.coalesce("m1", "m2")).where(F.col("model").isNotNull())
    return rows.groupBy(F.col("week_no").alias("baseline_week"), "model").agg(
        F.coalesce(F.sum(opening_qty("qty")), F.lit(0)).cast("bigint").alias("opening")
    )


def survivor_order_short() -> Column:
    from .sales import survivor_order

    return survivor_order(SHORT_ORDER)


def is_real_week_col(c: str) -> Column:
    from ..functions.weeks import is_real_week

    return is_real_week(c)


def opening_qty_sql(q: str) -> str:
    """DuckDB form of the opening quantity reader over a trimmed text column ``q``."""
    return (
        f"CASE WHEN starts_with({q}, '{{') THEN TRY_CAST(CASE WHEN regexp_full_match(trim(json_extract_string({q}, '$.opening_balance')), "
        f"'[+-]?\\d+(\\.0*)?') THEN trim(json_extract_string({q}, '$.opening_balance')) END AS DECIMAL(38,10)) "
        f"WHEN regexp_full_match({q}, '[+-]?\\d+(\\.0*)?') THEN TRY_CAST({q} AS DECIMAL(38,10)) END"
    )


FLATTEN_OPENING_SQL = f"""WITH v AS (SELECT DISTINCT qty AS raw FROM opening_stock WHERE qty IS NOT NULL),
t AS (SELECT raw, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS q FROM v)
SELECT raw, CAST({opening_qty_sql('q')} AS BIGINT) AS qty FROM t"""


# Equivalent DuckDB SQL for the per-model stock measures, used by the tests.

def _stock_sql():
    from .catalog import CODE_MAP_CTE, trim_ws_sql

    def code(c: str) -> str:
        return f"upper({trim_ws_sql(c)})"

    def survivor(keys: str) -> str:
        return (
            f"row_number() OVER (PARTITION BY {keys} ORDER BY CASE feed WHEN 'sales' THEN 0 WHEN 'actual_sales' THEN 1 "
            "ELSE 2 END, feed, sale_date NULLS LAST, invoice_no NULLS LAST, sku NULLS LAST)"
        )

    weekly_purchases = f"""WITH {CODE_MAP_CTE}
SELECT r.week_no, c.model, count(*) AS purchase
FROM receipts r JOIN cmap c ON {code('r.sku')} = c.code
WHERE r.week_no IS NOT NULL GROUP BY r.week_no, c.model"""
    lifetime = f"""WITH {CODE_MAP_CTE},
per_sku AS (SELECT sku, count(DISTINCT serial) AS n FROM receipts WHERE sku IS NOT NULL GROUP BY sku)
SELECT c.model, sum(n) AS imei_count FROM per_sku p JOIN cmap c ON {code('p.sku')} = c.code GROUP BY c.model"""
    weekly_sales = f"""WITH {CODE_MAP_CTE},
kept AS (SELECT * FROM (SELECT *, {survivor('week_no, serial')} AS rn FROM unit_sales) WHERE rn = 1)
SELECT k.week_no, c.model, count(*) AS actual_sale
FROM kept k JOIN cmap c ON {code('k.sku')} = c.code GROUP BY k.week_no, c.model"""
    mismatch = f"""WITH {CODE_MAP_CTE},
raw AS (SELECT u.week_no, c.model, count(*) AS raw_rows FROM unit_sales u JOIN cmap c ON {code('u.sku')} = c.code
        GROUP BY u.week_no, c.model),
kept AS (SELECT * FROM (SELECT *, {survivor('week_no, serial')} AS rn FROM unit_sales) WHERE rn = 1),
dedup AS (SELECT k.week_no, c.model, count(*) AS dedup_rows FROM kept k JOIN cmap c ON {code('k.sku')} = c.code
          GROUP BY k.week_no, c.model)
SELECT r.week_no, r.model, r.raw_rows, coalesce(d.dedup_rows, 0) AS dedup_rows,
       CASE WHEN r.raw_rows <> coalesce(d.dedup_rows, 0) THEN 'CHECK' ELSE '' END AS flag
FROM raw r LEFT JOIN dedup d USING (week_no, model)"""
    w, wkey = "Y2026W24", 202624
    label_key = (
        "CASE WHEN regexp_full_match(week_no, 'Y\\d{4}W\\d+') "
        "THEN CAST(regexp_extract(week_no, '^Y(\\d{4})W(\\d+)$', 1) AS INTEGER) * 100 "
        "+ CAST(regexp_extract(week_no, '^Y(\\d{4})W(\\d+)$', 2) AS INTEGER) ELSE 0 END"
    )
    monday = (
        "CAST(date_trunc('week', make_date(CAST(regexp_extract({c}, '^Y(\\d{{4}})W(\\d+)$', 1) AS INTEGER), 1, 4)) "
        "+ INTERVAL 7 DAY * (CAST(regexp_extract({c}, '^Y(\\d{{4}})W(\\d+)$', 2) AS INTEGER) - 1) AS DATE)"
    )
    opening_qty = opening_qty_sql("q")
    roll_ctes = f"""ok AS (SELECT DISTINCT week_no, {label_key} AS k FROM opening_stock),
b AS (SELECT week_no AS b FROM ok WHERE k <= {wkey} ORDER BY k DESC, week_no DESC LIMIT 1),
bm AS (SELECT b, {monday.format(c='b')} AS bmon, {monday.format(c="'" + w + "'")} AS wmon FROM b),
r AS (SELECT strftime(d, 'Y%GW%V') AS week_no FROM bm, generate_series(bmon, wmon - INTERVAL 7 DAY, INTERVAL 7 DAY) t(d)
      WHERE bmon < wmon),
op_rows AS (
  SELECT coalesce(c1.model, c2.model) AS model, {trim_ws_sql('o.qty')} AS q
  FROM opening_stock o JOIN b ON o.week_no = b.b
  LEFT JOIN cmap c1 ON {code('o.vendor_sku')} = c1.code LEFT JOIN cmap c2 ON {code('o.erp_sku')} = c2.code),
op AS (SELECT model, coalesce(sum(CAST({opening_qty} AS BIGINT)), 0) AS opening FROM op_rows WHERE model IS NOT NULL GROUP BY model),
rec_sku AS (SELECT sku, count(DISTINCT serial) AS n FROM receipts WHERE week_no IN (SELECT week_no FROM r) AND sku IS NOT NULL GROUP BY sku),
rec AS (SELECT c.model, sum(n) AS rec_r FROM rec_sku s JOIN cmap c ON {code('s.sku')} = c.code GROUP BY c.model),
sold_kept AS (SELECT * FROM (SELECT *, {survivor('serial')} AS rn FROM unit_sales WHERE week_no IN (SELECT week_no FROM r)) WHERE rn = 1),
sold AS (SELECT c.model, count(*) AS sold_r FROM sold_kept k JOIN cmap c ON {code('k.sku')} = c.code GROUP BY c.model),
pur AS (SELECT c.model, count(*) AS purchase FROM receipts x JOIN cmap c ON {code('x.sku')} = c.code WHERE x.week_no = '{w}' GROUP BY c.model),
wk_kept AS (SELECT * FROM (SELECT *, {survivor('serial')} AS rn FROM unit_sales WHERE week_no = '{w}') WHERE rn = 1),
act AS (SELECT c.model, count(*) AS actual_sale FROM wk_kept k JOIN cmap c ON {code('k.sku')} = c.code GROUP BY c.model),
spine AS (SELECT DISTINCT model FROM model_codes),
j AS (
  SELECT s.model, (SELECT b FROM b) AS baseline_week,
    CASE WHEN (SELECT b FROM b) IS NULL THEN 0
         WHEN (SELECT b FROM b) = '{w}' THEN coalesce(op.opening, 0)
         ELSE coalesce(op.opening, 0) + coalesce(rec.rec_r, 0) - coalesce(sold.sold_r, 0) END AS inhand,
    coalesce(pur.purchase, 0) AS purchase, coalesce(act.actual_sale, 0) AS actual_sale
  FROM spine s LEFT JOIN op USING (model) LEFT JOIN rec USING (model) LEFT JOIN sold USING (model)
  LEFT JOIN pur USING (model) LEFT JOIN act USING (model)),
roll AS (
  SELECT model, baseline_week, inhand, purchase, actual_sale, inhand + purchase AS available,
         inhand + purchase - actual_sale AS balance FROM j)"""
    rollforward = f"""WITH {CODE_MAP_CTE},
{roll_ctes}
SELECT model, baseline_week, inhand, purchase, actual_sale, available, balance FROM roll"""
    four = ", ".join(f"'{x}'" for x in py_trailing(w, 4))
    velocity = f"""WITH {CODE_MAP_CTE},
{roll_ctes},
lw_kept AS (SELECT * FROM (SELECT *, {survivor('serial')} AS rn FROM unit_sales WHERE week_no = '{py_shift(w, -1)}') WHERE rn = 1),
lw AS (SELECT c.model, count(*) AS n FROM lw_kept k JOIN cmap c ON {code('k.sku')} = c.code GROUP BY c.model),
f_kept AS (SELECT * FROM (SELECT *, {survivor('serial, week_no')} AS rn FROM unit_sales WHERE week_no IN ({four})) WHERE rn = 1),
f4 AS (SELECT c.model, count(*) AS n FROM f_kept k JOIN cmap c ON {code('k.sku')} = c.code GROUP BY c.model),
v AS (SELECT r.model, r.balance, coalesce(lw.n, 0) AS last_week_sale, coalesce(f4.n, 0) AS four_week_sale
      FROM roll r LEFT JOIN lw USING (model) LEFT JOIN f4 USING (model))
SELECT model, last_week_sale, four_week_sale,
  CASE WHEN four_week_sale = 0 THEN (CASE WHEN balance = 0 THEN NULL ELSE CAST('inf' AS DOUBLE) END)
       ELSE floor((80 * balance + four_week_sale) / (2 * four_week_sale)) / 10.0 END AS weeks_of_supply
FROM v"""
    opening_model = f"""WITH {CODE_MAP_CTE},
ok AS (SELECT DISTINCT week_no, {label_key} AS k FROM opening_stock),
b AS (SELECT week_no AS b FROM ok WHERE k <= {wkey} ORDER BY k DESC, week_no DESC LIMIT 1),
op_rows AS (
  SELECT coalesce(c1.model, c2.model) AS model, {trim_ws_sql('o.qty')} AS q
  FROM opening_stock o JOIN b ON o.week_no = b.b
  LEFT JOIN cmap c1 ON {code('o.vendor_sku')} = c1.code LEFT JOIN cmap c2 ON {code('o.erp_sku')} = c2.code)
SELECT model, (SELECT b FROM b) AS baseline_week, coalesce(sum(CAST({opening_qty} AS BIGINT)), 0) AS opening
FROM op_rows WHERE model IS NOT NULL GROUP BY model"""
    asof = f"""WITH r AS (
  SELECT DISTINCT week_no FROM (SELECT week_no FROM receipts UNION ALL SELECT week_no FROM unit_sales)),
rk AS (SELECT week_no, {label_key} AS k FROM r WHERE {label_key} <> 0),
ok AS (SELECT DISTINCT week_no, {label_key} AS k FROM opening_stock),
pick AS (
  SELECT rk.week_no, arg_max(ok.week_no, (ok.k, ok.week_no)) AS baseline_week
  FROM rk LEFT JOIN ok ON ok.k <= rk.k GROUP BY rk.week_no)
SELECT week_no, baseline_week,
  CASE WHEN baseline_week IS NOT NULL THEN CAST(({monday.format(c='week_no')} - {monday.format(c='baseline_week')}) / 7 AS INTEGER) END AS weeks_since
FROM pick"""
    adjust_ctes = f"""ov AS (
  SELECT model, arg_max(reported_on_hand, (updated_at, reported_on_hand)) AS override FROM inventory_overrides
  WHERE week_no = '{w}' AND reported_on_hand IS NOT NULL GROUP BY model),
adj AS (
  SELECT r.*, coalesce(ov.override, r.inhand) AS reported_on_hand, r.available - coalesce(ov.override, r.inhand) AS adjusted
  FROM roll r LEFT JOIN ov USING (model)),
flagged AS (
  SELECT *, CASE WHEN reported_on_hand = inhand THEN '' WHEN adjusted >= 0 THEN 'CHK MODEL SALES' ELSE 'CHK SKU SALE' END
    AS adjusted_check FROM adj)"""
    adjustment = f"""WITH {CODE_MAP_CTE},
{roll_ctes},
{adjust_ctes}
SELECT model, inhand, available, reported_on_hand, adjusted, adjusted_check FROM flagged"""
    needs_check = f"""WITH {CODE_MAP_CTE},
{roll_ctes},
{adjust_ctes}
SELECT model, inhand, purchase, available, reported_on_hand, adjusted, adjusted_check FROM flagged WHERE adjusted_check <> ''"""
    negative = f"""WITH {CODE_MAP_CTE},
{roll_ctes}
SELECT model, baseline_week, inhand, purchase, actual_sale, balance FROM roll WHERE balance < 0"""
    return {
        "inventory_adjustment": adjustment,
        "needs_check": needs_check,
        "negative_balances": negative,
        "weekly_purchases": weekly_purchases,
        "lifetime_serials": lifetime,
        "sales_velocity": velocity,
        "opening_by_model": opening_model,
        "baseline_asof": asof,
        "weekly_sales": weekly_sales,
        "sale_mismatch": mismatch,
        "stock_rollforward": rollforward,
    }


STOCK_SQL = _stock_sql()


# Age buckets of unsold stock, in whole ISO weeks since the receipt week.
AGE_BUCKETS = [(0, 4, "0-4"), (5, 8, "5-8"), (9, 12, "9-12"), (13, 26, "13-26"), (27, None, "27+")]


def stock_aging(receipts: DataFrame, unit_sales: DataFrame, models: DataFrame, w: str) -> DataFrame:
    """Unsold received units per model and age bucket at report week w.

    A receipt row counts when its serial was never sold (either feed, valid SKU)
    and its week is a real ISO week label at or before w; age is whole ISO weeks
    from that week to w.
    """
    from ..functions.weeks import is_real_week
    from .sales import sold_serials

    rec = receipts.where(is_real_week("week_no") & (week_key("week_no") <= py_week_key(w)))
    unsold = rec.join(sold_serials(unit_sales), "serial", "left_anti")
    age = (F.datediff(F.lit(py_monday(w)), week_monday("week_no")) / 7).cast("int")
    bucket = None
    for lo, hi, label in AGE_BUCKETS:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    per_sku = unsold.groupBy("sku", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(age).alias("_oldest")
    )
    mapped = map_codes(per_sku, "sku", code_map(models)).where(F.col("model").isNotNull())
    return mapped.groupBy("model", "age_bucket").agg(
        F.sum("_n").cast("bigint").alias("units"), F.max("_oldest").alias("oldest_weeks")
    )


def _aging_sql(w: str = "Y2026W24") -> str:
    from .catalog import CODE_MAP_CTE, trim_ws_sql

    monday = py_monday(w).isoformat()
    buckets = " ".join(
        f"WHEN age >= {lo} THEN '{label}'" if hi is None else f"WHEN age BETWEEN {lo} AND {hi} THEN '{label}'"
        for lo, hi, label in AGE_BUCKETS
    )
    return f"""WITH {CODE_MAP_CTE},
sold AS (SELECT DISTINCT serial FROM unit_sales WHERE sku IS NOT NULL AND sku <> 'N/A'),
r AS (
  SELECT sku, week_no, CAST(date_trunc('week', make_date(CAST(substr(week_no, 2, 4) AS INTEGER), 1, 4))
           + INTERVAL 7 DAY * (CAST(substr(week_no, 7, 2) AS INTEGER) - 1) AS DATE) AS monday
  FROM receipts x
  WHERE regexp_full_match(week_no, 'Y\\d{{4}}W\\d{{2}}') AND CAST(substr(week_no, 7, 2) AS INTEGER) BETWEEN 1 AND 53
    AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.serial = x.serial)),
real AS (SELECT sku, CAST((DATE '{monday}' - monday) / 7 AS INTEGER) AS age FROM r
         WHERE strftime(monday, 'Y%GW%V') = week_no AND monday <= DATE '{monday}')
SELECT c.model, CASE {buckets} END AS age_bucket, count(*) AS units, max(age) AS oldest_weeks
FROM real JOIN cmap c ON upper({trim_ws_sql('real.sku')}) = c.code
GROUP BY c.model, 2"""


STOCK_AGING_SQL = _aging_sql()
