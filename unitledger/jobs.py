"""Ready-to-run jobs: each takes a SparkSession and the folder holding the ledger's
Parquet tables, and returns the result as a lazy DataFrame.

Report parameters (week, as-of date, search text) are keyword arguments with
the defaults the weekly report uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.weeks import py_year_weeks
from .operators import bulletins as b
from .operators import catalog, claims, cleanse, cohorts, ingest, promo_feed, reconcile, sales, stock
from .operators import promotions as promo
from .operators.changes import apply_change
from .plans import adhoc, intake, review, summary
from .sources import workbooks
from .sources.store import RunStore, append_conformed, checkpoint_dir, shared
from .sources.tables import SCHEMAS, Ledger, table_path
from .sources.workbooks import serial_requests
from .streaming import receipts as receipt_stream
from .streaming import sales as sales_stream

REPORT_WEEK = "Y2026W24"
AS_OF = dt.date(2026, 6, 12)
REVIEWED_AT = dt.datetime(2026, 6, 12, 9, 0)


# Reconciliation -------------------------------------------------------------

def sold_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sold_units(Ledger(spark, base_dir).unit_sales)


def closing_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.closing_overview(t.receipts, t.registry, t.unit_sales)


def duplicate_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile.duplicate_serials(Ledger(spark, base_dir).receipts)


def orphan_serials(spark: SparkSession, base_dir: str, q: str = "") -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.orphan_serials(t.receipts, t.registry, t.unit_sales, q)


def orphans_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.orphans_by_sku(t.receipts, t.registry, t.unit_sales)


def po_traceability(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.po_traceability(t.receipts, t.unit_sales)


def po_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.po_detail(t.receipts, t.unit_sales)


def serial_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.serial_trace(t.receipts, t.registry, t.unit_sales)


def sku_search(spark: SparkSession, base_dir: str, q: str = "vx-bw1") -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.sku_search(t.receipts, t.unit_sales, q)


def serial_search(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.serial_search(serial_requests(t.workbook_rows), t.receipts, t.unit_sales)


def search_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.search_coverage(serial_requests(t.workbook_rows), t.receipts, t.unit_sales)


def missing_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return reconcile.missing_serials(serial_requests(t.workbook_rows), t.receipts, t.unit_sales)


def feed_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile.feed_overlap(Ledger(spark, base_dir).unit_sales)


# Catalogue and stock --------------------------------------------------------

def model_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.model_lookup(Ledger(spark, base_dir).model_codes)


def family_siblings(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.family_siblings(Ledger(spark, base_dir).model_codes)


def family_members(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return catalog.family_members(t.promotions, t.model_codes)


def opening_by_model(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.opening_by_model(t.opening_stock, catalog.code_map(t.model_codes), stock.baseline(t.opening_stock, w))


def baseline_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.baseline_asof(t.receipts, t.unit_sales, t.opening_stock)


def weekly_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.weekly_purchases(t.receipts, catalog.code_map(t.model_codes))


def weekly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.weekly_sales(t.unit_sales, catalog.code_map(t.model_codes))


def lifetime_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.lifetime_serials(t.receipts, catalog.code_map(t.model_codes))


def lifetime_serials_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct serials per model from kept sketches; only weeks with new rows are counted again."""
    t = Ledger(spark, base_dir)
    sketches = _store(spark).replace(stock.serial_sketches(t.receipts, t.serial_sketches), "serial_sketches")
    return stock.lifetime_serials_approx(sketches, catalog.code_map(t.model_codes))


def sale_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.sale_mismatch(t.unit_sales, catalog.code_map(t.model_codes))


def dedupe_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.dedupe_sales(Ledger(spark, base_dir).unit_sales)


def sell_through(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return cohorts.sell_through(t.receipts, t.unit_sales, catalog.code_map(t.model_codes))


def sales_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sold unit with its day, week and model put right; later jobs read it as the published ``sales_repaired``."""
    t = Ledger(spark, base_dir)
    return _store(spark).publish(sales.sales_repair(t.unit_sales, catalog.code_map(t.model_codes)), "sales_repaired")


def stock_rollforward(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.stock_rollforward(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, w)


def sales_velocity(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.sales_velocity(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, w)


def inventory_adjustment(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    roll = stock.stock_rollforward(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, w)
    adj = stock.inventory_adjustment(roll, t.inventory_overrides, w)
    return adj.select("model", "inhand", "available", "reported_on_hand", "adjusted", "adjusted_check")


def needs_check(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    roll = stock.stock_rollforward(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, w)
    adj = stock.inventory_adjustment(roll, t.inventory_overrides, w).where("adjusted_check != ''")
    return adj.select("model", "inhand", "purchase", "available", "reported_on_hand", "adjusted", "adjusted_check")


def negative_balances(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    roll = stock_rollforward(spark, base_dir, w)
    return roll.where("balance < 0").select("model", "baseline_week", "inhand", "purchase", "actual_sale", "balance")


def stock_summary(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.stock_summary(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, t.inventory_overrides, w)


# Promotions -----------------------------------------------------------------

def _typed(t: Ledger):
    return promo.typed_promotions(t.promotions, catalog.code_map(t.model_codes))


def all_promos(spark: SparkSession, base_dir: str) -> DataFrame:
    return _typed(Ledger(spark, base_dir)).select(*promo.ALL_PROMOS_COLUMNS)


def best_promo(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return promo.best_promo(_typed(Ledger(spark, base_dir)), as_of).drop("chosen_row")


def promo_totals(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    typed = _typed(Ledger(spark, base_dir))
    return promo.promo_totals(typed, promo.best_promo(typed, as_of))


def price_protection(spark: SparkSession, base_dir: str) -> DataFrame:
    return promo.price_protection(_typed(Ledger(spark, base_dir)))


def promo_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return claims.promo_claims(t.promotions, t.unit_sales, t.model_codes)


def protected_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return claims.protected_stock(t.promotions, t.receipts, t.unit_sales, t.model_codes)


def promo_detail(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return promo.promo_detail(_typed(Ledger(spark, base_dir)), as_of)


def promo_list(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return promo.promo_list(_typed(Ledger(spark, base_dir)), as_of)


def filter_report(spark: SparkSession, base_dir: str, pattern: str = "rf0.0*1$", as_of: dt.date = AS_OF) -> DataFrame:
    return promo.filter_report(promo_list(spark, base_dir, as_of), pattern)


def promo_signals(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Ledger(spark, base_dir)
    typed = _typed(t)
    return promo.promo_signals(t.model_codes, typed, promo.best_promo(typed, as_of), t.bundles, as_of)


def recent_promo(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, as_of: dt.date = AS_OF) -> DataFrame:
    t = Ledger(spark, base_dir)
    return promo.recent_promo(t.model_codes, _typed(t), w, as_of)


def combo_match(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    cmap = catalog.code_map(t.model_codes)
    week = stock.units_sold_by_model(t.unit_sales.where(f"week_no = '{w}'"), cmap, ["serial"], [], "actual_sale")
    return promo.combo_match(t.model_codes, t.bundles, week)


def report_kpis(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Ledger(spark, base_dir)
    cmap = catalog.code_map(t.model_codes)
    plist = promo.promo_list(promo.typed_promotions(t.promotions, cmap), as_of)
    return promo.report_kpis(t.model_codes, stock.lifetime_serials(t.receipts, cmap), plist)


# Weekly report --------------------------------------------------------------

def weekly_summary(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, as_of: dt.date = AS_OF) -> DataFrame:
    return summary.build_summary(Ledger(spark, base_dir), w, as_of)


def market_views(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, as_of: dt.date = AS_OF) -> DataFrame:
    """Both views in one frame: the regular view's columns plus a ``view`` tag; SM rows carry SM values."""
    rm, sm = summary.market_views(shared(summary.build_summary(Ledger(spark, base_dir), w, as_of)))
    return rm.withColumn("view", F.lit("RM")).unionByName(sm.withColumn("view", F.lit("SM")), allowMissingColumns=True)


def alert_flags(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, as_of: dt.date = AS_OF) -> DataFrame:
    return summary.alert_flags(summary.build_summary(Ledger(spark, base_dir), w, as_of, apply_reviews=False))


def apply_overrides(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, as_of: dt.date = AS_OF) -> DataFrame:
    return summary.build_summary(Ledger(spark, base_dir), w, as_of, apply_reviews=True)


def latest_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.latest_overrides(Ledger(spark, base_dir).cell_overrides)


# Cleansing and profiling ----------------------------------------------------

def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return cleanse.normalize_dates(t.receipts, t.promotions)


def normalize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.normalize_amounts(Ledger(spark, base_dir).promotions)


def coerce_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.coerce_numbers(Ledger(spark, base_dir).promotions)


def normalize_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.normalize_cells(Ledger(spark, base_dir).cell_overrides)


def flatten_opening(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.flatten_opening(Ledger(spark, base_dir).opening_stock)


def label_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.label_weeks(Ledger(spark, base_dir).unit_sales)


def week_ranges(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    return cleanse.week_ranges(Ledger(spark, base_dir).receipts, n)


def report_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return cleanse.report_weeks(t.receipts, t.unit_sales)


def date_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return cleanse.date_quality_profile(t.receipts, t.unit_sales)


def daily_movement_report(
    spark: SparkSession, base_dir: str, start: dt.date = dt.date(2026, 3, 1), end: dt.date = dt.date(2026, 5, 31)
) -> DataFrame:

    t = Ledger(spark, base_dir)
    return cleanse.daily_movement_report(t.receipts, t.unit_sales, t.model_codes, start, end)


def format_fields(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, as_of: dt.date = AS_OF) -> DataFrame:
    t = Ledger(spark, base_dir)
    stock_part = stock.stock_summary(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, t.inventory_overrides, w)
    best = promo.best_promo(_typed(t), as_of)
    return summary.format_fields(stock_part, best)


# Bulletins ------------------------------------------------------------------

def bulletin_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return b.bulletin_headers(Ledger(spark, base_dir).bulletins)


def bulletin_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return b.bulletin_rows(Ledger(spark, base_dir).bulletins)


def bulletin_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return b.bulletin_deltas(Ledger(spark, base_dir).bulletins)


def bulletin_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulletins that cannot be processed, set aside with the reason."""
    return _store(spark).write(b.bulletin_rejects(Ledger(spark, base_dir).bulletins), "bulletin_rejects")


def resolve_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return b.resolve_deltas(t.bulletins, t.promotions)


def classify_promo_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    out = b.classify_promo_rows(b.incoming_rows(t.bulletins), t.promotions)
    return out.select("doc_id", "pos", "code", "qty", "class", "prior_qty")


def latest_prior_promo(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return b.latest_prior_promo(b.incoming_rows(t.bulletins), t.promotions)


def promo_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    inc = b.incoming_rows(t.bulletins)
    return b.promo_changes(inc, b.latest_prior_promo(inc, t.promotions))


def coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return b.coverage_gaps(b.bulletin_rows(t.bulletins), catalog.family_siblings(t.model_codes))


def allocate_family_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return promo_feed.allocate_family_qty(t.promotions, t.model_codes)


def recent_logs(spark: SparkSession, base_dir: str, n: int = 200) -> DataFrame:
    return promo_feed.recent_logs(Ledger(spark, base_dir).promo_log, n)


def upload_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return promo_feed.upload_history(Ledger(spark, base_dir).promo_log)


# Workbooks ------------------------------------------------------------------

def resolve_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return workbooks.resolve_columns(Ledger(spark, base_dir).workbook_rows)


def po_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.po_enrich(Ledger(spark, base_dir).workbook_rows)


def batch_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.batch_header(Ledger(spark, base_dir).workbook_rows)


def sheet_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.sheet_dates(Ledger(spark, base_dir).workbook_rows)


def conform_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.conform_invoice(Ledger(spark, base_dir).workbook_rows)


def ingest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = Ledger(spark, base_dir).workbook_rows
    return ingest.ingest_metrics(ingest.conform_invoice(rows), rows)


def duplicate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    out = ingest.duplicate_check(ingest.conform_invoice(t.workbook_rows), t.registry, t.receipts)
    return out.select("batch_id", "row_no", "serial", "known_rows", "status")


def insert_new_receipts(spark: SparkSession, base_dir: str, force: bool = False) -> DataFrame:
    t = Ledger(spark, base_dir)
    return intake.append_receipts(ingest.conform_invoice(t.workbook_rows), t.registry, t.receipts, _store(spark), force)


def ingest_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_grid(Ledger(spark, base_dir).workbook_rows)


# Jobs that write ------------------------------------------------------------

def _store(spark: SparkSession):
    return RunStore(spark)


def append_promo_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    appended, _ = intake.append_versions(t.bulletins, t.promotions, _store(spark))
    return appended.select(*intake.APPEND_COLUMNS)


def promo_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    _, log = intake.append_versions(t.bulletins, t.promotions, _store(spark))
    return log.select(*intake.AUDIT_COLUMNS)


def annotate_promo_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    _, appended = intake.promotion_versions(t.bulletins, t.promotions, with_deltas=False)
    incoming = b.incoming_rows(t.bulletins)
    changes = b.promo_changes(incoming, b.latest_prior_promo(incoming, t.promotions))
    members = promo_feed.family_members_of(appended.select("code"), t.model_codes)
    return promo_feed.annotate(appended, changes, members)


def bulletin_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    return intake.bulletin_intake(t, t.promotions, _store(spark)).select(*intake.INTAKE_COLUMNS)


def revert_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove the rows of undone uploads from the stored promotions, for this and all later jobs."""
    t = Ledger(spark, base_dir)
    store = _store(spark)
    kept, log = promo_feed.revert_uploads(t.promotions, t.promo_log)
    store.replace(log, "promo_log")
    return store.replace(kept, "promotions").select("row_no", "upload_id")


def promotion_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored promotions after undoing reverted uploads and taking in bulletins and grids, kept for later jobs."""
    return intake.promotion_ledger(Ledger(spark, base_dir), _store(spark))


def promo_sheet_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append promotion grid rows that the stored promotions lack, family codes split; the keys of the new rows."""
    t = Ledger(spark, base_dir)
    store = _store(spark)
    new = promo_feed.promo_sheet_sync(workbooks.grid_rows(t.workbook_rows), t.promotions, t.model_codes)
    new = store.write(new, "promotion_feed_new")
    rows = promo_feed.grid_promotions(new, t.promotions, f"grid-{store.run_id}")
    store.extend(store.write(rows, "promotion_feed_appended"), "promotions")
    return new.drop(*promo_feed.GRID_DETAILS)


def promo_backfill(spark: SparkSession, base_dir: str, dry_run: bool = False, upload_id: str | None = None) -> DataFrame:
    t = Ledger(spark, base_dir)
    new = promo_feed.promo_backfill(workbooks.grid_rows(t.workbook_rows), t.promotions)
    if not dry_run:
        store = _store(spark)
        new = store.write(new, "promotions_missing")
        rows = promo_feed.grid_promotions(new, t.promotions, upload_id or f"backfill-{store.run_id}")
        store.extend(store.write(rows, "promotions_backfilled"), "promotions")
    return new.drop(*promo_feed.GRID_DETAILS)


def receipt_ingest(spark: SparkSession, base_dir: str, force: bool = False) -> DataFrame:
    t = Ledger(spark, base_dir)
    return intake.receipt_ingest(t.workbook_rows, t.registry, t.receipts, _store(spark), force)


def arrange_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store receipts and sales in the order of their weeks; (table_name, week_no, n_rows) of what was stored.

    Reports filter by week. On an arranged table, Parquet's statistics let them skip all
    other weeks. A week may spread over several files, so a busy one stays no single task.
    """
    t = Ledger(spark, base_dir)
    store = _store(spark)
    found = []
    for name in ("receipts", "unit_sales"):
        stored = store.replace(getattr(t, name).repartitionByRange("week_no", "serial").sortWithinPartitions("week_no", "serial"), name)
        found.append(stored.groupBy(F.lit(name).alias("table_name"), "week_no").agg(F.count("*").alias("n_rows")))
    return found[0].unionByName(found[1])


def change_table(
    spark: SparkSession, base_dir: str, table: str, changes: DataFrame, keys: list[str], log_id: str, at: dt.datetime, description: str
) -> DataFrame:
    """Apply a keyed change set to a ledger table, for all later jobs, and log it; the log row."""
    store = _store(spark)
    before = getattr(Ledger(spark, base_dir), table)
    after, log = apply_change(before, changes, keys, log_id, at, description)
    log = store.write(log, f"change_log_{log_id}")
    if after is not before:
        store.replace(after, table)
    store.extend(log, "change_log")
    return log


def export_orphans_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Ledger(spark, base_dir)
    store = _store(spark)
    orphans = reconcile.orphan_serials(t.receipts, t.registry, t.unit_sales)
    store.write_csv(orphans, "orphan_serials_csv")
    store.write_csv(reconcile.po_traceability(t.receipts, t.unit_sales), "po_traceability_csv")
    return orphans


def publish_report(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    stock_part = stock.stock_summary(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, t.inventory_overrides, w)
    cols = ["model", "type", "inhand", "purchase", "actual_sale", "balance", "reported_on_hand", "adjusted_check", "weeks_of_supply"]
    return _store(spark).publish(summary.publish_frame(stock_part.select(*cols), w), f"reports/weekly_stock_summary_{w}")


def upsert_inventory_override(spark: SparkSession, base_dir: str) -> DataFrame:
    return _store(spark).write(review.compact_inventory_overrides(Ledger(spark, base_dir).inventory_overrides), "inventory_overrides")


def upsert_cell_override(spark: SparkSession, base_dir: str) -> DataFrame:
    return _store(spark).write(review.compact_cell_overrides(Ledger(spark, base_dir).cell_overrides), "cell_overrides")


# Review loop ----------------------------------------------------------------

def _review_diffs(t: Ledger, w: str) -> DataFrame:
    stock_part = stock.stock_summary(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, t.inventory_overrides, w)
    return review.cell_diff(review.edited_sheet(t.cell_overrides, w), review.report_cells(stock_part))


def cell_diff(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    return _review_diffs(Ledger(spark, base_dir), w).select("model", "column_name", "sheet_value", "computed_value")


def _queue_new_edits(spark: SparkSession, t: Ledger, saved: DataFrame, w: str, at: dt.datetime) -> DataFrame:
    """Compare saved cells with the report before reviews and queue the edits that do not wait already; the new queue rows."""
    store = _store(spark)
    report = store.write(summary.build_summary(t, w, AS_OF, apply_reviews=False), "report_before_reviews")
    new = store.write(review.queue_edits(review.edited_cells(saved, report), t.edit_queue, w, at), "edits_queued")
    store.extend(new, "edit_queue")
    return new


def queue_edits(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, detected_at: dt.datetime = REVIEWED_AT) -> DataFrame:
    """Queue the cells of both report tabs that were edited for a week, unless the same edit already waits."""
    t = Ledger(spark, base_dir)
    return _queue_new_edits(spark, t, t.cell_overrides.where(F.col("week_no") == w), w, detected_at)


def sheet_review(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, detected_at: dt.datetime = REVIEWED_AT) -> DataFrame:
    """Find every cell of both report tabs whose newest text of any week differs from the report, and queue those that do not wait already."""
    t = Ledger(spark, base_dir)
    new = _queue_new_edits(spark, t, t.cell_overrides, w, detected_at)
    return new.select("tab_name", "model", "column_name", "sheet_value", "computed_value")


def decide_edits(spark: SparkSession, base_dir: str, decisions: DataFrame, decided_at: dt.datetime) -> DataFrame:
    """Apply (edit_id, approve, decided_by) decisions to the queue; approved values are saved for later reports. The queue afterwards."""
    t = Ledger(spark, base_dir)
    store = _store(spark)
    after, saves = review.resolve_edits(t.edit_queue, decisions, decided_at)
    store.extend(store.write(saves, "edits_approved"), "cell_overrides")
    return store.replace(after, "edit_queue")


def review_close(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK, as_of: dt.date = AS_OF) -> DataFrame:
    """Save approved edits as overrides, publish the restated report of a week and list the cells that changed."""
    t = Ledger(spark, base_dir)
    store = _store(spark)
    new = store.write(append_conformed(review.approved_saves(t.edit_queue), SCHEMAS["cell_overrides"]).subtract(t.cell_overrides), "edits_approved")
    report = store.write(summary.build_summary(t, w, as_of, apply_reviews=False), "report_before_reviews")
    changed, restated = review.changed_cells(report, t.cell_overrides, t.cell_overrides.unionByName(new), w)
    changed = store.write(changed, "cells_restated")
    store.publish(summary.publish_frame(restated, w), f"reports/weekly_summary_{w}")
    store.extend(new, "cell_overrides")
    return changed


def unapplied_overrides(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    """Reviewed cells that the weekly report cannot take, with the reason, for the reviewer to mend."""
    t = Ledger(spark, base_dir)
    return summary.unapplied_overrides(summary.build_summary(t, w, AS_OF, apply_reviews=False), t.cell_overrides, w)


def pending_edits(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    return review.pending_edits(Ledger(spark, base_dir).edit_queue, w)


def run_select(spark: SparkSession, base_dir: str, sql: str | None = None, max_rows: int | None = None) -> DataFrame:
    """An analyst's read-only SQL over the ledger tables, registered as temporary views."""
    return adhoc.run_select(spark, Ledger(spark, base_dir), sql, max_rows)


# Streaming ------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    store = _store(spark)
    ck_root = checkpoint_dir(spark) or store.path
    return store.table(name), f"{ck_root.rstrip('/')}/{name}-{store.run_id}"


def receipt_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the continuous invoice ingest over the workbook rows until caught up; the appended rows."""
    t = Ledger(spark, base_dir)
    sink, ck = _stream_paths(spark, "receipt_stream")
    receipt_stream.start_receipt_stream(spark, table_path(base_dir, "workbook_rows"), sink, ck).awaitTermination()
    store = _store(spark)
    appended = store.write(receipt_stream.appended_lines(spark, sink, t.registry, t.receipts), "receipts_appended")
    store.extend(appended, "receipts")
    return appended


def sales_stream_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming survivor table over both sales feeds until caught up; the current sold units."""
    sink, ck = _stream_paths(spark, "sold_units_stream")
    q = sales_stream.start_sales_stream(spark, table_path(base_dir, "unit_sales"), sink, ck)
    q.awaitTermination()
    return sales_stream.current_sold_units(spark, sink)


def stock_summary_history(spark: SparkSession, base_dir: str, year: int = 2026) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.stock_history(t.receipts, t.unit_sales, t.model_codes, t.opening_stock, py_year_weeks(year))


# Domain reports -------------------------------------------------------------

def customer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile.customer_sales(Ledger(spark, base_dir).unit_sales)


def stock_aging(spark: SparkSession, base_dir: str, w: str = REPORT_WEEK) -> DataFrame:
    t = Ledger(spark, base_dir)
    return stock.stock_aging(t.receipts, t.unit_sales, t.model_codes, w)
