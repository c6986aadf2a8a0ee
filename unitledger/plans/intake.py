"""Intake jobs that change stored tables: bulletins into promotion versions, invoices into the ledger.

Parquet has no row-level DML, so each job writes its changes as new datasets in
a :class:`~unitledger.sources.store.RunStore` folder: appended rows, audit rows,
rejects and held batches. New promotions, log rows and receipts also join their
ledger tables. Results are read back from storage, which also cuts the lineage
before the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import grid_start_date
from ..functions.numbers import amount
from ..operators import bulletins as b
from ..operators import ingest, promo_feed
from ..operators.bulletins import market_of
from ..operators.promotions import parsed_promotions
from ..sources.store import RunStore, append_conformed
from ..sources.tables import Ledger
from ..sources.workbooks import grid_rows

INTAKE_COLUMNS = ["doc_id", "pos", "market", "promo_no", "code", "start_date", "end_date", "qty", "per_unit", "total_value"]
APPEND_COLUMNS = [
    "doc_id", "pos", "market", "title", "product", "promo_no", "code", "start_date", "end_date", "start_week",
    "end_week", "qty", "per_unit", "total_value", "claimed_qty", "claimed_value", "remaining_qty", "remaining_value",
    "sent_date", "upload_id",
]
AUDIT_COLUMNS = ["doc_id", "pos", "log_id", "action", "old_qty", "new_qty", "old_total", "new_total", "reverted"]
#: Promotions of any origin, with typed columns.
PROMOTION_LAYOUT = (
    "origin string, origin_id string, origin_no bigint, market string, title string, product string, promo_no string, "
    "code string, erp_sku string, start_date date, start_week string, end_date date, end_week string, qty bigint, "
    "per_unit decimal(18,4), total_value decimal(18,4), claimed_qty bigint, claimed_value decimal(18,4), "
    "remaining_qty bigint, remaining_value decimal(18,4), sent_date date, promo_type string, upload_id string"
)
TARGET_TABLE = {"RM": "promotion_data", "SM": "promotion_sm"}


def as_stored_promotions(appended: DataFrame, promotions: DataFrame) -> DataFrame:
    """Appended versions in the stored promotions layout (text columns), numbered after the table's last row."""
    ts = "yyyy-MM-dd HH:mm:ss"
    rows = promo_feed.numbered_after(appended, promotions, "sent_date", "doc_id", "pos").select(
        "market", "title", "product", "promo_no",
        F.col("code").alias("vendor_sku"), F.lit(None).cast("string").alias("erp_sku"),
        F.date_format("start_date", ts).alias("start_date"), "start_week",
        F.date_format("end_date", ts).alias("end_date"), "end_week",
        F.col("qty").cast("string").alias("qty"), F.col("per_unit").cast("string").alias("per_unit"),
        F.col("total_value").cast("string").alias("total_value"),
        F.col("claimed_qty").cast("string").alias("claimed_qty"),
        F.col("claimed_value").cast("string").alias("claimed_value"),
        F.col("remaining_qty").cast("string").alias("remaining_qty"),
        F.col("remaining_value").cast("string").alias("remaining_value"),
        F.date_format("sent_date", ts).alias("sent_date"), F.lit(None).cast("string").alias("promo_type"),
        "upload_id", "row_no",
    )
    return rows.select(*promotions.columns)


class Extraction:
    """Headers, rows, quantity updates and their completion, extracted once per run and stored."""

    def __init__(self, bulletins: DataFrame, promotions: DataFrame, store: RunStore | None = None):
        def keep(df: DataFrame, name: str) -> DataFrame:
            return store.write(df, name) if store is not None else df

        self.bulletins = bulletins
        self.heads = keep(b.bulletin_headers(bulletins), "bulletin_headers")
        self.rows = keep(b.bulletin_rows(bulletins), "bulletin_rows")
        self.deltas = keep(b.bulletin_deltas(bulletins, self.rows), "bulletin_deltas")
        self.resolved = keep(b.resolve_deltas(bulletins, promotions, self.heads, self.deltas), "resolved_deltas")

    def incoming(self, promotions: DataFrame, with_deltas: bool) -> DataFrame:
        return b.incoming_rows(self.bulletins, promotions, with_deltas, self.heads, self.rows, self.resolved)

    def rejects(self) -> DataFrame:
        return b.bulletin_rejects(self.bulletins, self.heads, self.rows, self.deltas)


def promotion_versions(bulletins: DataFrame, promotions: DataFrame, with_deltas: bool,
                       extraction: Extraction | None = None) -> tuple[DataFrame, DataFrame]:
    """(classified incoming rows, appended versions)."""
    ex = extraction or Extraction(bulletins, promotions)
    classified = b.classify_promo_rows(ex.incoming(promotions, with_deltas), promotions)
    return classified, promo_feed.appended_versions(classified)


def append_versions(bulletins, promotions, store: RunStore, with_deltas: bool = False,
                    extraction: Extraction | None = None) -> tuple[DataFrame, DataFrame]:
    """Append new and changed bulletin rows to promotions and write one audit row each.

    Returns (appended rows, audit rows), both read back from the store.
    """
    ex = extraction or Extraction(bulletins, promotions, store)
    _, appended = promotion_versions(bulletins, promotions, with_deltas, ex)
    appended = store.write(appended, "promotion_versions")
    stored = store.write(as_stored_promotions(appended, promotions), "promotions_appended")
    audit = promo_feed.audit_rows(appended, promotions)
    log = audit.select(
        "log_id", "upload_id", F.current_timestamp().alias("logged_at"),
        F.coalesce(F.col("market").cast("string"), F.lit("RM")).alias("market"),
        "promo_no", "title", F.col("code").alias("vendor_sku"), "action",
        "old_qty", "new_qty", "old_total", "new_total", "reverted", F.lit(None).cast("timestamp").alias("reverted_at"),
        "doc_id", "pos",
    ).withColumn("target_table", F.when(F.col("market") == "SM", TARGET_TABLE["SM"]).otherwise(TARGET_TABLE["RM"]))
    log = store.write(log, "promo_log_appended")
    store.extend(stored, "promotions")
    store.extend(log, "promo_log")
    return appended, log


def annotate_feed(bulletins, promotions, models, appended: DataFrame, extraction: Extraction | None = None) -> DataFrame:
    ex = extraction or Extraction(bulletins, promotions)
    incoming = ex.incoming(promotions, with_deltas=True)
    changes = b.promo_changes(incoming, b.latest_prior_promo(incoming, promotions))
    members = promo_feed.family_members_of(appended.select("code"), models)
    return promo_feed.annotate(appended, changes, members)


def bulletin_intake(t: Ledger, promotions: DataFrame, store: RunStore) -> DataFrame:
    """Whole bulletin job: quarantine rejects, report unmatched update codes, append versions
    with their audit log and label extensions and price changes. Returns the appended rows.

    A bulletin is taken in once, also if its upload is undone later.
    """
    bulletins = t.bulletins.join(t.bulletins_taken, "doc_id", "left_anti")
    ex = Extraction(bulletins, promotions, store)
    store.write(ex.rejects(), "bulletin_rejects")
    store.write(ex.resolved.where(~F.col("matched")), "unmatched_delta_codes")
    appended, _ = append_versions(bulletins, promotions, store, with_deltas=True, extraction=ex)
    store.write(annotate_feed(bulletins, promotions, t.model_codes, appended, ex), "promo_feed_labels")
    store.extend(ex.heads, "bulletins_taken")
    return appended


def promotion_ledger(t: Ledger, store: RunStore) -> DataFrame:
    """Bring the stored promotions up to date: undo reverted uploads, take in bulletins, then promotion grids.

    Every row of the new state, told by where it came from: a row already stored, a
    bulletin row or a grid row.
    """
    kept, log = promo_feed.revert_uploads(t.promotions, t.promo_log)
    store.replace(log, "promo_log")
    kept = store.replace(kept, "promotions")
    told = bulletin_intake(t, kept, store)
    now = Ledger(t.spark, t.base_dir, store.ledger).promotions
    new = store.write(promo_feed.promo_backfill(grid_rows(t.workbook_rows), now), "promotions_missing")
    grid_upload = f"backfill-{store.run_id}"
    store.extend(promo_feed.grid_promotions(new, now, grid_upload), "promotions")

    stored = parsed_promotions(kept, "erp_sku", "upload_id").withColumns({"origin": F.lit("STORED"), "origin_id": F.lit(""), "origin_no": F.col("row_no")})
    told = told.withColumns({"origin": F.lit("BULLETIN"), "origin_id": F.col("doc_id"), "origin_no": F.col("pos")})
    listed = new.select(
        F.lit("GRID").alias("origin"), F.col("batch_id").alias("origin_id"), F.col("row_no").alias("origin_no"),
        market_of(F.col("title")).alias("market"), "title", "promo_no", "code", "erp_sku", "start_date", "start_week",
        grid_start_date("end").alias("end_date"), "end_week", F.when(F.col("qty") == F.floor("qty"), F.col("qty")).alias("qty"),
        amount("per_unit").alias("per_unit"), amount("total").alias("total_value"), F.lit(grid_upload).alias("upload_id"),
    )
    parts = [append_conformed(part, PROMOTION_LAYOUT) for part in (stored, told, listed)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def append_receipts(staged: DataFrame, registry: DataFrame, receipts: DataFrame, store: RunStore, force: bool = False) -> DataFrame:
    """Append the new lines of batches without known serials to the ledger, and list the held batches' duplicate lines."""
    checked = store.write(ingest.duplicate_check(staged, registry, receipts), "duplicate_check")
    store.write(checked.where(F.col("status") == "DUPLICATE"), "held_batches")
    appended = store.write(ingest.insert_new_receipts(checked, force), "receipts_appended")
    store.extend(appended, "receipts")
    return appended


def receipt_ingest(rows: DataFrame, registry: DataFrame, receipts: DataFrame, store: RunStore, force: bool = False) -> DataFrame:
    """Stage every batch, gate duplicates against registry and ledger, append new lines, clear staging.

    A batch with any known serial is held whole and listed with its duplicate lines.
    """
    staged = store.write(ingest.conform_invoice(rows), "staging")
    store.write(ingest.ingest_metrics(staged, rows), "ingest_metrics")
    appended = append_receipts(staged, registry, receipts, store, force)
    store.write(staged.limit(0), "staging", mode="overwrite")
    return appended
