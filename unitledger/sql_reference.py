"""DuckDB statements that state what several jobs return, over the same tables registered
as views under their names. The test suite runs both engines and compares the rows."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from .operators import bulletins, catalog, claims, cleanse, cohorts, promo_feed, promotions, reconcile, stock
    from .plans import review
    from .sources import workbooks

    sql = {
        "sold_units": reconcile.SOLD_UNITS_SQL,
        "closing_overview": reconcile.CLOSING_OVERVIEW_SQL,
        "duplicate_serials": reconcile.DUPLICATE_SERIALS_SQL,
        "orphan_serials": reconcile.ORPHAN_SERIALS_SQL,
        "orphans_by_sku": reconcile.ORPHANS_BY_SKU_SQL,
        "po_traceability": reconcile.PO_TRACEABILITY_SQL,
        "po_detail": reconcile.PO_DETAIL_SQL,
        "serial_trace": reconcile.SERIAL_TRACE_SQL,
        "sku_search": reconcile.SKU_SEARCH_SQL,
        "feed_overlap": reconcile.FEED_OVERLAP_SQL,
        "customer_sales": reconcile.CUSTOMER_SALES_SQL,
        "model_lookup": catalog.MODEL_LOOKUP_SQL,
        "family_siblings": catalog.FAMILY_SIBLINGS_SQL,
    }
    sql.update(stock.STOCK_SQL)
    sql["stock_aging"] = stock.STOCK_AGING_SQL
    sql["flatten_opening"] = stock.FLATTEN_OPENING_SQL
    sql.update(promotions.PROMOTIONS_SQL)
    sql.update(claims.CLAIMS_SQL)
    sql["sell_through"] = cohorts.SELL_THROUGH_SQL
    sql.update(bulletins.BULLETIN_SQL)
    sql.update(promo_feed.FAMILY_SQL)
    sql.update({
        "report_weeks": cleanse.REPORT_WEEKS_SQL,
        "label_weeks": cleanse.LABEL_WEEKS_SQL,
        "week_ranges": cleanse.WEEK_RANGES_SQL,
        "date_quality_profile": cleanse.DATE_QUALITY_PROFILE_SQL,
        "coerce_numbers": cleanse.COERCE_NUMBERS_SQL,
        "normalize_amounts": cleanse.NORMALIZE_AMOUNTS_SQL,
        "latest_overrides": review.LATEST_OVERRIDES_SQL,
        "recent_logs": promo_feed.RECENT_LOGS_SQL,
        "upload_history": promo_feed.UPLOAD_HISTORY_SQL,
        "upsert_inventory_override": review.UPSERT_INVENTORY_OVERRIDE_SQL,
        "upsert_cell_override": review.UPSERT_CELL_OVERRIDE_SQL,
        "missing_serials": workbooks.MISSING_SERIALS_SQL,
        "search_coverage": workbooks.SEARCH_COVERAGE_SQL,
        "serial_search": workbooks.SERIAL_SEARCH_SQL,
        "resolve_columns": workbooks.RESOLVE_COLUMNS_SQL,
        "po_enrich": workbooks.PO_ENRICH_SQL,
        "batch_header": workbooks.BATCH_HEADER_SQL,
        "conform_invoice": workbooks.CONFORM_INVOICE_SQL,
        "duplicate_check": workbooks.DUPLICATE_CHECK_SQL,
        "insert_new_receipts": workbooks.INSERT_NEW_RECEIPTS_SQL,
        "ingest_metrics": workbooks.INGEST_METRICS_SQL,
        "sheet_dates": workbooks.SHEET_DATES_SQL,
    })
    return sql
