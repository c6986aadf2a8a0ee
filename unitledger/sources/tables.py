"""Lazy access to the ledger's Parquet tables.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. If a ledger folder
(``unitledger.ledger.dir``) is set, jobs keep their changes there: a job that removes or
changes rows stores the whole table as a new version, and a job that only adds rows
stores those beside the version they belong to. Readers take the newest finished version
and the rows added since. Reads are lazy, so column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "receipts",
    "registry",
    "unit_sales",
    "model_codes",
    "opening_stock",
    "bundles",
    "promotions",
    "promo_log",
    "bulletins",
    "workbook_rows",
    "inventory_overrides",
    "cell_overrides",
    "edit_queue",
)


LEDGER_SETTING = "unitledger.ledger.dir"


def ledger_dir(spark: SparkSession) -> str | None:
    """The folder where jobs add rows to ledger tables, if the session names one."""
    return (spark.conf.get(LEDGER_SETTING, None) or "").rstrip("/") or None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on whatever filesystem the path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a pattern whose write was committed, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def newest_version(spark: SparkSession, ledger: str, name: str) -> str | None:
    """The folder of a table's newest finished version in a ledger folder; None while it is as loaded."""
    return (finished(spark, f"{ledger}/{name}/version=*") or [None])[-1]


def added_since(ledger: str, name: str, version: str | None) -> str:
    """Where rows go that are added to a version of a table."""
    return f"{ledger}/{name}/added-to-{version.rpartition('=')[2] if version else 'loaded'}"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class Ledger:
    """The ledger's tables under one folder, with the changes kept in a ledger folder, read on first use."""

    def __init__(self, spark: SparkSession, base_dir: str, ledger: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._ledger = ledger or ledger_dir(spark)
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            ledger = self._ledger
            version = newest_version(self.spark, ledger, name) if ledger else None
            parts = [version or table_path(self.base_dir, name)] if version or name in TABLES else []
            if ledger and path_exists(self.spark, added := added_since(ledger, name, version)):
                parts.append(added)
            tables = [self.spark.read.schema(SCHEMAS[name]).parquet(part) for part in parts]
            self._frames[name] = reduce(DataFrame.unionByName, tables) if tables else self.spark.createDataFrame([], SCHEMAS[name])
        return self._frames[name]


# Column layout of every table as loaded: raw text, as the sources deliver it.
SCHEMAS = {
    "receipts": "so_no string, billing_no string, sku string, serial string, serial2 string, po_no string, "
    "week_no string, purchase_date string",
    "registry": "serial string, po_no string, sku string, week_no string, purchase_date string",
    "unit_sales": "feed string, serial string, sku string, invoice_no string, customer string, cust_no string, "
    "cargo_release string, week_no string, sale_date string",
    "model_codes": "model string, type string, erp_sku string, vendor_sku string, row_no bigint",
    "opening_stock": "week_no string, erp_sku string, vendor_sku string, qty string",
    "bundles": "master_model string, child_model string, qty_sale bigint, sale_to_show bigint, market string, row_no bigint",
    "promotions": "market string, title string, product string, promo_no string, vendor_sku string, erp_sku string, "
    "start_date string, start_week string, end_date string, end_week string, qty string, per_unit string, "
    "total_value string, claimed_qty string, claimed_value string, remaining_qty string, remaining_value string, "
    "sent_date string, promo_type string, upload_id string, row_no bigint",
    "promo_log": "log_id string, upload_id string, logged_at timestamp, target_table string, promo_no string, "
    "title string, vendor_sku string, action string, old_qty string, new_qty string, old_total string, "
    "new_total string, reverted boolean, reverted_at timestamp",
    "bulletins": "doc_id string, text string, table_rows array<array<string>>",
    "workbook_rows": "batch_id string, sheet string, row_no bigint, cells array<string>",
    "inventory_overrides": "week_no string, model string, reported_on_hand bigint, updated_by string, updated_at timestamp",
    "cell_overrides": "week_no string, model string, tab_name string, column_name string, override_value string, "
    "updated_by string, updated_at timestamp",
    "edit_queue": "edit_id string, week_no string, tab_name string, model string, column_name string, sheet_value string, "
    "computed_value string, status string, detected_at timestamp, decided_by string, decided_at timestamp",
    # Kept by jobs alone: they begin empty.
    "bulletins_taken": "doc_id string",
    "serial_sketches": "sku string, week_no string, n bigint, sketch binary",
    "change_log": "log_id string, logged_at timestamp, description string, affected_rows bigint, status string, error string",
}


def write_ledger(spark: SparkSession, base_dir: str, tables: dict[str, list]) -> str:
    """Write rows (tuples in schema order) as a ledger folder; tables not given are written empty."""
    for name in TABLES:
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).coalesce(1).write.parquet(table_path(base_dir, name))
    return base_dir
