"""Where jobs write their results.

Parquet has no row-level DML, so a job never rewrites a table it reads. Each run
writes its outputs under a folder of its own inside the store root, which is the
session setting ``unitledger.store.dir``, else a folder in ``spark.checkpoint.dir``
or ``spark.sql.warehouse.dir`` (shared storage on a cluster).

Changes to a ledger table go to the ledger folder, the session setting
``unitledger.ledger.dir``, and every later job reads the table with them (see
:mod:`~unitledger.sources.tables`). Without that setting they stay in the run's folder,
and the next run starts from the tables as they are. One job at a time may change a
table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import LEDGER_SETTING, SCHEMAS, added_since, finished, ledger_dir, newest_version

STORE_SETTING = "unitledger.store.dir"


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_SETTING, None)
    if not root:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
        root = shared_dir.rstrip("/") + "/unitledger"
    return root.rstrip("/")


@contextmanager
def kept_changes(spark: SparkSession) -> Iterator[None]:
    """Let the jobs run inside build on each other's changes to the ledger, also if the session keeps none."""
    if ledger_dir(spark):
        yield
        return
    spark.conf.set(LEDGER_SETTING, f"{store_root(spark)}/ledger-{uuid.uuid4().hex}")
    try:
        yield
    finally:
        spark.conf.unset(LEDGER_SETTING)


class RunStore:
    """A fresh folder for one run's outputs; reruns never see each other's writes."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex
        self.path = f"{self.root}/run-{self.run_id}"
        self.ledger = ledger_dir(spark) or f"{self.path}/ledger"

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
        """Write a dataset once and return it read back from storage (cuts lineage)."""
        df.write.mode(mode).parquet(self.table(name))
        return self.spark.read.parquet(self.table(name))

    def extend(self, df: DataFrame, table: str) -> None:
        """Add rows to a ledger table, in its layout."""
        path = added_since(self.ledger, table, newest_version(self.spark, self.ledger, table))
        append_conformed(df, SCHEMAS[table]).write.mode("append").parquet(path)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Store a ledger table's new content whole, as its next version, and return it read back."""
        path = f"{self.ledger}/{table}/version={time.time_ns():020d}"
        append_conformed(df, SCHEMAS[table]).write.parquet(path)
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Make a dataset the current content of a named report; earlier versions stay beside it."""
        path = f"{self.root}/{name}/version={time.time_ns():020d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def write_csv(self, df: DataFrame, name: str) -> str:
        """Headed CSV folder; NULL is an empty field."""
        path = self.table(name)
        df.write.option("header", True).option("nullValue", "").option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        return path


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, registered with the context when set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d


def published(spark: SparkSession, name: str) -> DataFrame:
    """The current content of a named report."""
    return spark.read.parquet(finished(spark, f"{store_root(spark)}/{name}/version=*")[-1])


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a file stream: a single file streams from its folder, filtered by name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def shared(df: DataFrame) -> DataFrame:
    """Keep a small intermediate result that several branches of one plan read.

    Only for results bounded by a dimension (catalogue, snapshot weeks,
    promotions per model): Spark computes them once and every branch reads the
    cached copy.
    """
    return df.cache()


def append_conformed(df: DataFrame, layout: str) -> DataFrame:
    """Rows in the layout of a target table: its columns, order and types, NULL for what the rows lack."""
    columns = [column.split() for column in layout.split(", ")]
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns])
