"""Headed CSV exports read with every column as text.

Lines that do not fit the header are kept aside in ``_corrupt_record`` rather
than dropped, so malformed exports can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import RunStore

CORRUPT = "_corrupt_record"


def read_text_csv(store: RunStore, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows, malformed lines) of headed CSV files whose columns are all text.

    The files are parsed once, into a table of the run that both results read.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField(CORRUPT, T.StringType())])
    df = (
        store.spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("enforceSchema", False)
        .csv(path)
    )
    df = store.write(df, "csv_lines")
    good = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, bad
