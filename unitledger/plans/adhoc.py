"""Read-only SQL over the ledger for analysts.

Tables are registered as temporary views and the text runs in Spark's own SQL
dialect; only a single SELECT (or WITH ... SELECT) is accepted. Parameters go
through ``args`` markers, never string pasting. All rows are returned unless the
caller asks for a display cap.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import TABLES

DEFAULT_QUERY = """
SELECT r.week_no, count(*) AS received, count(s.serial) AS sold_anywhere
FROM receipts r
LEFT JOIN (SELECT DISTINCT serial FROM unit_sales WHERE sku IS NOT NULL AND sku <> 'N/A') s ON r.serial = s.serial
WHERE r.week_no IS NOT NULL
GROUP BY r.week_no
"""


class NotReadOnly(ValueError):
    """The statement is not a single read-only query."""


def run_select(spark: SparkSession, ledger, sql: str | None = None, max_rows: int | None = None, args: dict | None = None) -> DataFrame:
    text = (sql or DEFAULT_QUERY).strip().rstrip(";")
    for name in TABLES:
        getattr(ledger, name).createOrReplaceTempView(name)
    try:  # in brackets, Spark's grammar takes a query and no command
        df = spark.sql(f"SELECT * FROM (\n{text}\n)", args=args or None)
    except ParseException as error:
        raise NotReadOnly("only a single SELECT statement may run here") from error
    return df.limit(max_rows) if max_rows else df
