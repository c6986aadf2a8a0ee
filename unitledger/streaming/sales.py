"""The sold-unit table kept current as rows of both sales feeds stream in.

Which of a unit's rows survives (feed, then date, invoice, SKU ... ascending, NULLs last)
is a minimum, and a minimum of minima is the minimum of all. So every micro-batch writes
its own survivors, under ``epoch=<id>/attempt=<uuid>``, and readers take the first row per
serial over all of them. The stream keeps no state, however many units there are, and
late and repeated rows, any arrival order and restarts give the same result.

From time to time the batches so far are folded into one table, ``whole=<id>``, so that
readers need only that and the batches after it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sales import sold_units
from ..sources.store import stream_location
from ..sources.tables import SCHEMAS, finished


def start_sales_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True, fold_every: int = 50):
    """Start keeping the sold units of Parquet files in a folder; they are folded after every ``fold_every`` batches."""
    reader = spark.readStream.schema(SCHEMAS["unit_sales"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = stream_location(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)

    def write(df: DataFrame, epoch: int) -> None:
        sold_units(df).write.parquet(f"{sink}/epoch={epoch:012d}/attempt={uuid.uuid4().hex}")
        if epoch % fold_every == fold_every - 1:
            current_sold_units(df.sparkSession, sink).write.parquet(f"{sink}/whole={epoch:012d}/attempt={uuid.uuid4().hex}")

    writer = reader.parquet(folder).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_parts(spark: SparkSession, sink: str) -> list[str]:
    """The folders that hold the current table: the newest whole one and all batches after it."""
    def number(path: str) -> int:
        return int(re.search(r"(?:epoch|whole)=(\d+)", path)[1])

    whole = finished(spark, f"{sink}/whole=*/attempt=*")[-1:]
    return whole + [p for p in finished(spark, f"{sink}/epoch=*/attempt=*") if not whole or number(p) > number(whole[0])]


def current_sold_units(spark: SparkSession, sink: str) -> DataFrame:
    """One surviving sale per serial over all batches that have been written."""
    parts = current_parts(spark, sink)
    schema = SCHEMAS["unit_sales"]
    return sold_units(spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema))
