"""Continuous invoice ingest.

Workbook rows arrive as a file stream, a batch's rows in any order and over any
number of files. The stream collects them with Spark's own file sink, which keeps
each row once across restarts. Which lines are appended is then judged on all rows
that have arrived: a batch that was only half there is judged again when the rest
comes, so the result does not depend on how the stream was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..sources.store import RunStore, stream_location
from ..sources.tables import SCHEMAS, path_exists


def gate_in_order(lines: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gate invoice batches as if processed one after another in batch-id order.

    A batch is held when a line repeats a known serial, or a serial that an
    earlier batch, itself not held, appends. That rule refers only to earlier
    batches, so it has one solution; it is reached by recomputing the held set
    from the previous one until it stops changing (each round fixes at least
    the next batch in order, and rounds are set-based joins, not per batch).
    Returns (appended lines, held batch ids).
    """
    checked = RunStore(lines.sparkSession).write(ingest.duplicate_check(lines, known, known.limit(0)), "checked_lines")
    static_held = checked.where(F.col("status") == "DUPLICATE").select("batch_id").distinct()
    candidates = checked.where(F.col("status") == "NEW").select("batch_id", "serial").where(F.col("serial") != "")
    held = static_held
    held_n = held.count()
    rounds = checked.select("batch_id").distinct().count() + 1
    for _ in range(rounds):
        first = (
            candidates.join(held, "batch_id", "left_anti").groupBy("serial").agg(F.min("batch_id").alias("first_batch"))
        )
        later = candidates.join(first, "serial").where(F.col("batch_id") > F.col("first_batch")).select("batch_id")
        nxt = static_held.unionByName(later).distinct().cache()
        nxt_n = nxt.count()
        same = nxt_n == held_n and nxt.join(held, "batch_id", "left_anti").limit(1).count() == 0
        if held is not static_held:
            held.unpersist()
        held, held_n = nxt, nxt_n
        if same:
            break
    appended = checked.where(F.col("status") == "NEW").join(held, "batch_id", "left_anti")
    return appended.select("batch_id", "row_no", *ingest.LEDGER_COLUMNS), held


def appended_lines(spark: SparkSession, sink: str, registry: DataFrame, receipts: DataFrame) -> DataFrame:
    """The lines to append from all batches that have arrived."""
    schema = SCHEMAS["workbook_rows"]
    rows = spark.read.schema(schema).parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], schema)
    known = registry.select("serial").unionByName(receipts.select("serial"))
    return gate_in_order(ingest.conform_invoice(rows), known)[0]


def start_receipt_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start collecting Parquet files of workbook rows in ``sink``; returns the StreamingQuery."""
    reader = spark.readStream.schema(SCHEMAS["workbook_rows"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = stream_location(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    writer = reader.parquet(folder).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
